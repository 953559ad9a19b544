"""A latent semantic analysis (LSA) encoder that learns word similarity from the corpus.

Words that occur in similar contexts, such as ``plot`` and ``parcel``, lie close together in the
leading singular vectors of the documents' TF-IDF matrix. These are computed by randomized subspace
iteration (Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011). The matrix stays
on the executors. Each pass sends out one fixed-size basis and collects one back to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from housemill.retrieval.blocks import (
    matrix_to_vectors,
    vectors_to_matrix,
    squared_norms,
)
from housemill.retrieval.cells import SEED
from housemill.retrieval.encoders import WordEncoder
from housemill.runtime import ScratchScope, stage
from housemill.sources.folders import join_path

# Extra dimensions used during iteration to speed up convergence of the last retained components.
_OVERSAMPLING_DIMENSIONS = 16

# Components with less than this fraction of the largest variance are treated as rounding noise.
_ZERO_TOLERANCE = 1e-9


def _iter_sparse_vectors(
    vectors: pa.StructArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each sparse vector's indices and column vector of weights, without trailing padding."""
    _, indices, values = vectors.flatten()
    flat_indices = indices.flatten().to_numpy()
    weights = values.flatten().to_numpy().astype(float)
    sizes = indices.value_lengths().to_numpy()
    for size, end in zip(sizes.tolist(), np.cumsum(sizes).tolist()):
        yield flat_indices[end - size : end - 1], weights[end - size : end - 1, None]


def _multiply_by_gram_matrix(vectors_df: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where the rows of ``A`` are all the TF-IDF vectors."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(basis)
        for batch in batches:
            for indices, weights in _iter_sparse_vectors(batch[0]):
                product[indices] += weights * (weights.T @ basis[indices])
        nonzero_rows = np.flatnonzero(product.any(axis=1))
        yield pa.record_batch(
            {"place": nonzero_rows, "part": matrix_to_vectors(product[nonzero_rows])}
        )

    partials_df = vectors_df.mapInArrow(multiply, "place bigint, part array<double>")
    total = vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("total")
    sums = partials_df.groupBy("place").agg(total).toArrow()
    product = np.zeros_like(basis)
    product[sums["place"].to_numpy()] = vectors_to_matrix(sums["total"])
    return product


@dataclass(frozen=True)
class MeaningEncoder:
    """Encodes text as a dense unit vector of size ``dimensions``, or zeros if no word is known.

    Training uses every word of every document and makes ``passes`` passes over the TF-IDF vectors
    from ``words``. With the defaults, a basis is 10 MB regardless of corpus size.
    """

    dimensions: int = 64
    words: WordEncoder = WordEncoder(dimensions=1 << 14)
    passes: int = 3
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.passes < 2 or not 0 < self.dimensions < self.words.dimensions:
            raise ValueError(
                "It takes two passes, and fewer dimensions than the words have."
            )

    def fit(self, texts_df: DataFrame, folder: str) -> None:
        spark = texts_df.sparkSession
        self.words.fit(texts_df, join_path(folder, "words"))
        encode_tfidf = self.words.load(spark, join_path(folder, "words"))
        shape = self.words.dimensions, self.dimensions + _OVERSAMPLING_DIMENSIONS
        product = np.random.default_rng(self.seed).standard_normal(shape)
        with ScratchScope(spark):
            vectors_df = stage(texts_df.select(encode_tfidf("text").alias("vector")))
            for _ in range(self.passes):
                basis = np.linalg.qr(product).Q
                product = _multiply_by_gram_matrix(vectors_df, basis)
        variances, rotation = np.linalg.eigh(basis.T @ product)
        rotation *= variances > _ZERO_TOLERANCE * variances[-1]
        topics = (basis @ rotation[:, ::-1][:, : self.dimensions]).astype(np.float32)
        topics_table = pa.table(
            {"place": np.arange(len(topics)), "topics": matrix_to_vectors(topics)}
        )
        spark.createDataFrame(topics_table).write.parquet(join_path(folder, "topics"))

    def load(self, spark: SparkSession, folder: str) -> Callable[[str], Column]:
        encode_tfidf = self.words.load(spark, join_path(folder, "words"))
        topics_table = (
            spark.read.parquet(join_path(folder, "topics")).toArrow().sort_by("place")
        )
        topics = vectors_to_matrix(topics_table["topics"]).astype(np.float32)

        @arrow_udf("array<float>")
        def project(vectors: pa.Array) -> pa.Array:
            embeddings = np.zeros((len(vectors), topics.shape[1]))
            for row, (indices, weights) in enumerate(_iter_sparse_vectors(vectors)):
                embeddings[row] = (weights * topics[indices]).sum(axis=0)
            norms = np.sqrt(squared_norms(embeddings))[:, None] + np.finfo(float).tiny
            return matrix_to_vectors((embeddings / norms).astype(np.float32))

        return lambda text_col: project(encode_tfidf(text_col))
