"""Distributed element-wise sums of fixed-size arrays, so model fitting only collects totals."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from housemill.llm.arrays import to_list_column

# Partial sums are shuffled in chunks of this many elements to parallelise the final aggregation.
_CHUNK_SIZE = 256


def sum_arrays(
    df: DataFrame,
    compute_terms: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays yielded by ``compute_terms`` within each partition, then across partitions.

    Spark aggregates using running means, so even integer sums are subject to rounding error.
    """
    size = int(np.prod(shape))
    num_chunks = -(-size // _CHUNK_SIZE)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_chunks * _CHUNK_SIZE)
        for term in compute_terms(batches):
            total[:size] += term.ravel()
        chunks = to_list_column(total, [_CHUNK_SIZE] * num_chunks)
        yield pa.record_batch({"stretch": np.arange(num_chunks), "part": chunks})

    by_chunk = df.mapInArrow(
        sum_partition, "stretch bigint, part array<double>"
    ).groupBy("stretch")
    summed = by_chunk.agg(
        vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("sum")
    )
    values = (
        summed.toArrow().sort_by("stretch")["sum"].combine_chunks().flatten().to_numpy()
    )
    return values[:size].reshape(shape).copy() if len(values) else np.zeros(shape)
