"""A persistent inverted index of all document terms, for exact TF-IDF search."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, log, lower, regexp_extract_all

from housemill.operators.joins import salted_lookup_join
from housemill.retrieval.postings import SHARD_POSTINGS, Matches, PostingIndex
from housemill.retrieval.search import NEIGHBOURS
from housemill.runtime import ScratchScope, choose_partition_count, stage
from housemill.sources.folders import join_path
from housemill.sources.tables import write_table
from housemill.sources.versions import require_latest_version, new_version

# Scores that are equal to this many decimal places are treated as ties.
_DECIMALS = 9

# Number of documents whose terms one task counts in memory.
_DOCUMENTS_PER_TASK = 20_000


def extract_terms(text: Column | str) -> Column:
    """Lowercase text and tokenise it into runs of Unicode letters, marks and numbers."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _count_terms(texts: DataFrame) -> DataFrame:
    terms = texts.select("id", explode(extract_terms("text")).alias("term"))
    return terms.groupBy("id", "term").agg(F.count("*").alias("repeats"))


def _compute_raw_tf_idf(term_counts: DataFrame, idf_df: DataFrame) -> DataFrame:
    known_terms = salted_lookup_join(term_counts, idf_df, ["term"], ["id"], "inner")
    return known_terms.selectExpr("id", "term", "repeats * rarity raw")


def _compute_normalised_tf_idf(term_counts: DataFrame, idf_df: DataFrame) -> DataFrame:
    """Compute TF-IDF weights for in-vocabulary terms, L2-normalised per text."""
    # Sum in term order so that identical texts get identical floating-point weights.
    window_spec = "partition by id order by term rows between unbounded preceding and unbounded following"
    weight = f"raw / sqrt(sum(raw * raw) over ({window_spec})) weight"
    return _compute_raw_tf_idf(term_counts, idf_df).selectExpr("id", "term", weight)


@dataclass(frozen=True)
class TextIndex:
    """A TF-IDF index of the original ``documents``, term IDFs (``rarities``) and ``postings``.

    A term that occurs in ``d`` of ``N`` documents has an IDF of ``ln((N + 1) / d)``. A score is
    the cosine similarity of two TF-IDF vectors. Terms are never hashed, stemmed or dropped.
    """

    documents: DataFrame
    rarities: DataFrame
    postings: PostingIndex

    @staticmethod
    def write(
        texts: DataFrame, folder: str, postings_per_shard: int = SHARD_POSTINGS
    ) -> None:
        """Index rows with a unique bigint ``id`` and a ``text``, replacing the previous index."""
        spark = texts.sparkSession
        with ScratchScope(spark), new_version(spark, folder) as version:
            documents = write_table(texts, join_path(version, "documents"), "error")
            num_docs = documents.count()
            num_partitions = max(
                choose_partition_count(spark, num_docs),
                math.ceil(num_docs / _DOCUMENTS_PER_TASK),
            )
            # Repartition by id before tokenising, so counting terms needs no further shuffle.
            term_counts = stage(
                _count_terms(
                    documents.select("id", "text").repartition(num_partitions, "id")
                )
            )
            idf = log((num_docs + 1) / F.count("*")).alias("rarity")
            idf_df = term_counts.groupBy("term").agg(idf)
            idf_df = write_table(idf_df, join_path(version, "rarities"), "error")
            postings = _compute_raw_tf_idf(term_counts, idf_df).withColumnRenamed(
                "raw", "weight"
            )
            PostingIndex.write_scaled(
                postings, term_counts.count(), version, postings_per_shard
            )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TextIndex:
        """Open the latest index version. Searches never rebuild or modify it."""
        version = require_latest_version(spark, folder)
        tables = (
            spark.read.parquet(join_path(version, name))
            for name in ("documents", "rarities")
        )
        return cls(*tables, PostingIndex.open(spark, version))

    def match(
        self, queries: DataFrame, key: str, text_column: str, count: int = NEIGHBOURS
    ) -> Matches:
        """Return the matching ids used by :meth:`search` and the number of documents scored."""

        def compute_weights(texts: DataFrame) -> DataFrame:
            return _compute_normalised_tf_idf(_count_terms(texts), self.rarities)

        return self.postings.search(
            queries, key, text_column, compute_weights, count, _DECIMALS
        )

    def search(
        self, queries: DataFrame, key: str, text_column: str, count: int = NEIGHBOURS
    ) -> DataFrame:
        """Return each query's top documents with ``rank`` and ``score``, breaking ties by id.

        Only documents that share a term with the query can match, so it may get fewer or none.
        """
        hits = self.match(queries, key, text_column, count).hits
        return salted_lookup_join(hits, self.documents, ["id"], [key], "inner")
