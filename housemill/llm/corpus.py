"""Corpus table schemas and helpers for joining operator results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from housemill.functions.identity import fingerprint
from housemill.operators.joins import salted_lookup_join
from housemill.runtime import stage
from housemill.schemas import BIGINT, INT, TableSpec, make_schema

DOCUMENTS = TableSpec(
    "documents",
    make_schema(
        ["doc_id", "text", "lang", "source", "n_chars"], doc_id=BIGINT, n_chars=BIGINT
    ),
)
LABELS = TableSpec(
    "labels",
    make_schema(["doc_id", "quality", "toxic"], doc_id=BIGINT, quality=INT, toxic=INT),
)
BENCHMARK = TableSpec("benchmark", make_schema(["item_id", "text"], item_id=BIGINT))
PAGES = TableSpec("pages", make_schema(["page_id", "url", "html"], page_id=BIGINT))
CONVERSATIONS = TableSpec(
    "conversations",
    make_schema(["conv_id", "turn", "role", "text"], conv_id=BIGINT, turn=BIGINT),
)

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, so Spark's default of 64 MB can exhaust
    the memory of a small executor. The batch size does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def select_bodies(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the text as a binary ``body``, any extra columns and a ``row_key``.

    Ids may be null or duplicated, so they cannot identify rows. The key is a fingerprint of id and
    text, so rows share a key only if they are indistinguishable to the operators.
    """
    configure_arrow_batch_size(docs.sparkSession)
    encoded_docs = docs.select(
        col("doc_id").cast("bigint"), encode_utf8("text").alias("body"), *extra_cols
    )
    return encoded_docs.withColumn("row_key", fingerprint(["doc_id", "body"]))


def _with_row_key(docs: DataFrame) -> DataFrame:
    return select_bodies(docs, struct("*").alias("row")).select("row_key", "row")


def select_kept_rows(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` flagged as ``kept``.

    ``filter_results`` has one row per row of ``docs``. Rows with the same id and text are
    deduplicated to an arbitrary one, even if other columns differ. Only those rows are grouped; the
    rest just need an anti join against the dropped or duplicated keys, which are usually few.
    """
    key_stats = filter_results.groupBy("row_key").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = stage(key_stats.filter("not kept or rows > 1"))
    duplicates = _with_row_key(docs).join(
        affected_keys.filter("kept"), "row_key", "left_semi"
    )
    return drop_by_row_key(docs, affected_keys).union(
        duplicates.dropDuplicates(["row_key"]).select("row.*")
    )


def select_by_row_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each occurrence of its key in ``selected_keys``."""
    unique_docs = _with_row_key(docs).dropDuplicates(["row_key"])
    salted_keys = selected_keys.select("row_key", xxhash64("*").alias("lot"))
    return salted_lookup_join(
        salted_keys, unique_docs, ["row_key"], ["lot"], "inner"
    ).select("row.*")


def drop_by_row_key(docs: DataFrame, dropped_keys: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose ``row_key`` is not in ``dropped_keys``."""
    return (
        _with_row_key(docs)
        .join(dropped_keys.select("row_key"), "row_key", "left_anti")
        .select("row.*")
    )
