"""Predefined queries that run each corpus operator on a data directory and summarise the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, size

from housemill.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from housemill.llm.decontamination import find_contamination
from housemill.llm.exact_dedup import find_exact_duplicates
from housemill.llm.importance import rank_by_importance
from housemill.llm.near_dedup import find_near_duplicates
from housemill.llm.packing import pack_documents
from housemill.llm.personal_data import KINDS, find_personal_data
from housemill.llm.quality import learn_quality
from housemill.llm.substring_dedup import remove_copied_words
from housemill.llm.suffix_dedup import remove_repeated_bytes
from housemill.llm.toxicity import score_toxicity, train_toxicity
from housemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    DEFAULT_BLOCKLIST_VOCABULARY,
    UrlRule,
    classify_urls,
    read_vocabulary,
)
from housemill.sources.tables import read_table

# Domain and path rules that take precedence over term-based URL filtering.
SITE_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

_TOTAL_SPAN_LENGTH_SQL = (
    "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
)


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row is in the holdout fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return pack_documents(read_table(spark, sf_dir, DOCUMENTS)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document statistics."""
    return remove_repeated_bytes(read_table(spark, sf_dir, DOCUMENTS)).selectExpr(
        "doc_id",
        "n_bytes",
        f"{_TOTAL_SPAN_LENGTH_SQL} n_removed",
        "bigint(size(spans)) n_spans",
        "sha2(kept, 256) kept_sha256",
    )


def copied_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word windows found in earlier documents and return per-document statistics."""
    return remove_copied_words(read_table(spark, sf_dir, DOCUMENTS)).selectExpr(
        "doc_id",
        "n_words",
        f"{_TOTAL_SPAN_LENGTH_SQL} n_removed",
        "sha2(text, 256) kept_sha256",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality, training on positive labels with one third held out."""
    held_out = _is_held_out(3, 1)
    trusted = read_table(spark, sf_dir, LABELS).filter(
        ~held_out & (col("quality") == 1)
    )
    _, scores = learn_quality(read_table(spark, sf_dir, DOCUMENTS), trusted)
    return _select_predictions(scores, held_out)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    return find_exact_duplicates(docs, keep_largest=True, fold_case=True).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def url_verdicts(
    spark: SparkSession, sf_dir: str, terms_path: str | None = None
) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to term matching.

    Uses the built-in vocabulary unless ``terms_path`` points to a Parquet table of weighted terms.
    """
    vocabulary = (
        read_vocabulary(spark.read.parquet(terms_path))
        if terms_path
        else DEFAULT_BLOCKLIST_VOCABULARY
    )
    return classify_urls(
        read_table(spark, sf_dir, PAGES), SITE_RULES, vocabulary
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        size("strict_terms").alias("n_strict"),
        size("soft_terms").alias("n_soft"),
        "soft_weight",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity, training on the labels with one fifth held out."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    held_out = _is_held_out(5, 0)
    model = train_toxicity(docs, read_table(spark, sf_dir, LABELS).filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's contaminated words and matched benchmark items, using 10-grams."""
    docs, benchmark = (
        read_table(spark, sf_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hits)) n_hit",
        "bigint(size(items)) n_items",
        "sha2(array_join(items, ','), 256) items_sha256",
        "size(hits) > 0 contaminated",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of its seed spans."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pii_df = find_personal_data(read_table(spark, sf_dir, DOCUMENTS))
    return pii_df.withColumn("seeds", expr("filter(spans, s -> s.seed)")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(seeds, s -> s.kind = '{kind}'))) n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans_sql('seeds')}, 256) base_sha256",
        f"{format_spans_sql('spans')} spans",
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest id."""
    return find_near_duplicates(read_table(spark, sf_dir, DOCUMENTS)).drop("row_key")


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark and rank those in the 25% sample."""
    docs, benchmark = (
        read_table(spark, sf_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    ranked = rank_by_importance(docs, benchmark)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
