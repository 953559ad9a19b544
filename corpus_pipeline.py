"""Pipeline that turns a raw corpus into packed training sequences.

Each stage consumes the full output of the previous stage, materialised as Parquet. Filtering stages
preserve all input columns and values, regardless of column names or nulls. Every stage processes
text without truncation and returns empty output for empty input. Null ids, ties and duplicate rows
are handled as documented by each operator in ``housemill.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from housemill.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from housemill.llm.decontamination import drop_contaminated
from housemill.llm.exact_dedup import drop_exact_duplicates
from housemill.llm.near_dedup import drop_near_duplicates
from housemill.llm.packing import pack_documents
from housemill.llm.toxicity import drop_toxic, train_toxicity
from housemill.runtime import ScratchScope
from housemill.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``.

    Null texts, empty texts and non-toxic duplicate rows are kept.
    """
    train_docs, labels = (
        read_table(spark, sf_dir, table) for table in (DOCUMENTS, LABELS)
    )
    return drop_toxic(docs, train_toxicity(train_docs, labels))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id.

    Null and empty texts are treated as equal.
    """
    return drop_exact_duplicates(docs, keep_largest=True, fold_case=True)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near duplicates.

    Texts without words, including nulls, form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark in ``sf_dir``.

    Null texts, empty texts and uncontaminated duplicate rows are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each segment's token ids and checksum.

    A null or empty text produces one segment containing only the end-of-document token.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, deleting each intermediate table once the next is written."""

    def run_stages(stages: list) -> DataFrame:
        *upstream, (_, stage_fn) = stages
        with ScratchScope(spark) as scope:
            docs = (
                run_stages(upstream)
                if upstream
                else read_table(spark, sf_dir, DOCUMENTS)
            )
            return scope.result(stage_fn(spark, docs, sf_dir))

    return run_stages(STAGES)
