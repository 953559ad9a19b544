"""Deduplicates and prunes dimensions after insert-only loads, and compares warehouse snapshots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from housemill.functions.identity import fingerprint
from housemill.operators.joins import lookup_join, union_by_name
from housemill.runtime import map_in_parallel, stage
from housemill.schemas import (
    DATES,
    DETAILS,
    DIMENSIONS,
    LOCATION,
    PROPERTY,
    REFERENCING_TABLE,
    TableSpec,
)
from housemill.sources.warehouse import Tables


@dataclass(frozen=True)
class RepairResult:
    """All five tables after a repair, and one report row for each row it removed."""

    tables: Tables
    report: DataFrame


def _duplicate_keys(dimension: TableSpec, df: DataFrame) -> DataFrame:
    """Map each duplicate row's key to ``new_key``, the lowest key with the same attributes."""
    hashed = df.select(
        dimension.key, fingerprint(dimension.attributes).alias("content")
    )
    canonical_keys = (
        hashed.groupBy("content")
        .agg(F.min(dimension.key).alias("new_key"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    key_mapping = lookup_join(hashed, canonical_keys, ["content"], "inner").filter(
        f"{dimension.key} != new_key"
    )
    return stage(key_mapping.select(dimension.key, "new_key"))


def merge_duplicates(stored: Tables) -> RepairResult:
    """Deduplicate dimension rows, keeping the lowest key and remapping foreign keys to it.

    Details are deduplicated before ads, because ads that differ only in which duplicate details
    row they reference become duplicates themselves.
    """
    spark = stored[DETAILS].sparkSession
    tables, reports = dict(stored), []
    for dimensions in ((DETAILS, LOCATION, DATES), (PROPERTY,)):
        key_mappings = map_in_parallel(
            spark, lambda table: _duplicate_keys(table, tables[table]), dimensions
        )
        for dimension, key_mapping in zip(dimensions, key_mappings):
            key = dimension.key
            child_table = REFERENCING_TABLE[dimension]
            tables[dimension] = tables[dimension].join(key_mapping, key, "left_anti")
            joined = tables[child_table].join(key_mapping, key, "left")
            tables[child_table] = joined.withColumn(key, coalesce("new_key", key)).drop(
                "new_key"
            )
            reference_counts = stored[child_table].groupBy(key).count()
            reports.append(
                key_mapping.join(reference_counts, key, "left").selectExpr(
                    f"'{dimension.name}' table_name",
                    f"{key} old_key",
                    "new_key",
                    "coalesce(count, 0) repointed",
                )
            )
    return RepairResult(tables, union_by_name(reports))


def prune_unused(stored: Tables) -> RepairResult:
    """Drop dimension rows unreachable from any fact, including details used only by unused ads."""
    tables, reports = dict(stored), []
    for dimension in reversed(DIMENSIONS):
        key = dimension.key
        referenced_keys = tables[REFERENCING_TABLE[dimension]].select(key).distinct()
        tables[dimension] = stored[dimension].join(referenced_keys, key, "left_semi")
        unused = stored[dimension].join(referenced_keys, key, "left_anti")
        reports.append(
            unused.selectExpr(f"'{dimension.name}' table_name", f"{key} unused_key")
        )
    return RepairResult(tables, union_by_name(reports))


def compare_states(before: Tables, after: Tables) -> DataFrame:
    """Count, per table, duplicate keys in ``after`` and changed or deleted rows of ``before``."""

    def hash_rows(tables: Tables) -> DataFrame:
        return union_by_name(
            df.select(
                lit(table.name).alias("table_name"),
                col(table.key).alias("key"),
                fingerprint(table.attributes).alias("content"),
            )
            for table, df in tables.items()
        )

    old, new = hash_rows(before), hash_rows(after)
    duplicates = new.groupBy("table_name", "key").count().filter("count > 1")
    changed = old.join(new, old.columns, "left_anti")
    return (
        union_by_name([duplicates, changed])
        .groupBy("table_name")
        .agg(
            count("count").alias("repeated_keys"),
            count("content").alias("changed_rows"),
        )
    )
