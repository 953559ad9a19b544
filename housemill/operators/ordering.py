"""Order-dependent operators that never put a whole table or a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from housemill.functions.aggregates import first_by
from housemill.functions.literals import array_literal
from housemill.operators.joins import lookup_join
from housemill.runtime import stage

# monotonically_increasing_id() stores the row offset in these low bits and the partition id above.
_ROW_OFFSET_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of each key's first row, sorted by ``order_by`` ascending, nulls last.

    Uses an aggregate rather than a window, so partial aggregation reduces skewed keys before
    the shuffle.
    """
    first = first_by(struct(*columns), order_by).alias("first")
    return df.groupBy(*keys).agg(first).select(*keys, "first.*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each key's first ``limit`` rows, sorted by ``order_by``, with a 1-based ``rank``.

    Spark applies the limit before the shuffle too, so a task sends at most ``limit`` rows of
    any key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def _number_by_partition_offset(
    df: DataFrame, name: str, condition: str, after: int
) -> tuple[DataFrame, int]:
    """Number the rows that match ``condition``, which must come first in their partitions.

    A row's number is its offset in its partition plus the matching row counts of the preceding
    partitions. The offsets are materialized first, so that recomputation after an executor loss
    cannot change them.
    """
    row_id = when(expr(condition), monotonically_increasing_id())
    staged = stage(df.withColumn(name, row_id))
    partition_id = expr(f"int({name} >> {_ROW_OFFSET_BITS})")
    sizes = dict(staged.dropna(subset=name).groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    start_offsets = array_literal(
        accumulate(ordered_sizes, initial=after + 1), "bigint"
    )
    row_number = get(start_offsets, partition_id) + expr(
        f"{name} % {1 << _ROW_OFFSET_BITS}"
    )
    return staged.withColumn(name, row_number), sum(sizes.values())


def number_rows(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    after: int = 0,
    without: Sequence[str] = (),
) -> DataFrame:
    """Number all rows consecutively from ``after + 1``, sorted by ``order_by`` with nulls first.

    The columns in ``without`` are only used for sorting and are dropped before staging.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return _number_by_partition_offset(ordered.drop(*without), name, "true", after)[0]


def number_where(df: DataFrame, name: str, condition: str) -> tuple[DataFrame, int]:
    """Number the rows that match an SQL condition from 1, in any order and without a shuffle.

    Returns all rows, with a null number for non-matching ones, and the count of matching rows.
    """
    return _number_by_partition_offset(
        df.sortWithinPartitions(expr(condition).desc()), name, condition, 0
    )


def partition_by_range(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Range-partition rows evenly by ``(keys, order_by)`` and add the partition id as ``_slice``.

    A large group spans many partitions. The range boundaries are sampled, so the result is
    materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*keys, order_by).withColumn(
        "_slice", spark_partition_id()
    )
    return stage(partitioned)


def with_group_window_stats(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weight: str | None = None,
    carry: Column | None = None,
) -> DataFrame:
    """Add window statistics over groups of any size to the output of :func:`partition_by_range`.

    Adds ``before`` and ``total``, the count (or summed ``weight``) of the group's preceding rows
    and of all its rows. With ``carry``, also adds its lag as ``previous`` and its lead as
    ``following``. ``order_by`` must be unique within a group and ``carry`` must not be null.

    One window runs within each range partition of a group. A second one, over a single summary
    row per partition, propagates the statistics across partition boundaries.
    """
    partition_keys = [*keys, "_slice"]
    local_window = Window.partitionBy(*partition_keys).orderBy(order_by)
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_frame = (Window.unboundedPreceding, -1)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    size = F.sum(weight or lit(1))

    def sum_preceding(sum_expr: Column, window: Window) -> Column:
        return coalesce(sum_expr.over(window.rowsBetween(*preceding_frame)), lit(0))

    aggs = [size.alias("_size")]
    boundary_stats = {
        "before": sum_preceding(F.sum("_size"), group_window),
        "total": F.sum("_size").over(group_window.rowsBetween(*full_frame)),
    }
    row_stats = {"before": col("before") + sum_preceding(size, local_window)}
    if carry is not None:
        aggs += [
            min_by(carry, order_by).alias("_first"),
            max_by(carry, order_by).alias("_last"),
        ]
        boundary_stats["previous"] = lag("_last").over(group_window)
        boundary_stats["following"] = lead("_first").over(group_window)
        row_stats["previous"] = coalesce(lag(carry).over(local_window), "previous")
        row_stats["following"] = coalesce(lead(carry).over(local_window), "following")

    summary = (
        df.groupBy(*partition_keys)
        .agg(*aggs)
        .withColumns(boundary_stats)
        .select(*partition_keys, *boundary_stats)
    )
    return lookup_join(df, summary, partition_keys, "inner").withColumns(row_stats)


def value_ranks(counts: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Add ``before`` and ``total`` columns to a table of ``count`` per group and distinct value."""
    partitioned = partition_by_range(counts, keys, value_column)
    return with_group_window_stats(
        partitioned, keys, value_column, weight="count"
    ).drop("_slice")


def exact_median(value_column: str) -> Column:
    """Return an aggregate for a group's exact median over the output of :func:`value_ranks`.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory.
    """
    middle = expr(
        f"if(total / 2 between before and before + count, `{value_column}`, null)"
    )
    return (F.min(middle) + F.max(middle)) / 2
