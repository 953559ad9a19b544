"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, lit, pmod, xxhash64

from housemill.runtime import get_shuffle_partitions

# A key is hot when its row count exceeds this fraction of an average shuffle partition.
_HOT_KEY_SHARE = 0.125

# Below this many rows per salt, replicating the lookup row is not worth the cost.
_MIN_ROWS_PER_SALT = 32


def _pack_join_keys(
    lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the lookup table with its join keys packed into a struct, and the join condition."""
    keys_sql = ", ".join(f"`{name}`" for name in join_keys)
    packed = lookup_df.selectExpr(
        f"xxhash64({keys_sql}) _hash",
        f"struct({keys_sql}) _keys",
        f"* except ({keys_sql})",
    )
    return packed, expr(f"xxhash64({keys_sql}) = _hash and struct({keys_sql}) = _keys")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join to a lookup table that has one row per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed
    partitions. It cannot split them when the join reuses an aggregate's partitioning, which is
    common for tables of per-key statistics. Packing the join keys into a struct forces a separate
    exchange on each side and also makes the join null-safe. A hash of the keys comes first in the
    condition because numbers sort much faster than structs.
    """
    packed, join_condition = _pack_join_keys(lookup_df, join_keys)
    return df.join(packed, join_condition, how).drop("_hash", "_keys")


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= conf.autoBroadcastJoinThreshold()


def _find_hot_keys(sizes: DataFrame, join_keys: Sequence[str]) -> dict[int, list[int]]:
    """Return hot key hashes grouped by required salt count, rounded up to a power of two."""
    num_buckets = get_shuffle_partitions(sizes.sparkSession) / _HOT_KEY_SHARE
    rows_per_salt = greatest(F.sum("count") / num_buckets, lit(_MIN_ROWS_PER_SALT))
    key_counts = sizes.groupBy(xxhash64(*join_keys).alias("hash")).agg(
        F.sum("count").alias("count")
    )
    salt_count = ceil(col("count") / sizes.agg(rows_per_salt).scalar()).alias("salts")
    hot_keys = defaultdict(list)
    for key_hash, num_salts in (
        key_counts.select("hash", salt_count).filter("salts > 1").collect()
    ):
        hot_keys[1 << (num_salts - 1).bit_length()].append(key_hash)
    return hot_keys


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a :func:`lookup_join` that salts hot keys, regardless of the session's skew settings.

    Rows with a hot key are salted by a hash of ``salt_cols``, and the matching lookup rows are
    replicated for each salt. Only the hot key hashes are collected to the driver, at most eight
    per shuffle partition. Salting is skipped if Spark will broadcast the lookup table, since no
    shuffle occurs.

    Key counts are computed from ``df``, which should be cheap to rescan. Precomputed counts can
    be passed as ``sizes``, with the join key columns and ``count``.
    """
    key_counts = (
        df.select(*join_keys, lit(1).alias("count")) if sizes is None else sizes
    )
    if will_be_broadcast(_pack_join_keys(lookup_df, join_keys)[0]) or not (
        hot_keys := _find_hot_keys(key_counts, join_keys)
    ):
        return lookup_join(df, lookup_df, join_keys, how)
    cases = (
        f"when _hot in ({', '.join(map(str, hot_keys[num_salts]))}) then {num_salts}"
        for num_salts in hot_keys
    )
    salt_count = expr(f"case {' '.join(cases)} else 1 end")

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = side_df.withColumn("_hot", xxhash64(*join_keys)).withColumn(
            "_salts", salt_count
        )
        return with_salt_count.withColumn("_salt", salt).drop("_hot", "_salts")

    salted = add_salt(df, pmod(xxhash64(*salt_cols), col("_salts")))
    replicated_lookup = add_salt(lookup_df, expr("explode(sequence(0L, _salts - 1))"))
    return lookup_join(salted, replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
