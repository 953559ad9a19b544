"""Deterministic splits. A listing's assignment depends only on its id, never on other rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, when

SEED = 123
TRAIN_FRACTION = 0.7

_SPLIT_BUCKETS = 1_000_000


def random_bucket(salt: str, num_buckets: int, seed: int = SEED) -> Column:
    """Hash ``id`` into ``[0, num_buckets)``. Different salts give independent assignments."""
    return expr(f"int(pmod(xxhash64('{salt}', {seed}, id), {num_buckets}))")


def with_split(
    listings: DataFrame,
    num_folds: int = 10,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` (``train`` or ``holdout``) and the ``fold`` of each training row."""
    is_train = (
        random_bucket("split", _SPLIT_BUCKETS, seed) < train_fraction * _SPLIT_BUCKETS
    )
    return listings.withColumns(
        {
            "split": when(is_train, "train").otherwise("holdout"),
            "fold": when(is_train, random_bucket("fold", num_folds, seed)),
        }
    )


def with_id_fold(listings: DataFrame, num_folds: int = 10) -> DataFrame:
    """Add ``fold`` as ``id`` modulo ``num_folds``, so that results can be reproduced by hand."""
    return listings.withColumn("fold", pmod("id", lit(num_folds)).cast("int"))


def compute_out_of_fold_totals(
    listings: DataFrame, group_cols: Sequence[str], num_folds: int
) -> DataFrame:
    """Compute the out-of-fold price count and sum per group and fold in ``[0, num_folds)``.

    Summing the other folds, rather than subtracting each fold from a total, prevents a price
    from leaking into its own fold even through rounding error.
    """
    fold_totals_df = listings.groupBy(*group_cols, col("fold").alias("source")).agg(
        count("price").alias("prices"), F.sum("price").alias("price_sum")
    )
    return (
        fold_totals_df.selectExpr("*", f"explode(sequence(0, {num_folds - 1})) fold")
        .filter("fold != source and prices > 0")
        .groupBy(*group_cols, "fold")
        .agg(F.sum("prices").alias("prices"), F.sum("price_sum").alias("price_sum"))
    )
