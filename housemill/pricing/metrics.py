"""Regression metrics and the city-mean baseline that price models are compared against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, expr

from housemill.functions.listings import segment
from housemill.operators.joins import lookup_join
from housemill.pricing.splits import compute_out_of_fold_totals, with_id_fold
from housemill.runtime import checkpoint

_MSE = "avg(pow(price - prediction, 2))"
_METRIC_EXPRESSIONS = {
    "mae": "avg(abs(price - prediction))",
    "mse": _MSE,
    "rmse": f"sqrt({_MSE})",
    "r2": f"if(min(price) < max(price), 1 - try_divide({_MSE}, var_pop(price)), null)",
}

METRICS = tuple(_METRIC_EXPRESSIONS)


def error_metrics() -> list[Column]:
    """Return aggregates comparing ``prediction`` with ``price``. R2 is null for constant prices."""
    return [expr(f"{sql} {name}") for name, sql in _METRIC_EXPRESSIONS.items()]


def evaluate_city_mean_baseline(listings: DataFrame, num_folds: int = 10) -> DataFrame:
    """Return the city-mean baseline's metrics per segment and fold, plus their mean across folds.

    The prediction is the city's out-of-fold mean price, falling back to the segment's
    out-of-fold mean if the city does not appear in the other folds.
    """
    priced_df = listings.dropna(subset=["price", "subcategory"]).withColumn(
        "segment", segment()
    )
    folds_df = checkpoint(
        with_id_fold(priced_df, num_folds).select("segment", "city", "fold", "price")
    )

    def with_out_of_fold_mean(
        df: DataFrame, train_df: DataFrame, group_cols: list[str]
    ) -> DataFrame:
        means_df = compute_out_of_fold_totals(
            train_df, group_cols, num_folds
        ).selectExpr(*group_cols, "fold", f"price_sum / prices {group_cols[-1]}_mean")
        return lookup_join(df, means_df, [*group_cols, "fold"])

    with_city_mean_df = with_out_of_fold_mean(
        folds_df, folds_df.dropna(subset="city"), ["segment", "city"]
    )
    fold_metrics_df = (
        with_out_of_fold_mean(with_city_mean_df, folds_df, ["segment"])
        .withColumn("prediction", coalesce("city_mean", "segment_mean"))
        .dropna(subset="prediction")
        .groupBy("segment", "fold")
        .agg(count("*").alias("listings"), *error_metrics())
    )
    return (
        fold_metrics_df.withColumn("fold", expr("explode(array(string(fold), 'mean'))"))
        .groupBy("segment", "fold")
        .agg(
            F.sum("listings").alias("listings"),
            *(avg(name).alias(name) for name in METRICS),
        )
    )
