"""Out-of-sample valuation: quarterly backtests and out-of-fold predictions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from housemill.functions.calendar import period_start
from housemill.operators.joins import union_by_name
from housemill.pricing.features import SEGMENTS, FeatureSet
from housemill.pricing.model import PreparedSplit
from housemill.pricing.regressors import LOG_LINEAR, Regressor
from housemill.pricing.selection import FOLDS
from housemill.pricing.splits import random_bucket
from housemill.runtime import stage_for_iteration, map_in_parallel
from housemill.schemas import BIGINT, DATE, DOUBLE, FACT, make_schema
from housemill.sources.tables import create_empty_df
from housemill.sources.warehouse import Tables

_BACKTEST_SCHEMA = make_schema(
    (
        "segment",
        "quarter_start",
        "train_rows",
        "test_rows",
        "baseline_mae",
        "model_mae",
    ),
    quarter_start=DATE,
    train_rows=BIGINT,
    test_rows=BIGINT,
    baseline_mae=DOUBLE,
    model_mae=DOUBLE,
)


def backtest(tables: Tables, regressor: Regressor = LOG_LINEAR) -> DataFrame:
    """Compute the MAE per segment and quarter of a model trained on all earlier listings.

    ``baseline_mae`` is the error of always predicting the mean training price.
    """
    spark = tables[FACT].sparkSession

    def backtest_segment(features: FeatureSet) -> list[DataFrame]:
        listings = features.rows(tables, "timestamp").dropna(
            subset=["price", "timestamp"]
        )
        quarter = period_start(col("timestamp"), "quarter")
        df = stage_for_iteration(listings.withColumn("quarter", quarter))

        def backtest_quarter(start_sql: str) -> DataFrame:
            split = PreparedSplit.prepare(
                df.filter(f"quarter <= {start_sql}"), features, f"quarter < {start_sql}"
            )
            preprocessor = split.preparation
            return split.held_out(split.fit(regressor)).selectExpr(
                f"'{features.segment}' segment",
                f"{start_sql} quarter_start",
                f"{preprocessor.row_count}L train_rows",
                "count(*) test_rows",
                f"avg(abs(price - {preprocessor.mean_price}d)) baseline_mae",
                "avg(abs(price - prediction)) model_mae",
            )

        quarters = sorted(
            row.quarter for row in df.select("quarter").distinct().collect()
        )
        return map_in_parallel(
            spark, backtest_quarter, (f"date '{start}'" for start in quarters[1:])
        )

    segment_results = map_in_parallel(spark, backtest_segment, SEGMENTS)
    return union_by_name(
        [
            create_empty_df(spark, _BACKTEST_SCHEMA),
            *chain.from_iterable(segment_results),
        ]
    )


def predict_out_of_fold(
    tables: Tables, regressor: Regressor = LOG_LINEAR, num_folds: int = FOLDS
) -> DataFrame:
    """Return an out-of-fold ``estimate`` for each listing priced above 0, training per segment.

    The estimate is null only if the listing is the only one in its segment.
    """
    spark = tables[FACT].sparkSession

    def predict_segment(features: FeatureSet) -> DataFrame:
        priced_df = features.rows(tables).filter("price > 0")
        df = stage_for_iteration(
            priced_df.withColumn("fold", random_bucket("valuation", num_folds))
        )
        num_nonempty_folds, min_id = df.agg(
            count_distinct("fold"), F.min("id")
        ).collect()[0]
        if num_nonempty_folds == 1:
            df = df.withColumn(
                "fold", expr(f"(fold + int(id = {min_id})) % {num_folds}")
            )

        def predict_fold(fold: int) -> DataFrame:
            split = PreparedSplit.prepare(df, features, f"fold != {fold}")
            if not split.preparation.row_count:
                return split.rows.selectExpr("id", "price", "double(null) prediction")
            return split.held_out(split.fit(regressor))

        return union_by_name(
            map_in_parallel(spark, predict_fold, range(num_folds))
        ).selectExpr(
            "id", f"'{features.segment}' segment", "price", "prediction estimate"
        )

    return union_by_name(map_in_parallel(spark, predict_segment, SEGMENTS))
