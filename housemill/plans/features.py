"""Queries that select, split and preprocess training data for the price models."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from housemill.operators.star import flatten
from housemill.pricing import encoding, splits
from housemill.pricing.features import (
    ALL_FEATURES,
    LAND_FEATURES,
    NUMERIC_FEATURES,
    PROPERTY_FEATURES,
    preview_features,
)
from housemill.pricing.metrics import evaluate_city_mean_baseline
from housemill.runtime import output_path, stage
from housemill.schemas import FACT
from housemill.sources.settings import write_json
from housemill.sources.warehouse import Warehouse

_ALL_LISTINGS = f"""
    SELECT id, {", ".join(ALL_FEATURES.columns)}, price
    FROM fact_listing
    LEFT JOIN dim_location USING (location_id)
    LEFT JOIN dim_property USING (property_id)
    LEFT JOIN dim_property_details USING (details_id)
"""


def _stage_flat_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return stage(flatten(Warehouse(spark, data_dir).tables(), ["id", *columns]))


def features_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the training data for the all-listings model from the warehouse using SQL."""
    return Warehouse(spark, data_dir).sql(_ALL_LISTINGS)


def features_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data for the land model."""
    return LAND_FEATURES.rows(Warehouse(spark, data_dir).tables())


def features_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data for the property model."""
    return PROPERTY_FEATURES.rows(Warehouse(spark, data_dir).tables())


def preview_training_rows(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first ``count`` training rows by id, for inspection before training."""
    return preview_features(features_all(spark, data_dir), count)


def assign_holdout_and_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = 10,
    train_share: float = splits.TRAIN_FRACTION,
    seed: int = splits.SEED,
) -> DataFrame:
    """Split listings into training and holdout sets, and assign a fold to each training row."""
    ids = Warehouse(spark, data_dir).table(FACT).select("id")
    return splits.with_split(ids, folds, train_share, seed)


def impute_and_scale_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing values and standardise numeric features, saving the statistics for reuse."""
    categorical = ("city", "neighborhood", "subcategory", "facade")
    listings = _stage_flat_listings(spark, data_dir, *NUMERIC_FEATURES, *categorical)
    scaler = encoding.Scaler.fit(listings, NUMERIC_FEATURES, categorical)
    write_json(spark, asdict(scaler), output_path(spark, output, "scaler"))
    z_score_columns = (f"{name}_z" for name in NUMERIC_FEATURES)
    return scaler.transform(listings).select("id", *z_score_columns, *categorical)


def one_hot_encode_features(
    spark: SparkSession,
    data_dir: str,
    max_levels: int = encoding.MAX_ONE_HOT_LEVELS,
    output: str | None = None,
) -> DataFrame:
    """Return each listing's active one-hot indices, saving the index mapping for reuse."""
    listings = _stage_flat_listings(spark, data_dir, *ALL_FEATURES.categorical)
    encoder = encoding.OneHot.fit(listings, ALL_FEATURES.categorical, max_levels)
    encoder.save(spark, output_path(spark, output, "slots"))
    width = lit(encoder.width).alias("width")
    return listings.select("id", width, encoder.slots().alias("slots"))


def target_encode_neighborhoods(
    spark: SparkSession,
    data_dir: str,
    weight: float = encoding.PRIOR_WEIGHT,
    folds: int = 10,
) -> DataFrame:
    """Target-encode each listing's neighborhood as a smoothed out-of-fold mean price."""
    listings = splits.with_id_fold(
        _stage_flat_listings(spark, data_dir, "neighborhood", "price"), folds
    )
    encoder = encoding.TargetEncoder.fit(listings, ["neighborhood"], folds, weight)
    encoded = encoder.transform(listings, col("fold"))
    return encoded.selectExpr(
        "id", "fold", "neighborhood", "neighborhood_price encoded"
    )


def baseline_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a baseline that predicts the city mean price, to benchmark the models."""
    columns = ["id", "city", "subcategory", "price"]
    return evaluate_city_mean_baseline(
        flatten(Warehouse(spark, data_dir).tables(), columns)
    )
