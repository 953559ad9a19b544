"""Queries that train, evaluate and apply the price models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import BooleanType

from housemill.jobs import cycle, train
from housemill.pricing import linear, requests, valuation
from housemill.pricing.comparables import find_comparables
from housemill.pricing.features import (
    LAND_FEATURES,
    PROPERTY_FEATURES,
    SEGMENTS,
    FeatureSet,
)
from housemill.pricing.metrics import METRICS
from housemill.pricing.model import PriceModel
from housemill.pricing.regressors import LOG_LINEAR, REGRESSORS, Regressor
from housemill.pricing.selection import CrossValidation, select_best_score
from housemill.runtime import map_in_parallel, output_path, new_scratch_path
from housemill.schemas import DOUBLE, INT, PRICE_REQUESTS, RAW_LISTINGS, make_schema
from housemill.sources.settings import write_json
from housemill.sources.tables import read_table, create_small_df
from housemill.sources.warehouse import Warehouse

_METRIC_TYPES = dict.fromkeys(METRICS, DOUBLE)
_LEADERBOARD_SCHEMA = make_schema(
    ("segment", "model", "rank", *METRICS), rank=INT, **_METRIC_TYPES
)
_TUNING_SCHEMA = make_schema(
    ("candidate", "settings", "rmse", "r2", "chosen"),
    candidate=INT,
    chosen=BooleanType(),
    **_METRIC_TYPES,
)


def train_and_reload_model(
    spark: SparkSession, data_dir: str, features: FeatureSet
) -> PriceModel:
    """Train a segment's model without hyperparameter tuning, then save and reload it."""
    model_path = new_scratch_path(spark, "model")
    train.train_without_tuning(Warehouse(spark, data_dir), features, model_path)
    return PriceModel.load(spark, model_path)


def _train(
    spark: SparkSession, data_dir: str, recipe: train.Recipe, output: str | None
) -> train.TrainingRun:
    model_dir = output or new_scratch_path(spark, "models")
    return train.train(Warehouse(spark, data_dir), model_dir, recipe)


def _predict_before_and_after_refit(run: train.TrainingRun) -> DataFrame:
    predictions = run.validated.predict(
        run.saved.predict(run.listings, "final_prediction")
    )
    return predictions.select("id", "split", "price", "prediction", "final_prediction")


def train_property_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the property (non-land) model, and predict before and after its final refit."""
    return _predict_before_and_after_refit(
        _train(spark, data_dir, train.PROPERTY_CONFIG, output)
    )


def train_land_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the land model, and predict before and after its final refit."""
    return _predict_before_and_after_refit(
        _train(spark, data_dir, train.LAND_CONFIG, output)
    )


def train_all_listings_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select and save one untuned model for all listings, and return its predictions."""
    run = _train(spark, data_dir, train.ALL_LISTINGS_CONFIG, output)
    predictions = run.saved.predict(run.listings).withColumn(
        "model", lit(run.winner.name)
    )
    return predictions.select("id", "split", "price", "model", "prediction")


def weekly_retraining(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the property model and then the land model, and return their run log entries."""
    model_dir = output or new_scratch_path(spark, "models")
    run_ids = [
        run.run_id for run in train.train_weekly(Warehouse(spark, data_dir), model_dir)
    ]
    run_order = (
        array_position(lit(run_ids), col("run_id")).cast("int").alias("run_order")
    )
    log_entries = train.read_run_log(spark, model_dir).filter(
        col("run_id").isin(run_ids)
    )
    return log_entries.select(
        "experiment",
        run_order,
        "run_id",
        "status",
        "row_count",
        "model",
        "model_path",
        *METRICS,
    )


def run_weekly_model_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load data and release models weekly, scoring each request with its point-in-time model."""
    input_dfs = (
        read_table(spark, data_dir, table) for table in (RAW_LISTINGS, PRICE_REQUESTS)
    )
    warehouse = Warehouse(spark, data_dir).working_copy()
    return cycle.run_cycle(*input_dfs, warehouse, new_scratch_path(spark, "models"))


def _prepare_cross_validation(
    spark: SparkSession, data_dir: str, features: FeatureSet
) -> CrossValidation:
    listings = train.split_listings(Warehouse(spark, data_dir), features)
    return CrossValidation.prepare(listings.filter("split = 'train'"), features)


def compare_price_models(
    spark: SparkSession, data_dir: str, regressors: Sequence[Regressor] = REGRESSORS
) -> DataFrame:
    """Rank the regressors for each segment by cross-validated R-squared."""
    leaderboards = map_in_parallel(
        spark,
        lambda features: _prepare_cross_validation(spark, data_dir, features).compare(
            regressors
        ),
        SEGMENTS,
    )
    rows = (
        {
            "segment": features.segment,
            "model": score.regressor.name,
            "rank": rank,
            **score.metrics,
        }
        for features, leaderboard in zip(SEGMENTS, leaderboards)
        for rank, score in enumerate(leaderboard, 1)
    )
    return create_small_df(spark, rows, _LEADERBOARD_SCHEMA)


def tune_price_model(
    spark: SparkSession, data_dir: str, regressor: Regressor = LOG_LINEAR
) -> DataFrame:
    """Tune a land regressor by random search and flag the best candidate.

    Candidate 0 is the untuned regressor, followed by ten random hyperparameter settings.
    """
    scores = _prepare_cross_validation(spark, data_dir, LAND_FEATURES).tune(regressor)
    rows = (
        {
            "candidate": candidate,
            "settings": score.regressor.describe(),
            "chosen": score is select_best_score(scores),
            **score.metrics,
        }
        for candidate, score in enumerate(scores)
    )
    return create_small_df(spark, rows, _TUNING_SCHEMA)


def backtest_price_models(
    spark: SparkSession, data_dir: str, regressor: Regressor = LOG_LINEAR
) -> DataFrame:
    """Backtest a model by retraining it each quarter and evaluating it on subsequent listings."""
    return valuation.backtest(Warehouse(spark, data_dir).tables(), regressor)


def underpriced_listings(
    spark: SparkSession, data_dir: str, factor: float = 0.8
) -> DataFrame:
    """Return out-of-fold estimates, flagging listings priced below ``factor * estimate``."""
    estimates = valuation.predict_out_of_fold(Warehouse(spark, data_dir).tables())
    return estimates.withColumn("underpriced", col("price") < factor * col("estimate"))


def _save_coefficients(
    spark: SparkSession, fit: linear.LinearFit, output: str | None
) -> None:
    coefficients = {
        "weights": fit.weights,
        "intercept": fit.intercept,
        "scale": fit.scale,
    }
    write_json(spark, coefficients, output_path(spark, output, "weights"))


def fit_elastic_net_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an elastic net to convergence, save its weights and return fitted property prices."""
    listings = PROPERTY_FEATURES.rows(Warehouse(spark, data_dir).tables())
    fit = linear.fit_elastic_net(listings, ["city", "subcategory", "building_age"])
    _save_coefficients(spark, fit, output)
    return fit.fitted


def fit_huber_land_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an outlier-robust Huber regression, save its weights and return fitted land prices."""
    fit = linear.fit_huber(
        LAND_FEATURES.rows(Warehouse(spark, data_dir).tables()), ["zoned_for"]
    )
    _save_coefficients(spark, fit, output)
    return fit.fitted.withColumn("scale", lit(fit.scale).cast("double"))


def validate_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid fields and parsed numeric values of each price request."""
    validated = requests.validate_requests(read_table(spark, data_dir, PRICE_REQUESTS))
    return validated.select("request_id", "form", "error", *requests.NUMERIC_FIELDS)


def unseen_request_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical values in price requests that are absent from the training data."""
    price_requests = read_table(spark, data_dir, PRICE_REQUESTS)
    return requests.find_unseen_levels(
        price_requests, Warehouse(spark, data_dir).tables()
    )


def _score(
    spark: SparkSession, data_dir: str, form: str, model_path: str | None
) -> DataFrame:
    model = (
        PriceModel.load(spark, model_path)
        if model_path
        else train_and_reload_model(spark, data_dir, requests.FEATURES_BY_FORM[form])
    )
    price_requests = read_table(spark, data_dir, PRICE_REQUESTS).filter(
        col("form") == form
    )
    return requests.score_requests(price_requests, {form: model}).drop("form")


def score_property_requests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return a predicted price or error per property request, training a model if none is given."""
    return _score(spark, data_dir, "property", model_path)


def score_land_requests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return a predicted price or error per land request, training a model if none is given."""
    return _score(spark, data_dir, "land", model_path)


def comparable_listings(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the nearest listings of the same type, with prices, for each valid price request."""
    price_requests = read_table(spark, data_dir, PRICE_REQUESTS)
    return find_comparables(price_requests, Warehouse(spark, data_dir).tables(), count)
