"""Jobs that train, save and log the price models.

Each run saves to its own folder and is appended to the run log as the final step. The active model
comes from the latest finished run in that log, so a failed run leaves the previous model active.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import TimestampType

from housemill.pricing.features import (
    ALL_FEATURES,
    LAND_FEATURES,
    PROPERTY_FEATURES,
    FeatureSet,
    preview_features,
)
from housemill.pricing.metrics import METRICS
from housemill.pricing.model import PriceModel, PreparedSplit
from housemill.pricing.regressors import LOG_LINEAR, SHORTLIST, Regressor
from housemill.pricing.selection import (
    FOLDS,
    TUNING_DRAWS,
    CrossValidation,
    select_best_score,
    average_fold_metrics,
)
from housemill.pricing.splits import with_split
from housemill.runtime import stage_for_iteration, run_in_parallel, with_retries
from housemill.schemas import BIGINT, DOUBLE, make_schema
from housemill.sources.folders import join_path
from housemill.sources.tables import read_if_present, create_small_df
from housemill.sources.warehouse import Warehouse

_RUN_LOG_SCHEMA = make_schema(
    (
        "run_id",
        "experiment",
        "status",
        "ended_at",
        "row_count",
        "model",
        "settings",
        "model_path",
        *METRICS,
    ),
    ended_at=TimestampType(),
    row_count=BIGINT,
    **dict.fromkeys(METRICS, DOUBLE),
)


@dataclass(frozen=True)
class Recipe:
    """Training settings for one price model, including the experiment its runs are logged under."""

    experiment: str
    features: FeatureSet
    regressors: Sequence[Regressor] = SHORTLIST
    folds: int = FOLDS
    normalise: bool = True
    tuning_draws: int = TUNING_DRAWS
    refit: bool = True


PROPERTY_CONFIG = Recipe("Data without land", PROPERTY_FEATURES)
LAND_CONFIG = Recipe("Land Data", LAND_FEATURES)
ALL_LISTINGS_CONFIG = Recipe(
    "All listings", ALL_FEATURES, normalise=False, tuning_draws=0, refit=False
)

WEEKLY_CONFIGS = (PROPERTY_CONFIG, LAND_CONFIG)


@dataclass(frozen=True)
class TrainingRun:
    """The result of one training run."""

    run_id: str
    # The priced listings, with their split assignment.
    listings: DataFrame
    winner: Regressor
    # The best regressor fitted on the train split, and its holdout metrics.
    validated: PriceModel
    metrics: Mapping[str, float | None]
    # The model used for serving, reloaded from model_path.
    saved: PriceModel
    model_path: str


def read_run_log(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read all training runs logged in ``model_dir``."""
    return read_if_present(spark, join_path(model_dir, "runs.parquet"), _RUN_LOG_SCHEMA)


def _log_run(spark: SparkSession, model_dir: str, **entry: object) -> None:
    entry_df = create_small_df(
        spark, [{**entry, "ended_at": datetime.now(timezone.utc)}], _RUN_LOG_SCHEMA
    )
    entry_df.write.mode("append").parquet(join_path(model_dir, "runs.parquet"))


def load_latest_model(
    spark: SparkSession, model_dir: str, recipe: Recipe
) -> PriceModel:
    """Load the model from the latest finished run of the configured experiment."""
    runs = read_run_log(spark, model_dir).filter(col("experiment") == recipe.experiment)
    latest_run = runs.filter("status = 'FINISHED'").orderBy(desc("ended_at")).first()
    if not latest_run:
        raise LookupError(f"{model_dir} has no finished run of '{recipe.experiment}'.")
    return PriceModel.load(spark, latest_run.model_path)


def split_listings(
    warehouse: Warehouse, features: FeatureSet, folds: int = FOLDS
) -> DataFrame:
    """Assign splits and folds to a segment's priced listings, staged so the joins run only once."""
    priced_listings = features.rows(warehouse.tables()).filter("price is not null")
    return stage_for_iteration(with_split(priced_listings, folds))


def _select_regressor(train_rows: DataFrame, recipe: Recipe) -> Regressor:
    """Cross-validate the regressors and tune the best, keeping its settings unless outperformed."""
    cv = CrossValidation.prepare(
        train_rows, recipe.features, recipe.folds, recipe.normalise
    )
    best = cv.compare(recipe.regressors)[0]
    variants = best.regressor.variants(recipe.tuning_draws)
    return (
        select_best_score([best, *cv.score(variants)]).regressor
        if variants
        else best.regressor
    )


def _train_once(
    warehouse: Warehouse, recipe: Recipe, run_id: str, model_path: str
) -> TrainingRun:
    spark = warehouse.spark
    features = recipe.features
    normalise = recipe.normalise
    listings = split_listings(warehouse, features, recipe.folds)
    best_regressor, train_split, full_split, preview_rows = run_in_parallel(
        spark,
        lambda: _select_regressor(listings.filter("split = 'train'"), recipe),
        lambda: PreparedSplit.prepare(listings, features, "split = 'train'", normalise),
        lambda: (
            PreparedSplit.prepare(listings, features, "true", normalise)
            if recipe.refit
            else None
        ),
        preview_features(listings).collect,
    )
    print(f"{recipe.experiment} starts with:", *preview_rows, sep="\n", file=sys.stderr)
    validated_model = train_split.fit(best_regressor)

    def save_and_reload() -> PriceModel:
        (full_split.fit(best_regressor) if full_split else validated_model).save(
            spark, model_path
        )
        return PriceModel.load(spark, model_path)

    saved_model, holdout_metrics = run_in_parallel(
        spark, save_and_reload, lambda: train_split.evaluate([validated_model])
    )
    return TrainingRun(
        run_id,
        listings,
        best_regressor,
        validated_model,
        average_fold_metrics(holdout_metrics),
        saved_model,
        model_path,
    )


def train(
    warehouse: Warehouse,
    model_dir: str,
    recipe: Recipe,
    retries: int = 0,
    retry_pause: float = 0.0,
) -> TrainingRun:
    """Select, tune, refit, save and reload one model, logging the run on success or failure."""
    run_id = uuid.uuid4().hex
    model_path = join_path(model_dir, recipe.features.segment, run_id)
    entry = {"run_id": run_id, "experiment": recipe.experiment}
    try:
        run = with_retries(
            lambda: _train_once(warehouse, recipe, run_id, model_path),
            retries,
            retry_pause,
        )
    except Exception:
        _log_run(warehouse.spark, model_dir, **entry, status="FAILED")
        raise
    _log_run(
        warehouse.spark,
        model_dir,
        **entry,
        **run.metrics,
        status="FINISHED",
        row_count=run.listings.count(),
        model=run.winner.name,
        settings=run.winner.describe(),
        model_path=model_path,
    )
    return run


def train_weekly(
    warehouse: Warehouse,
    model_dir: str,
    configs: Sequence[Recipe] = WEEKLY_CONFIGS,
    retry_pause: float = 0.0,
) -> list[TrainingRun]:
    """Train the models sequentially with one retry each. A failure aborts the remaining runs."""
    return [train(warehouse, model_dir, config, 1, retry_pause) for config in configs]


def train_without_tuning(
    warehouse: Warehouse,
    features: FeatureSet,
    folder: str,
    regressor: Regressor = LOG_LINEAR,
) -> int:
    """Fit one regressor on all priced listings in a segment, save it and return the row count."""
    full_split = PreparedSplit.prepare(split_listings(warehouse, features), features)
    full_split.fit(regressor).save(warehouse.spark, folder)
    return full_split.preparation.row_count
