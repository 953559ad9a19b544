"""Candidate MLlib regressors for the price model and their hyperparameter grids."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from typing import Any

from pyspark.ml import Model, regression
from pyspark.sql import DataFrame

from housemill.pricing.splits import SEED

# Prediction column of models trained on log-transformed labels. It is saved with the model.
LOG_PREDICTION = "log_prediction"


@dataclass(frozen=True)
class Regressor:
    """A named MLlib estimator with its hyperparameters and tuning grid."""

    name: str
    estimator: type
    settings: Mapping[str, Any]
    choices: Mapping[str, Sequence] = field(default_factory=dict)
    logarithmic: bool = False

    def fit(self, df: DataFrame) -> Model:
        """Fit on ``features`` and ``label``, log-transforming the label if ``logarithmic`` is set.

        A fit on log labels would estimate the median rather than the mean. Weighting each row by
        the square root of its label corrects this bias for log-normal noise, and gives zero
        prices negligible weight.
        """
        if validation_col := self.settings.get("validationIndicatorCol"):
            # Reuse the training rows for validation, so boosting stops when training loss plateaus.
            df = df.selectExpr("*", f"explode(array(false, true)) {validation_col}")
        if not self.logarithmic:
            return self.estimator(**self.settings).fit(df)
        label_sql = "greatest(label, 1e-12)"
        log_label_df = df.selectExpr(
            "features", f"ln({label_sql}) label", f"sqrt({label_sql}) weight"
        )
        column_params = {"weightCol": "weight", "predictionCol": LOG_PREDICTION}
        return self.estimator(**self.settings, **column_params).fit(log_label_df)

    def variants(self, num_samples: int, seed: int = SEED) -> list[Regressor]:
        """Sample up to ``num_samples`` distinct variants from the grid, excluding this one."""
        grid = (
            dict(zip(self.choices, values))
            for values in product(*self.choices.values())
        )
        candidates = [{**self.settings, **overrides} for overrides in grid]
        candidates = [settings for settings in candidates if settings != self.settings]
        sampled = random.Random(seed).sample(
            candidates, min(num_samples, len(candidates))
        )
        return [replace(self, settings=settings) for settings in sampled]

    def describe(self) -> str:
        """Format the hyperparameters as comma-separated ``name=value`` pairs."""
        return ", ".join(f"{name}={value}" for name, value in self.settings.items())


_REG_PARAM_GRID = (
    0.0001,
    0.0002,
    0.0005,
    0.001,
    0.002,
    0.005,
    0.01,
    0.02,
    0.05,
    0.1,
    0.2,
    0.5,
)
_LEAF_SIZES = (1, 2, 5, 10, 20)

# High enough that fits reach their convergence tolerance first.
_HUBER_MAX_ITERATIONS = 10_000


def _make_linear_regressor(name: str, **settings: Any) -> Regressor:
    return Regressor(
        name, regression.LinearRegression, settings, {"regParam": _REG_PARAM_GRID}
    )


# A tree without splits predicts the mean.
MEAN = Regressor("mean", regression.DecisionTreeRegressor, {"maxDepth": 0})
# One-hot indicators are collinear with the intercept; a tiny penalty avoids a singular system.
LINEAR = _make_linear_regressor("linear", regParam=1e-6)
RIDGE = _make_linear_regressor("ridge", regParam=0.02)
LASSO = _make_linear_regressor("lasso", regParam=0.005, elasticNetParam=1.0)
ELASTIC_NET = _make_linear_regressor("elastic_net", regParam=0.005, elasticNetParam=0.5)
HUBER = _make_linear_regressor(
    "huber", regParam=0.001, loss="huber", tol=1e-5, maxIter=_HUBER_MAX_ITERATIONS
)
# Location, size and finish have multiplicative rather than additive effects on price.
LOG_LINEAR = Regressor(
    "log_linear",
    regression.GeneralizedLinearRegression,
    {"regParam": 0.002},
    {"regParam": _REG_PARAM_GRID},
    logarithmic=True,
)
TREE = Regressor(
    "tree",
    regression.DecisionTreeRegressor,
    {"maxDepth": 6, "minInstancesPerNode": 5, "seed": SEED},
    {"maxDepth": (4, 6, 8, 10, 12), "minInstancesPerNode": _LEAF_SIZES},
)
FOREST = Regressor(
    "forest",
    regression.RandomForestRegressor,
    {"numTrees": 20, "maxDepth": 7, "featureSubsetStrategy": "0.5", "seed": SEED},
    {
        "maxDepth": (5, 7, 9),
        "featureSubsetStrategy": ("0.3", "0.5", "0.8"),
        "numTrees": (20, 40),
    },
)
BOOSTED = Regressor(
    "boosted",
    regression.GBTRegressor,
    {
        "maxDepth": 3,
        "stepSize": 0.25,
        "minInstancesPerNode": 5,
        "validationIndicatorCol": "monitored",
        "validationTol": 0.01,
        "maxIter": _HUBER_MAX_ITERATIONS,
        "seed": SEED,
    },
    {"maxDepth": (2, 3, 4, 5), "stepSize": (0.1, 0.25, 0.4)},
)

REGRESSORS = (MEAN, LINEAR, RIDGE, LASSO, ELASTIC_NET, HUBER, TREE, FOREST, BOOSTED)
REGRESSORS_BY_NAME = {
    regressor.name: regressor for regressor in (*REGRESSORS, LOG_LINEAR)
}

# Default candidates for scheduled training runs.
SHORTLIST = (RIDGE, LOG_LINEAR, TREE, FOREST)
