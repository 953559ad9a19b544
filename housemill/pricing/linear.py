"""Linear price models fitted to convergence so that their coefficients are interpretable."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, expr

from housemill.operators.joins import lookup_join
from housemill.pricing.encoding import (
    NumericStatistics,
    unpivot_levels,
    compute_numeric_statistics,
)
from housemill.pricing.features import NUMERIC_FEATURES
from housemill.runtime import stage_for_iteration
from housemill.schemas import DOUBLE, make_schema
from housemill.sources.tables import create_small_df

# Feature limit of MLlib's normal equation solver. Larger models are not interpretable anyway.
MAX_TERMS = 4_096

_MAX_ITERATIONS = 5_000
_WEIGHTS_SCHEMA = make_schema(("term", "weight"), weight=DOUBLE)


class ConvergenceError(RuntimeError):
    """Raised when the optimiser reaches its iteration limit without converging."""


@dataclass(frozen=True)
class LinearFit:
    """Fitted values and coefficients of a linear model.

    ``fitted`` holds the ``id``, ``price`` and ``fitted_price`` of the training listings.
    ``weights`` apply to unscaled numeric features and to indicators named like ``city=Velmora``.
    """

    fitted: DataFrame
    weights: Mapping[str, float]
    intercept: float
    scale: float | None = None


@dataclass(frozen=True)
class _DesignMatrix:
    """Listings with numeric features as z-scores and categorical values as indicator names.

    Rows with a missing price or numeric feature are dropped. ``deviations`` holds the standard
    deviation of every non-constant term.
    """

    rows: DataFrame
    categorical: Sequence[str]
    statistics: Mapping[str, NumericStatistics]
    deviations: Mapping[str, float]

    @classmethod
    def of(cls, listings: DataFrame, categorical_cols: Sequence[str]) -> _DesignMatrix:
        numeric_cols = [*NUMERIC_FEATURES, "price"]
        indicator_exprs = (f"'{name}=' || {name} {name}" for name in categorical_cols)
        df = stage_for_iteration(
            listings.dropna(subset=numeric_cols).selectExpr(
                "id", *numeric_cols, *indicator_exprs
            )
        )
        stats = compute_numeric_statistics(df, numeric_cols)
        level_counts = (
            unpivot_levels(df, categorical_cols)
            .groupBy("level")
            .count()
            .limit(MAX_TERMS)
            .collect()
        )
        if len(level_counts) + len(NUMERIC_FEATURES) > MAX_TERMS:
            raise ValueError(
                f"A model with readable weights has at most {MAX_TERMS} terms."
            )
        frequencies = {
            level: count / stats["price"].count for level, count in sorted(level_counts)
        }
        stddevs = {name: 1.0 for name in NUMERIC_FEATURES if stats[name].deviation} | {
            level: math.sqrt(freq * (1 - freq))
            for level, freq in frequencies.items()
            if freq < 1
        }
        z_scores = {name: expr(stats[name].z_score(name)) for name in NUMERIC_FEATURES}
        return cls(df.withColumns(z_scores), categorical_cols, stats, stddevs)

    def with_total(self, weights: Mapping[str, float]) -> DataFrame:
        """Return the rows with a ``total`` column holding the weighted sum of their terms."""
        numeric_sum_sql = " + ".join(
            f"{weights.get(name, 0.0)}d * {name}" for name in NUMERIC_FEATURES
        )
        df = self.rows.withColumn("total", expr(numeric_sum_sql))
        weight_records = (
            {"term": term, "weight": weight} for term, weight in weights.items()
        )
        weights_df = create_small_df(df.sparkSession, weight_records, _WEIGHTS_SCHEMA)
        for name in self.categorical:
            joined_df = lookup_join(
                df, weights_df.withColumnRenamed("term", name), [name]
            )
            df = joined_df.withColumn("total", expr("total + nvl(weight, 0)")).drop(
                "weight"
            )
        return df

    def regress(
        self,
        estimator: LinearRegression,
        df: DataFrame,
        label_sql: str,
        terms: Collection[str],
    ) -> tuple[dict[str, float], float, float]:
        """Fit ``estimator`` on ``terms`` and return the weights, intercept and scale."""
        numeric_cols = [name for name in NUMERIC_FEATURES if name in terms]
        # The vocabulary cannot be empty, so fall back to an empty string, which matches no level.
        levels = [term for term in terms if term not in NUMERIC_FEATURES] or [""]
        encoded_df = CountVectorizerModel.from_vocabulary(
            levels, "levels", "marks"
        ).transform(df.withColumn("levels", array_compact(array(*self.categorical))))
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "marks"], outputCol="features"
        )
        model = estimator.fit(
            assembler.transform(encoded_df).selectExpr("features", f"{label_sql} label")
        )
        if model.summary.totalIterations >= estimator.getMaxIter():
            raise ConvergenceError(
                f"No minimum after {estimator.getMaxIter()} iterations."
            )
        weights = dict(
            zip([*numeric_cols, *levels], model.coefficients.toArray().tolist())
        )
        return {term: weights[term] for term in terms}, model.intercept, model.scale

    def outcome(
        self,
        z_score_weights: Mapping[str, float],
        intercept: float,
        scale: float | None = None,
    ) -> LinearFit:
        """Compute fitted prices and convert the weights back to the original feature scale."""
        df = self.with_total(z_score_weights)
        fitted_df = df.selectExpr("id", "price", f"{intercept}d + total fitted_price")
        weights = dict.fromkeys([*NUMERIC_FEATURES, *self.deviations], 0.0) | dict(
            z_score_weights
        )
        for name in NUMERIC_FEATURES:
            weights[name] /= self.statistics[name].deviation or 1.0
            intercept -= weights[name] * self.statistics[name].mean
        return LinearFit(fitted_df, weights, intercept, scale)


def fit_elastic_net(
    listings: DataFrame,
    categorical_cols: Sequence[str],
    strength: float = 1.0,
    mixing: float = 0.5,
    max_iterations: int = _MAX_ITERATIONS,
) -> LinearFit:
    """Minimise ``MSE / 2 + strength * (mixing * ||w||_1 + (1 - mixing) * ||w||_2^2 / 2)``.

    The weights ``w`` apply to standardised features, and the price is not scaled. MLlib's
    optimiser determines their signs; :class:`ConvergenceError` is raised if it does not converge.
    With the signs fixed, the penalty reduces to a ridge penalty around a shifted origin, which
    MLlib solves in closed form to full precision.
    """
    l1 = strength * mixing
    l2 = strength * (1 - mixing)
    if l1 < 0 or l2 <= 0:
        raise ValueError(
            "The minimum is unique only for a positive strength and a mixing below 1."
        )
    design = _DesignMatrix.of(listings, categorical_cols)
    price_stats = design.statistics["price"]
    if not price_stats.deviation or not design.deviations:
        return design.outcome({}, price_stats.mean)
    # MLlib divides its L2 penalty by the label's standard deviation.
    scaled_l2 = l2 * price_stats.deviation
    solver_params = {"solver": "normal", "tol": 0.0, "maxIter": max_iterations}
    elastic_net = LinearRegression(
        regParam=l1 + scaled_l2, elasticNetParam=l1 / (l1 + scaled_l2), **solver_params
    )
    weights, _, _ = design.regress(elastic_net, design.rows, "price", design.deviations)

    while shifts := {
        term: math.copysign(l1 / l2 / design.deviations[term], weight)
        for term, weight in weights.items()
        if weight
    }:
        shifted_df = design.with_total(shifts).withColumn(
            "shifted", expr("price + total")
        )
        label_stddev = compute_numeric_statistics(shifted_df, ["shifted"])[
            "shifted"
        ].deviation
        ridge = LinearRegression(regParam=l2 * label_stddev, **solver_params)
        shifted_weights, intercept, _ = design.regress(
            ridge, shifted_df, "shifted", shifts
        )
        exact_weights = {
            term: shifted_weights[term] - shift for term, shift in shifts.items()
        }
        # Drop weights that changed sign: they were non-zero only because of rounding error.
        weights = {
            term: weight
            for term, weight in exact_weights.items()
            if weight * weights[term] > 0
        }
        if weights == exact_weights:
            return design.outcome(weights, intercept)
    return design.outcome({}, price_stats.mean)


def fit_huber(
    listings: DataFrame, categorical_cols: Sequence[str], epsilon: float = 1.35
) -> LinearFit:
    """Fit weights and a scale using the Huber loss, which is robust to price outliers."""
    design = _DesignMatrix.of(listings, categorical_cols)
    price_stats = design.statistics["price"]
    if not price_stats.deviation:
        return design.outcome({}, price_stats.mean, scale=float(np.finfo(float).eps))
    # Use the median and IQR so that the problem stays well scaled even with extreme outliers.
    q1, median, q3 = design.rows.approxQuantile("price", [0.25, 0.5, 0.75], 0.01)
    price_unit = q3 - q1 or price_stats.deviation
    estimator = LinearRegression(
        loss="huber", epsilon=epsilon, tol=1e-7, maxIter=_MAX_ITERATIONS
    )
    label_sql = f"(price - {median}d) / {price_unit}d"
    weights, intercept, scale = design.regress(
        estimator, design.rows, label_sql, design.deviations
    )
    rescaled_weights = {term: price_unit * weight for term, weight in weights.items()}
    return design.outcome(
        rescaled_weights, median + price_unit * intercept, price_unit * scale
    )
