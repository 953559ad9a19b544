"""Model selection and hyperparameter tuning by cross-validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, Row, SparkSession

from housemill.pricing.features import FeatureSet
from housemill.pricing.metrics import METRICS
from housemill.pricing.model import PreparedSplit
from housemill.pricing.regressors import Regressor
from housemill.pricing.splits import SEED
from housemill.runtime import cached, map_in_parallel

FOLDS = 3
TUNING_DRAWS = 10


@dataclass(frozen=True)
class Score:
    """A regressor's metrics, each an unweighted mean over the folds where it is defined."""

    regressor: Regressor
    metrics: Mapping[str, float | None]

    @property
    def merit(self) -> float:
        """R2 for ranking, or negative infinity if it is undefined."""
        r2 = self.metrics["r2"]
        return float("-inf") if r2 is None else r2


def select_best_score(scores: Sequence[Score]) -> Score:
    """Return the score with the highest R2, taking the first on ties."""
    return max(scores, key=lambda score: score.merit)


def average_fold_metrics(fold_metrics: Sequence[Row]) -> dict[str, float | None]:
    """Average each metric across folds, ignoring nulls."""
    values_by_metric = {
        name: [row[name] for row in fold_metrics if row[name] is not None]
        for name in METRICS
    }
    return {
        name: fmean(values) if values else None
        for name, values in values_by_metric.items()
    }


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation folds that are preprocessed once and reused for every candidate.

    MLlib's ``CrossValidator`` would repeat the preprocessing for each candidate.
    """

    spark: SparkSession
    trials: Sequence[PreparedSplit]

    @classmethod
    def prepare(
        cls,
        train_df: DataFrame,
        features: FeatureSet,
        num_folds: int = FOLDS,
        normalise: bool = True,
    ) -> CrossValidation:
        """Build a split per fold from priced rows that have a ``fold`` in ``[0, num_folds)``."""
        spark = train_df.sparkSession
        splits = map_in_parallel(
            spark,
            lambda fold: PreparedSplit.prepare(
                train_df, features, f"fold != {fold}", normalise
            ),
            range(num_folds),
        )
        return cls(spark, [split for split in splits if split.preparation.row_count])

    def score(self, regressors: Sequence[Regressor]) -> list[Score]:
        """Fit every regressor on every fold in parallel, then evaluate each fold in one pass."""
        fit_tasks = product(regressors, self.trials)
        num_folds = len(self.trials)
        with cached(*(split.rows for split in self.trials)):
            models = map_in_parallel(
                self.spark, lambda task: task[1].fit(task[0]), fit_tasks
            )
            metrics_by_fold = map_in_parallel(
                self.spark,
                lambda fold: self.trials[fold].evaluate(models[fold::num_folds]),
                range(num_folds),
            )
        return [
            Score(
                regressor,
                average_fold_metrics(
                    [metrics[i] for metrics in metrics_by_fold if metrics]
                ),
            )
            for i, regressor in enumerate(regressors)
        ]

    def compare(self, regressors: Sequence[Regressor]) -> list[Score]:
        """Return the regressors' scores sorted by descending R2, then by name."""
        return sorted(
            self.score(regressors),
            key=lambda score: (-score.merit, score.regressor.name),
        )

    def tune(
        self, regressor: Regressor, num_samples: int = TUNING_DRAWS, seed: int = SEED
    ) -> list[Score]:
        """Run a random search and return the score of ``regressor``, then those of its variants."""
        return self.score([regressor, *regressor.variants(num_samples, seed)])
