"""A fitted price model and the preprocessed split used for training and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, expr, posexplode

from housemill.pricing.features import FeatureSet
from housemill.pricing.metrics import error_metrics
from housemill.pricing.preparation import FeaturePreprocessor
from housemill.pricing.regressors import LOG_PREDICTION, Regressor
from housemill.runtime import checkpoint, choose_partition_count, run_in_parallel
from housemill.sources.folders import join_path

# Predictions are clipped to this magnitude. Its square is finite, so metrics do not overflow.
_OVERFLOW_THRESHOLD = 1e100


class EmptyTrainingSetError(ValueError):
    """Raised when there are no priced listings to train on."""


@dataclass(frozen=True)
class PriceModel:
    """A fitted regressor and its feature preprocessor."""

    preparation: FeaturePreprocessor
    regressor: Model

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a finite price prediction, even for null features and unseen levels."""
        return self.predict_prepared(self.preparation.transform(df), output_col).drop(
            "features"
        )

    def predict_prepared(
        self, prepared_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Like :meth:`predict`, for rows that already have a ``features`` column."""
        prediction_col = self.regressor.getPredictionCol()
        label_sql = (
            f"exp({prediction_col})"
            if prediction_col == LOG_PREDICTION
            else prediction_col
        )
        price_unit = self.preparation.price_unit
        mean_price = self.preparation.mean_price
        price_sql = f"nanvl({label_sql} * {price_unit}d, {mean_price}d)"
        clipped_price = expr(
            f"least(greatest({price_sql}, -{_OVERFLOW_THRESHOLD}d), {_OVERFLOW_THRESHOLD}d)"
        )
        scored_df = self.regressor.transform(prepared_df).withColumn(
            prediction_col, clipped_price
        )
        return scored_df.withColumnRenamed(prediction_col, output_col)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the preprocessor and the regressor to ``folder``."""
        # Wrapping the regressor in a pipeline lets it be loaded without knowing its class.
        writer = PipelineModel([self.regressor]).write().overwrite()
        run_in_parallel(
            spark,
            lambda: self.preparation.save(spark, folder),
            lambda: writer.save(join_path(folder, "regressor")),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PriceModel:
        """Load a model written by :meth:`save`."""
        preprocessor, pipeline = run_in_parallel(
            spark,
            lambda: FeaturePreprocessor.load(spark, folder),
            lambda: PipelineModel.load(join_path(folder, "regressor")),
        )
        return cls(preprocessor, pipeline.stages[0])


@dataclass(frozen=True)
class PreparedSplit:
    """A train/holdout split of listings, preprocessed once and reused across regressors.

    The preprocessor is fitted on the training rows only.
    """

    preparation: FeaturePreprocessor
    rows: DataFrame

    @classmethod
    def prepare(
        cls,
        listings: DataFrame,
        features: FeatureSet,
        train_condition: str = "true",
        normalise: bool = True,
    ) -> PreparedSplit:
        """Preprocess priced listings, selecting training rows with the SQL ``train_condition``."""
        preprocessor = FeaturePreprocessor.fit(
            listings.filter(train_condition), features, normalise
        )
        prepared_df = preprocessor.transform(listings, train_condition).selectExpr(
            "id", "price", "features", f"({train_condition}) fitted"
        )
        # Tree sampling depends on partitioning and row order, so fix both for reproducibility.
        num_partitions = choose_partition_count(
            listings.sparkSession, preprocessor.row_count
        )
        partitioned_df = prepared_df.repartition(
            num_partitions, "id"
        ).sortWithinPartitions("id")
        return cls(preprocessor, checkpoint(partitioned_df))

    def fit(self, regressor: Regressor) -> PriceModel:
        """Fit a regressor on the training rows."""
        if not self.preparation.row_count:
            raise EmptyTrainingSetError(
                "There are no priced listings to fit a model to."
            )
        label_sql = f"price / {self.preparation.price_unit}d label"
        model = regressor.fit(
            self.rows.filter("fitted").selectExpr("features", label_sql)
        )
        return PriceModel(self.preparation, model)

    def held_out(self, model: PriceModel) -> DataFrame:
        """Return ``id``, ``price`` and ``prediction`` for the holdout rows."""
        scored_df = model.predict_prepared(self.rows.filter("not fitted"))
        return scored_df.select("id", "price", "prediction")

    def evaluate(self, models: Sequence[PriceModel]) -> list[Row]:
        """Compute each model's holdout metrics in one pass. Empty if there are no holdout rows."""
        scored_df = self.rows.filter("not fitted")
        prediction_cols = [f"model_{i}" for i in range(len(models))]
        for model, name in zip(models, prediction_cols):
            scored_df = model.predict_prepared(scored_df, name)
        predictions_df = scored_df.select(
            "price", posexplode(array(*prediction_cols)).alias("at", "prediction")
        )
        return sorted(predictions_df.groupBy("at").agg(*error_metrics()).collect())
