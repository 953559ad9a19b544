"""Preprocessing that converts listings and form submissions into feature vectors."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, struct, when

from housemill.pricing.encoding import (
    MAX_ONE_HOT_LEVELS,
    OneHot,
    Scaler,
    TargetEncoder,
    get_most_frequent_levels,
    compute_numeric_statistics,
)
from housemill.pricing.features import NUMERIC_FEATURES, FeatureSet
from housemill.pricing.splits import random_bucket
from housemill.runtime import checkpoint
from housemill.sources.folders import join_path
from housemill.sources.settings import read_json, write_json

_ENCODING_FOLDS = 5

# Listings use "2 Bedrooms" where forms send 2, and forms wrap some floor values in literal quotes.
_NORMALISATION_EXPRESSIONS = {
    "bedrooms": "coalesce(regexp_substr(string(bedrooms), '^[0-9]+'), string(bedrooms))",
    "bathrooms": "coalesce(regexp_substr(string(bathrooms), '^[0-9]+'), string(bathrooms))",
    "floor": "btrim(floor, '\"')",
}


def _derive_features(df: DataFrame) -> DataFrame:
    """Normalise categorical values so that training and scoring match, and add ``log_area``."""
    expressions = {
        name: sql
        for name, sql in _NORMALISATION_EXPRESSIONS.items()
        if name in df.columns
    }
    expressions["log_area"] = "ln(area)"
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Imputation, encoding and scaling fitted on a training set.

    Low-cardinality columns are one-hot encoded, and the rest are target encoded by mean price.
    Numeric values outside the training range are extrapolated on a logarithmic scale.
    """

    scaler: Scaler
    one_hot: OneHot
    by_price: TargetEncoder | None
    normalise: bool
    mean_price: float
    row_count: int

    @property
    def price_unit(self) -> float:
        """Divisor that scales prices to labels, making regularisation independent of currency."""
        return abs(self.mean_price) or 1.0

    @classmethod
    def fit(
        cls, df: DataFrame, features: FeatureSet, normalise: bool = True
    ) -> FeaturePreprocessor:
        """Fit on listings that have an ``id``, a ``price`` and the feature columns."""
        df = _derive_features(df).withColumn(
            "fold", random_bucket("encoding", _ENCODING_FOLDS)
        )
        levels = get_most_frequent_levels(
            df, features.categorical, MAX_ONE_HOT_LEVELS + 1
        )
        modes = {
            name: top_levels[0] for name, top_levels in levels.items() if top_levels
        }
        one_hot = OneHot.of(levels, MAX_ONE_HOT_LEVELS)
        high_cardinality_cols = [name for name in levels if name not in one_hot.levels]
        df, target_encoder = df.fillna(modes), None
        if high_cardinality_cols:
            target_encoder = TargetEncoder.fit(
                df, high_cardinality_cols, _ENCODING_FOLDS
            )
            target_encoder = replace(
                target_encoder, totals=checkpoint(target_encoder.totals)
            )
            df = target_encoder.transform(df, col("fold"))
        numeric_cols = [
            *NUMERIC_FEATURES,
            "log_area",
            *(f"{name}_price" for name in high_cardinality_cols),
        ]
        stats = compute_numeric_statistics(df, [*numeric_cols, "price"])
        price_stats = stats.pop("price")
        scaler = Scaler(stats, modes)
        return cls(
            scaler,
            one_hot,
            target_encoder,
            normalise,
            price_stats.mean,
            int(price_stats.count),
        )

    def transform(self, df: DataFrame, train_condition: str | None = None) -> DataFrame:
        """Add the ``features`` vector.

        ``train_condition`` is an SQL condition matching the rows this preprocessor was fitted on.
        Those rows are target encoded out of fold to prevent target leakage.
        """
        prepared_df = _derive_features(df.withColumn("_given", struct("*"))).fillna(
            dict(self.scaler.modes)
        )
        if self.by_price:
            excluded_fold = lit(None)
            if train_condition:
                excluded_fold = when(
                    expr(train_condition), random_bucket("encoding", _ENCODING_FOLDS)
                )
            prepared_df = self.by_price.transform(prepared_df, excluded_fold)
        numeric_sql = ", ".join(
            (
                stats.z_score(stats.extrapolated(name))
                if self.normalise
                else stats.extrapolated(name)
            )
            for name, stats in self.scaler.statistics.items()
        )
        vector = array_to_vector(
            concat(expr(f"array({numeric_sql})"), *self.one_hot.indicators())
        )
        # Declare the vector size, otherwise every fit would run a Spark job to infer it.
        metadata = {
            "ml_attr": {"num_attrs": len(self.scaler.statistics) + self.one_hot.width}
        }
        features_df = prepared_df.select(
            "_given", vector.alias("features", metadata=metadata)
        )
        return features_df.select("_given.*", "features")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the settings as JSON and any target encoding totals as Parquet."""
        settings = {
            "scaler": asdict(self.scaler),
            "levels": self.one_hot.levels,
            "normalise": self.normalise,
            "mean_price": self.mean_price,
            "row_count": self.row_count,
        }
        if self.by_price:
            settings["by_price"] = {
                k: v for k, v in vars(self.by_price).items() if k != "totals"
            }
            self.by_price.totals.write.mode("overwrite").parquet(
                join_path(folder, "level_prices")
            )
        write_json(spark, settings, join_path(folder, "settings"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeaturePreprocessor:
        """Load a preprocessor written by :meth:`save`."""
        settings = read_json(spark, join_path(folder, "settings"))
        target_encoder = None
        if "by_price" in settings:
            totals_df = spark.read.parquet(join_path(folder, "level_prices"))
            target_encoder = TargetEncoder(totals=totals_df, **settings.pop("by_price"))
        scaler = Scaler.from_dict(settings.pop("scaler"))
        one_hot = OneHot(settings.pop("levels"))
        return cls(scaler, one_hot, target_encoder, **settings)
