"""Feature preprocessing: summary statistics, one-hot encoding and target encoding.

Data collected to the driver is bounded by the number of columns. Anything that grows with column
cardinality stays in a DataFrame and is joined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    desc,
    equal_null,
    expr,
    get,
    lit,
    nullifzero,
)

from housemill.functions.literals import array_literal
from housemill.operators.joins import lookup_join
from housemill.operators.ordering import top_per_key
from housemill.pricing.splits import compute_out_of_fold_totals
from housemill.runtime import run_in_parallel
from housemill.schemas import INT, make_schema
from housemill.sources.tables import create_small_df

MAX_ONE_HOT_LEVELS = 25

# Smoothing weight: each level's mean price includes this many pseudo-rows at the global mean.
PRIOR_WEIGHT = 10.0

_SLOTS_SCHEMA = make_schema(("column_name", "level", "slot"), slot=INT)


@dataclass(frozen=True)
class NumericStatistics:
    """Statistics of a numeric column. The standard deviation assumes mean-imputed nulls."""

    count: float
    mean: float
    deviation: float
    low: float
    high: float

    def z_score(self, value: str) -> str:
        """Return SQL for the z-score of ``value``. Nulls and constant columns score 0."""
        return f"coalesce(try_divide({value} - {self.mean}d, {self.deviation}d), 0)"

    def extrapolated(self, value: str) -> str:
        """Return SQL that mean-imputes ``value`` and log-compresses it outside the fitted range.

        The transform is strictly increasing, but keeps outliers such as typos from dominating.
        """
        imputed = f"coalesce({value}, {self.mean}d)"
        clipped = f"least(greatest({imputed}, {self.low}d), {self.high}d)"
        scale = self.deviation or 1.0
        return f"({clipped} + {scale}d * asinh(({imputed} - {clipped}) / {scale}d))"


def compute_numeric_statistics(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, NumericStatistics]:
    """Compute statistics for the columns in a single pass. An all-null column gets zeros."""
    stats_row = df.selectExpr(
        *(
            f"array(count({name}), avg({name}),"
            f" if(min({name}) < max({name}), sqrt(var_pop({name}) * count({name}) / count(*)), 0),"
            f" min({name}), max({name}))"
            for name in columns
        )
    ).collect()[0]
    return {
        name: NumericStatistics(*(value or 0.0 for value in values))
        for name, values in zip(columns, stats_row)
    }


def unpivot_levels(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot the columns into one (``column_name``, ``level``) row per non-null value."""
    unpivoted = df.unpivot(list(id_columns), list(columns), "column_name", "level")
    return unpivoted.filter("level is not null")


def get_most_frequent_levels(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, list[str]]:
    """Return up to ``limit`` levels per column, most frequent first, ties broken by code point."""
    counts = unpivot_levels(df, columns).groupBy("column_name", "level").count()
    top_levels = top_per_key(
        counts, ["column_name"], [desc("count"), "level"], limit
    ).collect()
    top_levels.sort(key=lambda row: row.rank)
    return {
        name: [row.level for row in top_levels if row.column_name == name]
        for name in columns
    }


@dataclass(frozen=True)
class Scaler:
    """Imputes missing values with the mean or mode, and standardises numeric features."""

    statistics: Mapping[str, NumericStatistics]
    modes: Mapping[str, str]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> Scaler:
        """Compute the statistics of the numeric columns and the modes of the categorical ones."""
        statistics, levels = run_in_parallel(
            df.sparkSession,
            lambda: compute_numeric_statistics(df, numeric),
            lambda: get_most_frequent_levels(df, categorical, 1),
        )
        return cls(
            statistics, {name: values[0] for name, values in levels.items() if values}
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> Scaler:
        """Restore a scaler from the output of ``dataclasses.asdict``."""
        statistics = {
            name: NumericStatistics(**stats)
            for name, stats in data["statistics"].items()
        }
        return cls(statistics, data["modes"])

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the categorical columns and add a ``<name>_z`` z-score for each numeric one."""
        z_scores = [
            f"{stats.z_score(name)} {name}_z" for name, stats in self.statistics.items()
        ]
        return df.fillna(dict(self.modes)).selectExpr("*", *z_scores)


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder for low-cardinality columns. Slots are ordered by column, then code point."""

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_levels: int = MAX_ONE_HOT_LEVELS
    ) -> OneHot:
        """Fit an encoder on the columns that have at most ``max_levels`` distinct levels."""
        return cls.of(get_most_frequent_levels(df, columns, max_levels + 1), max_levels)

    @classmethod
    def of(cls, levels: Mapping[str, Sequence[str]], max_levels: int) -> OneHot:
        """Build an encoder from known levels, skipping columns with more than ``max_levels``."""
        return cls(
            {
                name: sorted(values)
                for name, values in levels.items()
                if len(values) <= max_levels
            }
        )

    @property
    def width(self) -> int:
        return sum(map(len, self.levels.values()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the column name, level and index of every slot to Parquet."""
        pairs = [
            (name, level) for name, values in self.levels.items() for level in values
        ]
        rows = (
            dict(zip(_SLOTS_SCHEMA.names, (*pair, slot)))
            for slot, pair in enumerate(pairs)
        )
        create_small_df(spark, rows, _SLOTS_SCHEMA).write.mode("overwrite").parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OneHot:
        """Load an encoder written by :meth:`save`."""
        levels: dict[str, list[str]] = {}
        for row in (
            spark.read.schema(_SLOTS_SCHEMA).parquet(path).orderBy("slot").collect()
        ):
            levels.setdefault(row.column_name, []).append(row.level)
        return cls(levels)

    def slots(self) -> Column:
        """Return a row's active slot indices, ascending. Null and unseen levels are omitted."""
        offsets = accumulate(map(len, self.levels.values()), initial=-1)
        indices = [
            nullifzero(array_position(array_literal(values, "string"), col(name)))
            + offset
            for (name, values), offset in zip(self.levels.items(), offsets)
        ]
        return array_compact(array(*indices).cast("array<int>"))

    def indicators(self) -> list[Column]:
        """Return a dense one-hot array for each column."""
        return [
            F.transform(array_literal(values, "string"), _equals(name)).cast(
                "array<double>"
            )
            for name, values in self.levels.items()
        ]


def _equals(name: str) -> Callable[[Column], Column]:
    return lambda level: equal_null(level, name)


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each level as its smoothed out-of-fold mean price.

    ``totals`` has a row per column, level and fold, and ``priors`` holds the global mean for each
    fold. Rows without a fold were not used in fitting, so they are encoded with statistics from
    all folds, which are stored under one extra fold index.
    """

    columns: Sequence[str]
    totals: DataFrame
    priors: Sequence[float | None]
    weight: float = PRIOR_WEIGHT

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        num_folds: int,
        weight: float = PRIOR_WEIGHT,
    ) -> TargetEncoder:
        """Fit an encoder on rows that have a ``price`` and a ``fold`` below ``num_folds``."""
        priors_df = compute_out_of_fold_totals(df, [], num_folds + 1).selectExpr(
            "fold", "price_sum / prices"
        )
        priors = dict(priors_df.collect())
        levels = unpivot_levels(df, columns, "fold", "price")
        totals = compute_out_of_fold_totals(
            levels, ["column_name", "level"], num_folds + 1
        )
        return cls(
            columns, totals, [priors.get(fold) for fold in range(num_folds + 1)], weight
        )

    def transform(self, df: DataFrame, fold: Column) -> DataFrame:
        """Add ``<name>_price`` for each column. Null and unseen levels get the global mean."""
        df = df.withColumn("_fold", coalesce(fold, lit(len(self.priors) - 1)))
        df = df.withColumn("_prior", get(array_literal(self.priors, "double"), "_fold"))
        smoothed_mean = (
            f"(price_sum + {self.weight}d * _prior) / (prices + {self.weight}d)"
        )
        for name in self.columns:
            totals = self.totals.filter(f"column_name = '{name}'").selectExpr(
                f"level {name}", "fold _fold", "prices", "price_sum"
            )
            df = (
                lookup_join(df, totals, [name, "_fold"])
                .withColumn(f"{name}_price", expr(f"coalesce({smoothed_mean}, _prior)"))
                .drop("prices", "price_sum")
            )
        return df.drop("_fold", "_prior")
