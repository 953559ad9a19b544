"""Data quality checks on scraped rows that detect changes in the site or the scraper."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from housemill.functions.identity import fingerprint
from housemill.functions.parsing import extract_coordinates
from housemill.schemas import LOCATION_COLUMNS, MAP_LINK, MAX_LENGTHS

# 2^14 registers give a standard error of 0.8% in about 8 kB per sketch.
_SKETCH_PRECISION = 14


def is_too_long() -> Column:
    """Return whether any string exceeds its warehouse column's maximum length. Never null."""
    conditions = (
        f"greatest(0, {', '.join(f'length({name})' for name in names)}) > {limit}"
        for limit, names in groupby(MAX_LENGTHS, MAX_LENGTHS.get)
    )
    return expr(" or ".join(conditions))


def length_violations(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per value that is too long for the warehouse, with ``passthrough_columns``."""
    length_structs = ", ".join(
        f"struct('{name}' column_name, {limit} max_length, length({name}) actual_length)"
        for name, limit in MAX_LENGTHS.items()
    )
    return (
        df.filter(is_too_long())
        .select(*passthrough_columns, expr(f"inline(array({length_structs}))"))
        .filter("actual_length > max_length")
    )


def compare_with_map_link(df: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Validate stored coordinates against those parsed from the map link, adding a ``verdict``."""
    link_lat, link_long = extract_coordinates(col(MAP_LINK))

    def is_close(stored_column: str, link_column: str) -> Column:
        return F.abs(col(stored_column) - col(link_column)) <= tolerance

    verdict = (
        when(isnull("link_lat"), "no_pair")
        .when(isnull("long") | isnull("lat"), "missing")
        .when(is_close("lat", "link_lat") & is_close("long", "link_long"), "same")
        .when(is_close("lat", "link_long") & is_close("long", "link_lat"), "swapped")
        .otherwise("different")
    )
    return (
        df.filter(isnotnull(MAP_LINK))
        .withColumns({"link_long": link_long, "link_lat": link_lat})
        .withColumn("verdict", verdict)
    )


def null_profile(df: DataFrame, batch_column: str = "batch_date") -> DataFrame:
    """Return the null rate per batch and column, along with the previous batch's rate."""
    columns = [name for name in df.columns if name != batch_column]
    counts = df.groupBy(batch_column).agg(
        count("*").alias("row_count"),
        *(expr(f"count(*) - count(`{name}`) `{name}`") for name in columns),
    )
    batch_window = Window.partitionBy("column_name").orderBy(batch_column)
    return (
        counts.unpivot(
            [batch_column, "row_count"], columns, "column_name", "null_count"
        )
        .select(batch_column, "column_name", "row_count", "null_count")
        .withColumn("null_share", col("null_count") / col("row_count"))
        .withColumn("previous_null_share", lag("null_share").over(batch_window))
    )


def distinct_growth(raw: DataFrame) -> DataFrame:
    """Estimate cumulative distinct listings, sellers, locations and timestamps per batch date.

    One pass builds a HyperLogLog sketch per day and entity. The running union then works on
    one row per calendar day, regardless of the number of scrapes.
    """
    entities = {
        "listings": col("id"),
        # The sketch ignores empty strings, so add a prefix to count them as a value.
        "owners": concat(lit("@"), "owner_link"),
        "locations": fingerprint(LOCATION_COLUMNS),
        "instants": col("timestamp").cast("string"),
    }
    daily = raw.groupBy("batch_date").agg(
        count("*").alias("scrapes"),
        *(
            hll_sketch_agg(column, _SKETCH_PRECISION).alias(name)
            for name, column in entities.items()
        ),
    )
    cumulative_window = Window.partitionBy("subject").orderBy("batch_date")
    cumulative = daily.unpivot(
        ["batch_date", "scrapes"], list(entities), "subject", "sketch"
    ).select(
        "batch_date",
        "subject",
        F.sum("scrapes").over(cumulative_window).alias("scrapes"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "estimate"
        ),
    )
    return (
        cumulative.groupBy("batch_date", "scrapes")
        .pivot("subject", list(entities))
        .max("estimate")
    )
