"""Market metrics over denormalized listings. Medians and ranks are exact for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    floor,
    lag,
    least,
    lit,
    percentile_approx,
    substring,
    try_divide,
    when,
)

from housemill.functions.calendar import period_start
from housemill.functions.listings import has_unit_price, segment
from housemill.operators.joins import lookup_join, union_by_name
from housemill.operators.ordering import exact_median, top_per_key, value_ranks
from housemill.runtime import checkpoint, stage

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Listing columns that the dashboard groups by.
DASHBOARD_BREAKDOWNS = (
    "city",
    "subcategory",
    "zoned_for",
    "bedrooms",
    "furnished",
    "building_age",
    "payment_method",
)


def price_summary(listings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the listing count and the mean, median and per-square-metre price for each group.

    Price metrics only include prices above 0.
    """
    price_counts = listings.groupBy(
        *group_cols, expr("if(price > 0, price, null) asked")
    ).agg(
        count("*").alias("listings"),
        count_if(col("price") > 0).alias("count"),
        F.sum(when(has_unit_price(), col("price"))).alias("measured_price"),
        F.sum(when(has_unit_price(), col("area"))).alias("measured_area"),
    )
    return (
        value_ranks(price_counts, group_cols, "asked")
        .groupBy(*group_cols)
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("count").alias("priced"),
            try_divide(expr("sum(asked * count)"), F.sum("count")).alias("mean_price"),
            exact_median("asked").alias("median_price"),
            (F.sum("measured_price") / F.sum("measured_area")).alias("price_per_sqm"),
        )
    )


def market_rollup(listings: DataFrame) -> DataFrame:
    """Roll up price metrics by city and subcategory, by city and overall, labeled by ``level``."""
    levels = listings.selectExpr(
        "price",
        "area",
        "stack(3, 'subcategory', city, subcategory, 'city', city, null, 'all', null, null)"
        " as (level, city, subcategory)",
    )
    # Emit a grand total row even when the input is empty.
    empty_total = (
        listings.limit(1)
        .selectExpr("'all' level", "count(*) listings", "count(*) priced")
        .filter("listings = 0")
    )
    return union_by_name(
        [price_summary(levels, ["level", "city", "subcategory"]), empty_total]
    )


def dashboard_panels(
    listings: DataFrame, bin_width: int = 25_000, max_bin_index: int = 10
) -> DataFrame:
    """Compute the metrics for every dashboard chart, one row per ``panel`` and ``category``.

    The panels are the overall totals, a breakdown by each main attribute, the monthly series
    and a price histogram whose last bin is open-ended. All are computed in a single scan.
    """
    bin_start = floor(least(col("price") / bin_width, lit(max_bin_index))) * bin_width
    categories = {
        "total": lit("all"),
        "segment": segment(),
        "neighborhood": concat("city", lit(" / "), "neighborhood"),
        "month": substring(col("timestamp").cast("string"), 1, 7),
        "price_from": when(col("price") > 0, bin_start).cast("string"),
    }
    panels = listings.withColumns(categories).unpivot(
        ["price", "area"], [*categories, *DASHBOARD_BREAKDOWNS], "panel", "category"
    )
    return price_summary(panels, ["panel", "category"])


def _with_unit_price(listings: DataFrame, *required_cols: str) -> DataFrame:
    valid_listings = listings.filter(has_unit_price()).dropna(
        subset=list(required_cols)
    )
    return valid_listings.withColumn("per_sqm", try_divide("price", "area"))


def monthly_trend(listings: DataFrame) -> DataFrame:
    """Compute median price per square metre and its month-over-month ratio by segment and city."""
    group_cols = ["segment", "city", "month_start"]
    unit_prices = _with_unit_price(
        listings, "timestamp", "city", "subcategory"
    ).withColumns(
        {"segment": segment(), "month_start": period_start(col("timestamp"), "month")}
    )
    monthly_medians = (
        value_ranks(
            unit_prices.groupBy(*group_cols, "per_sqm").count(), group_cols, "per_sqm"
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("listings"),
            exact_median("per_sqm").alias("median_per_sqm"),
        )
    )
    window = Window.partitionBy("segment", "city").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    ratio = col("median_per_sqm") / lag("median_per_sqm").over(window)
    return monthly_medians.withColumn("ratio_to_previous", when(is_consecutive, ratio))


def peer_positions(listings: DataFrame) -> DataFrame:
    """Rank each listing by price per square metre within its neighborhood and subcategory."""
    peer_keys = ["city", "neighborhood", "subcategory"]
    unit_prices = stage(
        _with_unit_price(listings, *peer_keys).select("id", *peer_keys, "per_sqm")
    )
    ranks = value_ranks(
        unit_prices.groupBy(*peer_keys, "per_sqm").count(), peer_keys, "per_sqm"
    )
    medians = ranks.groupBy(*peer_keys).agg(
        exact_median("per_sqm").alias("peer_median")
    )
    ranked = lookup_join(
        unit_prices, lookup_join(ranks, medians, peer_keys), [*peer_keys, "per_sqm"]
    )
    return ranked.selectExpr(
        *unit_prices.columns, "total peers", "peer_median", "before cheaper_peers"
    )


def top_sellers(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each city's top sellers by listing count, with their share of its listings."""
    seller_totals = (
        listings.dropna(subset=["city", "owner_link"])
        .groupBy("city", "owner_link")
        .agg(count("*").alias("listings"), F.sum("price").alias("total_price"))
        .transform(checkpoint)
    )
    city_totals = seller_totals.groupBy("city").agg(
        F.sum("listings").alias("city_listings")
    )
    top_ranked = top_per_key(
        seller_totals, ["city"], [desc("listings"), "owner_link"], top_n
    )
    return top_ranked.join(city_totals, "city").selectExpr(
        "city",
        "rank",
        "owner_link",
        "listings",
        "listings / city_listings share",
        "total_price",
    )


def price_quantiles(
    listings: DataFrame,
    percentiles: Sequence[int] = QUANTILE_PERCENTS,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate price quantiles per segment and city, with relative rank error ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        listings.filter("price is not null")
        .groupBy(segment().alias("segment"), "city")
        .agg(
            count("*").alias("listings"),
            percentile_approx("price", probabilities, accuracy).alias("price"),
        )
        .withColumn("percent", lit(list(percentiles)))
    )
    exploded = quantiles.selectExpr(
        "segment", "city", "listings", "inline(arrays_zip(percent, price))"
    )
    return exploded.select("segment", "city", "percent", "listings", "price")
