"""Cleaning pipeline that transforms raw scrapes into warehouse-ready listings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from housemill.functions.aggregates import deterministic_mean
from housemill.functions.identity import fingerprint
from housemill.functions.listings import area_text, is_land
from housemill.functions.parsing import parse_area, parse_price
from housemill.operators.joins import salted_lookup_join, will_be_broadcast
from housemill.runtime import map_in_parallel, stage, run_in_parallel
from housemill.schemas import BUILDING_COLUMNS, MAP_LINK, UNUSED_COLUMNS

COORDINATE_COLUMNS = ("long", "lat")
NEIGHBORHOOD_KEYS = ("city", "neighborhood")

# Placeholders for missing values in the warehouse.
UNKNOWN = "Unknown"
NOT_A_LAND = "Not a land"
NOT_A_BUILDING = "Not a Building"
ONE_FLOOR = "1 Floor"
DEFAULTS = {
    "images": "No Images",
    MAP_LINK: "Unavailable Link",
    "facade": UNKNOWN,
    "property_mortgaged": UNKNOWN,
    "payment_method": UNKNOWN,
    "nearby": UNKNOWN,
}

# Existing warehouses were cleaned using this zoning value to identify buildings. Its capital L means
# it never matches the NOT_A_LAND placeholder. It stays the default so new rows match stored ones.
STORED_BUILDING_ZONING = "Not a Land"

# Maximum size, in 64-bit words, of the bitmap that flags duplicate scrapes.
_MARK_WORDS = 1 << 19


@dataclass(frozen=True)
class PriceBands:
    """Inclusive range of plausible prices for each segment."""

    land: tuple[float, float] = (5_000, 1_000_000)
    other: tuple[float, float] = (10_000, 175_000)

    def bounds(self) -> tuple[Column, Column]:
        """Return the lower and upper price bounds for each row's segment."""
        low, high = (
            when(is_land(), a).otherwise(b) for a, b in zip(self.land, self.other)
        )
        return low, high


def _coordinate_mean_exprs() -> list[Column]:
    return [
        deterministic_mean(axis).alias(f"mean_{axis}") for axis in COORDINATE_COLUMNS
    ]


def coordinate_means(
    df: DataFrame, batch_cols: Sequence[str] = (), count_expr: str = "1"
) -> DataFrame:
    """Compute the mean coordinates per batch and neighborhood.

    Rows with a null city or neighborhood are unrelated to each other, so their means are null.
    ``count`` is the number of rows per group missing a coordinate, weighted by ``count_expr``.
    """
    has_keys = isnotnull("city") & isnotnull("neighborhood")
    missing_count = F.sum(when(_has_missing_coordinate(), expr(count_expr))).alias(
        "count"
    )
    means = df.groupBy(*batch_cols, *NEIGHBORHOOD_KEYS).agg(
        *_coordinate_mean_exprs(), missing_count
    )
    return means.withColumns(
        {f"mean_{a}": when(has_keys, col(f"mean_{a}")) for a in COORDINATE_COLUMNS}
    )


def _has_missing_coordinate() -> Column:
    return isnull("long") | isnull("lat")


def _join_coordinate_means(
    df: DataFrame, means: DataFrame, batch_cols: Sequence[str], row_hash: Column
) -> DataFrame:
    """Join the means to rows missing a coordinate, avoiding skew on large neighborhoods.

    Those rows are salted by ``row_hash``. Complete rows need no mean, so ``row_hash`` is added to
    their join key to distribute them evenly across partitions.
    """
    keyed = df.withColumns(
        {"_spread": row_hash, "_apart": when(~_has_missing_coordinate(), row_hash)}
    )
    lookup_df = means.withColumn("_apart", lit(None).cast("bigint"))
    join_keys = [*batch_cols, *NEIGHBORHOOD_KEYS, "_apart"]
    joined = salted_lookup_join(
        keyed, lookup_df.drop("count"), join_keys, ["_spread"], sizes=lookup_df
    )
    return joined.drop("_spread", "_apart")


def fill_coordinates(
    df: DataFrame,
    means: DataFrame,
    batch_cols: Sequence[str] = (),
    row_tag: Column | None = None,
) -> DataFrame:
    """Impute missing coordinates from ``means`` and flag those rows as ``imputed``.

    See :func:`rejects` for ``row_tag``. It can be omitted if the input is deduplicated.
    """
    row_hash = (
        xxhash64("id", "link", "timestamp") if row_tag is None else xxhash64(row_tag)
    )
    filled = {axis: coalesce(axis, f"mean_{axis}") for axis in COORDINATE_COLUMNS}
    long_imputed, lat_imputed = (
        isnull(axis) & isnotnull(f"mean_{axis}") for axis in COORDINATE_COLUMNS
    )
    return (
        _join_coordinate_means(df, means, batch_cols, row_hash)
        .withColumns({**filled, "imputed": long_imputed | lat_imputed})
        .drop("mean_long", "mean_lat")
    )


def parse_amounts(df: DataFrame) -> DataFrame:
    """Parse the price string and the two area strings into numeric ``price`` and ``area``."""
    amounts = {"price": parse_price(col("price")), "area": parse_area(area_text())}
    return df.withColumns(amounts).drop("land_area", "surface_area")


def fill_building_attributes(
    df: DataFrame, building_zoning: str = NOT_A_LAND
) -> DataFrame:
    """Fill null zoning, then fill null building attributes based on the zoning.

    Attributes default to ``Unknown`` where the zoning is ``building_zoning`` and to
    ``Not a Building`` otherwise. An unknown number of floors defaults to one.
    """
    is_building = col("zoned_for") == building_zoning
    fill_value = when(is_building, UNKNOWN).otherwise(NOT_A_BUILDING)
    return (
        df.fillna({"zoned_for": NOT_A_LAND})
        .withColumns({name: coalesce(name, fill_value) for name in BUILDING_COLUMNS})
        .replace(UNKNOWN, ONE_FLOOR, "number_of_floors")
    )


def _deduplicate_scrapes(scrapes: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate scrapes using a bitmap built from the full-row ``_hash`` of ``duplicates``.

    Only rows whose hash is set in the bitmap are shuffled and compared. Collisions cause false
    positives, which shuffle extra rows but never lose any.
    """
    word_index = f"pmod(_hash >> 6, {_MARK_WORDS})"
    bit_mask = "(1L << int(_hash & 63))"
    bitmap = stage(
        duplicates.groupBy(expr(f"{word_index} _word")).agg(
            expr(f"bit_or({bit_mask}) _marks")
        )
    )
    hashed = scrapes.withColumn("_hash", xxhash64("*"))
    splits = (
        hashed.join(
            broadcast(bitmap),
            expr(f"{word_index} = _word and (_marks & {bit_mask}) != 0"),
            how,
        )
        for how in ("left_anti", "left_semi")
    )
    unique, possible_duplicates = (split.drop("_hash") for split in splits)
    return unique.union(possible_duplicates.distinct())


def _stage_means_and_distinct_scrapes(
    scrapes: DataFrame, batch_cols: Sequence[str]
) -> list[DataFrame]:
    """Return the staged coordinate means and the deduplicated scrapes they are computed from.

    Input small enough to broadcast is shuffled in full, which is cheaper than building a bitmap.
    """
    location_cols = [
        fingerprint(scrapes.columns).alias("_scrape"),
        *batch_cols,
        *NEIGHBORHOOD_KEYS,
        *COORDINATE_COLUMNS,
    ]
    if will_be_broadcast(scrapes):
        return [
            stage(
                coordinate_means(scrapes.select(*location_cols).distinct(), batch_cols)
            ),
            scrapes.distinct(),
        ]
    locations = scrapes.select(*location_cols, xxhash64("*").alias("_hash"))
    locations = stage(locations.groupBy(*locations.columns).count().drop("_scrape"))
    return run_in_parallel(
        scrapes.sparkSession,
        lambda: stage(coordinate_means(locations, batch_cols)),
        lambda: _deduplicate_scrapes(scrapes, locations.filter("count > 1")),
    )


def clean(
    raw: DataFrame,
    price_bands: PriceBands | None = PriceBands(),
    batch_cols: Sequence[str] = ("batch_date",),
    building_zoning: str = STORED_BUILDING_ZONING,
) -> DataFrame:
    """Deduplicate scrapes, impute coordinates, parse amounts, filter by price and fill nulls.

    Batches are cleaned independently in a single pass, so a day's result does not depend on which
    other days are loaded with it. ``price_bands=None`` disables the price filter.

    Order matters: coordinate means are computed after deduplication but before rows are filtered
    by area or price.
    """
    scrapes = raw.drop(*UNUSED_COLUMNS).filter("id is not null and owner is not null")
    # Staging gives the means a known size. They are usually small enough for Spark to broadcast,
    # in which case full rows are shuffled only for deduplication.
    means, deduplicated = _stage_means_and_distinct_scrapes(scrapes, batch_cols)
    imputed = fill_coordinates(deduplicated, means, batch_cols).drop("imputed")
    listings = parse_amounts(imputed).dropna(subset=[*COORDINATE_COLUMNS, "area"])
    if price_bands:
        listings = listings.filter(col("price").between(*price_bands.bounds()))
    return fill_building_attributes(listings.fillna(DEFAULTS), building_zoning)


def rejects(
    raw: DataFrame,
    row_tag: Column,
    price_bands: PriceBands | None = PriceBands(),
    batch_cols: Sequence[str] = ("batch_date",),
) -> DataFrame:
    """Return the raw rows that :func:`clean` drops, with the first failed rule as ``reason``.

    ``row_tag`` must distinguish identical rows and be stable across reads, e.g. source file and
    row position. The row with the lowest tag is kept and the rest are duplicates. It is found by
    aggregation, so even a very large group of duplicates is never shuffled to a single task.
    """
    dedup_cols = [name for name in raw.columns if name not in UNUSED_COLUMNS]
    tagged = raw.withColumns({"_tag": row_tag, "_scrape": fingerprint(dedup_cols)})
    scrapes = stage(
        tagged.filter("id is not null and owner is not null")
        .groupBy("_scrape", *batch_cols, *NEIGHBORHOOD_KEYS, *COORDINATE_COLUMNS)
        .agg(F.min("_tag").alias("_kept_tag"), count("*").alias("count"))
    )
    duplicates = scrapes.filter("count > 1").select("_scrape", "_kept_tag", "count")
    means = coordinate_means(scrapes, batch_cols, "count")
    retained_tags, means = map_in_parallel(raw.sparkSession, stage, [duplicates, means])
    with_means = _join_coordinate_means(tagged, means, batch_cols, xxhash64("_tag"))
    joined = salted_lookup_join(
        with_means,
        retained_tags.drop("count"),
        ["_scrape"],
        ["_tag"],
        sizes=retained_tags,
    )
    missing_long, missing_lat = (
        coalesce(axis, f"mean_{axis}").isNull() for axis in COORDINATE_COLUMNS
    )
    reason = (
        when(isnull("id"), "no_id")
        .when(isnull("owner"), "no_owner")
        .when(col("_tag") != col("_kept_tag"), "repeat")
        .when(missing_long | missing_lat, "no_coordinates")
        .when(parse_area(area_text()).isNull(), "no_area")
    )
    if price_bands:
        price, (low, high) = parse_price(col("price")), price_bands.bounds()
        reason = reason.when(price < low, "price_too_low").when(
            price > high, "price_too_high"
        )
    # The explode blocks predicate pushdown, which would evaluate the rules a second time.
    reason_col = explode(array(reason)).alias("reason")
    return joined.select(*raw.columns, reason_col).filter("reason is not null")


def neighborhood_centroids(raw: DataFrame) -> DataFrame:
    """Compute mean coordinates and activity per non-null neighborhood. Supports streaming."""
    return (
        raw.dropna(subset=list(NEIGHBORHOOD_KEYS))
        .groupBy(*NEIGHBORHOOD_KEYS)
        .agg(
            count("*").alias("scrapes"),
            *_coordinate_mean_exprs(),
            F.max("timestamp").alias("last_seen"),
        )
    )
