"""Queries that clean, validate and profile the raw daily batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from housemill.functions.listings import area_text
from housemill.operators import cleaning, quality, sightings
from housemill.operators.cleaning import (
    COORDINATE_COLUMNS,
    NEIGHBORHOOD_KEYS,
    PriceBands,
)
from housemill.runtime import output_path
from housemill.schemas import BUILDING_COLUMNS, LISTING_VALUES, RAW_LISTINGS
from housemill.sources.tables import read_table, write_table


def _source_row_position() -> Column:
    return struct("_metadata.file_path", "_metadata.row_index")


def clean_listings(
    spark: SparkSession, data_dir: str, price_bands: PriceBands | None = PriceBands()
) -> DataFrame:
    """Apply the full cleaning pipeline to all daily batches."""
    cleaned = cleaning.clean(read_table(spark, data_dir, RAW_LISTINGS), price_bands)
    return cleaned.select("batch_date", "id", *LISTING_VALUES, "reviews")


def quarantine_rejected_listings(
    spark: SparkSession,
    data_dir: str,
    price_bands: PriceBands | None = PriceBands(),
    output: str | None = None,
) -> DataFrame:
    """Write rejected rows to a quarantine table and return each with its first failed rule."""
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    rejected = cleaning.rejects(raw, _source_row_position(), price_bands)
    quarantined = write_table(rejected, output_path(spark, output, "rejects"))
    return quarantined.select(
        "batch_date", "id", "link", "timestamp", "price", "reason"
    )


def parse_price_and_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price and area strings alongside their parsed numeric values."""
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    text_columns = {"price_text": col("price"), "area_text": area_text()}
    parsed = cleaning.parse_amounts(raw.withColumns(text_columns))
    return parsed.select("link", "timestamp", *text_columns, "price", "area")


def impute_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates with the neighborhood mean across all batches."""
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    means = cleaning.coordinate_means(raw)
    imputed = cleaning.fill_coordinates(raw, means, row_tag=_source_row_position())
    return imputed.select(
        "link", "timestamp", *NEIGHBORHOOD_KEYS, *COORDINATE_COLUMNS, "imputed"
    )


def fill_building_defaults(
    spark: SparkSession, data_dir: str, building_zoning: str = cleaning.NOT_A_LAND
) -> DataFrame:
    """Fill null building attributes, using separate defaults for buildings and land."""
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    filled = cleaning.fill_building_attributes(raw, building_zoning)
    return filled.select("link", "timestamp", "zoned_for", *BUILDING_COLUMNS)


def check_map_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each row's coordinates match its map link, or are swapped or missing."""
    checked = quality.compare_with_map_link(read_table(spark, data_dir, RAW_LISTINGS))
    return checked.select(
        "link", "timestamp", *COORDINATE_COLUMNS, "link_long", "link_lat", "verdict"
    )


def validate_load_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped values that exceed the warehouse column length limits."""
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    return quality.length_violations(raw, "batch_date", "id", "timestamp")


def earliest_scrape_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest scrape and the observation counts for each listing."""
    return sightings.get_earliest_scrapes(read_table(spark, data_dir, RAW_LISTINGS))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's asking price history as SCD Type 2 validity periods."""
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    return sightings.price_periods(sightings.get_price_observations(raw))


def profile_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls per batch and column. A spike indicates that the source site has changed."""
    return quality.null_profile(read_table(spark, data_dir, RAW_LISTINGS))


def approx_dimension_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct counts of listings, sellers, locations and timestamps by day."""
    return quality.distinct_growth(read_table(spark, data_dir, RAW_LISTINGS))
