"""Market reports built from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from housemill.operators import market
from housemill.operators.star import FLAT_COLUMNS, flatten
from housemill.runtime import output_path
from housemill.sources.tables import write_table
from housemill.sources.warehouse import Warehouse


def _read_flat_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return flatten(Warehouse(spark, data_dir).tables(), columns)


def export_dashboard_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the warehouse as a single denormalised table for reporting tools."""
    listings = _read_flat_listings(spark, data_dir, *FLAT_COLUMNS)
    return write_table(listings, output_path(spark, output, "dashboard"))


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and prices for each chart on the market dashboard."""
    columns = (
        "price",
        "area",
        "timestamp",
        "neighborhood",
        *market.DASHBOARD_BREAKDOWNS,
    )
    return market.dashboard_panels(_read_flat_listings(spark, data_dir, *columns))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts and prices by city and subcategory, with city subtotals and a grand total."""
    return market.market_rollup(
        _read_flat_listings(spark, data_dir, "city", "subcategory", "price", "area")
    )


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly median price per square metre by city and segment."""
    columns = ("timestamp", "city", "subcategory", "price", "area")
    return market.monthly_trend(_read_flat_listings(spark, data_dir, *columns))


def neighborhood_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price per square metre with that of similar nearby listings."""
    columns = ("id", "city", "neighborhood", "subcategory", "price", "area")
    return market.peer_positions(_read_flat_listings(spark, data_dir, *columns))


def top_sellers_per_city(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top sellers by listing count in each city, with their market share."""
    return market.top_sellers(
        _read_flat_listings(spark, data_dir, "city", "owner_link", "price"), count
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per segment and city, for setting the price bands."""
    return market.price_quantiles(
        _read_flat_listings(spark, data_dir, "city", "subcategory", "price")
    )
