"""Queries that build dimensions and load the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from housemill.jobs import daily, load
from housemill.jobs.scrape import scrape_to_shards
from housemill.operators import dimensions
from housemill.operators.cleaning import COORDINATE_COLUMNS, DEFAULTS, clean
from housemill.operators.joins import union_by_name
from housemill.operators.merge import (
    StoredKeys,
    plan_merge,
    stage_listings,
    table_sizes,
)
from housemill.operators.star import flatten
from housemill.operators.upkeep import compare_states
from housemill.plans.scraping import read_stored_pages, unpack_archived_shards
from housemill.pricing.features import PROPERTY_FEATURES
from housemill.runtime import ScratchScope, checkpoint, new_scratch_path, stage
from housemill.schemas import (
    DATES,
    DETAILS,
    DIMENSIONS,
    FACT,
    LISTING_VALUES,
    LOCATION,
    RAW_LISTINGS,
    TableSpec,
)
from housemill.sources.tables import read_table
from housemill.sources.warehouse import Warehouse

_FACT_FOREIGN_KEYS = ("property_id", "location_id", "date_id")


def get_added_facts(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return fact rows in ``after`` but not ``before``, with their keys and dimension values."""
    tables = after.tables()
    new_facts = tables[FACT].join(before.table(FACT), "id", "left_anti")
    return flatten(
        {**tables, FACT: new_facts}, ["id", *_FACT_FOREIGN_KEYS, *LISTING_VALUES]
    )


def raw_to_property_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings, build the star schema and return property model training data."""
    listings = stage_listings(clean(read_table(spark, data_dir, RAW_LISTINGS)))
    feature_columns = PROPERTY_FEATURES.columns
    merge_plan = plan_merge(listings, StoredKeys.none(spark), tie_break=feature_columns)
    return PROPERTY_FEATURES.rows(merge_plan.additions).select(
        "id", "price", *feature_columns
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate a copy of the warehouse, and describe the resulting tables."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    warehouse.create()
    return warehouse.describe()


def initial_warehouse_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived CSV shards into a new warehouse and return its listings."""
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    load.load_shards(unpack_archived_shards(spark, data_dir), warehouse)
    return flatten(warehouse.tables(), ["id", *_FACT_FOREIGN_KEYS, *LISTING_VALUES])


def initial_pages_to_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the initial load: parse stored pages into CSV shards and populate a new warehouse."""
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    shards = scrape_to_shards(
        *read_stored_pages(spark, data_dir), new_scratch_path(spark, "shards")
    )
    load.load_shards(shards, warehouse)
    return flatten(warehouse.tables(), ["id", *_FACT_FOREIGN_KEYS, *LISTING_VALUES])


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily batches into the warehouse and return all listings, flagging new ones."""
    original = Warehouse(spark, data_dir)
    warehouse = original.working_copy()
    load.load_batches(read_table(spark, data_dir, RAW_LISTINGS), warehouse)
    existing_ids = original.table(FACT).select("id", lit(False).alias("is_new"))
    tables = warehouse.tables()
    facts = tables[FACT].join(existing_ids, "id", "left").fillna({"is_new": True})
    return flatten(
        {**tables, FACT: facts}, ["id", "is_new", *_FACT_FOREIGN_KEYS, *LISTING_VALUES]
    )


def daily_pages_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from stored pages to the warehouse and return inserted listings."""
    original = Warehouse(spark, data_dir)
    warehouse = original.working_copy()
    load.run_daily(
        *read_stored_pages(spark, data_dir),
        new_scratch_path(spark, "staging"),
        warehouse,
    )
    return get_added_facts(original, warehouse)


def run_due_crawl_days(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Scrape and load the stored pages one crawl day at a time, and return the run log."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    staging_dir = new_scratch_path(spark, "staging")
    return daily.run_due_days(
        *read_stored_pages(spark, data_dir), staging_dir, warehouse, first, last
    )


def backfill_daily_batches(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Backfill missed daily batches and report inserted row counts per day and table."""
    warehouse = Warehouse(spark, data_dir).working_copy()
    return load.backfill(
        read_table(spark, data_dir, RAW_LISTINGS), warehouse, first, last
    )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, stop_after: TableSpec = DATES
) -> DataFrame:
    """Simulate recovery: interrupt, restart and replay a load, counting rows after each step."""
    original = Warehouse(spark, data_dir)
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    warehouse = original.working_copy()
    row_counts = []

    def record_row_counts(column_name: str) -> None:
        row_counts.append(
            checkpoint(table_sizes(warehouse.tables()).toDF("table_name", column_name))
        )

    record_row_counts("rows_before")
    with ScratchScope(spark):
        _, merge_plan = load.plan_batches(raw, warehouse)
        for table in load.append_tables(merge_plan, warehouse):
            if table == stop_after:
                break
    record_row_counts("rows_at_stop")
    load.load_batches(raw, warehouse)
    record_row_counts("rows_after")
    load.load_batches(raw, warehouse)
    record_row_counts("rows_after_replay")
    metrics = union_by_name(
        [*row_counts, compare_states(original.tables(), warehouse.tables())]
    ).fillna(0)
    return metrics.groupBy("table_name").sum().toDF(*metrics.columns)


def build_details_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct combinations of the detail columns, keyed in first-seen order."""
    return dimensions.build_dimension(
        read_table(spark, data_dir, RAW_LISTINGS), DETAILS
    )


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct scrape timestamps with consecutive surrogate keys and calendar fields."""
    return dimensions.date_dimension(read_table(spark, data_dir, RAW_LISTINGS))


def append_new_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scraped locations missing from the location dimension, and return them."""
    locations = read_table(spark, data_dir, RAW_LISTINGS).dropna(
        subset=list(COORDINATE_COLUMNS)
    )
    warehouse = Warehouse(spark, data_dir).working_copy(LOCATION)
    return load.extend_dimension(locations.fillna(DEFAULTS), LOCATION, warehouse)


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up surrogate keys for each cleaned row, leaving null where no dimension row exists."""
    output_columns = ["batch_date", "id", "timestamp", "price"]
    with_natural_keys = dimensions.with_identities(
        clean(read_table(spark, data_dir, RAW_LISTINGS))
    )
    natural_key_columns = map(dimensions.identity_name, DIMENSIONS)
    row_id = monotonically_increasing_id().alias("_row")
    listings = stage(
        with_natural_keys.select(*output_columns, *natural_key_columns, row_id)
    )
    tables = Warehouse(spark, data_dir).tables()
    key_lookups = {
        dimension: dimensions.stored_keys(tables, dimension) for dimension in DIMENSIONS
    }
    return dimensions.resolve_surrogate_keys(listings, key_lookups).select(
        *output_columns, "details_id", *_FACT_FOREIGN_KEYS
    )
