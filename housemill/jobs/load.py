"""Warehouse load jobs: the one-off full load, the daily merge and the backfill.

Parquet has no multi-table transactions, so a load computes and validates all new rows first and
then appends dimensions before facts. If it fails partway, the tables remain consistent, and a
rerun skips the rows already written and appends only the rest.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from housemill.jobs.key_index import KeyIndex
from housemill.jobs.scrape import to_raw_listings, read_daily_records, scrape_daily
from housemill.operators.cleaning import PriceBands, clean
from housemill.operators.constraints import validate_key_constraints
from housemill.operators.dimensions import build_dimension
from housemill.operators.merge import (
    MergePlan,
    StoredKeys,
    daily_additions,
    plan_merge,
    stage_listings,
)
from housemill.operators.pages import Site, filter_by_crawl_date
from housemill.operators.quality import is_too_long
from housemill.runtime import (
    ScratchScope,
    checkpoint,
    map_in_parallel,
    stage,
    run_in_parallel,
    with_retries,
)
from housemill.schemas import LISTING_VALUES, WAREHOUSE_TABLES, TableSpec
from housemill.sources.folders import join_path
from housemill.sources.shards import ShardFolder, read_shards
from housemill.sources.tables import read_if_present
from housemill.sources.warehouse import Tables, Warehouse, empty_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Row counts for a load: cleaned rows, those quarantined as too long, and inserts per table."""

    cleaned: int
    quarantined: int
    counts: Mapping[TableSpec, int]


def quarantine_path(warehouse: Warehouse) -> str:
    """Return the path of the quarantine table for cleaned listings that are too long to load."""
    return join_path(warehouse.location, "too_long_listings.parquet")


def _quarantine(listings: DataFrame, warehouse: Warehouse) -> None:
    path = quarantine_path(warehouse)
    rows = listings.select("batch_date", "id", *LISTING_VALUES)
    new_rows = checkpoint(
        rows.subtract(read_if_present(warehouse.spark, path, rows.schema))
    )
    if not new_rows.isEmpty():
        new_rows.write.mode("append").parquet(path)


def _clean_and_stage(raw: DataFrame, price_bands: PriceBands | None) -> DataFrame:
    return stage_listings(clean(raw, price_bands).withColumn("too_long", is_too_long()))


def _plan_load(
    listings: DataFrame,
    existing_tables: Tables,
    existing_keys: StoredKeys,
    warehouse: Warehouse,
) -> MergePlan:
    """Quarantine oversized listings, plan the merge of the rest and validate key constraints."""
    plan, _ = run_in_parallel(
        warehouse.spark,
        lambda: plan_merge(listings.filter("not too_long"), existing_keys),
        lambda: _quarantine(listings.filter("too_long"), warehouse),
    )
    # Staging guarantees that the rows validated are exactly the rows written. It also makes the
    # write a plain copy, which narrows the window for a partial load.
    inserts = {table: df for table, df in plan.additions.items() if plan.counts[table]}
    staged = dict(
        zip(inserts, map_in_parallel(warehouse.spark, stage, inserts.values()))
    )
    if staged:
        validate_key_constraints(staged, existing_tables)
    return replace(plan, additions={**empty_tables(warehouse.spark), **staged})


def load_shards(shards: ShardFolder, warehouse: Warehouse) -> Mapping[TableSpec, int]:
    """Overwrite the warehouse from a folder of CSV shards and return each table's row count.

    Listings are cleaned as a single batch, without price bands. Newly created, empty tables are
    written in place, parents first, because a failure cannot lose any existing data.
    """
    with ScratchScope(warehouse.spark):
        records = stage(
            read_shards(warehouse.spark, shards).drop("file_path", "row_no")
        )
        raw = records.withColumn("batch_date", lit(None).cast("date"))
        empty_state = empty_tables(warehouse.spark), StoredKeys.none(warehouse.spark)
        plan = _plan_load(_clean_and_stage(raw, None), *empty_state, warehouse)
        if warehouse.is_blank():
            for table in WAREHOUSE_TABLES:
                warehouse.append(table, plan.additions[table])
        else:
            warehouse.replace(plan.additions)
        return plan.counts


def plan_batches(
    raw: DataFrame, warehouse: Warehouse, price_bands: PriceBands | None = PriceBands()
) -> tuple[DataFrame, MergePlan]:
    """Return the cleaned daily batches and their merge plan against the current warehouse."""
    listings, existing_keys = run_in_parallel(
        warehouse.spark,
        lambda: _clean_and_stage(raw, price_bands),
        lambda: KeyIndex.open(warehouse).keys(),
    )
    return listings, _plan_load(listings, warehouse.tables(), existing_keys, warehouse)


def append_tables(plan: MergePlan, warehouse: Warehouse) -> Iterator[TableSpec]:
    """Append the planned rows, yielding each table when done. Empty appends are skipped."""
    for table in WAREHOUSE_TABLES:
        if plan.counts[table]:
            warehouse.append(table, plan.additions[table])
        yield table
    KeyIndex.last_written(warehouse).record(plan)


def _write_merge(plan: MergePlan, warehouse: Warehouse) -> None:
    for table in append_tables(plan, warehouse):
        log.info("%s: %d new rows", table.name, plan.counts[table])


def load_batches(
    raw: DataFrame, warehouse: Warehouse, price_bands: PriceBands | None = PriceBands()
) -> LoadResult:
    """Clean daily batches and insert their new dimension rows and listing ids into the warehouse."""
    with ScratchScope(warehouse.spark):
        listings, plan = plan_batches(raw, warehouse, price_bands)
        counts_df = listings.selectExpr("count(*)", "count_if(too_long)")
        (row_counts,), _ = run_in_parallel(
            warehouse.spark, counts_df.collect, lambda: _write_merge(plan, warehouse)
        )
        return LoadResult(*row_counts, plan.counts)


def backfill(
    raw: DataFrame,
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Load the batches from ``first`` to ``last`` and report the inserts per day and table."""
    if first:
        raw = raw.filter(col("batch_date") >= first)
    if last:
        raw = raw.filter(col("batch_date") <= last)
    existing_tables = warehouse.tables()
    batch_dates = raw.select("batch_date").distinct()
    with ScratchScope(warehouse.spark) as scope:
        _, plan = plan_batches(raw, warehouse)
        _write_merge(plan, warehouse)
        return scope.result(daily_additions(plan, batch_dates, existing_tables))


def run_daily(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    staging_folder: str,
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
    site: Site = Site(),
    retry_pause: float = 0.0,
) -> tuple[int, LoadResult]:
    """Scrape the pages crawled from ``first`` to ``last`` into staging files, then load them.

    The load starts only after the scrape succeeds. Each step is retried once, which is safe
    because both are idempotent: the scrape overwrites its files and the load skips rows already
    written. Returns the number of listing cards and the load result.
    """
    pages = [
        filter_by_crawl_date(df, first, last) for df in (search_pages, detail_pages)
    ]

    def run_scrape() -> dict[date, int]:
        return scrape_daily(*pages, staging_folder, site)

    def run_load() -> LoadResult:
        records = read_daily_records(
            warehouse.spark, staging_folder, card_counts_by_date
        )
        return load_batches(to_raw_listings(records), warehouse)

    card_counts_by_date = with_retries(run_scrape, pause=retry_pause)
    return sum(card_counts_by_date.values()), with_retries(run_load, pause=retry_pause)


def extend_dimension(
    listings: DataFrame, dimension: TableSpec, warehouse: Warehouse
) -> DataFrame:
    """Append and return a dimension's missing rows, with keys assigned in first-seen order."""
    existing_rows = warehouse.table(dimension)
    new_rows = build_dimension(listings, dimension, existing_rows).drop("first_seen")
    if not new_rows.isEmpty():
        warehouse.append(dimension, new_rows)
    return new_rows
