"""Daily incremental job that loads and logs each unprocessed crawl date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from housemill.jobs import load
from housemill.operators.merge import table_sizes
from housemill.operators.pages import Site, filter_by_crawl_date
from housemill.schemas import (
    BIGINT,
    DATE,
    DATES,
    DETAILS,
    FACT,
    LOCATION,
    PROPERTY,
    make_schema,
)
from housemill.sources.folders import join_path
from housemill.sources.settings import read_json, write_json
from housemill.sources.tables import read_if_present, create_small_df
from housemill.sources.versions import find_latest_version, new_version
from housemill.sources.warehouse import Warehouse

_NEW_ROW_COLUMNS = {
    "new_details": DETAILS,
    "new_locations": LOCATION,
    "new_dates": DATES,
    "new_properties": PROPERTY,
    "new_facts": FACT,
}
_METRIC_COLUMNS = ("cards", "cleaned", "quarantined", *_NEW_ROW_COLUMNS, "facts_after")
_DAY_LOG_SCHEMA = make_schema(
    ("crawl_date", *_METRIC_COLUMNS),
    crawl_date=DATE,
    **dict.fromkeys(_METRIC_COLUMNS, BIGINT),
)


def _day_log_path(staging_folder: str) -> str:
    return join_path(staging_folder, "loaded_days.parquet")


def read_day_log(warehouse: Warehouse, staging_folder: str) -> DataFrame:
    """Read a staging folder's load log, with one row of metrics per loaded crawl date."""
    return read_if_present(
        warehouse.spark, _day_log_path(staging_folder), _DAY_LOG_SCHEMA
    )


def _sizes(warehouse: Warehouse) -> dict[str, int]:
    return dict(table_sizes(warehouse.tables()).collect())


def _checkpoint_row_counts(
    warehouse: Warehouse, staging_folder: str, crawl_date: date
) -> dict[str, int]:
    """Return table row counts from before a date's load, checkpointed for reuse on restart."""
    spark = warehouse.spark
    checkpoint_dir = join_path(staging_folder, "begun_days")
    latest_path = find_latest_version(spark, checkpoint_dir)
    checkpoint = read_json(spark, latest_path) if latest_path else {}
    if checkpoint.get("day") != crawl_date.isoformat():
        checkpoint = {"day": crawl_date.isoformat(), "sizes": _sizes(warehouse)}
        with new_version(spark, checkpoint_dir) as version_path:
            write_json(spark, checkpoint, version_path)
    return checkpoint["sizes"]


def run_due_days(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    staging_folder: str,
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
    site: Site = Site(),
    retry_delay: float = 0.0,
) -> DataFrame:
    """Scrape and load each unlogged date from ``first`` to ``last`` in order, and return the log.

    A date is logged only after its load succeeds, so an interrupted load is retried on the next run.
    New rows are counted from the first attempt's checkpoint, so metrics match an uninterrupted run.
    """
    crawl_dates = filter_by_crawl_date(search_pages, first, last).select("crawl_date")
    pending_dates = crawl_dates.subtract(
        read_day_log(warehouse, staging_folder).select("crawl_date")
    )
    for (crawl_date,) in sorted(pending_dates.collect()):
        counts_before = _checkpoint_row_counts(warehouse, staging_folder, crawl_date)
        card_count, load_result = load.run_daily(
            search_pages,
            detail_pages,
            staging_folder,
            warehouse,
            crawl_date,
            crawl_date,
            site,
            retry_delay,
        )
        # Use table row counts to include rows written by a failed attempt before the retry.
        counts_after = _sizes(warehouse)
        log_entry = {
            "crawl_date": crawl_date,
            "cards": card_count,
            "cleaned": load_result.cleaned,
            "quarantined": load_result.quarantined,
            **{
                name: counts_after[table.name] - counts_before[table.name]
                for name, table in _NEW_ROW_COLUMNS.items()
            },
            "facts_after": counts_after[FACT.name],
        }
        log_entry_df = create_small_df(warehouse.spark, [log_entry], _DAY_LOG_SCHEMA)
        log_entry_df.write.mode("append").parquet(_day_log_path(staging_folder))
    return read_day_log(warehouse, staging_folder)
