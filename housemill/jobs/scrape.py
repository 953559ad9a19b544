"""Scrape jobs that parse stored pages into the CSV files read by the load jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from housemill.operators.pages import (
    Site,
    extract_ads,
    extract_cards,
    find_labels,
    join_cards_to_ads,
    filter_successful_fetches,
    pivot_attributes,
)
from housemill.runtime import ScratchScope, map_in_parallel, stage, run_in_parallel
from housemill.schemas import (
    BIGINT,
    DATE,
    INT,
    LABELS,
    RAW_LISTINGS,
    RECORD_FIELDS,
    RECORD_TYPES,
    column_name,
    make_schema,
)
from housemill.sources.folders import join_path
from housemill.sources.shards import NULL_MARKERS, ShardFolder
from housemill.sources.staging import read_csv, write_csv, write_csv_batches

LINK_COLUMNS = ("id", "link", "price")
RECORDS_PER_SHARD = 1_000

# Every listings file starts with these columns, followed by any labels not in LABELS.
_COLUMNS = ("fetch_id", "position", *RECORD_FIELDS, *map(column_name, LABELS))
_TYPES = {"fetch_id": BIGINT, "position": INT, "crawl_date": DATE, **RECORD_TYPES}
_DAILY_SCHEMA = make_schema((*_COLUMNS, "crawl_date"), **_TYPES)
_SHARD_SCHEMA = make_schema((name for name in _COLUMNS if name != "reviews"), **_TYPES)


def build_label_headers(discovered_labels: Iterable[str]) -> dict[str, str]:
    """Map each label to a unique CSV header, known labels first.

    The header is the label itself, with a numeric suffix on a case-insensitive name collision.
    """
    used_names = {"", "fetch_id", "position", "crawl_date", *RECORD_FIELDS}
    headers = {}
    for label in dict.fromkeys(chain(LABELS, discovered_labels)):
        candidates = chain([label], (f"{label} ({suffix})" for suffix in count(2)))
        headers[label] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(headers[label].lower())
    return headers


def scrape(
    search_pages: DataFrame, detail_pages: DataFrame, site: Site = Site()
) -> tuple[DataFrame, DataFrame]:
    """Parse each page once and return the cards and their records, with one column per label.

    Raises if the pages have more distinct labels than ``site.max_labels``.
    """
    parsed = [
        extract_cards(search_pages, site),
        extract_ads(filter_successful_fetches(detail_pages), site),
    ]
    cards, ads = map_in_parallel(search_pages.sparkSession, stage, parsed)
    headers = build_label_headers(find_labels(ads, site.max_labels))
    return cards, pivot_attributes(join_cards_to_ads(cards, ads), headers)


def write_days(cards: DataFrame, records: DataFrame, folder: str) -> dict[date, int]:
    """Write ``links`` and ``listings`` as CSV by crawl date and return the card count per date.

    A rerun overwrites only the files for the dates in the input.
    """
    links = cards.select(*LINK_COLUMNS, "crawl_date")
    daily_counts, *_ = run_in_parallel(
        cards.sparkSession,
        cards.groupBy("crawl_date").count().collect,
        lambda: write_csv_batches(links, join_path(folder, "links"), "crawl_date"),
        lambda: write_csv_batches(records, join_path(folder, "listings"), "crawl_date"),
    )
    return dict(sorted(daily_counts))


def scrape_daily(
    search_pages: DataFrame, detail_pages: DataFrame, folder: str, site: Site = Site()
) -> dict[date, int]:
    """Parse the pages with :func:`scrape` and write the results with :func:`write_days`."""
    with ScratchScope(search_pages.sparkSession):
        return write_days(*scrape(search_pages, detail_pages, site), folder)


def select_known_labels(records: DataFrame) -> DataFrame:
    """Project :func:`scrape` records onto the columns returned by :func:`read_daily_records`.

    Unlike records read back from CSV, these still distinguish empty strings from nulls.
    """
    label_cols = (col(label).alias(column_name(label)) for label in LABELS)
    return records.select(
        "fetch_id", "position", *RECORD_FIELDS, *label_cols, "crawl_date"
    )


def read_daily_records(
    spark: SparkSession, folder: str, crawl_dates: Iterable[date]
) -> DataFrame:
    """Read the records written by :func:`scrape_daily` for the given dates, known labels only."""
    records = read_csv(spark, join_path(folder, "listings"), _DAILY_SCHEMA)
    return records.filter(col("crawl_date").isin(list(crawl_dates)))


def to_raw_listings(
    records: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Convert daily records to the raw listings schema, with one batch per crawl date."""
    raw = records.withColumnRenamed("crawl_date", "batch_date").select(
        *RAW_LISTINGS.columns
    )
    # Empty strings are already null.
    return raw.replace([marker for marker in null_markers if marker], None)


def scrape_to_shards(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    folder: str,
    site: Site = Site(),
    records_per_shard: int = RECORDS_PER_SHARD,
) -> ShardFolder:
    """Write ``links`` and ``listings`` for all pages as CSV, splitting listings into small shards."""
    with ScratchScope(search_pages.sparkSession):
        cards, records = scrape(search_pages, detail_pages, site)
        shard_records = records.drop("crawl_date", "reviews")
        run_in_parallel(
            cards.sparkSession,
            lambda: write_csv(cards.select(*LINK_COLUMNS), join_path(folder, "links")),
            lambda: write_csv(
                shard_records, join_path(folder, "listings"), records_per_shard
            ),
        )
    return ShardFolder(join_path(folder, "listings"), leading_index=False)


def read_shard_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by :func:`scrape_to_shards`, adding the source ``file_name``."""
    records = read_csv(spark, join_path(folder, "listings"), _SHARD_SCHEMA)
    return records.select("*", "_metadata.file_name")
