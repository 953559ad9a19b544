"""Queries over stored pages and scraped files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from housemill.jobs import scrape
from housemill.operators import crawl
from housemill.operators.pages import (
    Site,
    explode_attributes,
    extract_ads,
    extract_cards,
    profile_labels,
)
from housemill.runtime import checkpoint, output_path, new_scratch_path
from housemill.schemas import (
    DETAIL_PAGES,
    LISTING_FILES,
    MAP_LINK,
    RAW_LISTINGS,
    SEARCH_PAGES,
    UNUSED_COLUMNS,
)
from housemill.sources import shards, staging
from housemill.sources.tables import read_table

_CARD_FIELDS = ("link", "price", "timestamp")
_AD_FIELDS = ("id", "title", "images", "description", "owner")
_ALL_AD_FIELDS = (*_AD_FIELDS, "reviews", "owner_link", MAP_LINK, "lat", "long")


def read_stored_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the fetched search pages and detail pages."""
    return read_table(spark, data_dir, SEARCH_PAGES), read_table(
        spark, data_dir, DETAIL_PAGES
    )


def unpack_archived_shards(spark: SparkSession, data_dir: str) -> shards.ShardFolder:
    """Unpack the archived CSV shards into a scratch directory."""
    archive = read_table(spark, data_dir, LISTING_FILES)
    return shards.unpack_shards(archive, new_scratch_path(spark, "shards"))


def extract_search_links(
    spark: SparkSession, data_dir: str, site: Site = Site(), output: str | None = None
) -> DataFrame:
    """Extract the id, link and price text of each search result card, and also write them as CSV."""
    pages = read_table(spark, data_dir, SEARCH_PAGES)
    cards = checkpoint(extract_cards(pages, site).drop("fetched_at"))
    staging.write_csv(
        cards.select(*scrape.LINK_COLUMNS), output_path(spark, output, "links")
    )
    return cards


def extract_listing_pages(
    spark: SparkSession, data_dir: str, site: Site = Site()
) -> DataFrame:
    """Extract the fixed fields, images and coordinates from each fetched detail page."""
    ads = extract_ads(read_table(spark, data_dir, DETAIL_PAGES), site)
    return ads.select("fetch_id", "link", *_ALL_AD_FIELDS)


def extract_listing_attributes(
    spark: SparkSession, data_dir: str, site: Site = Site()
) -> DataFrame:
    """Extract every label-value pair from the attribute lists on the detail pages."""
    ads = extract_ads(read_table(spark, data_dir, DETAIL_PAGES), site)
    return explode_attributes(ads).drop("crawl_date")


def profile_attribute_labels(
    spark: SparkSession, data_dir: str, site: Site = Site()
) -> DataFrame:
    """Profile the attribute labels on the detail pages and report column name collisions."""
    ads = extract_ads(read_table(spark, data_dir, DETAIL_PAGES), site)
    return profile_labels(explode_attributes(ads))


def plan_search_pages(
    spark: SparkSession, data_dir: str, pages: int = crawl.DAILY_PAGES
) -> DataFrame:
    """List the search pages expected in each daily crawl and whether they were fetched."""
    return crawl.search_page_plan(read_table(spark, data_dir, SEARCH_PAGES), pages)


def pending_detail_fetches(
    spark: SparkSession, data_dir: str, site: Site = Site()
) -> DataFrame:
    """Return the detail pages that an interrupted or blocked crawl still has to fetch."""
    search_pages, detail_pages = read_stored_pages(spark, data_dir)
    return crawl.pending_fetches(extract_cards(search_pages, site), detail_pages)


def daily_scrape_to_csv(
    spark: SparkSession, data_dir: str, site: Site = Site(), output: str | None = None
) -> DataFrame:
    """Scrape the stored pages into one CSV directory per day, and return the main fields."""
    cards, records = scrape.scrape(*read_stored_pages(spark, data_dir), site)
    scrape.write_days(cards, records, output or new_scratch_path(spark, "staging"))
    labels = (
        "city",
        "neighborhood",
        "subcategory",
        "land_area",
        "surface_area",
        "furnished",
    )
    return scrape.select_known_labels(records).select(
        "fetch_id", "position", "crawl_date", *_CARD_FIELDS, *_ALL_AD_FIELDS, *labels
    )


def initial_scrape_to_shards(
    spark: SparkSession, data_dir: str, site: Site = Site(), output: str | None = None
) -> DataFrame:
    """Scrape all stored pages into CSV shards of 1,000 records, and read the main fields back."""
    folder = output or new_scratch_path(spark, "shards")
    scrape.scrape_to_shards(*read_stored_pages(spark, data_dir), folder, site)
    output_columns = (*_CARD_FIELDS, *_AD_FIELDS, "lat", "long", "city", "subcategory")
    records = scrape.read_shard_records(spark, folder)
    return records.select("fetch_id", "position", "file_name", *output_columns)


def read_listing_shards(
    spark: SparkSession, data_dir: str, null_words: Sequence[str] = shards.NULL_MARKERS
) -> DataFrame:
    """Read all archived CSV shards, mapping columns by each file's own header."""
    folder = unpack_archived_shards(spark, data_dir)
    records = shards.read_shards(spark, folder, null_words=null_words)
    return records.select(shards.unpacked_file_id().alias("file_id"), "*").drop(
        "file_path"
    )


def stage_listings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the daily batches as CSV files and read them back as the load job would."""
    folder = output or new_scratch_path(spark, "staging")
    staging.write_csv_batches(
        read_table(spark, data_dir, RAW_LISTINGS), folder, "batch_date"
    )
    return staging.read_csv(spark, folder, RAW_LISTINGS.schema).drop(*UNUSED_COLUMNS)
