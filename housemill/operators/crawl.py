"""Reports on crawl progress, pending fetches and fetch health."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    regexp_replace,
    sequence,
    struct,
    when,
)

from housemill.functions.calendar import hour_start
from housemill.operators.pages import HTTP_BLOCKED, HTTP_OK

# Number of newest result pages to crawl each day, and the delay before retrying a blocked fetch.
DAILY_PAGES = 35
BLOCKED_RETRY_DELAY = timedelta(hours=1)


def search_page_plan(search_pages: DataFrame, pages: int = DAILY_PAGES) -> DataFrame:
    """Expand each day's searches into paginated URLs with attempt counts and completion status."""
    search_url = regexp_replace("url", r"&page=[0-9]+\z", "").alias("search")
    planned = (
        search_pages.select("crawl_date", search_url)
        .distinct()
        .withColumn("page", explode(sequence(lit(1), lit(pages), lit(1))))
        .withColumn("url", concat("search", lit("&page="), col("page").cast("string")))
    )
    succeeded = (col("status") == HTTP_OK) & isnotnull("html")
    fetch_stats = search_pages.groupBy("crawl_date", "url").agg(
        count("*").alias("attempts"), bool_or(succeeded).alias("done")
    )
    return (
        planned.join(fetch_stats, ["crawl_date", "url"], "left")
        .fillna({"attempts": 0, "done": False})
        .select("crawl_date", "search", "page", "url", "attempts", "done")
    )


def pending_fetches(
    cards: DataFrame,
    detail_pages: DataFrame,
    retry_delay: timedelta = BLOCKED_RETRY_DELAY,
) -> DataFrame:
    """Return each day's links not yet fetched successfully, with a retry time for blocked ones."""
    join_keys = ["crawl_date", "link"]
    discovered_links = cards.groupBy(*join_keys).agg(count("*").alias("cards"))
    fetch_stats = (
        detail_pages.withColumnRenamed("url", "link")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("attempts"),
            bool_or(col("status") == HTTP_OK).alias("done"),
            F.max(struct("fetched_at", "fetch_id", "status")).alias("last"),
        )
    )
    status = col("last.status")
    retry_at = when(status == HTTP_BLOCKED, col("last.fetched_at") + retry_delay)
    return (
        discovered_links.join(fetch_stats, join_keys, "left")
        .fillna({"attempts": 0, "done": False})
        .filter("not done")
        .select(
            *join_keys,
            "cards",
            "attempts",
            status.alias("last_status"),
            retry_at.alias("retry_at"),
        )
    )


def hourly_health(fetches: DataFrame) -> DataFrame:
    """Count successful, blocked and failed fetches per clock hour. Supports streaming."""
    status = col("status")
    succeeded = status.eqNullSafe(HTTP_OK)
    blocked = status.eqNullSafe(HTTP_BLOCKED)
    return fetches.groupBy(hour_start(col("fetched_at")).alias("hour_start")).agg(
        count("*").alias("fetches"),
        count_if(succeeded).alias("succeeded"),
        count_if(blocked).alias("blocked"),
        count_if(~succeeded & ~blocked).alias("failed"),
    )
