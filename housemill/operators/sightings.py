"""Derives listing history from repeated scrapes, which the insert-only warehouse does not keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from housemill.functions.aggregates import first_by
from housemill.functions.parsing import parse_price
from housemill.operators.ordering import with_group_window_stats, partition_by_range
from housemill.runtime import stage


def get_earliest_scrapes(raw: DataFrame) -> DataFrame:
    """Return each listing's earliest scrape, with its scrape counts and last-seen timestamp."""
    columns = ["batch_date", "price", "title", "owner"]
    observations = (
        raw.filter("id is not null")
        .groupBy("id", "timestamp")
        .agg(
            first_by(struct(*columns), columns).alias("first"),
            count("*").alias("scrapes"),
        )
    )
    listings = observations.groupBy("id").agg(
        F.min("timestamp").alias("timestamp"),
        min_by("first", "timestamp").alias("first"),
        F.sum("scrapes").alias("scrapes"),
        count("*").alias("sightings"),
        F.max("timestamp").alias("last_seen"),
    )
    return listings.select(
        "id", "timestamp", "first.*", "scrapes", "sightings", "last_seen"
    )


def get_price_observations(raw: DataFrame) -> DataFrame:
    """Return ``id``, ``timestamp`` and ``price`` of scrapes with an id and a positive price."""
    prices = raw.select("id", "timestamp", parse_price(col("price")).alias("price"))
    return prices.filter("id is not null and price > 0")


def price_periods(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per listing and run of consecutive equal prices."""
    deduplicated = observations.groupBy("id", "timestamp").agg(
        F.max("price").alias("price")
    )
    partitioned = partition_by_range(deduplicated, ["id"], "timestamp")
    changes = (
        with_group_window_stats(partitioned, ["id"], "timestamp", carry=col("price"))
        .filter("price is distinct from previous")
        .drop("following")
        .withColumnsRenamed(
            {"previous": "previous_price", "before": "start", "total": "seen"}
        )
        .transform(stage)
    )
    periods = with_group_window_stats(
        changes, ["id"], "timestamp", carry=struct("timestamp", "start")
    )
    return periods.select(
        "id",
        (col("before") + 1).cast("int").alias("version"),
        "price",
        "previous_price",
        col("timestamp").alias("valid_from"),
        col("following.timestamp").alias("valid_to"),
        (coalesce("following.start", "seen") - col("start")).alias("sightings"),
    )


def upsert_latest_prices(current: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert each listing's latest observation into a table of ``id``, ``price`` and ``as_of``.

    An observation is applied only if it is later than ``as_of``, so late-arriving and duplicate
    rows have no effect. Each row also includes its ``old_price`` and the ``action`` taken.
    """
    latest = observations.groupBy("id").agg(
        F.max(struct("timestamp", "price")).alias("newest")
    )
    joined = current.withColumn("known", lit(True)).join(latest, "id", "full")
    observed_at = col("newest.timestamp")
    observed_price = col("newest.price")
    is_newer = isnotnull("newest") & (isnull("as_of") | (observed_at > col("as_of")))
    action = (
        when(isnull("known"), "inserted")
        .when(is_newer & (observed_price == col("price")), "confirmed")
        .when(is_newer, "updated")
        .otherwise("unchanged")
    )
    return joined.select(
        "id",
        when(is_newer, observed_price).otherwise(col("price")).alias("price"),
        when(is_newer, observed_at).otherwise(col("as_of")).alias("as_of"),
        col("price").alias("old_price"),
        action.alias("action"),
    )
