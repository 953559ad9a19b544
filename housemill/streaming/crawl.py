"""Streaming jobs over fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from housemill.operators.crawl import hourly_health
from housemill.operators.joins import union_by_name
from housemill.operators.pages import (
    Site,
    extract_ads,
    extract_cards,
    filter_successful_fetches,
)
from housemill.sources.folders import join_path
from housemill.streaming.landing import Sink, read_deliveries, write_delivery


def track_crawl_health(fetches_df: DataFrame, sink: Sink) -> None:
    """Maintain hourly fetch counts. There is no watermark, so late rows are always counted."""
    sink.keep_totals(hourly_health(fetches_df), ["hour_start"])


def join_cards_with_ads(
    search_pages_df: DataFrame,
    detail_pages_df: DataFrame,
    sink: Sink,
    site: Site = Site(),
) -> None:
    """Join each card to every successful same-day fetch of its ad page and append the matches.

    Either side may arrive first, so parsed pages are stored in a table partitioned by crawl date,
    and each micro-batch reads only the dates it contains. A pair is written by the micro-batch
    that completes it. Unlike a stream-stream join, this never drops late data and can split a
    skewed join key (a hot link).
    """
    join_keys = ["crawl_date", "link"]
    cards_df = extract_cards(search_pages_df, site).select(
        *join_keys, struct("fetch_id", "position", "price").alias("card")
    )
    ads_df = extract_ads(filter_successful_fetches(detail_pages_df), site).select(
        *join_keys, struct("fetch_id", "fetched_at", "id", "title", "owner").alias("ad")
    )
    parsed_path = join_path(sink.folder, "parsed")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_delivery(batch_df, parsed_path, batch_id, "crawl_date")
        parsed_df = read_deliveries(batch_df.sparkSession, parsed_path, batch_df.schema)
        batch_dates = (
            parsed_df.filter(f"delivery = {batch_id}")
            .select("crawl_date")
            .distinct()
            .collect()
        )
        parsed_df = parsed_df.filter(
            col("crawl_date").isin([row.crawl_date for row in batch_dates])
        )

        def select_side(name: str, comparison_op: str) -> DataFrame:
            side_df = parsed_df.filter(
                f"{name} is not null and delivery {comparison_op} {batch_id}"
            )
            return side_df.select(*join_keys, name)

        new_card_pairs_df = select_side("card", "=").join(
            select_side("ad", "<="), join_keys
        )
        new_ad_pairs_df = select_side("card", "<").join(
            select_side("ad", "="), join_keys
        )
        pairs_df = new_card_pairs_df.union(new_ad_pairs_df).selectExpr(
            "card.fetch_id search_fetch_id",
            "card.position",
            "ad.fetch_id detail_fetch_id",
            "link",
            "card.price",
            *(f"ad.{name}" for name in ("fetched_at", "id", "title", "owner")),
        )
        write_delivery(pairs_df, sink.table, batch_id)

    sink.run(union_by_name([cards_df, ads_df]), process_batch)
