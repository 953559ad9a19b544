"""Streaming jobs over scraped listings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from housemill.jobs.load import load_batches
from housemill.operators.cleaning import NEIGHBORHOOD_KEYS, neighborhood_centroids
from housemill.operators.ordering import first_per_key
from housemill.sources.warehouse import Warehouse
from housemill.streaming.landing import Sink


def ingest(raw_df: DataFrame, sink: Sink, warehouse: Warehouse) -> None:
    """Clean each micro-batch and merge it into the warehouse. A day must not span micro-batches.

    The warehouse is the only state. The merge skips existing records, so restarts and
    redelivered days are idempotent.
    """
    sink.run(raw_df, lambda batch_df, _: load_batches(batch_df, warehouse))


def emit_new_ids(raw_df: DataFrame, sink: Sink, facts_df: DataFrame) -> None:
    """Append each listing id not in ``facts_df`` once, in the first micro-batch containing it."""

    def find_new_ids(batch_df: DataFrame) -> DataFrame:
        valid_df = batch_df.filter("id is not null")
        first_seen_df = first_per_key(
            valid_df, ["id"], ["timestamp", "link"], ["link", "timestamp"]
        )
        return first_seen_df.join(facts_df, "id", "left_anti")

    sink.append_once(raw_df.select("id", "link", "timestamp"), find_new_ids, "id")


def track_centroids(raw_df: DataFrame, sink: Sink) -> None:
    """Maintain each neighborhood's running mean coordinates across all scrapes."""
    sink.keep_totals(neighborhood_centroids(raw_df), NEIGHBORHOOD_KEYS)
