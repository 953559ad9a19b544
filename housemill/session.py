"""Build a Spark session with the configuration that the jobs are designed for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins rely on adaptive query execution to choose broadcasts and split skewed partitions
    # based on runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Folds, parameter settings and batches reuse far more plans than the default 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # HotSpot does not JIT-compile methods above this size, which stages over wide rows can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a call site for every column expression dominates planning on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming state on disk, where each micro-batch looks up only its own keys.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it comes from the submit environment."""
    builder = SparkSession.builder.appName("housemill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
