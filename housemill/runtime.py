"""Shared utilities for multi-step jobs: durable scratch space, parallel actions and retries."""

from __future__ import annotations

import logging
import math
import tempfile
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from housemill.sources.folders import join_path, resolve_hadoop_path, get_file_size

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_ACTIONS = 8

_TASK_BYTES = 128 << 20
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 250_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths of the staged tables that the innermost active ScratchScope deletes on exit.
_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)

# Per-session stack of shuffle cleanup settings saved by active scopes. It is shared across
# threads, so the last scope to exit restores the value saved by the first.
_previous_settings: defaultdict[SparkSession, list[str]] = defaultdict(list)
_settings_lock = threading.Lock()

log = logging.getLogger(__name__)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="housemill-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return join_path(
        get_shared_folder(spark), "housemill", f"{purpose}-{uuid.uuid4().hex}"
    )


def output_path(spark: SparkSession, folder: str | None, name: str) -> str:
    """Return the path for output ``name``, under ``folder`` if given or else in scratch space.

    Overwriting this path does not affect anything else in the folder.
    """
    return join_path(folder, name) if folder else new_scratch_path(spark, name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to durable storage, preserving its partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a scratch table in the shared folder.

    The table is deleted when the enclosing :class:`ScratchScope` exits, or with the application
    if there is none. Unlike a checkpoint, it supports column pruning and lets Spark plan later
    joins from the table's actual size.
    """
    return _stage_in_scope(_scoped_tables.get(), rows)


def _stage_in_scope(scope: list[str] | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    if scope is not None:
        scope.append(folder)
    rows.write.parquet(folder)
    if scope is None:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


class ScratchScope:
    """A context manager that cleans up the scratch space used within it.

    Tables staged in the scope are deleted on exit, even on failure, and each action's shuffle
    files are removed as soon as it completes. Use :meth:`result` for data that must outlive it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> ScratchScope:
        self._outer, self._tables = _scoped_tables.get(), []
        _scoped_tables.set(self._tables)
        with _settings_lock:
            _previous_settings[self._spark].append(
                self._spark.conf.get(_SHUFFLE_CLEANUP_KEY)
            )
            self._spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        return self

    def result(self, rows: DataFrame) -> DataFrame:
        """Stage a DataFrame in the enclosing scope, if any, so that it outlives this one."""
        return _stage_in_scope(self._outer, rows)

    def __exit__(self, *exc_info: object) -> None:
        _scoped_tables.set(self._outer)
        with _settings_lock:
            self._spark.conf.set(
                _SHUFFLE_CLEANUP_KEY, _previous_settings[self._spark].pop()
            )
            if not _previous_settings[self._spark]:
                del _previous_settings[self._spark]
        for folder in self._tables:
            file_system, path = resolve_hadoop_path(self._spark, folder)
            file_system.delete(path, True)


@contextmanager
def cached(*tables: DataFrame) -> Iterator[None]:
    """Persist DataFrames for repeated reads within a block, and unpersist them on exit."""
    try:
        for df in tables:
            df.persist()
        yield
    finally:
        for df in tables:
            df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small files so that expensive per-row work uses every core.

    Streaming DataFrames and inputs large enough to occupy all cores are returned unchanged,
    without a shuffle.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = [] if rows.isStreaming else rows.inputFiles()
    if (
        not 0 < len(files) < cores
        or get_file_size(spark, files[0]) * len(files) > cores * _TASK_BYTES
    ):
        return rows
    return rows.repartition(cores)


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Choose a partition count for a table that an iterative fit scans repeatedly.

    Tiny partitions are dominated by scheduling overhead, and huge ones do not fit in memory.
    """
    parallelism = min(
        math.ceil(rows / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(1, parallelism, math.ceil(rows / _MAX_ROWS_PER_TASK))


def stage_for_iteration(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame and coalesce it to at most :func:`choose_partition_count` partitions."""
    staged_df = stage(rows)
    return staged_df.coalesce(
        choose_partition_count(rows.sparkSession, staged_df.count())
    )


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, in the caller's job group and scratch scope."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the given Spark actions concurrently and return their results in order."""
    return map_in_parallel(spark, lambda action: action(), actions)


def with_retries(
    step: Callable[[], Result], max_retries: int = 1, pause: float = 0.0
) -> Result:
    """Run an idempotent step, retrying after ``pause`` seconds if it fails."""
    for _ in range(max_retries):
        try:
            return step()
        except Exception:
            log.warning(
                "A step failed and runs again in %s seconds.", pause, exc_info=True
            )
            time.sleep(pause)
    return step()
