"""Versioned directories that are replaced atomically, so a crash never loses existing data.

Each write goes to a new numbered subdirectory and is committed by creating a marker file in it.
Earlier versions are retained for active readers until their owner deletes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from housemill.sources.folders import join_path, exists, resolve_hadoop_path

_PREFIX = "version-"
_COMPLETION_MARKER = "_COMPLETE"


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    """List all version numbers, including incomplete versions, newest first."""
    file_system, path = resolve_hadoop_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else ()
    names = (entry.getPath().getName() for entry in entries)
    numbers = (
        int(name.removeprefix(_PREFIX)) for name in names if name.startswith(_PREFIX)
    )
    return sorted(numbers, reverse=True)


def iter_complete_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the paths of versions that have a completion marker, newest first."""
    version_paths = (
        join_path(folder, f"{_PREFIX}{number}")
        for number in _list_version_numbers(spark, folder)
    )
    return (
        path
        for path in version_paths
        if exists(spark, join_path(path, _COMPLETION_MARKER))
    )


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or ``None`` if there is none."""
    return next(iter_complete_versions(spark, folder), None)


def require_latest_version(spark: SparkSession, folder: str) -> str:
    """Like :func:`find_latest_version`, but raise ``LookupError`` if no complete version exists."""
    version_path = find_latest_version(spark, folder)
    if not version_path:
        raise LookupError(f"Nothing has been written to {folder} yet.")
    return version_path


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a path to write to, and commit it as the latest version if the block succeeds."""
    version_path = join_path(
        folder, f"{_PREFIX}{max(_list_version_numbers(spark, folder), default=0) + 1}"
    )
    yield version_path
    file_system, marker_path = resolve_hadoop_path(
        spark, join_path(version_path, _COMPLETION_MARKER)
    )
    file_system.create(marker_path).close()


def version_name(version_path: str) -> str:
    """Return a version's directory name, which stays valid if the parent directory is moved."""
    return version_path.rpartition("/")[2]
