"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join path segments onto ``base_path``. Unlike ``pathlib``, this preserves ``scheme://``."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_file_size(spark: SparkSession, file_url: str) -> int:
    """Return the size in bytes of a file, given its URL from ``DataFrame.inputFiles``."""
    file_system, path = resolve_hadoop_path(spark, unquote(file_url))
    return file_system.getFileStatus(path).getLen()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so Spark's catalog resolves it to the same location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()
