"""Parquet table I/O. Reads always use an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from housemill.schemas import TableSpec
from housemill.sources.folders import join_path, exists


def table_path(folder: str, table: TableSpec) -> str:
    """Return a table's path under ``folder``: a single file or a directory of part files."""
    return join_path(folder, f"{table.name}.parquet")


def read_table(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    """Read a table from the given directory."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    null_exprs = [
        f"cast(null as {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).where("false")


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it starts no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def read_if_present(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing, as on a job's first run."""
    if not exists(spark, location):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(location)


def write_table(df: DataFrame, location: str, mode: str = "overwrite") -> DataFrame:
    """Write a DataFrame as Parquet and return the table read back from storage."""
    df.write.mode(mode).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
