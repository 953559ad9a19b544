"""CSV staging files that preserve values between the scrape and load stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from housemill.functions.formatting import TIMESTAMP_FORMAT

# Multiline CSV files are not splittable across tasks, so cap the size of each file.
RECORDS_PER_FILE = 100_000

# Spark's defaults would trim whitespace, treat backslashes as escapes, truncate microseconds,
# rewrite carriage returns and drop NUL characters next to quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def _make_csv_writer(df: DataFrame, records_per_file: int) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        **_CSV_OPTIONS, quoteAll=True, emptyValue="", maxRecordsPerFile=records_per_file
    )


def write_csv(
    df: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Overwrite a directory with CSV files, each with a header row."""
    _make_csv_writer(df, records_per_file).csv(folder)


def write_csv_batches(
    df: DataFrame, folder: str, date_col: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write CSV partitioned by ``date_col``, overwriting only the partitions present in ``df``."""
    writer = _make_csv_writer(df, records_per_file).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(date_col).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by this module. Empty strings are read as null.

    Fields map to ``schema`` by position, and extra columns are dropped.
    """
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(folder)
