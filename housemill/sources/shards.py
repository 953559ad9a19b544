"""Read directories of small CSV shards whose columns and column order vary by file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    expr,
    get,
    lit,
    ltrim,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from housemill.functions.literals import array_literal
from housemill.functions.parsing import (
    label_to_name,
    parse_decimal,
    parse_instant,
    parse_integer,
)
from housemill.runtime import spread
from housemill.schemas import (
    BIGINT,
    DOUBLE,
    TIMESTAMP_NTZ,
    RECORD_FIELDS,
    RECORD_TYPES,
    USED_LABELS,
    column_name,
    make_schema,
)

# Field values treated as null in scraped files.
NULL_MARKERS = ("", "N/A", "None")

SHARD_SCHEMA = make_schema(
    (
        *(name for name in RECORD_FIELDS if name != "reviews"),
        *map(column_name, USED_LABELS),
    ),
    **RECORD_TYPES,
)

# Possessive quantifiers keep matching linear and avoid stack overflows. The closing quote is
# optional because the last record of a shard is sometimes truncated.
_QUOTED = r'"((?:[^"]++|"")*+)"?+'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"

_PARSERS = {
    BIGINT: lambda text: parse_integer(text, "bigint"),
    DOUBLE: parse_decimal,
    TIMESTAMP_NTZ: parse_instant,
}


@dataclass(frozen=True)
class ShardFolder:
    """Location and format options for a directory of shards."""

    path: str
    pattern: str = "*.csv"
    # Whether each record starts with a row number that the header omits.
    leading_index: bool = True
    # One task loads a whole shard, so larger files fail fast by name rather than crash an executor.
    max_file_bytes: int = 64 << 20


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf"\A{_QUOTED}", "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(raw_fields, _unquote)


def _parse_as_type(text: Column, data_type: DataType) -> Column:
    return (
        _PARSERS[data_type](text) if data_type in _PARSERS else text.try_cast(data_type)
    )


def read_shards(
    spark: SparkSession,
    folder: ShardFolder,
    schema: StructType = SHARD_SCHEMA,
    null_words: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read all shards under a directory and union their records by column name.

    Spark's CSV reader maps fields by position and would silently misalign these files. Nearly
    every shard has a different header, so one scan per header does not scale either. Instead,
    a single scan reads each shard as one row and aligns its records with its own header,
    without a shuffle.

    The result has ``file_path``, ``row_no`` and the columns of ``schema``. Missing columns,
    values in ``null_words`` and unparseable values become null.
    """
    options = {"pathGlobFilter": folder.pattern, "recursiveFileLookup": True}
    file_listing_df = spark.read.format("binaryFile").load(folder.path, **options)
    for (path,) in (
        file_listing_df.filter(f"length > {folder.max_file_bytes}")
        .select("path")
        .take(1)
    ):
        raise ValueError(
            f"{path} has more than {folder.max_file_bytes} bytes; split it first."
        )
    files_df = spark.read.text(folder.path, wholetext=True, **options)
    text_without_bom = ltrim("value", lit("\N{BYTE ORDER MARK}"))
    lines = regexp_extract_all(text_without_bom, lit(_RECORD), 0)
    parsed_df = files_df.select(
        "_metadata.file_path", transform(lines, _fields).alias("lines")
    )

    def get_field_index(name: Column) -> Column:
        header_position = nullifzero(array_position("headings", name))
        return (header_position if folder.leading_index else header_position - 1).cast(
            "int"
        )

    records_df = (
        parsed_df.withColumn("headings", transform(get("lines", 0), label_to_name))
        .withColumn(
            "places", transform(array_literal(schema.names, "string"), get_field_index)
        )
        .select("file_path", "places", posexplode("lines").alias("line_no", "fields"))
        .filter("line_no > 0")
    )

    def parse_column(index: int, column: StructField) -> Column:
        text = expr(f"get(fields, places[{index}])")
        return _parse_as_type(
            when(~text.isin(*null_words), text), column.dataType
        ).alias(column.name)

    row_no = get("fields", 0) if folder.leading_index else col("line_no") - 1
    return records_df.select(
        "file_path",
        row_no.try_cast("bigint").alias("row_no"),
        *starmap(parse_column, enumerate(schema)),
    )


def unpack_shards(archive_df: DataFrame, folder: str) -> ShardFolder:
    """Write each ``*.csv`` row of a file archive as a file in its own ``file_id=N`` partition."""
    shards_df = archive_df.filter(col("file_name").endswith(".csv"))
    # The text writer appends a newline to every value and names its files *.txt.
    content = regexp_replace("content", r"\n\z", "").alias("content")
    spread(shards_df).select("file_id", content).write.partitionBy("file_id").text(
        folder
    )
    return ShardFolder(folder, pattern="*.txt")


def unpacked_file_id() -> Column:
    """Extract ``file_id`` from the path of a record read from :func:`unpack_shards` output."""
    return regexp_extract("file_path", r"/file_id=(-?[0-9]+)/[^/]*$", 1).cast("bigint")
