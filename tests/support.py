"""Test data builders and order-independent result comparison."""

import csv
import io
import math
import random
from datetime import date, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from housemill import schemas
from housemill.sources.shards import SHARD_SCHEMA
from housemill.sources.tables import create_small_df, table_path

NON_NULL_COLUMNS = {
    schemas.RAW_LISTINGS: ("batch_date", "link", "timestamp"),
    schemas.LISTING_FILES: ("file_id", "file_name", "content"),
    schemas.SEARCH_PAGES: ("fetch_id", "crawl_date", "url", "fetched_at"),
    schemas.DETAIL_PAGES: ("fetch_id", "crawl_date", "url", "fetched_at"),
    schemas.LISTING_VECTORS: ("id",),
    schemas.PRICE_REQUESTS: ("request_id", "received_at", "form"),
    schemas.CHAT_MESSAGES: ("message_id", "conv_id", "turn", "role", "sent_at"),
    **{table: (table.key,) for table in schemas.WAREHOUSE_TABLES},
}

SKEWED_COLUMNS = {
    schemas.RAW_LISTINGS: ("id",),
    schemas.FACT: ("location_id", "date_id"),
    schemas.LISTING_VECTORS: ("embedding",),
    schemas.CHAT_MESSAGES: ("conv_id",),
}


def read_table_rows(folder, table):
    return pq.read_table(table_path(folder, table)).to_pylist()


def write_table_rows(folder, table, rows):
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
    pq.write_table(arrow_table, table_path(folder, table))


def inject_nulls_and_skew(source, target):
    """Copy the tables, adding 3% nulls and skewing selected keys to one value in a third of rows."""
    rng = random.Random(7)
    for table, required in NON_NULL_COLUMNS.items():
        rows = read_table_rows(source, table)
        if table == schemas.PRICE_REQUESTS:
            # Redeliveries of a request must stay identical, so add duplicates after injecting nulls.
            rows = list({row["request_id"]: row for row in rows}.values())
        hot_keys = {name: rows[0][name] for name in SKEWED_COLUMNS.get(table, ())}
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(hot_keys)
            row.update(
                {c: None for c in row if c not in required and rng.random() < 0.03}
            )
        if table in (schemas.RAW_LISTINGS, schemas.PRICE_REQUESTS):
            rows += rows[:1] * 200 + rows[::20]
        rng.shuffle(rows)
        write_table_rows(target, table, rows)
    return target


def _parse_or_none(parse, text):
    try:
        return None if text in (None, "", "N/A", "None") else parse(text)
    except ValueError:
        return None


def read_shard_records(folder):
    """Parse the archived shards into records using the standard library CSV reader."""
    parsers = {
        "id": int,
        "long": float,
        "lat": float,
        "timestamp": datetime.fromisoformat,
    }
    records = []
    for file in read_table_rows(folder, schemas.LISTING_FILES):
        header, *lines = filter(
            None, csv.reader(io.StringIO(file["content"], newline=""))
        )
        for index, *fields in lines if file["file_name"].endswith(".csv") else ():
            raw = dict(zip(map(schemas.column_name, header), fields))
            parsed = {
                c: _parse_or_none(parsers.get(c, str), raw.get(c))
                for c in SHARD_SCHEMA.names
            }
            records.append({"file_id": file["file_id"], "row_no": int(index), **parsed})
    return records


def make_data_folder(path, source=None, **overrides):
    """Write every table to ``path``, using rows from ``overrides``, else ``source``, else no rows."""
    for table in NON_NULL_COLUMNS:
        rows = overrides.get(
            table.name, read_table_rows(source, table) if source else []
        )
        write_table_rows(str(path), table, rows)
    return str(path)


def make_listing_folder(path, listings, **other_tables):
    """Create a data folder with a warehouse built from denormalized listings. Default ids start at 1."""
    keys = [table.key for table in schemas.WAREHOUSE_TABLES]
    keyed_rows = [
        dict.fromkeys(keys, row_id) | row for row_id, row in enumerate(listings, 1)
    ]
    return make_data_folder(
        path,
        **{table.name: keyed_rows for table in schemas.WAREHOUSE_TABLES},
        **other_tables,
    )


def query_duckdb(folder, sql):
    """Run a DuckDB query against the tables in ``folder`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in NON_NULL_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{table_path(folder, table)}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def make_df(spark, table, rows):
    return create_small_df(spark, rows, table.schema)


def select_fields(rows, *names):
    return [{name: row[name] for name in names} for row in collect_rows(rows)]


def _sort_key(row):
    exact = [
        repr(row[name]) for name in sorted(row) if not isinstance(row[name], float)
    ]
    return exact, [
        f"{row[name]:.6e}" for name in sorted(row) if isinstance(row[name], float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs hold the same multiset of rows, within floating-point tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        differences = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert not differences, f"{differences} in {actual_row}"


def make_raw_listing(listing_id, **overrides):
    """Build a synthetic raw apartment listing that passes cleaning unless ``overrides`` invalidate it."""
    return {
        "id": listing_id,
        "link": f"https://listings.example.com/en/search/{listing_id}",
        "title": "Flat",
        "owner": "Seller",
        "long": 35.5,
        "lat": 31.5,
        "price": "50,000 QRD",
        "timestamp": datetime(2025, 3, 1, 8),
        "city": "Velmora",
        "neighborhood": "Old Town",
        "subcategory": "Apartments for Sale",
        "surface_area": "100 m²",
        "batch_date": date(2025, 3, 1),
        **overrides,
    }
