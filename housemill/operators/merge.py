"""Computes the rows that cleaned listings insert into the five warehouse tables.

The full load, the daily load, the backfill and the stream all use this one insert-only merge.
A full load is simply a merge into empty tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from housemill.functions.aggregates import first_by
from housemill.operators.dimensions import (
    resolve_surrogate_keys,
    identity_name,
    stored_identities,
    with_calendar_fields,
    with_identities,
)
from housemill.operators.joins import union_by_name
from housemill.operators.ordering import first_per_key, number_where
from housemill.runtime import stage, run_in_parallel
from housemill.schemas import (
    DATES,
    DETAIL_COLUMNS,
    DETAILS,
    DIMENSIONS,
    FACT,
    LISTING_VALUES,
    LOCATION,
    LOCATION_COLUMNS,
    PROPERTY,
    WAREHOUSE_TABLES,
    TableSpec,
    get_referenced_dimensions,
)
from housemill.sources.buckets import semi_join_bucketed
from housemill.sources.warehouse import Tables, empty_tables

_ARRIVAL_ORDER = ("batch_date", "timestamp", "price")

# Columns shuffled with each natural key. Long ad texts are excluded and joined back for new ads only.
_PAYLOAD_COLUMNS = {
    DETAILS: DETAIL_COLUMNS,
    LOCATION: LOCATION_COLUMNS,
    DATES: ("timestamp",),
    PROPERTY: ("_row",),
}


@dataclass(frozen=True)
class MergePlan:
    """The rows to insert into each table and their counts, before anything is written."""

    additions: Tables
    counts: Mapping[TableSpec, int]
    # The input listings and, per dimension, the mapping of their natural keys to surrogate keys.
    listings: DataFrame
    keys: Tables


@dataclass(frozen=True)
class StoredKeys:
    """The warehouse state a merge needs: the :func:`key_rows` and maximum surrogate keys."""

    rows: Tables
    highest: Mapping[TableSpec, int]

    @classmethod
    def none(cls, spark: SparkSession) -> StoredKeys:
        """Return the key state of an empty warehouse."""
        empty = empty_tables(spark)
        return cls(
            {table: key_rows(empty, table) for table in empty},
            dict.fromkeys(DIMENSIONS, 0),
        )


def key_rows(stored: Tables, table: TableSpec) -> DataFrame:
    """Return the fact ids, or the natural and surrogate key of each row of a dimension."""
    return (
        stored[FACT].select("id") if table == FACT else stored_identities(stored, table)
    )


def stage_listings(listings: DataFrame) -> DataFrame:
    """Materialize cleaned, fingerprinted listings so each merge step reads only what it needs."""
    return stage(
        with_identities(listings).withColumn("_row", monotonically_increasing_id())
    )


def get_max_keys(stored: Tables) -> dict[TableSpec, int]:
    """Return the maximum stored or referenced surrogate key of each dimension.

    Orphaned foreign keys are included, so an existing fact never ends up referencing a new row.
    """
    max_exprs = (f"greatest(max({dimension.key}), 0)" for dimension in DIMENSIONS)
    return dict(
        zip(
            DIMENSIONS,
            union_by_name(stored.values()).selectExpr(*max_exprs).collect()[0],
        )
    )


def _match_dimension_keys(
    listings: DataFrame, known: DataFrame, dimension: TableSpec
) -> tuple[DataFrame, int]:
    """Return each natural key in the listings with its payload columns, and the count of new keys.

    An existing natural key gets its lowest stored surrogate key; a new one gets a 1-based
    ``_serial``. Both sides feed one aggregation, so partial aggregation reduces skewed keys on
    either side before the shuffle. ``known`` is first filtered to the incoming keys with a
    bucketed semi join.
    """
    natural_key = identity_name(dimension)
    surrogate_key = dimension.key
    incoming = listings.select(natural_key, *_PAYLOAD_COLUMNS[dimension]).dropna(
        subset=natural_key
    )
    matched = (
        union_by_name([incoming, semi_join_bucketed(known, incoming, natural_key)])
        .groupBy(natural_key)
        .agg(
            *(
                F.min(name).alias(name)
                for name in (*_PAYLOAD_COLUMNS[dimension], surrogate_key)
            )
        )
    )
    return number_where(matched, "_serial", f"{surrogate_key} is null")


def _find_new_facts(
    listings: DataFrame, stored_ids: DataFrame, tie_break: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the price and natural keys of the first row of each new id, and the row count.

    Arrival order nearly always determines the first row. Ties are detected by sorting on a hash
    of the payload as well, once ascending and once descending. The ``tie_break`` columns are
    compared only for ids where the two orders select different rows.
    """
    payload_columns = ["price", *map(identity_name, get_referenced_dimensions(FACT))]
    payload_hash = xxhash64(*payload_columns)
    aggs = (
        first_by(struct(*payload_columns), [*_ARRIVAL_ORDER, name]).alias(name)
        for name in ("up", "down")
    )
    existing_ids = semi_join_bucketed(stored_ids, listings, "id")
    new_facts = stage(
        listings.withColumns({"up": payload_hash, "down": bitwise_not(payload_hash)})
        .groupBy("id")
        .agg(*aggs)
        .join(existing_ids, "id", "left_anti")
        .selectExpr("id", "up.*", "up = down settled")
    )
    new_count, tie_count = new_facts.selectExpr(
        "count(*)", "count_if(not settled)"
    ).collect()[0]
    first_rows = new_facts.filter("settled").drop("settled")
    if tie_count:
        tied = listings.join(stage(new_facts.filter("not settled").select("id")), "id")
        first_rows = first_rows.union(
            first_per_key(tied, ["id"], [*_ARRIVAL_ORDER, *tie_break], payload_columns)
        )
    return first_rows, new_count


def plan_merge(
    listings: DataFrame, stored: StoredKeys, tie_break: Sequence[str] = LISTING_VALUES
) -> MergePlan:
    """Plan the merge of listings from :func:`stage_listings` into tables with ``stored`` keys.

    New attribute combinations are inserted into each dimension with consecutive surrogate keys.
    New fact ids are deduplicated to their first row by batch date, timestamp, price and then
    ``tie_break``. Stored rows are never updated, and the merge is idempotent.
    """
    existing, max_keys = stored.rows, stored.highest
    (new_facts, new_fact_count), *matches = run_in_parallel(
        listings.sparkSession,
        partial(_find_new_facts, listings, existing[FACT], tie_break),
        *(
            partial(_match_dimension_keys, listings, existing[dimension], dimension)
            for dimension in DIMENSIONS
        ),
    )
    additions, counts, keys = {}, {}, {}

    def add_inserts(table: TableSpec, df: DataFrame, count: int) -> None:
        keyed = resolve_surrogate_keys(
            df,
            {parent: keys[parent] for parent in get_referenced_dimensions(table)},
            [table.key],
        )
        additions[table], counts[table] = keyed.select(*table.columns), count

    for dimension, (matched, count) in zip(DIMENSIONS, matches):
        key_expr = f"coalesce({dimension.key}, _serial + {max_keys[dimension]}) {dimension.key}"
        keys[dimension] = matched.selectExpr(identity_name(dimension), key_expr)
        new_rows = matched.dropna(subset="_serial").select(
            *_PAYLOAD_COLUMNS[dimension], expr(key_expr)
        )
        if dimension == PROPERTY:
            new_rows = listings.join(new_rows, "_row")
        add_inserts(
            dimension,
            with_calendar_fields(new_rows) if dimension == DATES else new_rows,
            count,
        )
    add_inserts(FACT, new_facts, new_fact_count)
    return MergePlan(additions, counts, listings, keys)


def table_sizes(tables: Tables) -> DataFrame:
    """Return the ``row_count`` of each ``table_name``."""
    return union_by_name(
        df.agg(lit(table.name).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in tables.items()
    )


def daily_additions(plan: MergePlan, days: DataFrame, stored: Tables) -> DataFrame:
    """Count the rows each of ``days`` would have inserted per table if loaded incrementally.

    An insert-only load inserts a row on the first day it appears, so the counts can be derived
    from a single merge of all days without running a load per day.
    """
    table_names = [table.name for table in WAREHOUSE_TABLES]
    incoming = (
        resolve_surrogate_keys(plan.listings, plan.keys)
        .withColumnsRenamed({table.key: table.name for table in WAREHOUSE_TABLES})
        .unpivot("batch_date", table_names, "table_name", "key")
        .dropna(subset="key")
        .distinct()
    )
    new_keys = union_by_name(
        df.select(lit(table.name).alias("table_name"), col(table.key).alias("key"))
        for table, df in plan.additions.items()
    )
    inserts = (
        incoming.groupBy("table_name", "key")
        .agg(F.min("batch_date").alias("batch_date"))
        .join(new_keys, ["table_name", "key"])
    )
    date_spine = days.select(
        "batch_date", explode(lit(table_names)).alias("table_name")
    )
    events = union_by_name(
        [
            date_spine,
            incoming.withColumn("offer", lit(1)),
            inserts.withColumn("insert", lit(1)),
        ]
    )
    daily = events.groupBy("batch_date", "table_name").agg(
        F.count("offer").alias("offered"), F.count("insert").alias("inserted")
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("batch_date")
    return daily.join(table_sizes(stored), "table_name").select(
        "batch_date",
        "table_name",
        "offered",
        "inserted",
        (col("row_count") + F.sum("inserted").over(cumulative_window)).alias(
            "rows_after"
        ),
    )
