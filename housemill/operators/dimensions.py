"""Matches listings to dimension rows and builds dimensions with sequential surrogate keys.

A dimension row's natural key is all of its attributes, including the full description for an ad.
Joins therefore use an *identity*: a hash of those attributes, computed during the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, when

from housemill.functions.calendar import calendar_fields
from housemill.functions.identity import fingerprint
from housemill.operators.joins import lookup_join, salted_lookup_join
from housemill.operators.ordering import number_rows
from housemill.schemas import (
    AD_COLUMNS,
    DATES,
    DETAIL_COLUMNS,
    DETAILS,
    DIMENSIONS,
    LOCATION,
    LOCATION_COLUMNS,
    PROPERTY,
    TableSpec,
)
from housemill.sources.warehouse import Tables


def identity_name(dimension: TableSpec) -> str:
    """Return the name of a dimension's identity hash column."""
    return f"_{dimension.name}"


_IDENTITY_COLUMNS = {
    DETAILS: DETAIL_COLUMNS,
    LOCATION: LOCATION_COLUMNS,
    DATES: ("timestamp",),
    PROPERTY: (identity_name(DETAILS), *AD_COLUMNS),
}


def _with_identity(rows: DataFrame, dimension: TableSpec) -> DataFrame:
    """Add a dimension's identity hash. The date identity is null when the timestamp is null."""
    identity = fingerprint(_IDENTITY_COLUMNS[dimension])
    if dimension == DATES:
        identity = when(isnotnull("timestamp"), identity)
    # Spark's codegen emits a separate method for explode. Inlining the hashes after cleaning would
    # produce a method too large for the JVM to compile, making the stage twice as slow.
    return rows.withColumn(identity_name(dimension), explode(array(identity)))


def with_identities(listings: DataFrame) -> DataFrame:
    """Add identity hashes for all four dimensions to each listing."""
    return reduce(_with_identity, DIMENSIONS, listings)


def stored_identities(stored: Tables, dimension: TableSpec) -> DataFrame:
    """Return the identity hash and surrogate key of every stored row in a dimension.

    An ad whose details row is missing gets a hash that matches no listing.
    """
    rows = stored[dimension]
    if dimension == PROPERTY:
        rows = salted_lookup_join(
            rows, stored_keys(stored, DETAILS), [DETAILS.key], [PROPERTY.key]
        )
    return _with_identity(rows, dimension).select(
        identity_name(dimension), dimension.key
    )


def stored_keys(stored: Tables, dimension: TableSpec) -> DataFrame:
    """Return the lowest key per identity hash, so stored duplicates do not cause join fan-out."""
    by_identity = stored_identities(stored, dimension).groupBy(identity_name(dimension))
    return by_identity.agg(F.min(dimension.key).alias(dimension.key))


def resolve_surrogate_keys(
    df: DataFrame,
    key_lookups: Mapping[TableSpec, DataFrame],
    salt_cols: Sequence[str] = ("_row",),
) -> DataFrame:
    """Replace identity hashes with surrogate keys from ``key_lookups``, or null if unmatched.

    Hot keys, such as the hash of a default map location, are salted using ``salt_cols``.
    """
    resolved = df
    for dimension, lookup_df in key_lookups.items():
        identity_col = identity_name(dimension)
        key_counts = df.select(identity_col, lit(1).alias("count"))
        resolved = salted_lookup_join(
            resolved, lookup_df, [identity_col], salt_cols, sizes=key_counts
        ).drop(identity_col)
    return resolved


def with_calendar_fields(rows: DataFrame) -> DataFrame:
    """Add calendar fields derived from ``timestamp``."""
    return rows.withColumns(calendar_fields(col("timestamp")))


def date_dimension(scrapes: DataFrame) -> DataFrame:
    """Build the date dimension: one row per distinct timestamp, keyed chronologically from 1."""
    timestamps = scrapes.select("timestamp").dropna().distinct()
    return with_calendar_fields(
        number_rows(timestamps, DATES.key, ["timestamp"])
    ).select(*DATES.columns)


def build_dimension(
    scrapes: DataFrame, dimension: TableSpec, stored: DataFrame | None = None
) -> DataFrame:
    """Build distinct dimension rows from scrapes, with surrogate keys in ``first_seen`` order.

    If the ``stored`` dimension is given, only new rows are returned, and their keys continue from
    its maximum key.
    """
    attributes = dimension.attributes
    new_rows = scrapes.groupBy(*attributes).agg(F.min("timestamp").alias("first_seen"))
    max_key = 0
    if stored is not None:
        new_rows = lookup_join(
            new_rows, stored.select(*attributes).distinct(), attributes, "left_anti"
        )
        max_key = stored.agg(F.max(dimension.key)).first()[0] or 0
    numbered = number_rows(
        new_rows, dimension.key, ["first_seen", *attributes], after=max_key
    )
    return numbered.select(*dimension.columns, "first_seen")
