"""Joins facts to their dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from housemill.schemas import DATES, DETAILS, FACT, LOCATION, PROPERTY, TableSpec
from housemill.sources.warehouse import Tables

FLAT_COLUMNS = (
    *FACT.columns,
    *LOCATION.attributes,
    *DATES.attributes,
    *PROPERTY.attributes,
    *DETAILS.attributes,
)


def flatten(tables: Tables, columns: Sequence[str] = FLAT_COLUMNS) -> DataFrame:
    """Denormalize to one row per fact with ``columns``. Null or orphaned foreign keys give nulls.

    Only dimensions that supply a requested column are joined, and the ad texts are joined last to
    minimize how often they are shuffled. There are no broadcast hints, because the location, date
    and property dimensions grow with the facts. Adaptive query execution handles skewed keys such
    as a default map pin.
    """

    def is_required(table: TableSpec) -> bool:
        return not set(table.attributes).isdisjoint(columns)

    df = tables[FACT]
    for dimension in filter(is_required, (DATES, LOCATION)):
        df = df.join(tables[dimension], dimension.key, "left")
    if is_required(PROPERTY) or is_required(DETAILS):
        ads = tables[PROPERTY]
        if is_required(DETAILS):
            ads = ads.join(tables[DETAILS], DETAILS.key, "left")
        df = df.join(ads, PROPERTY.key, "left")
    return df.select(*columns)
