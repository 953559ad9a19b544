"""Expressions over the standard listing columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from housemill.schemas import LAND


def is_land() -> Column:
    """Check whether the listing is land. False if the subcategory is null."""
    return col("subcategory").eqNullSafe(LAND)


def segment() -> Column:
    """Return the listing's market segment: ``land`` or ``property``."""
    return when(is_land(), "land").otherwise("property")


def area_text() -> Column:
    """Return the scraped land area, falling back to the building's surface area."""
    return coalesce("land_area", "surface_area")


def has_unit_price() -> Column:
    """Check that price and area are both positive, so a price per square metre is defined."""
    return (col("price") > 0) & (col("area") > 0)
