"""Segment filters and feature columns for each price model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from housemill.operators.star import flatten
from housemill.schemas import LAND
from housemill.sources.warehouse import Tables

NUMERIC_FEATURES = ("long", "lat", "area")

_PLACE_AND_SIZE = ("long", "lat", "city", "neighborhood", "area")
_BUILDING = ("bedrooms", "bathrooms", "furnished", "floor", "building_age")


@dataclass(frozen=True)
class FeatureSet:
    """A market segment, the SQL condition that selects its listings, and its feature columns."""

    segment: str
    condition: str
    columns: tuple[str, ...]

    @property
    def categorical(self) -> list[str]:
        return [name for name in self.columns if name not in NUMERIC_FEATURES]

    def rows(self, tables: Tables, *extra_columns: str) -> DataFrame:
        """Select ``id``, features, ``price`` and ``extra_columns`` for the segment's listings."""
        columns = ["id", *self.columns, "price", *extra_columns]
        listings = flatten(tables, list(dict.fromkeys([*columns, "subcategory"])))
        return listings.filter(self.condition).select(*columns)


# A listing without a subcategory belongs to neither the land nor the property segment.
LAND_FEATURES = FeatureSet(
    "land", f"subcategory = '{LAND}'", (*_PLACE_AND_SIZE, "zoned_for")
)
PROPERTY_FEATURES = FeatureSet(
    "property",
    f"subcategory != '{LAND}'",
    (*_PLACE_AND_SIZE, "subcategory", "facade", *_BUILDING),
)
ALL_FEATURES = FeatureSet(
    "all",
    "true",
    (*_PLACE_AND_SIZE, "subcategory", "facade", "payment_method", *_BUILDING),
)

SEGMENTS = (PROPERTY_FEATURES, LAND_FEATURES)


def preview_features(listings: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` feature rows, ordered by id."""
    return listings.orderBy("id").limit(count)
