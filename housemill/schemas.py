"""Explicit schemas for the input and warehouse tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
VECTOR = ArrayType(FloatType())
BYTES = BinaryType()


def make_schema(names: Iterable[str], /, **types: DataType) -> StructType:
    """Build a schema of nullable columns, which are strings unless overridden in ``types``."""
    return StructType([StructField(name, types.get(name, TEXT)) for name in names])


def column_name(label: str) -> str:
    """The column that holds a page label: ``Property Mortgaged?`` is ``property_mortgaged``."""
    return label.lower().replace(" ", "_").replace("?", "")


# The misspelling matches the column name in existing tables and files.
MAP_LINK = "google_maps_locatoin_link"

# The subcategory that marks a listing as land.
LAND = "Lands for Sale"

# Fields common to all scraped records, in file order.
RECORD_FIELDS = (
    "id",
    "link",
    "title",
    "images",
    "description",
    "owner",
    "reviews",
    MAP_LINK,
    "long",
    "lat",
    "owner_link",
    "price",
    "timestamp",
)

# Labels from an ad page's information list that are loaded into the warehouse.
USED_LABELS = (
    "City",
    "Neighborhood",
    "Subcategory",
    "Land Area",
    "Surface Area",
    "Zoned for",
    "Facade",
    "Property Mortgaged?",
    "Payment Method",
    "Nearby",
    "Bedrooms",
    "Bathrooms",
    "Furnished?",
    "Floor",
    "Building Age",
    "Number of Floors",
)

# Labels that are scraped but dropped during cleaning.
UNUSED_LABELS = (
    "Real Estate Type",
    "Country",
    "Reference ID",
    "Category",
    "Property Status",
    "Lister Type",
    "Main Amenities",
    "Additional Amenities",
)

LABELS = USED_LABELS + UNUSED_LABELS
UNUSED_COLUMNS = tuple(map(column_name, UNUSED_LABELS))

BUILDING_COLUMNS = (
    "bedrooms",
    "bathrooms",
    "furnished",
    "floor",
    "building_age",
    "number_of_floors",
)
DETAIL_COLUMNS = (
    "zoned_for",
    "facade",
    "property_mortgaged",
    "payment_method",
    "subcategory",
    *BUILDING_COLUMNS,
)
LOCATION_COLUMNS = (MAP_LINK, "long", "lat", "city", "neighborhood")
AD_COLUMNS = (
    "title",
    "link",
    "images",
    "description",
    "area",
    "owner",
    "owner_link",
    "nearby",
)
CALENDAR_COLUMNS = ("year", "month", "day", "hour", "minute", "second")

# All listing attributes stored in the warehouse. Their order also breaks ties between scrapes.
LISTING_VALUES = (
    "timestamp",
    "price",
    "area",
    *(name for name in AD_COLUMNS if name != "area"),
    *LOCATION_COLUMNS,
    *DETAIL_COLUMNS,
)

# Maximum string length, in code points, per warehouse column.
MAX_LENGTHS = {
    **dict.fromkeys(("title", "link", "owner", "owner_link"), 255),
    **dict.fromkeys((MAP_LINK, "city", "neighborhood"), 255),
    **dict.fromkeys(DETAIL_COLUMNS, 50),
}


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema. For warehouse tables, the first column is the primary key."""

    name: str
    schema: StructType = field(compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]


RECORD_TYPES = {"id": BIGINT, "long": DOUBLE, "lat": DOUBLE, "timestamp": TIMESTAMP_NTZ}

_FETCH_SCHEMA = make_schema(
    ("fetch_id", "crawl_date", "url", "status", "html", "fetched_at"),
    fetch_id=BIGINT,
    crawl_date=DATE,
    status=INT,
    fetched_at=TIMESTAMP_NTZ,
)
SEARCH_PAGES = TableSpec("search_pages", _FETCH_SCHEMA)
DETAIL_PAGES = TableSpec("detail_pages", _FETCH_SCHEMA)
RAW_LISTINGS = TableSpec(
    "raw_listings",
    make_schema(
        (*RECORD_FIELDS, *map(column_name, LABELS), "batch_date"),
        batch_date=DATE,
        **RECORD_TYPES,
    ),
)
LISTING_FILES = TableSpec(
    "listing_files", make_schema(("file_id", "file_name", "content"), file_id=BIGINT)
)
LISTING_VECTORS = TableSpec(
    "listing_vectors", make_schema(("id", "embedding"), id=BIGINT, embedding=VECTOR)
)
PRICE_REQUESTS = TableSpec(
    "price_requests",
    make_schema(
        (
            "request_id",
            "received_at",
            "form",
            "long",
            "lat",
            "city",
            "neighborhood",
            "area",
            "subcategory",
            "facade",
            "bedrooms",
            "bathrooms",
            "furnished",
            "floor",
            "building_age",
            "zoned_for",
        ),
        request_id=BIGINT,
        received_at=TIMESTAMP_NTZ,
    ),
)
CHAT_MESSAGES = TableSpec(
    "chat_messages",
    make_schema(
        ("message_id", "conv_id", "turn", "role", "text", "sent_at", "embedding"),
        message_id=BIGINT,
        conv_id=BIGINT,
        turn=INT,
        sent_at=TIMESTAMP_NTZ,
        embedding=VECTOR,
    ),
)

DETAILS = TableSpec(
    "dim_property_details",
    make_schema(("details_id", *DETAIL_COLUMNS), details_id=BIGINT),
)
LOCATION = TableSpec(
    "dim_location",
    make_schema(
        ("location_id", *LOCATION_COLUMNS), location_id=BIGINT, long=DOUBLE, lat=DOUBLE
    ),
)
DATES = TableSpec(
    "dim_date",
    make_schema(
        ("date_id", "timestamp", *CALENDAR_COLUMNS),
        date_id=BIGINT,
        timestamp=TIMESTAMP_NTZ,
        **dict.fromkeys(CALENDAR_COLUMNS, INT),
    ),
)
PROPERTY = TableSpec(
    "dim_property",
    make_schema(
        ("property_id", "details_id", *AD_COLUMNS),
        property_id=BIGINT,
        details_id=BIGINT,
        area=INT,
    ),
)
FACT = TableSpec(
    "fact_listing",
    make_schema(
        ("id", "property_id", "location_id", "date_id", "price"),
        id=BIGINT,
        property_id=BIGINT,
        location_id=BIGINT,
        date_id=BIGINT,
        price=DOUBLE,
    ),
)

# In load order: each table comes after every table it references.
DIMENSIONS = (DETAILS, LOCATION, DATES, PROPERTY)
WAREHOUSE_TABLES = (*DIMENSIONS, FACT)

# The table that references each dimension. The foreign key has the same name as the primary key.
REFERENCING_TABLE = {DETAILS: PROPERTY, LOCATION: FACT, DATES: FACT, PROPERTY: FACT}


def get_referenced_dimensions(table: TableSpec) -> list[TableSpec]:
    """Return the dimensions that a table references by foreign key."""
    return [
        dimension for dimension in DIMENSIONS if REFERENCING_TABLE[dimension] == table
    ]
