"""Parsers for scraped or user-entered text. Invalid input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    substring,
    translate,
    when,
)

ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"

_NON_DIGIT_PATTERN = r"[^0-9\u0660-\u0669]+"
_COORDINATE_PATTERN = r"-?[0-9]++\.[0-9]++"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?\z"
)


def extract_digits(text: Column) -> Column:
    """Extract all ASCII and Arabic-Indic digits in order, normalised to ASCII."""
    digits = regexp_replace(text, _NON_DIGIT_PATTERN, "")
    return translate(digits, ARABIC_INDIC_DIGITS, "0123456789")


def parse_price(text: Column) -> Column:
    """Parse a price by concatenating its digits, defaulting to 0 if there are none.

    Decimal points are stripped like other separators, so ``1,250.50`` becomes 125050.
    """
    return coalesce(extract_digits(text).try_cast("double"), lit(0.0))


def parse_area(text: Column) -> Column:
    """Parse an area by concatenating its digits: ``150 m²`` is 150 and ``150 m2`` is 1502."""
    return extract_digits(text).try_cast("int")


def first_integer(text: Column) -> Column:
    """Extract the first sequence of digits as an integer."""
    return regexp_substr(text, lit("[0-9]+")).try_cast("bigint")


def extract_coordinates(map_link: Column) -> tuple[Column, Column]:
    """Extract the first two decimal numbers from a map link. Both are null if either is missing."""
    matches = regexp_extract_all(map_link, lit(_COORDINATE_PATTERN), 0)
    first, second = (get(matches, index).cast("double") for index in (0, 1))
    return when(second.isNotNull(), first), second


def is_finite(number: Column) -> Column:
    """Check that a number is finite. Spark sorts NaN above infinity, so one comparison suffices."""
    return F.abs(number) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number. Stricter than a cast, which accepts ``NaN`` and ``95d``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_integer(text: Column, integer_type: str = "int") -> Column:
    """Parse an optionally signed integer, returning null if it overflows ``integer_type``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def parse_instant(text: Column) -> Column:
    """Parse a full timestamp. Stricter than a cast, which accepts a bare year."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def id_from_href(href: Column) -> Column:
    """Extract the nine-character listing id that follows ``/en/search/`` in a card's href."""
    return substring(href, 12, 9)


def absolute_url(origin: str, href: Column) -> Column:
    """Build an absolute URL from a site-relative href."""
    return concat(lit(origin), href)


def label_to_name(label: Column) -> Column:
    """Normalise a page label or CSV header to a column name."""
    return translate(lower(label), " ?", "_")
