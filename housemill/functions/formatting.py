"""String formatting expressions for files, documents and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_number,
    format_string,
    lit,
    rpad,
    size,
    substring,
    when,
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def list_to_text(items: Column) -> Column:
    """Format a string array as ``['a', 'b']``. A null array stays null."""
    quoted = concat(lit("['"), array_join(items, "', '"), lit("']"))
    return when(size(items) == 0, "[]").otherwise(quoted)


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a number without scientific notation, rounding half away from zero."""
    decimal_str = number.try_cast(f"decimal(38, {decimals})").cast("string")
    overflow_fallback = when(
        number.isNotNull(), format_string(f"%.{decimals}f", number)
    )
    return coalesce(decimal_str, overflow_fallback)


def money(amount: Column) -> Column:
    """Format an amount as ``$1,234.50``."""
    return concat(lit("$"), format_number(amount, 2))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp with six fractional digits.

    Avoids ``date_format``, which converts through the session time zone and shifts timestamps
    that fall in a daylight saving gap.
    """
    text = timestamp.cast("string")
    fraction = rpad(substring(text, 21, 6), 6, "0")
    return concat(substring(text, 1, 19), lit("."), fraction)
