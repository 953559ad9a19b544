"""Calendar expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    hour,
    make_dt_interval,
    minute,
    month,
    second,
    trunc,
    year,
)


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Derive the date dimension's columns from a timestamp."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "day": dayofmonth(timestamp),
        "hour": hour(timestamp),
        "minute": minute(timestamp),
        "second": second(timestamp),
    }


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def period_start(timestamp: Column, period: str) -> Column:
    """Return the first day of the timestamp's ``month``, ``quarter`` or ``year``."""
    return trunc(timestamp.cast("date"), period)
