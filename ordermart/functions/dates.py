"""Date and time expressions. Source timestamps are naive, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal. Dates map to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    return F.to_date(timestamp)


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def months_from(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_from(start: str, end: str) -> Column:
    """Return the exact number of seconds between two timestamps, treating every day as 24 hours."""
    return (F.col(end) - F.col(start)).cast("decimal(18,6)")
