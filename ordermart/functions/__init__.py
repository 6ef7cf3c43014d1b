"""Shared column expressions. All use built-in Spark functions and run entirely in the JVM."""

from ordermart.functions.dates import (
    day_of,
    instant,
    month_of,
    months_from,
    seconds_from,
)
from ordermart.functions.measures import (
    MONEY,
    count_or_zero,
    money_or_zero,
    money_sum,
    ratio,
)
from ordermart.functions.nulls import (
    all_present,
    any_missing,
    missing_names,
    row_hash,
    same_values,
)
from ordermart.functions.segments import NO_ORDERS, SEGMENT_TIERS, segment_of

__all__ = [
    "MONEY",
    "NO_ORDERS",
    "SEGMENT_TIERS",
    "all_present",
    "any_missing",
    "count_or_zero",
    "day_of",
    "instant",
    "missing_names",
    "money_or_zero",
    "money_sum",
    "month_of",
    "months_from",
    "ratio",
    "row_hash",
    "same_values",
    "seconds_from",
    "segment_of",
]
