"""Money, count and ratio expressions. Money is summed as exact decimals, so totals do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def money_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if all are null."""
    return money_or_zero(F.sum(amount))


def count_or_zero(count: Column | str) -> Column:
    return F.coalesce(count, F.lit(0)).cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would lose precision."""
    numerator, denominator = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
