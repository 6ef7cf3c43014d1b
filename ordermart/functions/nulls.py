"""Null-handling expressions. Only null counts as missing; an empty string does not."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_present(*columns: str) -> Column:
    return reduce(and_, (F.isnotnull(column) for column in columns))


def any_missing(*columns: str) -> Column:
    return reduce(or_, (F.isnull(column) for column in columns))


def missing_names(*columns: str) -> Column:
    """Return the comma-separated names of the ``columns`` that are null in each row."""
    return F.concat_ws(",", *(F.when(F.isnull(column), column) for column in columns))


def row_hash(*columns: str) -> Column:
    """Return a null-aware 64-bit hash of ``columns``. Spark's hash skips nulls, so (x, null) and (null, x) collide."""
    return F.expr(
        f"xxhash64({', '.join(f'`{column}`, `{column}` IS NULL' for column in columns)})"
    )


def same_values(left_alias: str, right_alias: str, columns: Sequence[str]) -> Column:
    """Build a null-safe equality join condition between two aliased DataFrames."""
    return reduce(
        and_,
        (
            F.equal_null(f"{left_alias}.{column}", f"{right_alias}.{column}")
            for column in columns
        ),
    )
