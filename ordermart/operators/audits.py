"""Data quality checks for non-null columns, non-empty tables and unique keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import any_missing, count_or_zero
from ordermart.operators.stacking import union_by_name

AUDIT_COUNTS_COLUMN = "audit_tally"

_TOTAL_ROWS = "total_rows"


class AuditError(RuntimeError):
    """Raised when a data quality check fails, preventing the data from being published."""


@dataclass(frozen=True)
class Audit:
    """Not-null checks with a failure message per column, optionally requiring at least one row."""

    messages: Mapping[str, str]
    needs_rows: bool = False

    @classmethod
    def not_null(cls, *columns: str) -> Audit:
        return cls({column: f"{column} must not be null" for column in columns})

    @classmethod
    def has_data(cls, *columns: str) -> Audit:
        return cls(
            {column: f"{column} must have data" for column in columns}, needs_rows=True
        )

    def counters(self) -> list[Column]:
        """Return aggregates for the row count and each column's null count, aliased to the column name."""
        return [
            F.count("*").alias(_TOTAL_ROWS),
            *(F.count_if(F.isnull(name)).alias(name) for name in self.messages),
        ]

    def report(self, counts: DataFrame, *group_cols: str) -> DataFrame:
        """Unpivot ``counters`` output into one check result per group and column. Null counts are treated as 0."""
        checks = [
            F.struct(
                F.lit(name).alias("column_name"),
                count_or_zero(name).alias("violations"),
                F.lit(message).alias("message"),
            )
            for name, message in self.messages.items()
        ]
        results = counts.select(
            *group_cols,
            count_or_zero(_TOTAL_ROWS).alias(_TOTAL_ROWS),
            F.inline(F.array(*checks)),
        )
        passed = (F.col("violations") == 0) & (
            F.col(_TOTAL_ROWS) >= int(self.needs_rows)
        )
        return results.select(
            *group_cols,
            "column_name",
            _TOTAL_ROWS,
            "violations",
            passed.alias("passed"),
            "message",
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Return one check result per audited column. Reads only those columns and shuffles no input rows."""
        return self.report(df.agg(*self.counters()))

    def tally(self) -> Column:
        """Combine all ``counters`` into one struct aggregate named ``AUDIT_COUNTS_COLUMN``.

        Include it in a model's own aggregation to avoid a second scan.
        """
        return F.struct(*self.counters()).alias(AUDIT_COUNTS_COLUMN)

    def check_tallies(self, aggregated: DataFrame) -> DataFrame:
        """Like ``check``, but audit the underlying rows using the per-group ``tally`` counts in ``aggregated``."""
        return self.report(
            aggregated.agg(
                *(
                    F.sum(f"{AUDIT_COUNTS_COLUMN}.{name}").alias(name)
                    for name in (_TOTAL_ROWS, *self.messages)
                )
            )
        )


def require_audits_passed(*results: DataFrame) -> None:
    """Raise ``AuditError`` listing every failure in the given ``Audit.check`` results, if there are any."""
    failures = union_by_name(*results).filter(~F.col("passed")).collect()
    if failures:
        messages = (
            f"{row.message} ({row.violations} nulls in {row.total_rows} rows)"
            for row in failures
        )
        raise AuditError("; ".join(messages))


def find_invalid_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``count``."""
    return df.groupBy(*key).count().filter(any_missing(*key) | (F.col("count") > 1))


def require_unique_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``AuditError`` unless ``key`` is unique and non-null."""
    invalid_key = find_invalid_keys(df, key).first()
    if invalid_key:
        raise AuditError(
            f"{', '.join(key)} must be present and unique, but found {invalid_key.asDict()}"
        )
