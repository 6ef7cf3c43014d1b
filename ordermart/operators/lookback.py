"""Run intervals, load-time filters and affected-key detection for incremental runs.

An incremental run recomputes each affected key from its full history. Unlike adding deltas to the stored metrics,
this is idempotent, so overlapping lookback windows and reruns are safe.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import day_of, instant
from ordermart.operators.stacking import union_by_name
from ordermart.session import checkpoint
from ordermart.sources.schemas import SCHEMAS

# Each day's run starts at this hour on the following day and reads the data loaded before then.
RUN_HOUR = 2


def run_start(day: date) -> datetime:
    """Return the start time of the nightly run for ``day``."""
    return datetime.combine(day + timedelta(days=1), time(RUN_HOUR))


def loaded_before(df: DataFrame, cutoff: date) -> DataFrame:
    """Filter a source table to rows loaded before ``cutoff``."""
    return df.filter(F.col("loaded_at") < instant(cutoff))


def sources_as_of(
    sources: Mapping[str, DataFrame], cutoff: date
) -> dict[str, DataFrame]:
    """Return snapshots of the source tables as of ``cutoff``. Tables without ``loaded_at`` are not filtered."""
    snapshots = {
        name: loaded_before(df, cutoff)
        for name, df in sources.items()
        if "loaded_at" in SCHEMAS[name]
    }
    return {**sources, **snapshots}


def is_loaded_since(cutoff: date) -> Column:
    """Return a predicate for rows loaded at or after ``cutoff``, which ``loaded_before`` excludes."""
    return F.col("loaded_at") >= instant(cutoff)


def first_run_day() -> Column:
    """Return the earliest day whose nightly run includes the row."""
    return day_of(F.col("loaded_at") - F.lit(timedelta(hours=RUN_HOUR)))


def in_interval(
    column: str, first_day: date, last_day: date | None, lookback_days: int = 0
) -> Column:
    """Test whether ``column`` is in the inclusive date range or its lookback. A ``last_day`` of None is open-ended."""
    if lookback_days < 0 or (last_day is not None and last_day < first_day):
        raise ValueError(
            "An interval cannot end before it starts, nor have a negative lookback."
        )
    start_filter = F.col(column) >= instant(first_day - timedelta(days=lookback_days))
    return (
        start_filter
        if last_day is None
        else start_filter & (F.col(column) < instant(last_day + timedelta(days=1)))
    )


def get_affected_keys(facts: DataFrame, key: str, is_recent: Column) -> DataFrame:
    """Checkpoint and return the distinct non-null keys of the recent facts."""
    return checkpoint(facts.filter(is_recent & F.isnotnull(key)).select(key).distinct())


def keys_to_recompute(
    key: str, known: DataFrame, stored: DataFrame, active: DataFrame
) -> DataFrame:
    """Return the distinct ``known`` keys that are ``active`` or not yet ``stored``. Inputs may have duplicate keys."""
    inputs = {"known": known, "stored": stored, "active": active}
    key_flags = union_by_name(
        *(df.select(key, F.lit(True).alias(name)) for name, df in inputs.items())
    )
    needs_recompute = (F.count("known") > 0) & (
        (F.count("active") > 0) | (F.count("stored") == 0)
    )
    return (
        key_flags.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(needs_recompute.alias("due"))
        .filter("due")
        .select(key)
    )
