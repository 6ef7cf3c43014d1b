"""Skew-tolerant ordered window metrics per key, such as row numbers, running sums, lag and lead.

A standard window sorts all rows of a key in one task. Here, the rows of a hot key are range-partitioned into
slices and the window is evaluated per slice. Cross-slice state (the preceding row count, sum or last value)
comes from a summary with one row per slice. All other keys use a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermart.functions import same_values
from ordermart.operators.skew import hot_key_condition
from ordermart.operators.slices import SLICE, with_slices
from ordermart.session import checkpoint

_TIE_BREAKER = "_tie_breaker"


@dataclass(frozen=True)
class WindowMetric:
    """A window metric decomposed so that it can be computed per slice and then combined."""

    within: Callable[[WindowSpec], Column]
    """Computes the metric over the ordered rows of one slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into the state other slices need, given a struct of the sort columns."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from the ordered summaries of its key."""
    combine: Callable[[Column, Column], Column]
    """Merges the ``within`` and ``carry`` results into the final metric; the latter is null if nothing is carried."""
    unsliced: Callable[[WindowSpec], Column] | None = None
    """Computes the metric over all rows of an unsliced key. Defaults to ``within``."""


def row_number() -> WindowMetric:
    """Return a metric for the 1-based row number."""
    return WindowMetric(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda sort_key: F.count("*"),
        carry=lambda counts, window: F.sum(counts).over(_before(window)),
        combine=_null_safe_add,
    )


def reverse_row_number() -> WindowMetric:
    """Return a metric for the 1-based row number counted from the last row, without a second sort."""
    return WindowMetric(
        within=lambda window: F.count("*").over(_unbounded_frame(window))
        - F.row_number().over(window)
        + 1,
        summary=lambda sort_key: F.count("*"),
        carry=lambda counts, window: F.sum(counts).over(_unbounded_frame(window))
        - F.sum(counts).over(_cumulative_frame(window)),
        combine=_null_safe_add,
    )


def running_sum(column: Column | str) -> WindowMetric:
    """Return a metric for the cumulative sum through the current row, null until the first non-null value."""
    return WindowMetric(
        within=lambda window: F.sum(column).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(column),
        carry=lambda sums, window: F.sum(sums).over(_before(window)),
        combine=_null_safe_add,
    )


def partition_sum(column: Column | str) -> WindowMetric:
    """Return a metric for the sum over all rows of the key."""
    return WindowMetric(
        within=lambda window: F.sum(column).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(column),
        carry=lambda sums, window: F.sum(sums).over(_unbounded_frame(window)),
        combine=lambda own, carried: F.coalesce(carried, own),
    )


def lag(column: str) -> WindowMetric:
    """Return a metric for the previous row's value, respecting nulls."""
    return _offset_metric(column, F.lag, F.max_by)


def lead(column: str) -> WindowMetric:
    """Return a metric for the next row's value, respecting nulls."""
    return _offset_metric(column, F.lead, F.min_by)


def last_non_null(column: str) -> WindowMetric:
    """Return a metric that forward-fills the last non-null value up to the current row."""
    return WindowMetric(
        within=lambda window: F.last(column, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: F.max_by(
            column, F.when(F.isnotnull(column), sort_key)
        ),
        carry=lambda values, window: F.last(values, ignorenulls=True).over(
            _before(window)
        ),
        combine=F.coalesce,
    )


def with_window_metrics(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    figures: Mapping[str, WindowMetric],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the metrics in ``figures``, partitioned by ``key`` and sorted by ``order_by`` ascending, nulls first.

    Tied rows get consecutive positions in arbitrary order. ``probe`` is a cheaper DataFrame with the same keys,
    used to detect hot keys.
    """
    is_hot = hot_key_condition(df if probe is None else probe, key)
    window = Window.partitionBy(*key).orderBy(*order_by)
    unsliced_exprs = {
        name: (metric.unsliced or metric.within)(window)
        for name, metric in figures.items()
    }
    if is_hot is None:
        return df.withColumns(unsliced_exprs)

    # The tie-breaker lets slice boundaries fall between duplicate rows. Checkpoint to materialize it before any shuffle.
    hot_df = checkpoint(
        df.filter(is_hot).withColumn(_TIE_BREAKER, F.monotonically_increasing_id())
    )
    hot_df = with_sliced_window_metrics(
        hot_df, key, [*order_by, _TIE_BREAKER], figures
    ).drop(_TIE_BREAKER)
    return df.filter(~is_hot).withColumns(unsliced_exprs).unionByName(hot_df)


def with_sliced_window_metrics(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    figures: Mapping[str, WindowMetric],
) -> DataFrame:
    """Add the metrics in ``figures``, computed per slice. ``df`` should be cheap to scan and have few or no keys.

    The broadcast summary has at most one row per slice plus one per key.
    """
    sliced = with_slices(df, [*key, *order_by])
    group_cols = [*key, SLICE]
    sort_key = F.struct(*order_by)
    summary_window = Window.partitionBy(*key).orderBy(SLICE)
    summary = sliced.groupBy(*group_cols).agg(
        *(metric.summary(sort_key).alias(name) for name, metric in figures.items())
    )
    carried = summary.withColumns(
        {
            name: metric.carry(F.col(name), summary_window)
            for name, metric in figures.items()
        }
    )

    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    partials = sliced.withColumns(
        {name: metric.within(window) for name, metric in figures.items()}
    )
    joined = partials.alias("own").join(
        F.broadcast(carried).alias("carried"),
        same_values("own", "carried", group_cols),
        "left",
    )
    return joined.select(
        *(f"own.{column}" for column in df.columns),
        *(
            metric.combine(F.col(f"own.{name}"), F.col(f"carried.{name}")).alias(name)
            for name, metric in figures.items()
        ),
    )


def _offset_metric(
    column: str, offset_fn: Callable, boundary_agg: Callable
) -> WindowMetric:
    # Wrap the value in a struct to distinguish a null value in the adjacent row from a missing row.
    wrapped = F.struct(F.col(column).alias("value"))
    return WindowMetric(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda boundary_values, window: offset_fn(boundary_values).over(window),
        combine=lambda own, carried: F.coalesce(own, carried)["value"],
        unsliced=lambda window: offset_fn(column).over(window),
    )


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
