"""Exact row numbers, percent ranks and moving averages over a whole table, without a single-task sort.

Each function reads its input several times, so hand it a table or a checkpoint. Functions that are applied to
the same rows can share one ``sample`` of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import MAX_PREC, localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import ratio, same_values
from ordermart.operators.sequence import with_sliced_window_metrics, row_number
from ordermart.operators.skew import broadcast_if_small
from ordermart.operators.slices import SLICE, SliceBoundaries, Sample
from ordermart.session import checkpoint


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, ascending by ``order_by``, which should be unique."""
    return with_sliced_window_metrics(df, [], order_by, {output_col: row_number()})


def with_percent_rank(
    df: DataFrame,
    value_col: str,
    output_col: str,
    row_id: str,
    partition_by: Sequence[str] = (),
    sample: Sample | None = None,
) -> DataFrame:
    """Add the fraction of other rows with a strictly smaller numeric ``value_col``, or 0 if there are no others.

    If ``partition_by`` is given, ranks are computed within each group. Rows equal to a slice boundary get a
    dedicated slice. They share one rank and need no sorting, so they are salted by ``row_id`` across tasks,
    and even a value shared by a third of the rows causes no skew.
    """
    sort_key = F.struct(*partition_by, value_col)
    boundaries = (sample or Sample.of(df, [*partition_by, value_col])).cuts(
        [*partition_by, value_col]
    )
    is_boundary = F.get(boundaries.values, F.col(SLICE)).eqNullSafe(sort_key)
    sliced = boundaries.with_place(df, sort_key).withColumns(
        {
            SLICE: F.col(SLICE) * 2 + is_boundary.cast("int"),
            "_salt": F.when(is_boundary, F.hash(row_id)),
        }
    )

    group_cols = [*partition_by, SLICE]
    group_window = Window.partitionBy(*partition_by)
    offsets = (
        sliced.groupBy(*group_cols)
        .count()
        .withColumns(
            {
                "_before": F.sum("count").over(group_window.orderBy(SLICE))
                - F.col("count"),
                "_others": F.sum("count").over(group_window) - 1,
            }
        )
    )
    # There are at most two slices per boundary, but the number of groups is unbounded.
    offsets = (
        broadcast_if_small(checkpoint(offsets))
        if partition_by
        else F.broadcast(offsets)
    )

    # High-precision decimals are slow to compare, so sort as doubles and use the decimals only to break ties.
    slice_window = Window.partitionBy(*group_cols, "_salt").orderBy(
        F.col(value_col).cast("double"), value_col
    )
    ranked = sliced.withColumn("_smaller", F.rank().over(slice_window) - 1)
    percent_rank = F.coalesce(
        ratio(F.col("_before") + F.col("_smaller"), "_others"), F.lit(0.0)
    )
    return (
        ranked.alias("ranked")
        .join(
            offsets.alias("offsets"),
            same_values("ranked", "offsets", group_cols),
            "left",
        )
        .select(
            *(f"ranked.{column}" for column in df.columns),
            percent_rank.alias(output_col),
        )
    )


def with_moving_average(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    frame_rows: int,
    output_col: str,
    probe: DataFrame | None = None,
    sample: Sample | None = None,
) -> DataFrame:
    """Add the average of ``value_col`` over the current row and the ``frame_rows - 1`` preceding rows.

    ``order_by`` must be unique, and ``value_col`` must be a decimal or integer column. A frame's sum is the current
    running total minus the running total ``frame_rows`` rows earlier. Totals needed outside their own slice are
    copied as overlap rows to the one slice that needs them, so slicing is independent of the frame size. ``probe``
    is a cheaper DataFrame with the same ``value_col`` and ``order_by`` columns, used to compute the slice boundaries
    and overlap rows.
    """
    if frame_rows < 1:
        raise ValueError("frame_rows must be at least 1.")
    probe = (df if probe is None else probe).select(
        *dict.fromkeys([*order_by, value_col])
    )
    boundaries = (sample or Sample.of(probe, order_by)).cuts(order_by)
    increments = {
        "_rows": F.lit(1),
        "_present": F.isnotnull(value_col).cast("int"),
        "_sum": F.coalesce(value_col, F.lit(0)),
    }
    df, probe = (
        boundaries.with_place(source, F.struct(*order_by)).withColumns(increments)
        for source in (df, probe)
    )
    prefix_sums = _slice_prefix_sums(probe, list(increments))

    reverse_window = Window.partitionBy(SLICE).orderBy(*map(F.desc, order_by))
    end_totals = {
        name: F.get(prefix_sums[name].values, F.col(SLICE) + 1) for name in increments
    }
    suffix_frame = reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    overlap = (
        probe.withColumn("_lent", F.row_number().over(reverse_window))
        .filter(F.col("_lent") <= frame_rows)
        .select(
            *(
                (end_totals[name] - F.sum(name).over(suffix_frame) + F.col(name)).alias(
                    f"{name}_lent"
                )
                for name in increments
            )
        )
    )
    target_row = F.col("_rows_lent") + frame_rows
    slice_ends = SliceBoundaries.of(
        prefix_sums["_rows"].items[1:], prefix_sums["_rows"].element_type
    )
    overlap = slice_ends.with_place(
        overlap.filter(target_row <= slice_ends.items[-1]), target_row
    )

    start_totals = {
        name: F.get(prefix_sums[name].values, F.col(SLICE)) for name in increments
    }
    prefix_frame = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.coalesce(
            f"{name}_lent", start_totals[name] + F.sum(name).over(prefix_frame)
        )
        for name in increments
    }
    lagged_frame = (
        Window.partitionBy(SLICE)
        .orderBy("_rows")
        .rangeBetween(Window.unboundedPreceding, -frame_rows)
    )

    def moving_sum(column: str) -> Column:
        return F.col(column) - F.coalesce(F.last(column).over(lagged_frame), F.lit(0))

    return (
        df.unionByName(overlap, allowMissingColumns=True)
        .withColumns(running_totals)
        .withColumn(output_col, ratio(moving_sum("_sum"), moving_sum("_present")))
        .filter(F.isnull("_rows_lent"))
        .drop(*increments, *overlap.columns)
    )


def _slice_prefix_sums(
    sliced: DataFrame, columns: Sequence[str]
) -> dict[str, SliceBoundaries]:
    """Return each column's exclusive prefix sums by slice, with the grand total as the final entry."""
    summary = sliced.groupBy(SLICE).agg(
        *(F.sum(column).alias(column) for column in columns)
    )
    sums = {row[SLICE]: row for row in summary.collect()}
    totals = [dict.fromkeys(columns, 0)]
    with localcontext(prec=MAX_PREC):
        for slice_id in range(max(sums, default=0) + 1):
            totals.append(
                {
                    column: totals[-1][column] + sums.get(slice_id, totals[0])[column]
                    for column in columns
                }
            )
    return {
        name: SliceBoundaries.of(
            [total[name] for total in totals], summary.schema[name].dataType
        )
        for name in columns
    }
