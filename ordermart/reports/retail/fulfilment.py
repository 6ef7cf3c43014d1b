"""Order lead time and backlog reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import count_or_zero, day_of, month_of, ratio, seconds_from
from ordermart.models.retail import PURCHASED_AT, is_delivered
from ordermart.operators.calendar import fill_days
from ordermart.operators.quantiles import exact_quantiles, value_counts
from ordermart.sources import Source, read_table

_STAGE_END_COLUMNS = {
    "approval": "order_approved_at",
    "delivery": "order_delivered_customer_date",
}
_CANCELED_STATUSES = ["canceled", "unavailable"]
_BACKLOG_SERIES = ["opened", "open", "overdue"]


def delivery_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly mean, exact median and 90th percentile of hours from purchase to approval and to delivery.

    Negative durations are data errors. They are counted separately and excluded from all other metrics.
    """
    orders = read_table(spark, source, "retail_orders").filter(
        is_delivered() & F.isnotnull(PURCHASED_AT)
    )
    duration_exprs = [
        seconds_from(PURCHASED_AT, end).alias(stage)
        for stage, end in _STAGE_END_COLUMNS.items()
    ]
    durations = orders.unpivot(
        [month_of(PURCHASED_AT).alias("purchase_month")],
        duration_exprs,
        "stage",
        "seconds",
    )
    group_keys = ["purchase_month", "stage"]
    counts = value_counts(
        durations.filter(F.isnotnull("seconds")), group_keys, "seconds"
    )

    seconds = F.col("seconds")
    row_count = F.col("count")
    totals = counts.groupBy(*group_keys).agg(
        count_or_zero(F.sum(F.when(seconds < 0, row_count))).alias("negative_rows"),
        count_or_zero(F.sum(F.when(seconds >= 0, row_count))).alias("measured_rows"),
        F.sum(F.when(seconds >= 0, seconds * row_count)).alias("all_seconds"),
    )
    probabilities = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    quantiles = exact_quantiles(
        counts.filter(seconds >= 0), group_keys, "seconds", probabilities
    )
    stats_seconds = totals.join(quantiles, group_keys, "left").withColumn(
        "mean", ratio("all_seconds", "measured_rows")
    )
    hour_exprs = [
        ratio(name, F.lit(3600)).alias(f"{name}_hours")
        for name in ("mean", "median", "p90")
    ]
    return stats_seconds.select(
        *group_keys, "negative_rows", "measured_rows", *hour_exprs
    )


def open_order_backlog(
    spark: SparkSession, source: Source, overdue_days: int = 30
) -> DataFrame:
    """Return daily counts of orders purchased but not yet delivered, and of those open for over ``overdue_days``.

    To avoid exploding orders into one row per open day, each order emits +1 on the day it opens and -1
    on the day it closes. A running sum over the calendar gives the backlog.
    """
    orders = read_table(spark, source, "retail_orders").filter(F.isnotnull("order_id"))
    intervals = (
        orders.groupBy("order_id")
        .agg(
            day_of(F.min(PURCHASED_AT)).alias("opens"),
            day_of(F.min("order_delivered_customer_date")).alias("closes"),
            F.count_if(F.col("order_status").isin(_CANCELED_STATUSES)).alias(
                "called_off"
            ),
        )
        .filter(F.isnotnull("opens") & (F.col("called_off") == 0))
    )
    open_date = F.col("opens")
    deltas = [
        _backlog_delta("opened", open_date, 1),
        *_interval_deltas("open", open_date),
        *_interval_deltas("overdue", F.date_add(open_date, overdue_days + 1)),
    ]
    daily_deltas = (
        intervals.select(F.inline(F.array(*deltas)))
        .filter(F.isnotnull("backlog_date"))
        .groupBy("backlog_date")
        .agg(
            *(
                F.sum(F.when(F.col("series") == name, F.col("change"))).alias(name)
                for name in _BACKLOG_SERIES
            )
        )
    )
    last_open_date = F.max(F.when(F.isnotnull("opened"), F.col("backlog_date"))).over(
        Window.partitionBy()
    )
    deltas_in_range = daily_deltas.withColumn("last_opening", last_open_date).filter(
        F.col("backlog_date") <= F.col("last_opening")
    )
    cumulative_window = Window.orderBy("backlog_date")
    return fill_days(deltas_in_range, "backlog_date").select(
        "backlog_date",
        count_or_zero("opened").alias("opened_orders"),
        count_or_zero(F.sum("open").over(cumulative_window)).alias("open_orders"),
        count_or_zero(F.sum("overdue").over(cumulative_window)).alias("overdue_orders"),
    )


def _interval_deltas(series: str, start: Column) -> list[Column]:
    """Return a +1 delta at ``start`` and a -1 delta when the order closes. They cancel if it closed by ``start``."""
    end = F.when(F.isnotnull("closes"), F.greatest(start, "closes"))
    return [_backlog_delta(series, start, 1), _backlog_delta(series, end, -1)]


def _backlog_delta(series: str, day: Column, delta: int) -> Column:
    return F.struct(
        F.lit(series).alias("series"),
        day.alias("backlog_date"),
        F.lit(delta).alias("change"),
    )
