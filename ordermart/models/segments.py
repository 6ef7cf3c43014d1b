"""Delivered-order metrics, payment behavior and value segmentation for retail customers."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import (
    all_present,
    count_or_zero,
    instant,
    money_or_zero,
    money_sum,
    ratio,
    segment_of,
)
from ordermart.models.retail import (
    CUSTOMER_COLUMNS,
    PURCHASED_AT,
    customer_rows,
    has_installments,
    is_credit_card,
    is_delivered,
    prefilter_payments,
)
from ordermart.operators.skew import skew_join

# Default date range for jobs that do not specify one.
DEFAULT_START = datetime(2024, 1, 1)
DEFAULT_END = datetime(2024, 6, 30)


def build_segments(
    customers: DataFrame,
    retail_orders: DataFrame,
    order_payments: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Return every customer row with its metrics and segment for purchases from ``start`` to ``end``."""
    orders = delivered_between(retail_orders, start, end)
    valid_customers = customer_rows(customers).select(*CUSTOMER_COLUMNS)
    return with_segment(
        skew_join(
            valid_customers,
            segment_metrics(orders, order_payments),
            "customer_id",
            "left",
        )
    )


def delivered_orders(retail_orders: DataFrame) -> DataFrame:
    """Return delivered order rows with a non-null ``customer_id``. The ``order_id`` may be null."""
    return retail_orders.filter(is_delivered() & F.isnotnull("customer_id"))


def delivered_between(retail_orders: DataFrame, start: date, end: date) -> DataFrame:
    """Return delivered orders purchased from ``start`` to ``end``, inclusive. Dates are treated as midnight."""
    if datetime.fromisoformat(end.isoformat()) < datetime.fromisoformat(
        start.isoformat()
    ):
        raise ValueError("A window cannot end before it starts.")
    return delivered_orders(retail_orders).filter(
        F.col(PURCHASED_AT).between(instant(start), instant(end))
    )


def payment_lines(order_payments: DataFrame) -> DataFrame:
    """Aggregate non-null payments per order into a count, a total, and credit card and installment flags."""
    payments = order_payments.filter(all_present("order_id", "payment_value"))
    return payments.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum("payment_value").alias("value"),
        F.bool_or(is_credit_card()).alias("by_card"),
        F.bool_or(has_installments()).alias("in_installments"),
    )


def segment_metrics(
    orders: DataFrame,
    order_payments: DataFrame,
    *period_cols: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Aggregate order totals, counts and dates by customer and any ``period_cols``.

    Each order row contributes one line per payment, or a single zero-value line if it is unpaid. Orders with a
    null ID contribute a zero-value line and affect the dates, but not the order count. Pre-aggregating by order
    replaces three distinct counts with plain counts, so Spark does not have to expand every row once for each.
    """
    per_order = (
        skew_join(
            orders,
            payment_lines(prefilter_payments(orders, order_payments)),
            "order_id",
            "left",
            probe,
        )
        .groupBy("order_id", "customer_id", *period_cols, "by_card", "in_installments")
        .agg(
            F.sum(F.coalesce("lines", F.lit(1))).alias("lines"),
            F.sum("value").alias("value"),
            F.max(PURCHASED_AT).alias("latest"),
            F.min(PURCHASED_AT).alias("earliest"),
        )
    )
    return per_order.groupBy("customer_id", *period_cols).agg(
        F.count("order_id").alias("count_of_orders"),
        money_sum("value").alias("sum_of_orders"),
        F.sum("lines").alias("lines"),
        F.max("latest").alias("most_recent_order_date"),
        F.min("earliest").alias("first_order_date"),
        F.count_if("by_card").alias("credit_card_orders"),
        F.count_if("in_installments").alias("installment_orders"),
    )


def with_segment(metrics: DataFrame) -> DataFrame:
    """Finalize ``segment_metrics`` output: zero-fill counts and totals, average per line, and assign the segment."""
    count_cols = ("count_of_orders", "credit_card_orders", "installment_orders")
    output_exprs = {
        **{column: count_or_zero(column) for column in count_cols},
        "sum_of_orders": money_or_zero("sum_of_orders"),
        "lines": F.coalesce(ratio("sum_of_orders", "lines"), F.lit(0.0)),
        "customer_segment": segment_of("count_of_orders"),
    }
    return metrics.withColumns(output_exprs).withColumnRenamed(
        "lines", "avg_order_value"
    )
