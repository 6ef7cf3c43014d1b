"""Payment total, order count, average order value and first and last purchase dates per retail customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import count_or_zero, money_or_zero, money_sum, ratio
from ordermart.models.retail import (
    CUSTOMER_COLUMNS,
    PURCHASED_AT,
    customer_rows,
    valid_orders,
    with_order_value,
)
from ordermart.operators.skew import skew_join


def payment_summary(
    customers: DataFrame, retail_orders: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Return the payment summary for each distinct customer row, including customers with no orders.

    A customer row that appears twice doubles the total but leaves the count and average unchanged. Summing the
    pre-aggregated metrics once per duplicate gives the same result as a customer-order join, without the fan-out.
    """
    customers_df = customer_rows(customers).select(*CUSTOMER_COLUMNS)
    metrics = payment_metrics(
        with_order_value(valid_orders(retail_orders), order_payments)
    )
    date_cols = ["last_order_date", "first_order_date"]
    return (
        skew_join(customers_df, metrics, "customer_id", "left")
        .groupBy(*CUSTOMER_COLUMNS, "count_of_orders", *date_cols)
        .agg(
            F.sum("sum_of_orders").alias("sum_of_orders"),
            F.sum("order_rows").alias("order_rows"),
        )
        .select(*CUSTOMER_COLUMNS, *_summary_columns(), *date_cols)
    )


def payment_summary_by_id(customers: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build the summary from ``payment_metrics`` output. ``customers`` must have one row per id."""
    summary = customers.join(metrics, "customer_id", "left")
    return summary.select(
        *customers.columns, *_summary_columns(), "first_order_date", "last_order_date"
    )


def payment_metrics(orders_with_value: DataFrame) -> DataFrame:
    """Aggregate payment total, order counts and first and last order dates for each customer with orders."""
    return orders_with_value.groupBy("customer_id").agg(
        money_sum("worth").alias("sum_of_orders"),
        F.count_distinct("order_id").alias("count_of_orders"),
        F.count("*").alias("order_rows"),
        F.min(PURCHASED_AT).alias("first_order_date"),
        F.max(PURCHASED_AT).alias("last_order_date"),
    )


def _summary_columns() -> list[Column]:
    """Return the summary columns, defaulting to zero for customers with no orders.

    The average is taken over all order rows, so unpaid orders lower it.
    """
    return [
        money_or_zero("sum_of_orders").alias("sum_of_orders"),
        count_or_zero("count_of_orders").alias("count_of_orders"),
        F.coalesce(ratio("sum_of_orders", "order_rows"), F.lit(0.0)).alias(
            "avg_order_value"
        ),
    ]
