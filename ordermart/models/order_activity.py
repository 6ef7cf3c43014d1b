"""Order count and first and last purchase dates for each retail customer with orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.models.retail import (
    PURCHASED_AT,
    customer_rows,
    resolved_user_id,
    valid_orders,
)
from ordermart.operators.skew import skew_join


def activity_metrics(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate row count (including duplicates) and first and last order dates by customer and ``group_cols``."""
    return orders.groupBy("customer_id", *group_cols).agg(
        F.count("*").alias("count_of_orders"),
        F.min(PURCHASED_AT).alias("first_order_date"),
        F.max(PURCHASED_AT).alias("last_order_date"),
    )


def order_activity(customers: DataFrame, retail_orders: DataFrame) -> DataFrame:
    """Return activity metrics per ``customer_id`` and ``user_id``. Duplicate customer rows multiply the order count."""
    users = customer_rows(customers).select("customer_id", resolved_user_id())
    return (
        skew_join(users, activity_metrics(valid_orders(retail_orders)), "customer_id")
        .groupBy("customer_id", "user_id")
        .agg(
            F.sum("count_of_orders").alias("count_of_orders"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )
