"""Vehicle order history and daily revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import count_or_zero, day_of, money_or_zero, ratio
from ordermart.models.lifetime_value import valid_user_orders
from ordermart.operators.calendar import fill_days
from ordermart.operators.latest import latest_per_key
from ordermart.operators.sequence import (
    with_window_metrics,
    reverse_row_number,
    lag,
    running_sum,
)
from ordermart.sources import Source, read_table


def latest_order_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's latest order, for customer service. Break ties by highest order id, then latest load."""
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    latest_orders = latest_per_key(
        orders,
        ["user_id"],
        ["created_at", "order_id", "loaded_at", "grand_total", "car_id"],
    )
    return latest_orders.select(
        "user_id", "order_id", "car_id", "grand_total", "created_at"
    )


def user_order_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its per-user rank (newest first), previous order details and running total."""
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    sequenced_orders = with_window_metrics(
        orders.select("user_id", "order_id", "created_at", "grand_total"),
        key=["user_id"],
        order_by=["created_at", "order_id", "grand_total"],
        figures={
            "order_rank": reverse_row_number(),
            "previous_total": lag("grand_total"),
            "previous_created_at": lag("created_at"),
            "value": running_sum("grand_total"),
        },
    )
    return sequenced_orders.select(
        "user_id",
        "order_rank",
        "order_id",
        "created_at",
        "grand_total",
        "previous_total",
        "previous_created_at",
        money_or_zero("value").alias("value_to_date"),
    )


def daily_revenue_moving_avg(
    spark: SparkSession, source: Source, window_days: int = 30
) -> DataFrame:
    """Compute daily revenue with a trailing moving average and one-day lag. Days without orders count as 0."""
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    daily_totals = orders.groupBy(day_of("created_at").alias("order_date")).agg(
        F.count("order_id").alias("count_of_orders"),
        F.sum("grand_total").alias("revenue"),
    )
    filled_totals = fill_days(daily_totals, "order_date").withColumns(
        {
            "count_of_orders": count_or_zero("count_of_orders"),
            "revenue": money_or_zero("revenue"),
        }
    )
    date_window = Window.orderBy("order_date")
    trailing_window = date_window.rowsBetween(1 - window_days, Window.currentRow)
    return filled_totals.withColumns(
        {
            "revenue_moving_avg": ratio(
                F.sum("revenue").over(trailing_window),
                F.count("*").over(trailing_window),
            ),
            "revenue_lag_1": F.lag("revenue").over(date_window),
        }
    )
