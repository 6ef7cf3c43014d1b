"""Restatements of closed accounting months caused by late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import money_sum, month_of
from ordermart.models.retail import LATEST_ORDER_SORT_KEY, PURCHASED_AT, is_delivered
from ordermart.operators.latest import latest_per_key
from ordermart.operators.stacking import union_by_name
from ordermart.sources import Source, read_tables


def month_end_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Report delivered orders and revenue per purchase month at every month-end close that changes them.

    A close includes data loaded by the end of its month. Totals are computed incrementally: each month that updates
    an order emits a reversal of its previous state and an entry for its new state, and these deltas are summed.
    """
    orders, payments = (
        df.filter(F.isnotnull("order_id")).withColumn(
            "close_month", month_of("loaded_at")
        )
        for df in read_tables(spark, source, "retail_orders", "order_payments")
    )
    key_cols = ["order_id", "close_month"]
    # The struct distinguishes a non-qualifying order row (null field) from a month with no order row (null struct).
    order_state = F.struct(
        F.when(is_delivered(), month_of(PURCHASED_AT)).alias("month")
    )
    updates = union_by_name(
        latest_per_key(
            orders.drop("customer_id"), key_cols, LATEST_ORDER_SORT_KEY
        ).select(*key_cols, order_state.alias("standing")),
        payments.groupBy(*key_cols).agg(F.sum("payment_value").alias("paid")),
    )

    # An order has at most two rows per month here. Both get the same state, so the second row's deltas net to zero.
    order_window = Window.partitionBy("order_id").orderBy("close_month")
    state_history = updates.withColumns(
        {
            "month": F.last("standing", ignorenulls=True).over(order_window)["month"],
            "paid": F.sum("paid").over(order_window),
        }
    ).withColumns(
        {
            "old_month": F.lag("month").over(order_window),
            "old_paid": F.lag("paid").over(order_window),
        }
    )
    deltas = state_history.selectExpr(
        "close_month",
        "stack(2, month, 1, paid, old_month, -1, -old_paid) AS (purchase_month, orders, value)",
    )
    net_changes = (
        deltas.filter(F.isnotnull("purchase_month"))
        .groupBy("purchase_month", "close_month")
        .agg(
            F.sum("orders").alias("order_change"),
            money_sum("value").alias("value_change"),
        )
        .filter((F.col("order_change") != 0) | (F.col("value_change") != 0))
    )
    close_window = Window.partitionBy("purchase_month").orderBy("close_month")
    return net_changes.select(
        "purchase_month",
        "close_month",
        F.sum("order_change").over(close_window).alias("count_of_orders"),
        F.sum("value_change").over(close_window).alias("sum_of_orders"),
        "order_change",
        "value_change",
    )
