"""Published tables at the retail order grain."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import count_or_zero, instant, money_or_zero, month_of
from ordermart.models.retail import LATEST_ORDER_SORT_KEY, PURCHASED_AT, valid_orders
from ordermart.operators.latest import latest_per_key
from ordermart.operators.membership import prefilter_by_keys
from ordermart.operators.skew import skew_join
from ordermart.operators.stacking import union_by_name
from ordermart.session import target_folder
from ordermart.sinks import Table
from ordermart.sources import Source, read_table, read_tables


def upsert_retail_orders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    since: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Upsert the order rows loaded at or after ``since`` into a table with one row per order.

    If the table does not exist, it is bootstrapped from the rows loaded before ``since``. The result's
    ``merge_action`` column is "updated", "inserted" or "kept".
    """
    orders = read_table(spark, source, "retail_orders").filter(F.isnotnull("order_id"))
    is_new = F.col("loaded_at") >= instant(since)
    table = Table(spark, f"{target_folder(spark, target)}/retail_orders", ["order_id"])
    if not table.exists():
        table.replace(
            latest_per_key(orders.filter(~is_new), ["order_id"], LATEST_ORDER_SORT_KEY)
        )
    run = since.isoformat()
    table.upsert(
        latest_per_key(orders.filter(is_new), ["order_id"], LATEST_ORDER_SORT_KEY), run
    )

    current_df = table.read()
    previous_df = prefilter_by_keys(
        table.read_before(run), current_df.filter(is_new).select("order_id")
    )
    updated_df = previous_df.select("order_id", F.lit("updated").alias("merge_action"))
    return union_by_name(
        current_df.filter(is_new)
        .join(updated_df, "order_id", "left")
        .fillna({"merge_action": "inserted"}),
        current_df.filter(~is_new).withColumn("merge_action", F.lit("kept")),
    )


def order_payment_totals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write every valid order row with its payment total and payment count, partitioned by purchase month."""
    orders, payments = read_tables(spark, source, "retail_orders", "order_payments")
    payment_totals_df = (
        payments.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").alias("value"),
            F.count_distinct("payment_sequential").alias("payments"),
        )
    )
    order_totals_df = skew_join(
        valid_orders(orders), payment_totals_df, "order_id", "left"
    ).select(
        "order_id",
        "customer_id",
        "order_status",
        PURCHASED_AT,
        money_or_zero("value").alias("order_payment_value"),
        count_or_zero("payments").alias("payment_count"),
        month_of(PURCHASED_AT).alias("purchase_month"),
    )
    table = Table(
        spark,
        f"{target_folder(spark, target)}/order_payment_totals",
        partition_by="purchase_month",
    )
    table.replace(order_totals_df)
    return table.read()
