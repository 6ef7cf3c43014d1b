"""Customer-level drilldowns for the retail models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import count_or_zero, segment_of
from ordermart.models.order_activity import activity_metrics
from ordermart.models.payment_summary import payment_metrics
from ordermart.models.retail import (
    current_user_ids,
    distinct_customer_ids,
    customer_rows,
    customer_versions,
    latest_customer_rows,
    valid_orders,
    with_order_value,
)
from ordermart.models.segments import delivered_orders, segment_metrics
from ordermart.operators.ranking import with_percent_rank
from ordermart.operators.sequence import with_window_metrics, reverse_row_number
from ordermart.session import checkpoint
from ordermart.sources import Source, read_table, read_tables


def current_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest record for each customer."""
    return latest_customer_rows(read_table(spark, source, "customers"))


def customer_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return one record per customer and load, ranked by load time with the latest as 1."""
    customers = read_table(spark, source, "customers")
    window_metrics = {"load_rank": reverse_row_number()}
    versions = customer_versions(customers)
    return with_window_metrics(
        versions,
        ["customer_id"],
        ["loaded_at"],
        window_metrics,
        probe=customer_rows(customers),
    )


def account_users(spark: SparkSession, source: Source) -> DataFrame:
    """Map each account to its current user id: the person id, or the account id if that is null."""
    return current_user_ids(read_table(spark, source, "customers"))


def purchase_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order row count and first and last purchase per customer id, before joining to customers."""
    return activity_metrics(valid_orders(read_table(spark, source, "retail_orders")))


def spend_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Sum payments per order and then per customer id, including ids missing from the customers table."""
    orders, payments = read_tables(spark, source, "retail_orders", "order_payments")
    return payment_metrics(with_order_value(valid_orders(orders), payments))


def customer_spend_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's spend and percent rank (the fraction of other buyers who spent strictly less)."""
    spend = checkpoint(
        spend_per_customer(spark, source).select("customer_id", "sum_of_orders")
    )
    return with_percent_rank(
        spend, "sum_of_orders", "spend_percent_rank", row_id="customer_id"
    )


def payment_habits(spark: SparkSession, source: Source) -> DataFrame:
    """Count each customer's all-time delivered orders and how many used a credit card or installments."""
    orders, payments = read_tables(spark, source, "retail_orders", "order_payments")
    metrics = segment_metrics(delivered_orders(orders), payments)
    return metrics.select(
        "customer_id", "count_of_orders", "credit_card_orders", "installment_orders"
    )


def lifetime_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Segment customers by their all-time delivered order count."""
    customers, orders = read_tables(spark, source, "customers", "retail_orders")
    counts = (
        delivered_orders(orders)
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return (
        distinct_customer_ids(customers)
        .join(counts, "customer_id", "left")
        .select(
            "customer_id",
            count_or_zero("orders").alias("count_of_orders"),
            segment_of("orders").alias("customer_segment"),
        )
    )
