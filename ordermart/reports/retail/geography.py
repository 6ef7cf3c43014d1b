"""Retail revenue by customer location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import count_or_zero, money_sum, month_of, ratio, same_values
from ordermart.models.payment_summary import payment_metrics
from ordermart.models.retail import (
    PURCHASED_AT,
    customer_versions,
    is_delivered,
    latest_customer_rows,
    valid_orders,
    with_order_value,
)
from ordermart.operators.as_of import as_of_join
from ordermart.operators.latest import top_n_per_key
from ordermart.operators.stacking import union_by_name
from ordermart.session import checkpoint
from ordermart.sources import Source, read_tables


def top_customers_per_state(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the top customers by delivered spend in their current state, with their share of the state total."""
    customers, orders, payments = read_tables(
        spark, source, "customers", "retail_orders", "order_payments"
    )
    spend = payment_metrics(
        with_order_value(valid_orders(orders).filter(is_delivered()), payments)
    )
    customers_with_spend = latest_customer_rows(customers).join(spend, "customer_id")
    buyers = checkpoint(
        customers_with_spend.select(
            "customer_id", "customer_state", "count_of_orders", "sum_of_orders"
        )
    )

    group_keys = ["customer_state"]
    top_buyers = top_n_per_key(
        buyers,
        group_keys,
        [F.desc("sum_of_orders"), "customer_id"],
        top_n,
        "state_rank",
    )
    totals = buyers.groupBy(*group_keys).agg(
        F.sum("sum_of_orders").alias("state_total")
    )
    return (
        top_buyers.alias("best")
        .join(totals.alias("totals"), same_values("best", "totals", group_keys))
        .select(
            "customer_id",
            "best.customer_state",
            "state_rank",
            "count_of_orders",
            "sum_of_orders",
            ratio("sum_of_orders", "state_total").alias("state_share"),
        )
    )


def geographic_revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up customers, buyers, orders and payments by current zip prefix, city and state, with a grand total.

    ``geo_level`` distinguishes the nulls in subtotal rows from missing address fields.
    """
    customers, orders, payments = read_tables(
        spark, source, "customers", "retail_orders", "order_payments"
    )
    spend = payment_metrics(with_order_value(valid_orders(orders), payments))
    geo_columns = ["customer_state", "customer_city", "customer_zip_code_prefix"]
    geo_level = (
        F.when(F.grouping("customer_state") == 1, "total")
        .when(F.grouping("customer_city") == 1, "state")
        .when(F.grouping("customer_zip_code_prefix") == 1, "city")
        .otherwise("zip")
    )
    # A rollup copies each input row once per level, so pre-aggregate customers to the finest grain first.
    per_zip = (
        latest_customer_rows(customers)
        .join(spend, "customer_id", "left")
        .groupBy(*geo_columns)
        .agg(
            F.count("*").alias("customers"),
            F.count("count_of_orders").alias("buyers"),
            F.sum("count_of_orders").alias("orders"),
            F.sum("sum_of_orders").alias("value"),
        )
    )
    rolled_up = per_zip.rollup(*geo_columns).agg(
        geo_level.alias("geo_level"),
        F.sum("customers").alias("customer_count"),
        F.sum("buyers").alias("buyer_count"),
        count_or_zero(F.sum("orders")).alias("count_of_orders"),
        money_sum("value").alias("sum_of_orders"),
    )
    return rolled_up.select("geo_level", *rolled_up.drop("geo_level").columns)


def state_revenue_at_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue by customer state as of purchase time, so address changes do not restate history.

    Purchases made before a customer's first record was loaded use the state from that record.
    """
    customers, orders, payments = read_tables(
        spark, source, "customers", "retail_orders", "order_payments"
    )
    state_history = checkpoint(
        customer_versions(customers).select(
            "customer_id", "loaded_at", "customer_state"
        )
    )
    initial_states = state_history.groupBy("customer_id").agg(
        F.min_by("customer_state", "loaded_at").alias("customer_state")
    )
    dated_orders = (
        valid_orders(orders)
        .filter(F.isnotnull(PURCHASED_AT))
        .select("customer_id", "order_id", PURCHASED_AT)
    )
    orders_with_state = as_of_join(
        dated_orders,
        union_by_name(state_history, initial_states),
        "customer_id",
        PURCHASED_AT,
        "loaded_at",
    )
    return (
        with_order_value(orders_with_state, payments, probe=dated_orders)
        .groupBy("customer_state", month_of(PURCHASED_AT).alias("purchase_month"))
        .agg(
            F.count_distinct("order_id").alias("count_of_orders"),
            money_sum("worth").alias("sum_of_orders"),
        )
    )
