"""Person-level profiles and identity resolution for customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import count_or_zero, money_sum
from ordermart.models.retail import (
    PURCHASED_AT,
    current_user_ids,
    customer_rows,
    valid_orders,
)
from ordermart.operators.components import connected_components
from ordermart.operators.skew import skew_join
from ordermart.operators.stacking import union_by_name
from ordermart.session import checkpoint
from ordermart.sources import Source, read_tables


def person_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Build one profile per person across the accounts that currently resolve to them.

    ``main_payment_type`` is the type used on the most distinct orders; ties go to the smallest value.
    """
    customers, orders, payments = read_tables(
        spark, source, "customers", "retail_orders", "order_payments"
    )
    accounts = current_user_ids(customers)
    orders = valid_orders(orders)
    user_orders = checkpoint(
        skew_join(orders, accounts, "customer_id")
        .groupBy("user_id", "order_id")
        .agg(
            F.count("*").alias("copies"),
            F.min(PURCHASED_AT).alias("first"),
            F.max(PURCHASED_AT).alias("last"),
        )
    )
    payment_totals = payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").alias("value")
    )
    user_payments = skew_join(
        user_orders, payment_totals, "order_id", probe=orders
    ).select(
        "user_id", "payment_type", (F.col("value") * F.col("copies")).alias("value")
    )

    # Account and order rows have a null payment_type, so two aggregations (per type, then per user) cover all metrics.
    totals_by_type = (
        union_by_name(accounts, user_orders, user_payments)
        .groupBy("user_id", "payment_type")
        .agg(
            F.count("customer_id").alias("accounts"),
            F.count("order_id").alias("orders"),
            F.count("payment_type").alias("uses"),
            F.sum("value").alias("value"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    payment_sort_key = F.when(
        F.isnotnull("payment_type"), F.struct(-F.col("uses"), "payment_type")
    )
    return totals_by_type.groupBy("user_id").agg(
        F.sum("accounts").alias("account_count"),
        F.sum("orders").alias("count_of_orders"),
        money_sum("value").alias("sum_of_orders"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        F.min(payment_sort_key)["payment_type"].alias("main_payment_type"),
    )


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that are transitively linked by a current or historical person id.

    Each account gets its group's smallest account id, account count and distinct order count.
    """
    customers, orders = read_tables(spark, source, "customers", "retail_orders")
    members = checkpoint(_account_groups(customer_rows(customers)))
    member_orders = skew_join(valid_orders(orders), members, "customer_id")
    order_counts = member_orders.groupBy("group").agg(
        F.count_distinct("order_id").alias("orders")
    )
    groups = (
        members.groupBy("group")
        .agg(F.min("customer_id").alias("group_id"), F.count("*").alias("group_size"))
        .join(order_counts, "group", "left")
    )
    return skew_join(members, groups, "group").select(
        "customer_id",
        "group_id",
        "group_size",
        count_or_zero("orders").alias("group_orders"),
    )


def _account_groups(customers: DataFrame) -> DataFrame:
    """Label each account with a ``group`` that identifies its connected component.

    Nodes are person ids, linked only when one account has had both. This keeps the graph much smaller
    than the table, and a person id shared by many accounts is still a single node.
    """
    person_id = F.col("customer_unique_id")
    accounts = checkpoint(
        customers.groupBy("customer_id").agg(
            F.min(person_id).alias("node"),
            (F.min(person_id) < F.max(person_id)).alias("merged"),
        )
    )
    merged_accounts = skew_join(customers, accounts.filter("merged"), "customer_id")
    edges = merged_accounts.select(F.col("node").alias("a"), person_id.alias("b"))
    person_label = F.concat(F.lit("person "), F.coalesce("component", "node"))
    account_label = F.concat(F.lit("account "), "customer_id")
    account_components = skew_join(
        accounts, connected_components(edges), "node", "left"
    )
    return account_components.select(
        "customer_id", F.coalesce(person_label, account_label).alias("group")
    )
