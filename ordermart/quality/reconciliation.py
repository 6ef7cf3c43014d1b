"""Reconcile totals that differ between models built from the same sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import all_present, count_or_zero, money_sum, month_of
from ordermart.models.car_models import car_names
from ordermart.models.retail import (
    PURCHASED_AT,
    distinct_customer_ids,
    customer_rows,
    is_delivered,
    valid_orders,
)
from ordermart.operators.skew import skew_join
from ordermart.sources import Source, read_tables


def vehicle_revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile revenue per user with revenue per car model, by month.

    The two models filter orders differently, and duplicate cars or models double-count orders, so
    ``car_model_total = user_model_total - only_user_model + only_car_model + double_counted``.
    """
    orders, cars, models = read_tables(
        spark, source, "vehicle_orders", "cars", "car_models"
    )
    weights = (
        car_names(cars, models).groupBy("car_id").agg(F.sum("weight").alias("weight"))
    )
    per_car = orders.groupBy(
        month_of("created_at").alias("order_month"),
        F.when(all_present("id", "user_id"), F.col("car_id")).alias("car_id"),
        all_present("user_id", "created_at").alias("in_user_model"),
    ).agg(F.sum("grand_total").alias("value"))

    value = F.col("value")
    weight = count_or_zero("weight")
    in_user_model = F.col("in_user_model")
    return (
        per_car.join(weights, "car_id", "left")
        .groupBy("order_month")
        .agg(
            money_sum(value).alias("source_total"),
            money_sum(F.when(in_user_model, value)).alias("user_model_total"),
            money_sum(value * weight).alias("car_model_total"),
            money_sum(F.when(in_user_model & (weight == 0), value)).alias(
                "only_user_model"
            ),
            money_sum(F.when(~in_user_model & (weight > 0), value)).alias(
                "only_car_model"
            ),
            money_sum(F.when(weight > 1, value * (weight - 1))).alias("double_counted"),
        )
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize all payments by month and outcome: matched to a known customer's delivered order, or why not."""
    customers, orders, payments = read_tables(
        spark, source, "customers", "retail_orders", "order_payments"
    )
    known_customers = distinct_customer_ids(customers).withColumn("known", F.lit(True))
    order_matches = (
        skew_join(
            orders.filter(F.isnotnull("order_id")),
            known_customers,
            "customer_id",
            "left",
        )
        .groupBy("order_id")
        .agg(
            F.count("known").alias("known_rows"),
            F.count_if(F.col("known") & is_delivered()).alias("delivered_rows"),
        )
    )
    outcome = (
        F.when(F.isnull("order_id"), "no_order_id")
        .when(F.isnull("payment_value"), "no_value")
        .when(F.isnull("known_rows"), "unknown_order")
        .when(F.col("known_rows") == 0, "no_customer")
        .when(F.col("delivered_rows") == 0, "not_delivered")
        .otherwise("delivered")
    )
    return (
        skew_join(payments, order_matches, "order_id", "left")
        .groupBy(month_of("loaded_at").alias("load_month"), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("payment_rows"),
            money_sum("payment_value").alias("payment_total"),
            F.count_distinct("order_id").alias("count_of_orders"),
        )
    )


def order_count_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers whose order counts differ across the three retail models.

    The payment summary counts distinct orders, order activity counts pairs of customer and order rows, and
    the segments count distinct delivered orders that have a purchase time.
    """
    customers, orders = read_tables(spark, source, "customers", "retail_orders")
    per_order = (
        valid_orders(orders)
        .groupBy("customer_id", "order_id")
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(is_delivered() & F.isnotnull(PURCHASED_AT)).alias("in_segments"),
        )
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count("*").alias("summary_orders"),
        F.sum("rows").alias("order_rows"),
        F.count_if("in_segments").alias("segment_orders"),
    )
    customer_row_counts = (
        customer_rows(customers)
        .groupBy("customer_id")
        .agg(F.count("*").alias("customer_rows"))
    )
    counts = customer_row_counts.join(per_customer, "customer_id").select(
        "customer_id",
        "customer_rows",
        "summary_orders",
        (F.col("order_rows") * F.col("customer_rows")).alias("activity_orders"),
        "segment_orders",
    )
    # summary_orders is always between the other two counts, so one comparison is enough.
    return counts.filter(F.col("segment_orders") != F.col("activity_orders"))
