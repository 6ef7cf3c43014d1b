"""Payment type mix and installment schedule reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import all_present, money_sum, month_of, ratio
from ordermart.models.retail import (
    PURCHASED_AT,
    has_installments,
    is_credit_card,
    is_delivered,
)
from ordermart.operators.skew import skew_join
from ordermart.session import checkpoint
from ordermart.sources import Source, read_tables

_CENT = Decimal("0.01")


def payment_mix_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly payment type mix for delivered orders. An order with several types counts under each."""
    orders, payments = read_tables(spark, source, "retail_orders", "order_payments")
    valid_payments = payments.filter(all_present("order_id", "payment_value"))
    per_order = (
        skew_join(
            valid_payments, _purchase_months(orders.filter(is_delivered())), "order_id"
        )
        .groupBy("order_id", "purchase_month", "payment_type")
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(has_installments()).alias("in_installments"),
            F.sum("payment_value").alias("value"),
        )
    )
    mix = per_order.groupBy("purchase_month", "payment_type").agg(
        F.sum("rows").alias("payment_rows"),
        F.count("*").alias("count_of_orders"),
        F.count_if("in_installments").alias("installment_orders"),
        money_sum("value").alias("payment_total"),
    )
    # payment_type is free text, so the number of rows per month is unbounded.
    mix = checkpoint(mix)
    monthly_totals = mix.groupBy("purchase_month").agg(
        F.sum("payment_total").alias("month_total")
    )
    mix_with_totals = mix.join(F.broadcast(monthly_totals), "purchase_month")
    return mix_with_totals.withColumn(
        "value_share", ratio("payment_total", "month_total")
    ).drop("month_total")


def installment_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Return credit card installment counts and amounts by purchase month and due month.

    Installments are equal amounts in whole cents, due monthly from the month after purchase, with the remainder
    added to the first. Payments are aggregated by month and term before being exploded into installments.
    """
    orders, payments = read_tables(spark, source, "retail_orders", "order_payments")
    card_payments = payments.filter(
        is_credit_card() & (F.col("payment_value") > 0) & F.isnotnull("order_id")
    )
    term_months = F.greatest("payment_installments", F.lit(1))
    installment = (
        F.call_function(
            "div", (F.col("payment_value") * 100).cast("bigint"), term_months
        )
        * _CENT
    )
    plans = (
        skew_join(card_payments, _purchase_months(orders), "order_id")
        .groupBy("purchase_month", term_months.alias("length"))
        .agg(
            F.count("*").alias("payments"),
            F.sum("payment_value").alias("value"),
            F.sum(installment).alias("monthly"),
        )
    )
    remainder = F.when(
        F.col("number") == 1, F.col("value") - F.col("monthly") * F.col("length")
    ).otherwise(0)
    return (
        plans.withColumn("number", F.explode(F.sequence(F.lit(1), "length")))
        .groupBy(
            "purchase_month",
            F.add_months("purchase_month", F.col("number")).alias("due_month"),
        )
        .agg(
            F.sum("payments").alias("installment_count"),
            money_sum(F.col("monthly") + remainder).alias("amount_due"),
        )
    )


def _purchase_months(orders: DataFrame) -> DataFrame:
    """Return one row per order with the month of its earliest purchase timestamp."""
    dated_orders = orders.filter(all_present("order_id", PURCHASED_AT))
    return dated_orders.groupBy("order_id").agg(
        month_of(F.min(PURCHASED_AT)).alias("purchase_month")
    )
