"""Order- and payment-level drilldowns for the retail models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import MONEY, all_present, day_of, money_or_zero, ratio
from ordermart.models.retail import (
    PURCHASED_AT,
    current_user_ids,
    has_installments,
    is_credit_card,
    payment_totals,
    valid_orders,
    with_order_value,
)
from ordermart.models.segments import (
    DEFAULT_END,
    DEFAULT_START,
    delivered_between,
    delivered_orders,
)
from ordermart.operators.sequence import with_window_metrics, lag
from ordermart.operators.skew import skew_join
from ordermart.operators.stacking import union_by_name
from ordermart.sources import Source, read_table, read_tables


def delivered_order_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return all delivered order rows eligible for segmentation, regardless of time window."""
    return delivered_orders(read_table(spark, source, "retail_orders"))


def orders_behind_segments(
    spark: SparkSession,
    source: Source,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Return the order rows used to compute segments for the window from ``start`` to ``end``."""
    return delivered_between(read_table(spark, source, "retail_orders"), start, end)


def orders_with_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order rows of known customers with each account's current user id."""
    customers, orders = read_tables(spark, source, "customers", "retail_orders")
    user_orders = skew_join(
        valid_orders(orders), current_user_ids(customers), "customer_id"
    )
    return user_orders.select("order_id", "customer_id", "user_id", PURCHASED_AT)


def orders_with_worth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each valid order row with the order value used in the payment summary."""
    orders, payments = read_tables(spark, source, "retail_orders", "order_payments")
    return with_order_value(valid_orders(orders), payments).select(
        "order_id", "customer_id", PURCHASED_AT, "worth"
    )


def order_payment_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order and non-null payment. Orders without any get a single row with a value of 0."""
    orders, payments = read_tables(spark, source, "retail_orders", "order_payments")
    unique_orders = (
        valid_orders(orders)
        .groupBy("order_id")
        .agg(F.min(PURCHASED_AT).alias(PURCHASED_AT))
    )
    lines = payments.filter(all_present("order_id", "payment_value")).select(
        "order_id", "payment_type", "payment_value"
    )
    # Union an anti join and an inner join, since a left join cannot spread a hot key's payments across tasks.
    unpaid = unique_orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    paid = skew_join(lines, unique_orders, "order_id")
    return union_by_name(unpaid, paid).withColumn(
        "payment_value", money_or_zero("payment_value")
    )


def paid_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Sum payments for each order id that has any. The total is null, not 0, if all payment values are null."""
    totals = payment_totals(read_table(spark, source, "order_payments"))
    return totals.withColumn("payment_value", F.col("payment_value").cast(MONEY))


def mean_payment_by_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean non-null payment value per payment type and installment count."""
    payments = read_table(spark, source, "order_payments")
    mean = ratio(F.sum("payment_value"), F.count("payment_value"))
    return payments.groupBy("payment_type", "payment_installments").agg(
        mean.alias("mean_value")
    )


def financed_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment with its value copied to ``card_value`` and ``installment_value`` where applicable."""
    value = F.col("payment_value")
    return read_table(spark, source, "order_payments").select(
        "order_id",
        "payment_sequential",
        value,
        F.when(is_credit_card(), value).alias("card_value"),
        F.when(has_installments(), value).alias("installment_value"),
    )


def purchase_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with the customer's previous purchase time and the gap in calendar days."""
    dated_orders = valid_orders(read_table(spark, source, "retail_orders")).filter(
        F.isnotnull(PURCHASED_AT)
    )
    orders = dated_orders.groupBy("customer_id", "order_id").agg(
        F.min(PURCHASED_AT).alias(PURCHASED_AT)
    )
    window_metrics = {"previous_purchase": lag(PURCHASED_AT)}
    lagged = with_window_metrics(
        orders,
        ["customer_id"],
        [PURCHASED_AT, "order_id"],
        window_metrics,
        probe=dated_orders,
    )
    return lagged.withColumn(
        "gap_days", F.datediff(day_of(PURCHASED_AT), day_of("previous_purchase"))
    )
