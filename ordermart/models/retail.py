"""Cleaning transformations shared by the retail models and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import all_present, money_or_zero
from ordermart.operators.latest import latest_per_key
from ordermart.operators.membership import prefilter_by_keys
from ordermart.operators.skew import skew_join

RETAIL_LOOKBACK_DAYS = 5
PURCHASED_AT = "order_purchase_timestamp"
ADDRESS_COLUMNS = ["customer_zip_code_prefix", "customer_city", "customer_state"]
CUSTOMER_COLUMNS = ["customer_id", "customer_unique_id", *ADDRESS_COLUMNS]

# When deduplicating orders, keep the most recently loaded row and break ties by fulfillment progress.
LATEST_ORDER_SORT_KEY = [
    "loaded_at",
    "order_delivered_customer_date",
    "order_approved_at",
    PURCHASED_AT,
    "order_status",
]


def is_delivered() -> Column:
    return F.col("order_status") == "delivered"


def is_credit_card() -> Column:
    return F.col("payment_type") == "credit_card"


def has_installments() -> Column:
    return F.col("payment_installments") > 1


def resolved_user_id() -> Column:
    """Resolve ``user_id`` from ``customer_unique_id``, falling back to ``customer_id``."""
    return F.coalesce("customer_unique_id", "customer_id").alias("user_id")


def customer_rows(customers: DataFrame) -> DataFrame:
    """Return rows with a non-null ``customer_id``. Each customer has one row per change, plus any duplicates."""
    return customers.filter(F.isnotnull("customer_id"))


def distinct_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null customer IDs."""
    return customer_rows(customers).select("customer_id").distinct()


def latest_customer_rows(customers: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each customer."""
    return latest_per_key(customer_rows(customers), ["customer_id"], ["loaded_at"])


def customer_versions(customers: DataFrame) -> DataFrame:
    """Deduplicate to one row per customer and load time, keeping the row that sorts highest."""
    return latest_per_key(customer_rows(customers), ["customer_id", "loaded_at"], [])


def current_user_ids(customers: DataFrame) -> DataFrame:
    """Map each customer to its current user ID. Address columns cannot affect the result and are pruned."""
    latest_customers = latest_customer_rows(
        customers.select("customer_id", "customer_unique_id", "loaded_at")
    )
    return latest_customers.select("customer_id", resolved_user_id())


def valid_orders(retail_orders: DataFrame) -> DataFrame:
    """Return order rows with non-null order and customer IDs, regardless of status or date."""
    return retail_orders.filter(all_present("order_id", "customer_id"))


def prefilter_payments(orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Prefilter payments to those of ``orders`` before any shuffle, allowing a few false positives.

    Payments have no timestamp to filter on.
    """
    return prefilter_by_keys(order_payments, orders.select("order_id"))


def payment_totals(order_payments: DataFrame) -> DataFrame:
    """Return the total ``payment_value`` per order."""
    payments = order_payments.filter(F.isnotnull("order_id"))
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value")
    )


def with_order_value(
    orders: DataFrame, order_payments: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Add a ``worth`` column with the total paid for each row's order ID, or 0 if there are no payments.

    ``probe`` is forwarded to ``skew_join``.
    """
    joined = skew_join(
        orders, payment_totals(order_payments), "order_id", "left", probe
    )
    return joined.withColumn("worth", money_or_zero("payment_value")).drop(
        "payment_value"
    )
