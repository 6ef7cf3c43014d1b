"""Lifetime value per user of the vehicle business, ranked across all users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import MONEY, all_present, day_of, money_sum
from ordermart.operators.audits import AUDIT_COUNTS_COLUMN, Audit
from ordermart.operators.ranking import with_moving_average, with_percent_rank
from ordermart.operators.slices import Sample

USER_ORDER_AUDIT = Audit.has_data("user_id", "created_at")
VEHICLE_LOOKBACK_DAYS = 2
MOVING_AVERAGE_USERS = 30


def valid_user_orders(vehicle_orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null ``user_id`` and ``created_at``. The order id and car id may be null."""
    return vehicle_orders.withColumnRenamed("id", "order_id").filter(
        all_present("user_id", "created_at")
    )


def user_totals(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate value, order count and last order time by user. Orders with a null id add value but are not counted."""
    return orders.groupBy("user_id").agg(
        money_sum("grand_total").alias("life_time_value"),
        F.count("order_id").alias("count_of_orders"),
        F.max("created_at").alias("last_order_date"),
        *extra_aggs,
    )


def rank_users(totals: DataFrame, window_size: int = MOVING_AVERAGE_USERS) -> DataFrame:
    """Add the percent rank of lifetime value and its moving average over users sorted by last order date.

    The window spans ``window_size`` users, not days. ``totals`` is read several times: pass a table or a checkpoint.
    """
    value_col = "life_time_value"
    order_by = ["last_order_date", "user_id"]
    sample = Sample.of(totals, [value_col, *order_by])
    ranked = with_percent_rank(
        totals.drop(AUDIT_COUNTS_COLUMN),
        value_col,
        f"{value_col}_percent_rank",
        "user_id",
        sample=sample,
    )
    return with_moving_average(
        ranked,
        value_col,
        order_by,
        window_size,
        f"{value_col}_moving_avg",
        totals,
        sample,
    )


def lifetime_value(
    totals: DataFrame, window_size: int = MOVING_AVERAGE_USERS
) -> DataFrame:
    """Return the lifetime value model in its published schema.

    The two lag columns refer to the user's previous row and are always null, because each user has only
    one row. ``lifetime_value_history`` has a row per month and populates them.
    """
    lags = {
        "life_time_value_lag_1": F.lit(None).cast(MONEY),
        "count_of_orders_lag_1": F.lit(None).cast("bigint"),
    }
    return rank_users(totals, window_size).drop("last_order_date").withColumns(lags)


def recency_frequency_monetary(totals: DataFrame) -> DataFrame:
    """Return RFM metrics per user, with recency in days before the latest order overall. Reads ``totals`` twice."""
    latest_day = totals.select(F.max(day_of("last_order_date"))).scalar()
    recency = F.datediff(latest_day, day_of("last_order_date")).alias("recency_days")
    return totals.select("user_id", recency, "count_of_orders", "life_time_value")
