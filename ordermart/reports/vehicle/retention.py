"""User retention and repeat order reports.

Orders are first reduced to one row per user and month or day, so window partition sizes are bounded by the
number of calendar periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import (
    count_or_zero,
    day_of,
    money_or_zero,
    month_of,
    months_from,
    ratio,
)
from ordermart.models.lifetime_value import valid_user_orders
from ordermart.operators.calendar import fill_months
from ordermart.operators.latest import top_n_per_key
from ordermart.sources import Source, read_table


def cohort_value_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention and cumulative value per user for each monthly cohort, through the latest order month."""
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    cohort_activity = (
        orders.groupBy("user_id", month_of("created_at").alias("month"))
        .agg(F.sum("grand_total").alias("value"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("users"), F.sum("value").alias("value"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    cohort_size = F.first("users").over(cohort_window)
    active_users = count_or_zero("users")
    revenue = money_or_zero("value")
    return fill_months(cohort_activity, "month", per=["cohort_month"]).select(
        "cohort_month",
        months_from("cohort_month", "month").alias("month_index"),
        cohort_size.alias("cohort_size"),
        active_users.alias("active_users"),
        ratio(active_users, cohort_size).alias("retention"),
        revenue.alias("revenue"),
        ratio(F.sum(revenue).over(cohort_window), cohort_size).alias("value_per_user"),
    )


def monthly_user_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Split each month's active users into new, retained and returning, and count lapsed users."""
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    previous_active_month = F.lag("order_month").over(
        Window.partitionBy("user_id").orderBy("order_month")
    )
    gap_months = F.col("pause")
    monthly_counts = (
        orders.select("user_id", month_of("created_at").alias("order_month"))
        .distinct()
        .withColumn("pause", months_from(previous_active_month, "order_month"))
        .groupBy("order_month")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(gap_months.isNull()).alias("new_users"),
            F.count_if(gap_months == 1).alias("retained_users"),
            F.count_if(gap_months > 1).alias("returning_users"),
        )
    )
    filled_counts = fill_months(monthly_counts, "order_month").fillna(0)
    previous_active_users = F.lag("active_users", default=0).over(
        Window.orderBy("order_month")
    )
    return filled_counts.withColumn(
        "lapsed_users", previous_active_users - F.col("retained_users")
    )


def repeat_order_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Kaplan-Meier curve for the days between a user's first and second distinct order dates.

    Users without a second order date are right-censored at the latest order date: they are at risk only until then,
    which keeps recently acquired users from biasing the curve.
    """
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    order_dates = orders.select("user_id", day_of("created_at").alias("day"))
    users = (
        top_n_per_key(order_dates.distinct(), ["user_id"], ["day"], 2, "visit")
        .groupBy("user_id")
        .agg(
            F.min("day").alias("first"),
            F.max(F.when(F.col("visit") == 2, F.col("day"))).alias("second"),
        )
    )
    latest_order_date = order_dates.select(F.max("day")).scalar()
    counts_by_duration = (
        users.withColumn(
            "wait_days", F.datediff(F.coalesce("second", latest_order_date), "first")
        )
        .groupBy("wait_days")
        .agg(
            F.count("second").alias("repeated_users"),
            F.count_if(F.isnull("second")).alias("censored_users"),
        )
    )
    at_risk = F.sum(F.col("repeated_users") + F.col("censored_users")).over(
        Window.orderBy(F.desc("wait_days"))
    )
    risk_table = counts_by_duration.select(
        "wait_days", at_risk.alias("at_risk"), "repeated_users", "censored_users"
    )
    conditional_survival = 1 - ratio("repeated_users", "at_risk")
    return risk_table.withColumn(
        "share_waiting",
        F.product(conditional_survival).over(Window.orderBy("wait_days")),
    )
