"""Drilldowns for the car model and lifetime value tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import count_or_zero, money_or_zero, money_sum, month_of
from ordermart.models.car_models import car_names, car_orders, totals_by_name
from ordermart.models.lifetime_value import valid_user_orders, user_totals
from ordermart.operators.ranking import with_moving_average, with_row_number
from ordermart.operators.skew import skew_join
from ordermart.session import checkpoint
from ordermart.sources import Source, read_table, read_tables


def orders_behind_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order rows and columns used by the lifetime value model."""
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    return orders.select("user_id", "created_at", "order_id", "grand_total")


def orders_behind_car_models(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order rows that pass the car model job's filters, including those with no matching car."""
    return car_orders(read_table(spark, source, "vehicle_orders"))


def orders_with_model_names(spark: SparkSession, source: Source) -> DataFrame:
    """Join each order to every matching model name, with ``weight`` giving the number of matches."""
    orders, cars, models = read_tables(
        spark, source, "vehicle_orders", "cars", "car_models"
    )
    joined = skew_join(car_orders(orders), car_names(cars, models), "car_id")
    return joined.select("order_id", "car_id", "name_en", "weight", "grand_total")


def monthly_model_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return car model totals by month. Orders with no timestamp are grouped under a null month."""
    orders, cars, models = read_tables(
        spark, source, "vehicle_orders", "cars", "car_models"
    )
    return (
        orders.transform(car_orders)
        .withColumn("order_month", month_of("created_at"))
        .transform(totals_by_name, car_names(cars, models), "order_month")
        .withColumnRenamed("life_time_value", "revenue")
    )


def totals_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Lifetime value before any ranking, with the latest order time that places a user in the moving average."""
    return user_totals(valid_user_orders(read_table(spark, source, "vehicle_orders")))


def revenue_per_car(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count and revenue per ordered car, including unknown cars. Revenue is 0 if all totals are null."""
    orders = car_orders(read_table(spark, source, "vehicle_orders"))
    return orders.groupBy("car_id").agg(
        F.count("*").alias("count_of_orders"), money_sum("grand_total").alias("revenue")
    )


def fleet_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count and revenue for every known car, with zeros for cars that have no orders."""
    fleet = (
        read_table(spark, source, "cars")
        .select(F.col("id").alias("car_id"))
        .dropna()
        .distinct()
    )
    zero_filled = {
        "count_of_orders": count_or_zero("count_of_orders"),
        "revenue": money_or_zero("revenue"),
    }
    return fleet.join(revenue_per_car(spark, source), "car_id", "left").withColumns(
        zero_filled
    )


def users_per_car(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct users per car, to distinguish broad demand from one user's repeat orders."""
    orders = car_orders(read_table(spark, source, "vehicle_orders"))
    return orders.groupBy("car_id").agg(F.count_distinct("user_id").alias("user_count"))


def user_arrival_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Number users sequentially from 1 by first order time, breaking ties by user id."""
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    first_orders = checkpoint(
        orders.groupBy("user_id").agg(F.min("created_at").alias("first_order_date"))
    )
    return with_row_number(first_orders, ["first_order_date", "user_id"], "user_number")


def order_amount_trend(
    spark: SparkSession, source: Source, frame_rows: int = 30
) -> DataFrame:
    """Return each distinct order with the trailing average amount over ``frame_rows`` orders across all users."""
    order_by = ["created_at", "order_id", "user_id", "grand_total"]
    orders = checkpoint(
        valid_user_orders(read_table(spark, source, "vehicle_orders"))
        .select(*order_by)
        .distinct()
    )
    return with_moving_average(
        orders, "grand_total", order_by, frame_rows, "grand_total_moving_avg"
    )
