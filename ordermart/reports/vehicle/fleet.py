"""Revenue rankings and fleet utilization by car model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import day_of, month_of, ratio
from ordermart.models.car_models import car_names, car_orders, totals_by_name
from ordermart.operators.stacking import union_by_name
from ordermart.sources import Source, read_tables


def car_model_monthly_top(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return each month's top model names by revenue, with their revenue share and previous month's rank."""
    orders, cars, models = read_tables(
        spark, source, "vehicle_orders", "cars", "car_models"
    )
    dated_orders = (
        car_orders(orders)
        .filter(F.isnotnull("created_at"))
        .withColumn("order_month", month_of("created_at"))
    )
    totals = totals_by_name(dated_orders, car_names(cars, models), "order_month")
    totals = totals.withColumnRenamed("life_time_value", "revenue")

    # Window partitions stay small: there is at most one row per month and catalog model name.
    month_window = Window.partitionBy("order_month")
    model_window = Window.partitionBy("name_en").orderBy("order_month")
    ranked = totals.select(
        "order_month",
        F.row_number()
        .over(month_window.orderBy(F.desc("revenue"), "name_en"))
        .alias("month_rank"),
        "name_en",
        "count_of_orders",
        "revenue",
        ratio("revenue", F.sum("revenue").over(month_window)).alias("revenue_share"),
    )
    sold_last_month = F.lag("order_month").over(model_window) == F.add_months(
        "order_month", -1
    )
    with_previous_rank = ranked.withColumn(
        "previous_rank", F.when(sold_last_month, F.lag("month_rank").over(model_window))
    )
    return with_previous_rank.filter(F.col("month_rank") <= top)


def idle_cars_by_model(
    spark: SparkSession, source: Source, idle_days: int = 90
) -> DataFrame:
    """Count cars never ordered or idle for at least ``idle_days`` per model name, which the revenue report omits.

    Idle time is measured up to the latest order across all cars. Model names without cars or orders are included.
    """
    orders, cars, models = read_tables(
        spark, source, "vehicle_orders", "cars", "car_models"
    )
    last_orders = orders.groupBy("car_id").agg(F.max("created_at").alias("last_order"))
    latest_order_date = orders.select(day_of(F.max("created_at"))).scalar()
    fleet = (
        car_names(cars, models)
        .join(last_orders, "car_id", "left")
        .withColumn(
            "is_idle", F.datediff(latest_order_date, day_of("last_order")) >= idle_days
        )
    )
    model_names = models.filter(F.isnotnull("name_en")).select("name_en")
    return (
        union_by_name(fleet, model_names)
        .groupBy("name_en")
        .agg(
            F.count("car_id").alias("car_count"),
            (F.count("car_id") - F.count("last_order")).alias("never_ordered_cars"),
            F.count_if("is_idle").alias("idle_cars"),
            F.max("last_order").alias("last_order_date"),
        )
    )
