"""Streaming jobs that maintain tables from vehicle orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import day_of, money_sum, month_of
from ordermart.models.car_models import (
    CAR_ORDER_AUDIT,
    audited_model_totals,
    car_orders,
    car_totals,
)
from ordermart.models.lifetime_value import (
    VEHICLE_LOOKBACK_DAYS,
    rank_users,
    valid_user_orders,
    user_totals,
)
from ordermart.session import run_concurrently, target_folder
from ordermart.sinks import Table
from ordermart.sources import Source, read_stream, read_tables
from ordermart.streaming.delivery import append_distinct, append_stream, upsert_stream


def stream_car_model_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Maintain order counts and revenue per car model name.

    The stream aggregates by car ID, including unknown cars. The totals are audited and joined to model names once
    per call, so an order that arrives before its car record is counted as soon as that record is loaded.
    """
    target_dir = target_folder(spark, target)
    totals_table = Table(spark, f"{target_dir}/live_car_totals", ["car_id"])
    orders = car_orders(read_stream(spark, source, "vehicle_orders", target_dir))
    upsert_stream(car_totals(orders, CAR_ORDER_AUDIT.tally()), totals_table)

    table = Table(spark, f"{target_dir}/live_car_model_orders", ["id"])
    table.replace(
        audited_model_totals(
            totals_table.read(), *read_tables(spark, source, "cars", "car_models")
        ),
        totals_table.label(),
    )
    return table.read()


def stream_lifetime_value(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Keep the lifetime value, percent rank and moving average of all users current.

    Each batch changes the totals of its own users. One new order can move everyone's rank, so the ranks
    are computed once per call, after the last batch.
    """
    target_dir = target_folder(spark, target)
    totals_table = Table(spark, f"{target_dir}/live_user_totals", ["user_id"])
    upsert_stream(
        user_totals(
            valid_user_orders(read_stream(spark, source, "vehicle_orders", target_dir))
        ),
        totals_table,
    )

    ranked_table = Table(spark, f"{target_dir}/live_lifetime_value", ["user_id"])
    if not ranked_table.exists() or ranked_table.label() != totals_table.label():
        ranked_table.replace(rank_users(totals_table.read()), totals_table.label())
    return ranked_table.read()


def stream_daily_revenue(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    lookback_days: int = VEHICLE_LOOKBACK_DAYS,
) -> DataFrame:
    """Maintain daily revenue from rows loaded within the lookback window, and route late rows to a separate table.

    Lateness depends only on a row's ``created_at`` and ``loaded_at``. A watermark would make it depend on other
    rows' event times and would drop late data.
    """
    target_dir = target_folder(spark, target)
    orders = valid_user_orders(read_stream(spark, source, "vehicle_orders", target_dir))
    is_late = F.datediff(day_of("loaded_at"), day_of("created_at")) > lookback_days
    daily_revenue = orders.groupBy(day_of("created_at").alias("order_date")).agg(
        F.count(F.when(~is_late, F.col("order_id"))).alias("count_of_orders"),
        money_sum(F.when(~is_late, F.col("grand_total"))).alias("revenue"),
        F.count_if(is_late).alias("late_rows"),
        money_sum(F.when(is_late, F.col("grand_total"))).alias("late_value"),
    )
    late_orders = orders.filter(is_late).withColumnRenamed("order_id", "id")
    table = Table(spark, f"{target_dir}/live_daily_revenue", ["order_date"])
    late_table = Table(spark, f"{target_dir}/late_orders")
    run_concurrently(
        spark,
        [
            lambda: upsert_stream(daily_revenue, table),
            lambda: append_stream(late_orders, late_table),
        ],
    )
    return table.read()


def stream_order_dedup(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate vehicle order records, however often or late they are redelivered. All corrections are retained.

    Rows with a null ID are quarantined. The state store tracks previously seen records, so a micro-batch never
    reads the target table.
    """
    target_dir = target_folder(spark, target)
    orders = read_stream(spark, source, "vehicle_orders", target_dir)
    records = (
        orders.filter(F.isnotnull("id"))
        .drop("loaded_at")
        .withColumn("order_month", month_of("created_at"))
    )
    table = Table(spark, f"{target_dir}/landed_orders", partition_by="order_month")
    quarantine = Table(spark, f"{target_dir}/orders_without_id")
    null_id_orders = orders.filter(F.isnull("id"))
    run_concurrently(
        spark,
        [
            lambda: append_distinct(records, table),
            lambda: append_stream(null_id_orders, quarantine),
        ],
    )
    return table.read().drop("order_month")
