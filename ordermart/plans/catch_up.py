"""Replay missed nightly runs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import day_of
from ordermart.models.order_activity import activity_metrics
from ordermart.models.retail import (
    PURCHASED_AT,
    RETAIL_LOOKBACK_DAYS,
    current_user_ids,
    valid_orders,
)
from ordermart.operators.lookback import (
    first_run_day,
    in_interval,
    loaded_before,
    run_start,
    get_affected_keys,
)
from ordermart.operators.membership import prefilter_by_keys
from ordermart.operators.stacking import union_by_name
from ordermart.session import target_folder
from ordermart.sinks import Table
from ordermart.sources import Source, read_tables


def order_activity_catch_up(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_day: date = date(2024, 12, 25),
    last_day: date = date(2024, 12, 31),
    lookback_days: int = RETAIL_LOOKBACK_DAYS,
) -> DataFrame:
    """Replay the order activity refresh for each day in order, exactly as it would have run that night.

    Each upsert is labelled with its run date, so an interrupted job resumes from the first incomplete day.
    This includes any gap between the table's last run date and ``first_day``. All daily batches are computed
    together, using only the rows of customers affected by at least one of the runs.
    """
    customers, orders = read_tables(spark, source, "customers", "retail_orders")
    folder = target_folder(spark, target)
    table = Table(spark, f"{folder}/order_activity", ["customer_id"])
    last_completed = (
        date.fromisoformat(table.label())
        if table.exists()
        else first_day - timedelta(days=1)
    )
    pending_days = [
        last_completed + timedelta(days=offset + 1)
        for offset in range((last_day - last_completed).days)
    ]
    if not pending_days:
        return table.read()

    orders = valid_orders(orders)
    if not table.exists():
        metrics_df = activity_metrics(loaded_before(orders, run_start(last_completed)))
        initial_df = current_user_ids(customers).join(metrics_df, "customer_id")
        table.replace(
            initial_df.withColumn("refreshed_for", F.lit(None).cast("date")),
            last_completed.isoformat(),
        )

    affected_ids = get_affected_keys(
        orders,
        "customer_id",
        in_interval(PURCHASED_AT, pending_days[0], last_day, lookback_days),
    )
    metrics_df = _customer_metrics_by_run(
        prefilter_by_keys(orders, affected_ids), last_completed, last_day, lookback_days
    )
    batch_table = Table(
        spark, f"{folder}/order_activity_batches", partition_by="refreshed_for"
    )
    batch_table.replace(
        current_user_ids(prefilter_by_keys(customers, affected_ids)).join(
            metrics_df, "customer_id"
        )
    )
    for day in pending_days:
        table.upsert(
            batch_table.read().filter(F.col("refreshed_for") == day),
            day.isoformat(),
            unique=False,
        )
    return table.read()


def _customer_metrics_by_run(
    orders: DataFrame, last_completed: date, last_day: date, lookback_days: int
) -> DataFrame:
    """Return one row per customer and run date that recomputes them, with the metrics as of that run.

    All history before the date range is aggregated under the date ``last_completed``.
    """
    first_day = last_completed + timedelta(days=1)
    visible_orders = orders.withColumn(
        "refreshed_for", F.greatest(first_run_day(), F.lit(last_completed))
    )
    visible_orders = visible_orders.filter(F.col("refreshed_for") <= last_day)

    # An order triggers a recompute in every run from the first where it is visible to the last whose lookback covers it.
    purchase_date = day_of(PURCHASED_AT)
    first_run = F.greatest("refreshed_for", purchase_date, F.lit(first_day))
    remaining_runs = F.datediff(
        F.least(F.date_add(purchase_date, lookback_days), F.lit(last_day)), first_run
    )
    triggers_df = (
        visible_orders.filter(
            in_interval(PURCHASED_AT, first_day, last_day, lookback_days)
            & (remaining_runs >= 0)
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), remaining_runs)))
        .select(
            "customer_id",
            F.date_add(first_run, F.col("ahead")).alias("refreshed_for"),
            F.lit(True).alias("due"),
        )
        .distinct()
    )

    # Each customer has at most two rows per day here, regardless of how many orders they placed.
    cumulative_window = Window.partitionBy("customer_id").orderBy("refreshed_for")
    cumulative_df = union_by_name(
        activity_metrics(visible_orders, "refreshed_for"), triggers_df
    ).select(
        "customer_id",
        F.sum("count_of_orders").over(cumulative_window).alias("count_of_orders"),
        F.min("first_order_date").over(cumulative_window).alias("first_order_date"),
        F.max("last_order_date").over(cumulative_window).alias("last_order_date"),
        "refreshed_for",
        "due",
    )
    return cumulative_df.filter("due").drop("due")
