"""Incremental refreshes that update a stored model for one run interval.

A refresh covers ``first_day`` through ``last_day``, plus a lookback window that captures late-arriving rows.
If the target table does not exist, the job first bootstraps it from the sources as of the start of the
interval.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.models.lifetime_value import (
    VEHICLE_LOOKBACK_DAYS,
    rank_users,
    valid_user_orders,
)
from ordermart.models.payment_summary import payment_metrics, payment_summary_by_id
from ordermart.models.retail import (
    PURCHASED_AT,
    RETAIL_LOOKBACK_DAYS,
    distinct_customer_ids,
    prefilter_payments,
    valid_orders,
    with_order_value,
)
from ordermart.models.segments import delivered_orders, segment_metrics, with_segment
from ordermart.operators.lookback import (
    in_interval,
    keys_to_recompute,
    loaded_before,
    is_loaded_since,
    get_affected_keys,
)
from ordermart.operators.membership import semi_join
from ordermart.operators.stacking import union_by_name
from ordermart.plans.nightly import car_model_orders
from ordermart.plans.user_totals import upsert_user_totals
from ordermart.session import checkpoint, target_folder
from ordermart.sinks import Table
from ordermart.sources import Source, read_table, read_tables

DEFAULT_FIRST_DAY = date(2024, 12, 1)
DEFAULT_LAST_DAY = date(2024, 12, 31)


def car_model_orders_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_day: date = DEFAULT_FIRST_DAY,
) -> DataFrame:
    """Republish the car model table and return it with each model name's ``previous_id``.

    Ids shift whenever a name gets its first order, so downstream consumers that stored the old ids need the mapping.
    """
    folder = target_folder(spark, target)
    table = Table(spark, f"{folder}/car_model_orders")
    if not table.exists():
        orders, cars, models = read_tables(
            spark, source, "vehicle_orders", "cars", "car_models"
        )
        initial_sources = {
            "vehicle_orders": loaded_before(orders, first_day),
            "cars": cars,
            "car_models": models,
        }
        car_model_orders(spark, initial_sources, folder)

    run = first_day.isoformat()
    current_df = car_model_orders(spark, source, folder, run)
    previous_df = table.read_before(run).select(
        "name_en", F.col("id").alias("previous_id")
    )
    return current_df.join(previous_df, "name_en", "left").select(
        *current_df.columns, "previous_id"
    )


def lifetime_value_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date | None = None,
    lookback_days: int = VEHICLE_LOOKBACK_DAYS,
) -> DataFrame:
    """Recompute totals for users who ordered in the interval or its lookback window, then re-rank all users.

    Orders that arrive after the lookback window are missed: ``lookback_miss_audit`` lists the affected users,
    and ``lifetime_value_repair`` corrects their totals.
    """
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    folder = target_folder(spark, target)
    totals_table = _get_or_create_user_totals(orders, folder, first_day)
    affected_ids = get_affected_keys(
        orders, "user_id", in_interval("created_at", first_day, last_day, lookback_days)
    )
    upsert_user_totals(
        totals_table,
        orders,
        first_day.isoformat(),
        _refresh_metadata(first_day),
        orders,
        affected_ids,
    )

    ranked_table = Table(spark, f"{folder}/ranked_users", ["user_id"])
    ranked_table.replace(_flag_refreshed(rank_users(totals_table.read()), first_day))
    return ranked_table.read()


def lifetime_value_repair(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_day: date = DEFAULT_FIRST_DAY,
    lookback_days: int = VEHICLE_LOOKBACK_DAYS,
) -> DataFrame:
    """Refresh the stored lifetime values from ``first_day`` onward, including users missed by the lookback window.

    All orders of these users predate the window, but some arrived late. If the stored values were complete at the
    start of ``first_day``, the result matches a full rebuild. Each row includes the user's ``previous_value`` and a
    ``refresh_reason``: "lookback", "late" or "kept".
    """
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    folder = target_folder(spark, target)
    run = f"repair {first_day}"
    totals_table = _get_or_create_user_totals(orders, folder, first_day)
    needs_refresh = in_interval(
        "created_at", first_day, None, lookback_days
    ) | is_loaded_since(first_day)
    upsert_user_totals(
        totals_table,
        orders,
        run,
        _refresh_metadata(first_day),
        orders,
        get_affected_keys(orders, "user_id", needs_refresh),
    )

    ranked_table = Table(spark, f"{folder}/ranked_users", ["user_id"])
    ranked_table.replace(_flag_refreshed(rank_users(totals_table.read()), first_day))
    previous_df = totals_table.read_before(run).select(
        "user_id", F.col("life_time_value").alias("previous_value")
    )
    is_recent = in_interval("last_order_date", first_day, None, lookback_days)
    reason = (
        F.when(is_recent, "lookback").when(F.col("refreshed"), "late").otherwise("kept")
    )
    return (
        ranked_table.read()
        .join(previous_df, "user_id", "left")
        .withColumn("refresh_reason", reason)
        .drop("refreshed")
    )


def payment_summary_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date | None = None,
    lookback_days: int = RETAIL_LOOKBACK_DAYS,
) -> DataFrame:
    """Recompute the payment summary for new customers and those with recent orders or new payments.

    Payments have no event timestamp, so new ones are identified by their load time.
    """
    sources = read_tables(spark, source, "customers", "retail_orders", "order_payments")
    table = Table(
        spark, f"{target_folder(spark, target)}/payment_summary", ["customer_id"]
    )
    if not table.exists():
        customers, orders, payments = (loaded_before(df, first_day) for df in sources)
        metrics_df = payment_metrics(
            with_order_value(
                valid_orders(orders), payments, probe=valid_orders(sources[1])
            )
        )
        table.replace(
            payment_summary_by_id(
                distinct_customer_ids(customers), metrics_df
            ).withColumns(_refresh_metadata(None))
        )

    customers, orders, payments = sources
    orders = valid_orders(orders)
    newly_paid_order_ids = get_affected_keys(
        payments, "order_id", in_interval("loaded_at", first_day, last_day)
    )
    is_recent = in_interval(PURCHASED_AT, first_day, last_day, lookback_days)
    changed_orders = union_by_name(
        orders.filter(is_recent), semi_join(orders, newly_paid_order_ids)
    )
    affected_ids = checkpoint(
        keys_to_recompute("customer_id", customers, table.read(), changed_orders)
    )

    order_history = checkpoint(
        semi_join(orders.select("order_id", "customer_id", PURCHASED_AT), affected_ids)
    )
    metrics_df = payment_metrics(
        with_order_value(
            order_history, prefilter_payments(order_history, payments), probe=orders
        )
    )
    table.upsert(
        payment_summary_by_id(affected_ids, metrics_df).withColumns(
            _refresh_metadata(first_day)
        ),
        first_day.isoformat(),
    )
    return _flag_refreshed(table.read(), first_day)


def customer_segments_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = DEFAULT_LAST_DAY,
    lookback_days: int = RETAIL_LOOKBACK_DAYS,
    initial_days: int = 30,
) -> DataFrame:
    """Refresh the segment table for a new interval and return it with each customer's ``previous_segment``.

    The table is a snapshot of a single window and is not cumulative, so inactive customers revert to
    "No Orders". A missing table is bootstrapped with a run over the ``initial_days`` before the interval.
    """
    sources = read_tables(spark, source, "customers", "retail_orders", "order_payments")
    table = Table(
        spark, f"{target_folder(spark, target)}/window_segments", ["customer_id"]
    )

    def upsert_window(
        customers: DataFrame,
        orders: DataFrame,
        payments: DataFrame,
        start: date,
        end: date,
    ) -> str:
        window_orders = delivered_orders(orders).filter(
            in_interval(PURCHASED_AT, start, end, lookback_days)
        )
        segments_df = with_segment(
            distinct_customer_ids(customers).join(
                segment_metrics(window_orders, payments), "customer_id", "left"
            )
        )
        run = f"{start}/{end}"
        table.upsert(
            segments_df.select(
                "customer_id", "count_of_orders", "sum_of_orders", "customer_segment"
            ),
            run,
        )
        return run

    if not table.exists():
        initial_sources = (loaded_before(df, first_day) for df in sources)
        upsert_window(
            *initial_sources,
            first_day - timedelta(days=initial_days),
            first_day - timedelta(days=1),
        )
    run = upsert_window(*sources, first_day, last_day)
    previous_df = table.read_before(run).select(
        "customer_id", F.col("customer_segment").alias("previous_segment")
    )
    return table.read().join(previous_df, "customer_id", "left")


def _get_or_create_user_totals(
    orders: DataFrame, folder: str, first_day: date
) -> Table:
    totals_table = Table(orders.sparkSession, f"{folder}/user_totals", ["user_id"])
    if not totals_table.exists():
        upsert_user_totals(
            totals_table,
            loaded_before(orders, first_day),
            None,
            _refresh_metadata(None),
            orders,
        )
    return totals_table


def _refresh_metadata(day: date | None) -> dict[str, Column]:
    """Return the metadata column that records the first day of the interval for which a row was recomputed."""
    return {"refreshed_for": F.lit(day).cast("date")}


def _flag_refreshed(df: DataFrame, day: date) -> DataFrame:
    return df.withColumn("refreshed", F.col("refreshed_for").eqNullSafe(day)).drop(
        "refreshed_for"
    )
