"""Streaming jobs that maintain tables from retail customers, orders and payments.

A customer record may be loaded after the customer's first order, so the customer-level jobs maintain an intermediate
metrics table for every customer ID seen in orders. Once per call, customers whose metrics or records have changed are
upserted from that table into the published table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import (
    SEGMENT_TIERS,
    all_present,
    count_or_zero,
    money_sum,
    row_hash,
    segment_of,
)
from ordermart.models.order_activity import activity_metrics
from ordermart.models.payment_summary import payment_summary_by_id
from ordermart.models.retail import (
    CUSTOMER_COLUMNS,
    PURCHASED_AT,
    RETAIL_LOOKBACK_DAYS,
    current_user_ids,
    distinct_customer_ids,
    has_installments,
    is_credit_card,
    is_delivered,
    latest_customer_rows,
    valid_orders,
)
from ordermart.models.segments import (
    DEFAULT_END,
    DEFAULT_START,
    delivered_between,
    with_segment,
)
from ordermart.operators.latest import top_n_per_key
from ordermart.operators.membership import prefilter_by_keys, semi_join
from ordermart.operators.stacking import union_by_name
from ordermart.session import checkpoint, run_concurrently, target_folder
from ordermart.sinks import Table
from ordermart.sources import Source, read_stream, read_table
from ordermart.streaming.delivery import aggregate_stream_incrementally, upsert_stream

_TIER_COLUMNS = {
    "low_since": "Low Value",
    "medium_since": "Medium Value",
    "high_since": "High Value",
}
_ORDERS_TO_TOP_TIER = max(SEGMENT_TIERS.values())


def stream_current_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Maintain the latest record for each customer, giving the models a source with one row per key."""
    target_dir = target_folder(spark, target)
    table = Table(spark, f"{target_dir}/current_customers", ["customer_id"])
    upsert_stream(
        latest_customer_rows(read_stream(spark, source, "customers", target_dir)), table
    )
    return table.read()


def stream_order_activity(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Maintain the order count and first and last purchase times for each customer with orders."""
    target_dir = target_folder(spark, target)
    metrics_table, table = _get_customer_tables(
        spark, f"{target_dir}/live_order_activity"
    )
    upsert_stream(
        activity_metrics(
            valid_orders(read_stream(spark, source, "retail_orders", target_dir))
        ),
        metrics_table,
    )
    return _publish(
        source,
        metrics_table,
        table,
        lambda customers, metrics: current_user_ids(customers).join(
            metrics, "customer_id"
        ),
    )


def stream_payment_summary(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Maintain each customer's payment summary, regardless of whether orders or payments arrive first."""
    target_dir = target_folder(spark, target)
    metrics_table, table = _get_customer_tables(
        spark, f"{target_dir}/live_payment_summary"
    )
    orders, payments = _order_and_payment_streams(spark, source, target_dir)
    _aggregate_orders_and_payments(valid_orders(orders), payments, metrics_table)
    return _publish(
        source,
        metrics_table,
        table,
        lambda customers, metrics: payment_summary_by_id(
            _latest_customers(customers), metrics
        ),
    )


def stream_customer_segments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Maintain each customer's segment metrics for a time window as orders and payments arrive.

    Each window is stored in separate tables.
    """
    target_dir = target_folder(spark, target)
    metrics_table, table = _get_customer_tables(
        spark, f"{target_dir}/live_segments_{start:%Y%m%dT%H%M%S}_{end:%Y%m%dT%H%M%S}"
    )
    orders, payments = _order_and_payment_streams(spark, source, target_dir)
    _aggregate_orders_and_payments(
        delivered_between(orders, start, end), payments, metrics_table
    )

    def build_segments(customers: DataFrame, metrics: DataFrame) -> DataFrame:
        metrics = metrics.drop("order_rows").withColumnRenamed(
            "last_order_date", "most_recent_order_date"
        )
        return with_segment(
            _latest_customers(customers).join(metrics, "customer_id", "left")
        )

    return _publish(source, metrics_table, table, build_segments)


def stream_segment_promotions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Maintain each customer's lifetime segment and the purchase time at which they reached each tier.

    A late-arriving order can move those timestamps earlier.
    """
    target_dir = target_folder(spark, target)
    metrics_table, table = _get_customer_tables(
        spark, f"{target_dir}/live_segment_promotions"
    )
    orders = valid_orders(read_stream(spark, source, "retail_orders", target_dir))
    facts = orders.filter(is_delivered() & F.isnotnull(PURCHASED_AT)).withColumnRenamed(
        PURCHASED_AT, "time"
    )
    group_keys = ["customer_id", "order_id"]
    aggregate_stream_incrementally(
        facts,
        metrics_table,
        group_keys,
        _earliest_time_per_order,
        _earliest_orders,
        merges={"earliest": _merge_earliest},
    )

    def build_promotions(customers: DataFrame, metrics: DataFrame) -> DataFrame:
        return (
            distinct_customer_ids(customers)
            .join(metrics, "customer_id", "left")
            .select(
                "customer_id",
                count_or_zero("orders").alias("count_of_orders"),
                segment_of("orders").alias("customer_segment"),
                *(
                    F.get("earliest.time", SEGMENT_TIERS[tier] - 1).alias(column)
                    for column, tier in _TIER_COLUMNS.items()
                ),
            )
        )

    return _publish(source, metrics_table, table, build_promotions)


def stream_unpaid_orders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    lookback_days: int = RETAIL_LOOKBACK_DAYS,
) -> DataFrame:
    """Maintain a table of orders with no payment loaded within the lookback window, marked unpaid or paid late.

    Both streams are unioned and aggregated by order, so the state holds two timestamps per order, whereas a
    stream-stream join would retain every row. An order is removed as soon as an on-time payment is processed.
    """
    target_dir = target_folder(spark, target)
    orders, payments = _order_and_payment_streams(spark, source, target_dir)
    load_events = union_by_name(
        orders.select("order_id", F.col("loaded_at").alias("ordered")),
        payments.filter(F.col("payment_value") > 0).select(
            "order_id", F.col("loaded_at").alias("paid")
        ),
    )
    payment_states = (
        load_events.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("ordered").alias("order_loaded_at"),
            F.min("paid").alias("first_payment_at"),
        )
        .filter(F.isnotnull("order_loaded_at"))
        .withColumn(
            "payment_state",
            F.when(F.isnull("first_payment_at"), "unpaid").otherwise("paid_late"),
        )
    )
    is_paid_on_time = F.col("first_payment_at") <= F.col("order_loaded_at") + F.lit(
        timedelta(days=lookback_days)
    )
    table = Table(spark, f"{target_dir}/unpaid_orders", ["order_id"])
    upsert_stream(payment_states, table, remove_where=is_paid_on_time)
    return table.read()


def _order_and_payment_streams(
    spark: SparkSession, source: Source, target_dir: str
) -> list[DataFrame]:
    names = ("retail_orders", "order_payments")
    return run_concurrently(
        spark, [partial(read_stream, spark, source, name, target_dir) for name in names]
    )


def _get_customer_tables(spark: SparkSession, path: str) -> tuple[Table, Table]:
    """Return the intermediate metrics table and the published table."""
    return Table(spark, f"{path}_figures", ["customer_id"]), Table(
        spark, path, ["customer_id"]
    )


def _latest_customers(customers: DataFrame) -> DataFrame:
    return latest_customer_rows(customers).select(*CUSTOMER_COLUMNS)


def _publish(
    source: Source,
    metrics_table: Table,
    table: Table,
    build: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Upsert ``build(customers, metrics)`` for customers whose records or metrics changed since the last call.

    Customer records can arrive out of order, so changes are detected with a digest per load, not a high-water mark.
    """
    customers = read_table(table.spark, source, "customers")
    metrics = metrics_table.read()
    processed_loads = Table(table.spark, f"{table.path}/customer_loads")
    digest = F.sum(row_hash(*CUSTOMER_COLUMNS).cast("decimal(20)"))
    staged_loads = processed_loads.stage(
        customers.groupBy("loaded_at").agg(digest.alias("digest"))
    )
    if processed_loads.exists():
        changed_loads = checkpoint(
            staged_loads.rows.subtract(processed_loads.read()).select("loaded_at")
        )
        updates = semi_join(customers, changed_loads), metrics_table.batches_since(
            table.label()
        )
        changed_ids = checkpoint(
            distinct_customer_ids(
                union_by_name(*(df.select("customer_id") for df in updates))
            )
        )
        customers = semi_join(customers, changed_ids)
        metrics = prefilter_by_keys(metrics, changed_ids)
    table.upsert(build(customers, metrics), metrics_table.label(), unique=False)
    processed_loads.replace(staged_loads)
    return table.read()


def _aggregate_orders_and_payments(
    orders: DataFrame, payments: DataFrame, table: Table
) -> None:
    """Union and aggregate both streams. Only order rows have a customer ID, and only payment rows have a value.

    Orders with a null ID cannot match a payment, so they are grouped by customer to avoid a single hot key.
    """
    facts = union_by_name(
        orders, payments.filter(all_present("order_id", "payment_value"))
    )
    facts = facts.withColumn("unit", F.when(F.isnull("order_id"), F.col("customer_id")))
    merges = {"first_order_date": F.least, "last_order_date": F.greatest}
    aggregate_stream_incrementally(
        facts,
        table,
        ["order_id", "unit"],
        _preaggregate_facts,
        _customer_order_metrics,
        merges,
    )


def _preaggregate_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("order_id", "unit", "customer_id").agg(
        F.count("*").alias("rows"),
        F.min(PURCHASED_AT).alias("earliest"),
        F.max(PURCHASED_AT).alias("latest"),
        F.count("payment_value").alias("lines"),
        F.sum("payment_value").alias("value"),
        F.count_if(is_credit_card()).alias("by_card"),
        F.count_if(has_installments()).alias("in_installments"),
    )


def _customer_order_metrics(condensed: DataFrame) -> DataFrame:
    """Compute customer metrics for the payment summary and segments. Each order row counts all its order's payments."""
    order_window = Window.partitionBy("order_id", "unit")
    payment_totals = {
        name: F.sum(name).over(order_window)
        for name in ("lines", "value", "by_card", "in_installments")
    }
    order_metrics = (
        condensed.withColumns(payment_totals)
        .filter(F.isnotnull("customer_id"))
        .groupBy("order_id", "unit", "customer_id", *payment_totals)
        .agg(
            F.sum("rows").alias("rows"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
    )
    return order_metrics.groupBy("customer_id").agg(
        F.count("order_id").alias("count_of_orders"),
        money_sum(F.col("rows") * F.col("value")).alias("sum_of_orders"),
        F.sum(F.col("rows") * F.greatest("lines", F.lit(1))).alias("lines"),
        F.max("latest").alias("last_order_date"),
        F.min("earliest").alias("first_order_date"),
        F.count_if(F.col("by_card") > 0).alias("credit_card_orders"),
        F.count_if(F.col("in_installments") > 0).alias("installment_orders"),
        F.sum("rows").alias("order_rows"),
    )


def _earliest_time_per_order(facts: DataFrame) -> DataFrame:
    return facts.groupBy("customer_id", "order_id").agg(F.min("time").alias("time"))


def _earliest_orders(facts: DataFrame) -> DataFrame:
    """Return each customer's distinct order count and the earliest orders that determine tier promotions."""
    orders = _earliest_time_per_order(facts)
    earliest = (
        top_n_per_key(
            orders, ["customer_id"], ["time", "order_id"], _ORDERS_TO_TOP_TIER, "place"
        )
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("time", "order_id")).alias("earliest"))
    )
    return (
        orders.groupBy("customer_id")
        .agg(F.count("time").alias("orders"))
        .join(earliest, "customer_id")
    )


def _merge_earliest(stored: Column, new: Column) -> Column:
    """Merge arrays of earliest orders. New entries replace stored ones, as an order's timestamp can only decrease."""
    unchanged_orders = F.filter(
        stored, lambda order: ~F.array_contains(new["order_id"], order["order_id"])
    )
    return F.slice(
        F.sort_array(F.coalesce(F.concat(new, unchanged_orders), new)),
        1,
        _ORDERS_TO_TOP_TIER,
    )
