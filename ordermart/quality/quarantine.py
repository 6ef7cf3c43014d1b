"""Quarantine invalid rows for inspection instead of dropping them silently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import any_missing, day_of, missing_names, money_sum
from ordermart.models.car_models import CAR_ORDER_AUDIT
from ordermart.models.lifetime_value import USER_ORDER_AUDIT
from ordermart.operators.skew import skew_join
from ordermart.operators.stacking import union_by_name
from ordermart.session import checkpoint, run_concurrently, target_folder
from ordermart.sinks import Table
from ordermart.sources import SCHEMAS, Source, read_table

# Required columns by model and source table. A model drops rows where any of them is null.
REQUIRED_COLUMNS = {
    "car_model_orders": {
        "vehicle_orders": ["id", "car_id", "user_id"],
        "cars": ["id", "model_id"],
        "car_models": ["name_en"],
    },
    "customer_lifetime_value": {"vehicle_orders": ["user_id", "created_at"]},
    "customer_payment_summary": {
        "customers": ["customer_id"],
        "retail_orders": ["order_id", "customer_id"],
        "order_payments": ["order_id"],
    },
    "customer_order_activity": {
        "customers": ["customer_id"],
        "retail_orders": ["order_id", "customer_id"],
    },
    "customer_segments": {
        "customers": ["customer_id"],
        "retail_orders": ["customer_id"],
        "order_payments": ["order_id", "payment_value"],
    },
}


def dropped_row_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine every row dropped by a model's null filters, with the model and the reason, and return the counts.

    The quarantine table has one struct column per source table, which preserves each full row and its types.
    """
    table = Table(spark, f"{target_folder(spark, target)}/dropped_rows")
    table.replace(
        union_by_name(
            *(_dropped_rows(read_table(spark, source, name), name) for name in SCHEMAS)
        )
    )
    return (
        table.read()
        .groupBy("model_name", "table_name", "null_columns")
        .agg(F.count("*").alias("dropped_rows"))
    )


def _dropped_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Return a table's dropped rows, once per model that drops them. All models are checked in a single scan."""
    required_by_model = {
        model: tables[table_name]
        for model, tables in REQUIRED_COLUMNS.items()
        if table_name in tables
    }
    all_required_columns = sorted(
        {column for columns in required_by_model.values() for column in columns}
    )
    reasons = [
        F.struct(
            F.lit(model).alias("model_name"),
            missing_names(*columns).alias("null_columns"),
        )
        for model, columns in required_by_model.items()
    ]
    return (
        df.filter(any_missing(*all_required_columns))
        .select(
            F.inline(F.array(*reasons)),
            F.lit(table_name).alias("table_name"),
            F.struct("*").alias(table_name),
        )
        .filter(F.col("null_columns") != "")
    )


def audited_load_publish(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish vehicle order loads that pass the audits, quarantine failed loads in full, and return a daily summary.

    A load is all rows with the same ``loaded_at``. Loads already complete in the correct table are skipped, so a rerun
    writes only what is missing, even after a failure between the two writes. A load that has gained rows is audited
    and written again, and removed from the published table if it now fails.
    """
    orders = read_table(spark, source, "vehicle_orders")
    folder = target_folder(spark, target)
    published, quarantined = (
        Table(spark, f"{folder}/{name}_loads", ["loaded_at"])
        for name in ("published", "held")
    )
    audit_results = checkpoint(_failed_audits_per_load(orders))
    passed = F.size("failed_audits") == 0

    def sync_loads(table: Table, condition: Column, *extra_columns: str) -> None:
        pending_loads = audit_results.filter(condition)
        loads_to_remove = None
        if table.exists():
            existing_loads = checkpoint(
                table.read().groupBy("loaded_at").agg(F.count("*").alias("rows"))
            )
            pending_loads = pending_loads.join(
                existing_loads, ["loaded_at", "rows"], "left_anti"
            )
            loads_to_remove = audit_results.filter(~condition).join(
                existing_loads, "loaded_at", "left_semi"
            )
        pending_orders = skew_join(orders, pending_loads, "loaded_at").select(
            *orders.columns, *extra_columns
        )
        table.upsert(pending_orders, remove=loads_to_remove, unique=False)

    run_concurrently(
        spark,
        [
            lambda: sync_loads(published, passed),
            lambda: sync_loads(quarantined, ~passed, "failed_audits"),
        ],
    )
    return _loads_by_day(published.read(), quarantined.read())


def _failed_audits_per_load(orders: DataFrame) -> DataFrame:
    messages = {**USER_ORDER_AUDIT.messages, **CAR_ORDER_AUDIT.messages}
    failures = [
        F.when(F.bool_or(F.isnull(column)), message)
        for column, message in messages.items()
    ]
    loads = orders.withColumnRenamed("id", "order_id").groupBy("loaded_at")
    return loads.agg(
        F.count("*").alias("rows"),
        F.array_compact(F.array(*failures)).alias("failed_audits"),
    )


def _loads_by_day(published: DataFrame, quarantined: DataFrame) -> DataFrame:
    orders = union_by_name(
        published.select("loaded_at", "grand_total", F.lit(True).alias("published")),
        quarantined.select("loaded_at", F.lit(True).alias("held")),
    )
    loads = orders.groupBy("loaded_at").agg(
        F.count("published").alias("published"),
        F.count("held").alias("held"),
        F.sum("grand_total").alias("value"),
    )
    return loads.groupBy(day_of("loaded_at").alias("load_date")).agg(
        F.count_if(F.col("published") > 0).alias("published_loads"),
        F.count_if(F.col("held") > 0).alias("held_loads"),
        F.sum("published").alias("published_rows"),
        F.sum("held").alias("held_rows"),
        money_sum("value").alias("published_value"),
    )
