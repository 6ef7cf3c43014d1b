"""Non-blocking audits of the raw source tables. Violations are reported, never raised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import any_missing, count_or_zero, day_of, row_hash
from ordermart.models.car_models import CAR_ORDER_AUDIT, NAME_AUDIT
from ordermart.models.lifetime_value import USER_ORDER_AUDIT
from ordermart.operators.calendar import fill_days
from ordermart.operators.stacking import union_by_name
from ordermart.sources import Source, read_table, read_tables

# The expected primary key (grain) of each source table.
SOURCE_KEYS = {
    "vehicle_orders": ["id"],
    "cars": ["id"],
    "car_models": ["id"],
    "customers": ["customer_id"],
    "retail_orders": ["order_id"],
    "order_payments": ["order_id", "payment_sequential"],
}

# The models' join keys, mapping child column to parent column.
SOURCE_FOREIGN_KEYS = {
    "vehicle_orders.car_id": "cars.id",
    "cars.model_id": "car_models.id",
    "retail_orders.customer_id": "customers.customer_id",
    "order_payments.order_id": "retail_orders.order_id",
}


def audit_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Run the car model job's not-null audits on its raw inputs to report what its filters drop."""
    orders, models = read_tables(spark, source, "vehicle_orders", "car_models")
    orders = orders.withColumnRenamed("id", "order_id")
    return union_by_name(
        CAR_ORDER_AUDIT.report(orders.agg(*CAR_ORDER_AUDIT.counters())),
        NAME_AUDIT.report(models.agg(*NAME_AUDIT.counters())),
    )


def audit_has_data(spark: SparkSession, source: Source) -> DataFrame:
    """Run the lifetime value job's audits for each load date. Days with no data also fail."""
    orders = read_table(spark, source, "vehicle_orders")
    daily_counts = orders.groupBy(day_of("loaded_at").alias("load_date")).agg(
        *USER_ORDER_AUDIT.counters()
    )
    return USER_ORDER_AUDIT.report(
        fill_days(daily_counts, "load_date"), "load_date"
    ).drop("message")


def audit_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each source table has one row per key, distinguishing identical duplicates from conflicting ones."""
    return union_by_name(
        *(
            build_grain_report(read_table(spark, source, name), name, key)
            for name, key in SOURCE_KEYS.items()
        )
    )


def build_grain_report(
    df: DataFrame, table_name: str, key_columns: list[str]
) -> DataFrame:
    """Return a one-row report of null and duplicate keys. Rows that differ only in ``loaded_at`` do not conflict.

    Rows are compared by a 64-bit hash, so this runs as a hash aggregate that shuffles only keys and numbers.
    """
    content_hash = row_hash(*df.drop(*key_columns, "loaded_at").columns)
    per_key = df.groupBy(*key_columns).agg(
        F.count("*").alias("rows"),
        (F.min(content_hash) != F.max(content_hash)).alias("differs"),
    )
    is_null = any_missing(*key_columns)
    is_duplicate = ~is_null & (F.col("rows") > 1)
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        _count_rows_where(F.lit(True)).alias("total_rows"),
        _count_rows_where(is_null).alias("null_key_rows"),
        F.count_if(is_duplicate).alias("repeated_keys"),
        _count_rows_where(is_duplicate).alias("repeated_key_rows"),
        F.count_if(is_duplicate & F.col("differs")).alias("conflicting_keys"),
        _count_rows_where(is_null | is_duplicate).alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check the models' joins for null or orphan foreign keys and duplicate parents, which drop or fan out rows."""

    def read_keys(qualified_column: str) -> DataFrame:
        table_name, column_name = qualified_column.split(".")
        return read_table(spark, source, table_name).select(
            F.col(column_name).alias("key")
        )

    return union_by_name(
        *(
            _foreign_key_report(read_keys(child), read_keys(parent), child)
            for child, parent in SOURCE_FOREIGN_KEYS.items()
        )
    )


def _foreign_key_report(
    child_keys: DataFrame, parent_keys: DataFrame, foreign_key_name: str
) -> DataFrame:
    """Report on one foreign key. Counting both sides in one aggregation avoids a join, and so skew from hot keys."""
    per_key = (
        union_by_name(
            child_keys.withColumn("child", F.lit(True)),
            parent_keys.withColumn("parent", F.lit(True)),
        )
        .groupBy("key")
        .agg(F.count("child").alias("rows"), F.count("parent").alias("parents"))
    )
    has_key = F.isnotnull("key")
    is_orphan = has_key & (F.col("parents") == 0)
    return per_key.agg(
        F.lit(foreign_key_name).alias("link_name"),
        _count_rows_where(F.lit(True)).alias("child_rows"),
        _count_rows_where(~has_key).alias("null_rows"),
        _count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        _count_rows_where(has_key & (F.col("parents") > 1)).alias("multiplied_rows"),
        F.count_if(has_key & (F.col("rows") == 0)).alias("childless_keys"),
    )


def _count_rows_where(condition: Column) -> Column:
    return count_or_zero(F.sum(F.when(condition, F.col("rows"))))
