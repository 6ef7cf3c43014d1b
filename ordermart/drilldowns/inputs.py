"""Basic profiling of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import month_of
from ordermart.models.retail import CUSTOMER_COLUMNS, customer_rows
from ordermart.operators.stacking import union_by_name
from ordermart.sources import SCHEMAS, Source, read_table, register_tables


def source_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Return each source table's row count and, where recorded, its first and latest load times."""
    reports = []
    for name in SCHEMAS:
        df = read_table(spark, source, name)
        loaded_at = (
            F.col("loaded_at")
            if "loaded_at" in df.columns
            else F.lit(None).cast("timestamp_ntz")
        )
        load_range = [
            F.min(loaded_at).alias("first_load"),
            F.max(loaded_at).alias("latest_load"),
        ]
        reports.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("total_rows"),
                *load_range,
            )
        )
    return union_by_name(*reports)


def order_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count retail order rows per raw status value. Only the exact value "delivered" counts towards segments.

    The orders table is registered as ``catalog.schema.table`` and left in the catalog for ad hoc SQL queries.
    """
    catalog_source = register_tables(spark, source, "retail_orders")
    return (
        read_table(spark, catalog_source, "retail_orders")
        .groupBy("order_status")
        .agg(F.count("*").alias("order_rows"))
    )


def column_completeness(
    spark: SparkSession, source: Source, table: str = "vehicle_orders"
) -> DataFrame:
    """Count a table's non-null values per column and load month, to help identify when a feed broke."""
    df = read_table(spark, source, table)
    non_null_counts = [
        F.count(column).alias(f"with_{column}")
        for column in df.columns
        if column != "loaded_at"
    ]
    return df.groupBy(month_of("loaded_at").alias("load_month")).agg(
        F.count("*").alias("total_rows"), *non_null_counts
    )


def customer_row_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Count occurrences of each distinct customer row. Payment summary totals are multiplied by this count."""
    customers = customer_rows(read_table(spark, source, "customers"))
    return customers.groupBy(*CUSTOMER_COLUMNS).agg(F.count("*").alias("copies"))
