"""Lookup tables with one row per key, for dashboards and ad hoc joins."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import instant
from ordermart.models.car_models import car_names
from ordermart.models.retail import latest_customer_rows
from ordermart.session import target_folder
from ordermart.sinks import Table
from ordermart.sources import Source, read_table, read_tables


def publish_car_names(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the lookup table of each car's model names, so retired cars and renamed models leave no stale rows."""
    table = Table(spark, f"{target_folder(spark, target)}/car_names")
    table.replace(car_names(*read_tables(spark, source, "cars", "car_models")))
    return table.read()


def upsert_customers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    since: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Upsert the customer rows loaded at or after ``since`` into a table with one row per customer.

    If the table does not exist, it is bootstrapped from the rows loaded before ``since``.
    """
    customers = read_table(spark, source, "customers")
    is_new = F.col("loaded_at") >= instant(since)
    table = Table(spark, f"{target_folder(spark, target)}/customers", ["customer_id"])
    if not table.exists():
        table.replace(latest_customer_rows(customers.filter(~is_new)))
    table.upsert(latest_customer_rows(customers.filter(is_new)), since.isoformat())
    return table.read()
