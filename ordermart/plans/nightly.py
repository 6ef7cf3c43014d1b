"""Nightly jobs that build each model from its full source data, audit it and publish it.

``nightly_run`` is the full rebuild; ``nightly_incremental_run`` updates the same tables between rebuilds. The
single-model jobs return the rows they built and label the published table version with ``run``, if given.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermart.models.car_models import (
    CAR_ORDER_AUDIT,
    audited_model_totals,
    car_orders,
    car_totals,
)
from ordermart.models.lifetime_value import lifetime_value, valid_user_orders
from ordermart.models.order_activity import order_activity
from ordermart.models.payment_summary import payment_summary
from ordermart.models.placeholder import placeholder
from ordermart.models.retail import customer_rows
from ordermart.models.segments import DEFAULT_END, DEFAULT_START, build_segments
from ordermart.operators.stacking import union_by_name
from ordermart.plans.publishing import ModelTables, register_models
from ordermart.plans.user_totals import published_user_totals, upsert_user_totals
from ordermart.session import checkpoint, run_concurrently, target_folder
from ordermart.sources import SCHEMAS, Source, read_table, read_tables, source_state


def materialize_car_totals(vehicle_orders: DataFrame) -> DataFrame:
    """Compute and checkpoint the ``car_totals`` used as input to ``audited_model_totals``."""
    return checkpoint(car_totals(car_orders(vehicle_orders), CAR_ORDER_AUDIT.tally()))


def car_model_orders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Publish orders and revenue per car model name, for customer service and marketing.

    The key ``id`` is a row number that shifts when a name is added or removed. Upserting on it could leave a
    stale last row, so the table is overwritten instead.
    """
    orders, cars, models = read_tables(
        spark, source, "vehicle_orders", "cars", "car_models"
    )
    car_totals_df = materialize_car_totals(orders)
    tables = ModelTables(spark, target_folder(spark, target), "car_model_orders")
    return tables.replace(audited_model_totals(car_totals_df, cars, models), run)


def customer_lifetime_value(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Publish each user's lifetime value and order count, ranked and averaged across all users."""
    orders = valid_user_orders(read_table(spark, source, "vehicle_orders"))
    folder = target_folder(spark, target)
    totals_df = upsert_user_totals(published_user_totals(spark, folder), orders, run)
    return ModelTables(spark, folder, "customer_lifetime_value").upsert(
        lifetime_value(totals_df), run
    )


def customer_payment_summary(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Publish the payment total, order count, average order value and purchase dates of every customer."""
    customers, orders, payments = read_tables(
        spark, source, "customers", "retail_orders", "order_payments"
    )
    tables = ModelTables(
        spark, target_folder(spark, target), "customer_payment_summary"
    )
    summary_df = payment_summary(customers, orders, payments)
    return tables.upsert_sound(
        summary_df, run, customer_rows(customers), most_keys=True
    )


def customer_order_activity(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Publish the user id, order count and first and last purchase dates of each customer who has ordered."""
    customers, orders = read_tables(spark, source, "customers", "retail_orders")
    tables = ModelTables(spark, target_folder(spark, target), "customer_order_activity")
    return tables.upsert_sound(
        order_activity(customers, orders), run, customer_rows(customers), most_keys=True
    )


def customer_segments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run: str | None = None,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Publish every customer's delivered-order metrics and value segment for the window ``start`` to ``end``."""
    customers, orders, payments = read_tables(
        spark, source, "customers", "retail_orders", "order_payments"
    )
    tables = ModelTables(spark, target_folder(spark, target), "customer_segments")
    segments_df = build_segments(customers, orders, payments, start, end)
    return tables.upsert_sound(
        segments_df, run, customer_rows(customers), most_keys=True
    )


def empty_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Publish the placeholder table, which has one column and no rows."""
    return ModelTables(spark, target_folder(spark, target), "empty_model").replace(
        placeholder(spark), run
    )


MODEL_JOBS = {
    "car_model_orders": car_model_orders,
    "customer_lifetime_value": customer_lifetime_value,
    "customer_payment_summary": customer_payment_summary,
    "customer_order_activity": customer_order_activity,
    "customer_segments": customer_segments,
    "empty_model": empty_model,
}


def nightly_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
    resume: bool = True,
    schema: str | None = None,
) -> DataFrame:
    """Build, audit and publish all six models, and report the built, quarantined and published row counts.

    The models are independent and run concurrently. A failed model leaves its table unchanged and does not stop
    the others; its error is raised at the end. A rerun with the same window and unchanged sources skips completed
    models, unless ``resume`` is False. If ``schema`` is given, in the form ``catalog.schema``, each table is
    registered there under its model name.
    """
    sources = {name: read_table(spark, source, name) for name in SCHEMAS}
    folder = target_folder(spark, target)
    run = (
        f"{start.isoformat()}/{end.isoformat()}/{source_state(spark, source, *SCHEMAS)}"
        if resume
        else None
    )
    jobs = MODEL_JOBS | {
        "customer_segments": partial(customer_segments, start=start, end=end)
    }
    models = [ModelTables(spark, folder, name) for name in jobs]
    pending_names = [
        model.name for model in models if not resume or model.published.label() != run
    ]
    run_concurrently(
        spark,
        [partial(jobs[name], spark, sources, folder, run) for name in pending_names],
    )
    if schema:
        register_models(spark, folder, schema)
    return union_by_name(*(model.report() for model in models)).drop("published_value")
