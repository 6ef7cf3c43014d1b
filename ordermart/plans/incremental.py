"""Scheduled incremental run that uses a lookback window to update the published models without a full rebuild."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.models.car_models import audited_model_totals
from ordermart.models.lifetime_value import (
    VEHICLE_LOOKBACK_DAYS,
    lifetime_value,
    valid_user_orders,
)
from ordermart.models.order_activity import order_activity
from ordermart.models.payment_summary import payment_summary
from ordermart.models.retail import (
    PURCHASED_AT,
    RETAIL_LOOKBACK_DAYS,
    distinct_customer_ids,
    customer_rows,
    prefilter_payments,
)
from ordermart.operators.lookback import (
    in_interval,
    is_loaded_since,
    run_start,
    sources_as_of,
    get_affected_keys,
)
from ordermart.operators.membership import semi_join
from ordermart.operators.stacking import union_by_name
from ordermart.plans.nightly import (
    MODEL_JOBS,
    customer_segments,
    materialize_car_totals,
)
from ordermart.plans.publishing import MODEL_KEYS, ModelTables
from ordermart.plans.user_totals import published_user_totals, upsert_user_totals
from ordermart.session import checkpoint, run_concurrently, target_folder
from ordermart.sinks import Table
from ordermart.sources import SCHEMAS, Source, read_table

Sources = dict[str, DataFrame]


def nightly_incremental_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_day: date = date(2024, 12, 30),
    last_day: date = date(2024, 12, 31),
    vehicle_lookback_days: int = VEHICLE_LOOKBACK_DAYS,
    retail_lookback_days: int = RETAIL_LOOKBACK_DAYS,
) -> DataFrame:
    """Update the tables published by ``nightly_run`` one run date at a time, and return a report for each run.

    Each run fully rebuilds the car models, and rebuilds the segments over its run date plus the lookback. For the
    other models it recomputes only the changed keys, each from its full history. The last run reads all rows; earlier
    runs read those loaded by 02:00 the next morning. Missing tables are bootstrapped from previously loaded rows.

    Completed runs are recorded with their reports, so a later call resumes from the first incomplete one. This
    includes any runs missed before ``first_day``.
    """
    if last_day < first_day:
        raise ValueError("The nights cannot end before they start.")
    sources = {name: read_table(spark, source, name) for name in SCHEMAS}
    folder = target_folder(spark, target)
    initial_cutoff = run_start(first_day - timedelta(days=1))
    car_models = _CarModelBuilder()
    initial_sources = sources_as_of(sources, initial_cutoff)
    models = {name: ModelTables(spark, folder, name) for name in MODEL_JOBS}
    bootstrap_jobs = {
        name: partial(job, spark, initial_sources, folder)
        for name, job in MODEL_JOBS.items()
    }
    bootstrap_jobs["car_model_orders"] = partial(
        car_models.rebuild,
        initial_sources,
        initial_cutoff,
        None,
        models["car_model_orders"],
    )
    run_concurrently(
        spark,
        [
            bootstrap_jobs[name]
            for name, model in models.items()
            if not model.published.exists()
        ],
    )

    report_table = Table(spark, f"{folder}/night_reports")
    day = (
        date.fromisoformat(report_table.label()) + timedelta(days=1)
        if report_table.exists()
        else first_day
    )
    while day <= last_day:
        snapshot = (
            sources if day == last_day else sources_as_of(sources, run_start(day))
        )
        vehicle_job = partial(
            _run_vehicle_nightly,
            spark,
            snapshot,
            folder,
            day,
            vehicle_lookback_days,
            car_models,
        )
        run_concurrently(
            spark,
            [
                vehicle_job,
                partial(
                    _run_retail_nightly,
                    spark,
                    snapshot,
                    folder,
                    day,
                    retail_lookback_days,
                ),
            ],
        )
        report_table.append(_build_nightly_report(spark, folder, day), day.isoformat())
        day += timedelta(days=1)
    return report_table.read().filter(F.col("run_date").between(first_day, last_day))


class _CarModelBuilder:
    """Rebuilds the car model table on each run, reusing the per-car totals computed by the first build."""

    def __init__(self) -> None:
        self._totals: DataFrame | None = None
        self._until = datetime.max

    def rebuild(
        self, seen: Sources, as_of: datetime, run: str | None, tables: ModelTables
    ) -> None:
        """Audit and publish the model from ``seen``, the source snapshot for the run that starts at ``as_of``."""
        orders = seen["vehicle_orders"]
        if as_of < self._until:
            car_totals_df = materialize_car_totals(orders)
            self._totals, self._until = car_totals_df, as_of
        else:
            new_orders = orders.filter(
                is_loaded_since(self._until) | F.isnull("loaded_at")
            )
            car_totals_df = union_by_name(
                self._totals, materialize_car_totals(new_orders)
            )
        tables.replace(
            audited_model_totals(car_totals_df, seen["cars"], seen["car_models"]), run
        )


def _run_vehicle_nightly(
    spark: SparkSession,
    seen: Sources,
    folder: str,
    day: date,
    lookback_days: int,
    car_models: _CarModelBuilder,
) -> None:
    run = _run_label(day)

    def refresh_users(tables: ModelTables) -> None:
        orders = valid_user_orders(seen["vehicle_orders"])
        totals_table = published_user_totals(spark, folder)
        affected_ids = get_affected_keys(
            orders, "user_id", in_interval("created_at", day, day, lookback_days)
        )
        upsert_user_totals(
            totals_table, orders, run, all_orders=orders, users=affected_ids
        )
        tables.replace(lifetime_value(totals_table.read()), run)

    steps = {
        "car_model_orders": partial(car_models.rebuild, seen, run_start(day), run),
        "customer_lifetime_value": refresh_users,
    }
    _run_pending_steps(spark, folder, run, steps)


def _run_retail_nightly(
    spark: SparkSession, seen: Sources, folder: str, day: date, lookback_days: int
) -> None:
    run = _run_label(day)
    customers = seen["customers"]
    orders = seen["retail_orders"]
    payments = seen["order_payments"]
    recent_orders = checkpoint(
        orders.filter(in_interval(PURCHASED_AT, day, day, lookback_days))
    )

    def refresh_customers() -> None:
        affected_ids = _changed_customer_ids(
            customers, orders, payments, recent_orders, day
        )
        affected_customers = checkpoint(semi_join(customers, affected_ids))
        affected_orders = checkpoint(
            semi_join(
                orders.select("order_id", "customer_id", PURCHASED_AT), affected_ids
            )
        )

        def refresh_payments(tables: ModelTables) -> None:
            summary_df = payment_summary(
                affected_customers,
                affected_orders,
                prefilter_payments(affected_orders, payments),
            )
            tables.upsert_sound(summary_df, run, customer_rows(customers))

        def refresh_activity(tables: ModelTables) -> None:
            tables.upsert_sound(
                order_activity(affected_customers, affected_orders),
                run,
                customer_rows(customers),
            )

        steps = {
            "customer_payment_summary": refresh_payments,
            "customer_order_activity": refresh_activity,
        }
        _run_pending_steps(spark, folder, run, steps)

    def rebuild_segments(tables: ModelTables) -> None:
        window_bounds = datetime.combine(
            day - timedelta(days=lookback_days), time.min
        ), datetime.combine(day, time.max)
        customer_segments(
            spark, seen | {"retail_orders": recent_orders}, folder, run, *window_bounds
        )

    segments_job = partial(
        _run_pending_steps, spark, folder, run, {"customer_segments": rebuild_segments}
    )
    run_concurrently(spark, [refresh_customers, segments_job])


def _run_label(day: date) -> str:
    return f"night {day}"


def _run_pending_steps(
    spark: SparkSession,
    folder: str,
    run: str,
    steps: Mapping[str, Callable[[ModelTables], None]],
) -> None:
    """Run the steps whose tables lack this run's label. Labels commit with the data, so retries skip completed steps."""
    models = [ModelTables(spark, folder, name) for name in steps]
    run_concurrently(
        spark,
        [
            partial(steps[model.name], model)
            for model in models
            if model.published.label() != run
        ],
    )


def _changed_customer_ids(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    recent_orders: DataFrame,
    day: date,
) -> DataFrame:
    """Return the ids with a new customer row, an order in ``recent_orders``, or a new payment on any order."""
    previous_run_start = run_start(day - timedelta(days=1))
    newly_paid_order_ids = get_affected_keys(
        payments, "order_id", is_loaded_since(previous_run_start)
    )
    changed_dfs = (
        customers.filter(is_loaded_since(previous_run_start)),
        recent_orders,
        semi_join(orders, newly_paid_order_ids),
    )
    return checkpoint(
        distinct_customer_ids(
            union_by_name(*(df.select("customer_id") for df in changed_dfs))
        )
    )


def _build_nightly_report(spark: SparkSession, folder: str, day: date) -> DataFrame:
    rebuilt_by_model = {
        "customer_lifetime_value": published_user_totals(spark, folder).last_batch()
    }
    reports = [
        ModelTables(spark, folder, name).report(rebuilt_by_model.get(name))
        for name, key in MODEL_KEYS.items()
        if key
    ]
    return (
        union_by_name(*reports)
        .withColumnRenamed("built_rows", "rebuilt_rows")
        .select(F.lit(day).alias("run_date"), "*")
    )
