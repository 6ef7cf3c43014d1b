"""Tests for reruns, interruptions and audit failures in nightly runs, refreshes and backfills."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.operators.audits import AuditError
from ordermart.plans import nightly, refresh
from ordermart.plans.catch_up import order_activity_catch_up
from ordermart.plans.history import customer_segments_backfill
from ordermart.plans.orders import upsert_retail_orders
from ordermart.sinks import Table
from ordermart.sources import SCHEMAS, SchemaError, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_time,
    counting_work,
    sorted_rows,
    stopping,
    write_tables,
)


def versions(target: str, name: str) -> int:
    return len(list(Path(target, name, "versions").glob("*.json")))


def test_all_rows_of_duplicate_customer_are_quarantined(spread, messy, target):
    segments_df = nightly.customer_segments(spread, messy, target)
    flagged_df = segments_df.withColumn(
        "repeated", F.count("*").over(Window.partitionBy("customer_id")) > 1
    )
    quarantined_df = Table(spread, f"{target}/customer_segments_held").read()
    assert_same_rows(quarantined_df, flagged_df.filter("repeated").drop("repeated"))
    assert_same_rows(
        Table(spread, f"{target}/customer_segments").read(),
        flagged_df.filter("NOT repeated").drop("repeated"),
    )


def test_quarantined_customer_keeps_previously_published_row(spark, tmp_path, target):
    orders = [("o1", "c1"), ("o2", "c2")]
    first_source = write_tables(
        tmp_path / "first", customers=[("c1", "u1"), ("c2", "u2")], retail_orders=orders
    )
    updated_customers = [("c1", "u3"), ("c1", "u4"), ("c2", "u5")]
    second_source = write_tables(
        tmp_path / "second", customers=updated_customers, retail_orders=orders
    )
    for source in (first_source, second_source):
        nightly.customer_order_activity(spark, source, target)
    published_df = Table(spark, f"{target}/customer_order_activity").read()
    assert_same_rows(
        published_df.select("customer_id", "user_id"), [("c1", "u1"), ("c2", "u5")]
    )


def test_deleted_car_model_leaves_no_stale_row(spark, tmp_path, target):
    base_tables = {
        "cars": [(1, 1), (2, 2)],
        "vehicle_orders": [(1, 1, 1, 10), (2, 1, 2, 20)],
    }
    nightly.car_model_orders(
        spark,
        write_tables(
            tmp_path / "first", car_models=[(1, "A"), (2, "B")], **base_tables
        ),
        target,
    )
    nightly.car_model_orders(
        spark,
        write_tables(tmp_path / "second", car_models=[(2, "B")], **base_tables),
        target,
    )
    assert_same_rows(
        Table(spark, f"{target}/car_model_orders").read(), [(1, "B", 1, 20)]
    )


def test_audit_catches_nulls_missed_by_cleaning_stage(
    spark, messy, target, monkeypatch
):
    published_rows = sorted_rows(nightly.car_model_orders(spark, messy, target))
    monkeypatch.setattr(
        nightly, "car_orders", lambda orders: orders.withColumnRenamed("id", "order_id")
    )
    with pytest.raises(AuditError, match="user_id must not be null"):
        nightly.car_model_orders(spark, messy, target)
    assert_same_rows(Table(spark, f"{target}/car_model_orders").read(), published_rows)


def test_nightly_run_resumes_and_isolates_audit_failures_per_model(
    spark, messy, target
):
    with stopping("customer_segments"):
        nightly.nightly_run(spark, messy, target)
    for _ in range(2):
        assert_matches_sql(
            nightly.nightly_run(spark, messy, target), nightly.nightly_run, messy
        )
    assert (
        versions(target, "customer_lifetime_value")
        == versions(target, "customer_segments")
        == 1
    )

    source = {name: read_table(spark, messy, name) for name in SCHEMAS}
    with pytest.raises(AuditError):
        nightly.nightly_run(
            spark,
            source | {"vehicle_orders": source["vehicle_orders"].limit(0)},
            target,
            resume=False,
        )
    assert (
        versions(target, "customer_lifetime_value"),
        versions(target, "customer_segments"),
    ) == (1, 2)


def test_nightly_run_publishes_nothing_if_a_column_is_missing(spark, messy, target):
    source = {
        name: read_table(spark, messy, name).drop("payment_type") for name in SCHEMAS
    }
    with pytest.raises(SchemaError):
        nightly.nightly_run(spark, source, target)
    assert not Path(target).exists()


@pytest.mark.parametrize(
    ("job", "table", "label"),
    [
        (refresh.car_model_orders_refresh, "car_model_orders", "2024-12-01"),
        (refresh.lifetime_value_refresh, "ranked_users", None),
        (refresh.lifetime_value_repair, "ranked_users", None),
        (refresh.payment_summary_refresh, "payment_summary", "2024-12-01"),
        (refresh.customer_segments_refresh, "window_segments", "2024-12-01/2024-12-31"),
        (upsert_retail_orders, "retail_orders", "2024-12-01T00:00:00"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_refresh_is_resumable_and_idempotent(spark, messy, target, job, table, label):
    with stopping(table, label):
        job(spark, messy, target)
    for _ in range(2):
        assert_matches_sql(job(spark, messy, target), job, messy)


def test_refresh_handles_late_orders_within_lookback_and_repair_handles_older_ones(
    spark, tmp_path, target
):
    old_time = parse_time("01-01")
    loaded_at = parse_time("01-10 09:00")
    orders = [(1, 1, 1, 10, old_time, old_time), (2, 2, 1, 10, old_time, old_time)]
    orders += [
        (3, 1, 1, 5, parse_time("01-08"), loaded_at),
        (4, 2, 1, 5, parse_time("01-07"), loaded_at),
    ]
    source = write_tables(tmp_path, vehicle_orders=orders)
    day = date(2024, 1, 10)
    refreshed = refresh.lifetime_value_refresh(
        spark, source, target, first_day=day, last_day=day
    )
    assert_same_rows(
        refreshed.select("user_id", "life_time_value", "refreshed"),
        [(1, 15, True), (2, 10, False)],
    )
    repaired = refresh.lifetime_value_repair(spark, source, target, first_day=day)
    expected = [(1, 15, 15, "lookback"), (2, 15, 10, "late")]
    assert_same_rows(
        repaired.select(
            "user_id", "life_time_value", "previous_value", "refresh_reason"
        ),
        expected,
    )


def test_catch_up_resumes_from_first_incomplete_day(spark, messy, target):
    with stopping("order_activity", "2024-12-28"):
        order_activity_catch_up(spark, messy, target)
    assert Table(spark, f"{target}/order_activity").label() == "2024-12-27"
    for _ in range(2):
        assert_matches_sql(
            order_activity_catch_up(spark, messy, target),
            order_activity_catch_up,
            messy,
        )
    assert versions(target, "order_activity") == 1 + 7


def test_backfill_overwrites_only_requested_months(spark, tmp_path, target):
    def write_source(name: str, *timestamps: str) -> str:
        orders = [
            (f"o{i}", "c1", "delivered", parse_time(ts))
            for i, ts in enumerate(timestamps)
        ]
        return write_tables(tmp_path / name, customers=[("c1",)], retail_orders=orders)

    def read_monthly_order_counts() -> list[tuple]:
        segments_df = Table(spark, f"{target}/monthly_segments").read()
        return sorted_rows(
            segments_df.select(F.month("purchase_month"), "count_of_orders")
        )

    customer_segments_backfill(
        spark, write_source("old", "01-05", "02-05", "03-05"), target
    )
    new_source = write_source("new", "02-05", "02-06", "03-01", "03-31 23:59")
    months = [date(2024, 1, 9), date(2024, 3, 1)]
    with stopping("monthly_segments"):
        customer_segments_backfill(spark, new_source, target, months)
    assert read_monthly_order_counts() == [(1, 1), (2, 1), (3, 1)]
    customer_segments_backfill(spark, new_source, target, months)
    assert read_monthly_order_counts() == [(2, 1), (3, 2)]


def test_second_nightly_run_with_same_window_includes_new_orders(
    spark, tmp_path, target
):
    base_tables = {"cars": [(1, 1)], "car_models": [(1, "A")], "customers": [("c1",)]}
    nightly.nightly_run(
        spark,
        write_tables(
            tmp_path, vehicle_orders=[(1, 1, 1, 5, parse_time("01-01"))], **base_tables
        ),
        target,
    )
    orders = [(i, i, 1, 5, parse_time("01-01")) for i in (1, 2)]
    source = write_tables(
        tmp_path, vehicle_orders=orders, retail_orders=[("o1", "c1")], **base_tables
    )
    assert_matches_sql(
        nightly.nightly_run(spark, source, target), nightly.nightly_run, source
    )


def test_resumed_catch_up_recomputes_only_affected_customers(spark, tmp_path, target):
    customers = [(f"c{i}",) for i in range(3000)]
    orders = [
        (f"o{customer}", customer, "", parse_time("01-01")) for (customer,) in customers
    ] + [("o", "c7", "", parse_time("02-02"))]
    source = write_tables(tmp_path, customers=customers, retail_orders=orders)
    day = date(2024, 2, 1)
    order_activity_catch_up(spark, source, target, day, day)
    with counting_work(spark) as metrics:
        order_activity_catch_up(spark, source, target, day, date(2024, 2, 2))
    assert_same_rows(
        Table(spark, f"{target}/order_activity_batches").read().select("customer_id"),
        [("c7",)],
    )
    assert metrics["shuffled"] < 100


@pytest.mark.parametrize(
    "job", [nightly.car_model_orders, nightly.customer_lifetime_value]
)
def test_audits_do_not_rescan_orders(spark, tmp_path, target, job):
    source = write_tables(
        tmp_path,
        vehicle_orders=[
            (order_id, 1, 1, 5, parse_time("01-01")) for order_id in range(5000)
        ],
    )
    with counting_work(spark) as metrics:
        job(spark, source, target)
    assert 5000 <= metrics["read"] < 5100
