"""Check that streams match the batch result regardless of arrival order or interruptions."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ordermart.sinks import Table
from ordermart.sources import read_stream, read_table
from ordermart.streaming import retail, vehicle
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_time,
    counting_work,
    append_source_files,
    query_duckdb,
    stopping,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "table", "condition"),
    [
        (
            vehicle.stream_daily_revenue,
            "late_orders",
            "user_id NOTNULL AND loaded_at::DATE > created_at::DATE + 2",
        ),
        (vehicle.stream_order_dedup, "orders_without_id", "id ISNULL"),
    ],
    ids=["late", "without id"],
)
def test_rejected_rows_are_quarantined_intact_exactly_once(
    spark, messy, target, job, table, condition
):
    with stopping(table, "batch 1", after_commit=True):
        job(spark, messy, target)
    assert_matches_sql(job(spark, messy, target), job, messy)
    assert_same_rows(
        Table(spark, f"{target}/{table}").read(),
        query_duckdb(messy, f"FROM vehicle_orders WHERE {condition}"),
    )
    assert len(list(Path(target, table, "stream", "commits").glob("[0-9]"))) == 3


def test_on_time_payment_in_later_batch_clears_unpaid_order(spark, tmp_path, target):
    source = append_source_files(
        tmp_path, retail_orders=[("timely",), ("late",), ("never",)]
    )
    assert retail.stream_unpaid_orders(spark, source, target).count() == 3
    payments = [
        ("timely", 1, "", 1, 5, parse_time("01-06")),
        ("late", 1, "", 1, 5, parse_time("01-06 00:01")),
    ]
    append_source_files(tmp_path, order_payments=payments)
    for _ in range(2):
        states = retail.stream_unpaid_orders(spark, source, target).select(
            "order_id", "payment_state"
        )
        assert_same_rows(states, [("late", "paid_late"), ("never", "unpaid")])


def test_stream_starts_on_empty_directory_and_ingests_files_of_any_age(
    spark, tmp_path, target
):
    customers_dir = tmp_path / "customers.parquet"
    customers_dir.mkdir()
    assert retail.stream_current_customers(spark, str(tmp_path), target).isEmpty()
    retail.stream_current_customers(
        spark, append_source_files(tmp_path, customers=[("new",)]), target
    )
    source = append_source_files(tmp_path, customers=[("restored",)])
    os.utime(customers_dir / "1.parquet", (86_400, 86_400))
    assert retail.stream_current_customers(spark, source, target).count() == 2


@pytest.mark.parametrize(
    "replaced",
    [[("a",), ("b",)], [("b",)], [(None, "a")]],
    ids=["grown", "other", "shifted"],
)
def test_read_stream_rejects_overwritten_source_file(spark, tmp_path, target, replaced):
    read_stream(spark, write_tables(tmp_path, customers=[("a",)]), "customers", target)
    with pytest.raises(ValueError, match="has changed"):
        read_stream(
            spark, write_tables(tmp_path, customers=replaced), "customers", target
        )


def test_order_is_counted_once_its_late_arriving_car_is_loaded(spark, tmp_path, target):
    source = append_source_files(
        tmp_path,
        vehicle_orders=[(1, 1, 1, 5), (2, 1, 2, 20)],
        cars=[(1, 1)],
        car_models=[(1, "A")],
    )
    assert_same_rows(
        vehicle.stream_car_model_orders(spark, source, target), [(1, "A", 1, 5)]
    )
    append_source_files(tmp_path, cars=[(2, 1)])
    assert_same_rows(
        vehicle.stream_car_model_orders(spark, source, target), [(1, "A", 2, 25)]
    )


def test_uncommitted_compacted_batch_is_not_merged(spark, messy, target):
    with stopping("live_payment_summary_figures/condensed", "batch 1"):
        retail.stream_payment_summary(spark, messy, target)
    assert_matches_sql(
        retail.stream_payment_summary(spark, messy, target),
        retail.stream_payment_summary,
        messy,
    )


@pytest.mark.parametrize(
    "job", [retail.stream_payment_summary, vehicle.stream_order_dedup]
)
def test_small_batch_shuffle_does_not_grow_with_history(spark, tmp_path, job):
    def append_batch(folder: Path, ids: range) -> str:
        return append_source_files(
            folder,
            customers=[
                (f"c{i}", None, None, None, None, parse_time(f"01-0{ids.step}"))
                for i in ids
            ],
            retail_orders=[(f"o{i}", f"c{i}") for i in ids],
            order_payments=[(f"o{i}", 1, "", 1, 5) for i in ids],
            vehicle_orders=[(i, 1, 1, 5, parse_time("01-01")) for i in ids],
        )

    def measure_batch_shuffle(history_size: int) -> int:
        folder = tmp_path / str(history_size)
        job(spark, append_batch(folder, range(history_size)), f"{folder}/target")
        with counting_work(spark) as metrics:
            job(spark, append_batch(folder, range(-10, 10, 2)), f"{folder}/target")
        return metrics["shuffled"]

    assert measure_batch_shuffle(20_000) <= 1.2 * measure_batch_shuffle(2_000) < 1_000
