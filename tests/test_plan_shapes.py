"""Check the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from ordermart.models.lifetime_value import (
    lifetime_value,
    valid_user_orders,
    user_totals,
)
from ordermart.models.order_activity import order_activity
from ordermart.models.payment_summary import payment_summary
from ordermart.models.segments import DEFAULT_END, DEFAULT_START, build_segments
from ordermart.quality.source_audits import audit_grain
from ordermart.reports.vehicle.orders import latest_order_per_user, user_order_sequence
from ordermart.session import checkpoint
from ordermart.sources import read_table, read_tables
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def retail(spark, medium):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return read_tables(session, medium, "customers", "retail_orders", "order_payments")


def count_shuffles(df) -> int:
    """Count the hash shuffles of table rows, excluding those that aggregate bitmap words."""
    return len(
        re.findall(
            r"Exchange hashpartitioning\((?!_groupingexpression)", get_physical_plan(df)
        )
    )


def test_segments_push_down_filters_and_prune_columns(retail):
    plan = get_physical_plan(build_segments(*retail, DEFAULT_START, DEFAULT_END))
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", plan))
    assert "EqualTo(order_status,delivered)" in pushed_filters
    assert all(
        f"{bound}ThanOrEqual(order_purchase_timestamp" in pushed_filters
        for bound in ("Greater", "Less")
    )
    assert "order_approved_at" not in plan and "loaded_at" not in plan
    assert "Expand" not in plan and "Python" not in plan


def test_retail_models_shuffle_once_per_input_and_once_for_order_totals(retail):
    assert count_shuffles(order_activity(*retail[:2])) == 2
    assert count_shuffles(payment_summary(*retail)) == 4
    assert count_shuffles(build_segments(*retail, DEFAULT_START, DEFAULT_END)) == 4


def test_lifetime_value_windows_are_partitioned_by_slice(spark, medium):
    totals = checkpoint(
        user_totals(valid_user_orders(read_table(spark, medium, "vehicle_orders")))
    )
    plan = get_physical_plan(lifetime_value(totals))
    windows = re.findall(r"Window \[.*(?:life_time|_sum).*", plan)
    assert len(windows) >= 3 and all(
        "windowspecdefinition(_slice" in window for window in windows
    )
    assert len(re.findall(r"Sort \[_slice.*last_order_date#\d+ ASC", plan)) == 1


def test_latest_order_applies_window_group_limit_before_shuffle(spark, medium):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(latest_order_per_user(spark, medium)),
    )


def test_order_sequence_uses_one_shuffle_and_one_sort(spark, medium):
    result = user_order_sequence(spark, medium)
    assert (
        count_shuffles(result) == 1 and get_physical_plan(result).count("Sort [") == 1
    )


def test_payments_are_filtered_to_date_window_before_shuffle(retail):
    lines = get_physical_plan(
        build_segments(*retail, DEFAULT_START, DEFAULT_END)
    ).splitlines()
    scan_index = next(
        i
        for i, line in enumerate(lines)
        if "FileScan" in line and "payment_value" in line
    )
    exchange_index = max(
        i for i, line in enumerate(lines[:scan_index]) if "Exchange" in line
    )
    assert any(
        "BroadcastHashJoin" in line and "LeftSemi" in line
        for line in lines[exchange_index:scan_index]
    )


def test_grain_audit_scans_each_table_once_without_sorting(spark, medium):
    plan = get_physical_plan(audit_grain(spark, medium))
    assert plan.count("FileScan") == 6 and "Sort" not in plan
