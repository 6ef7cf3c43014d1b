"""Tests for the data models, using small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from ordermart.functions import segment_of
from ordermart.models.car_models import (
    car_names,
    car_orders,
    with_sequential_id,
    totals_by_name,
)
from ordermart.models.lifetime_value import (
    lifetime_value,
    valid_user_orders,
    user_totals,
)
from ordermart.models.order_activity import order_activity
from ordermart.models.payment_summary import payment_summary
from ordermart.models.placeholder import placeholder
from ordermart.models.retail import CUSTOMER_COLUMNS
from ordermart.models.segments import build_segments
from ordermart.sources import read_table, read_tables
from tests.support import assert_same_rows, parse_time, make_df, write_tables

RETAIL_TABLES = ("customers", "retail_orders", "order_payments")


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        car_models=[(1, "Atlas"), (2, "Breeze"), (3, None), (4, "Atlas"), (5, "Comet")],
        cars=[(10, 1), (11, 2), (12, 3), (13, None), (14, 4), (15, 5)],
        vehicle_orders=[
            (1, 100, 10, 100, parse_time("01-01")),
            (2, 100, 14, 50, parse_time("01-03")),
            (3, 101, 11, None, parse_time("01-02")),
            (4, 102, 12, 150, parse_time("01-03")),
            (5, None, 10, 999, parse_time("01-04")),
            (6, 103, 10, 30, None),
            (None, 104, 10, 20, parse_time("01-05")),
            (8, 104, None, 40, parse_time("01-04")),
        ],
        customers=[
            ("c1", "u1"),
            ("c2", None),
            ("c3", "u1"),
            ("c4", "u4"),
            (None, "u9"),
        ],
        retail_orders=[
            ("o1", "c1", "delivered", parse_time("01-01")),
            ("o2", "c1", "delivered", parse_time("01-31")),
            ("o3", "c1", "delivered", parse_time("01-31 10:00")),
            ("o4", "c2", "delivered", parse_time("01-10")),
            ("o5", "c3", "shipped", parse_time("01-12")),
            ("o6", "c3", "shipped", parse_time("01-13")),
            (None, "c3", "delivered", parse_time("01-15")),
            ("o8", None, "delivered", parse_time("01-16")),
        ],
        order_payments=[
            ("o1", 1, "credit_card", 3, 60),
            ("o1", 2, "voucher", 1, 40),
            ("o2", 1, "credit_card", 1, 20),
            ("o3", 1, "voucher", 1, 30),
            ("o4", 1, "credit_card", 2, None),
            ("o5", 1, "voucher", 1, 70),
            (None, 1, "voucher", 1, 5),
        ],
    )


def test_car_model_totals_group_by_name_and_exclude_models_without_orders(
    spark, source
):
    orders_df, cars_df, models_df = read_tables(
        spark, source, "vehicle_orders", "cars", "car_models"
    )
    result = with_sequential_id(
        totals_by_name(car_orders(orders_df), car_names(cars_df, models_df))
    )
    assert_same_rows(result, [(1, "Atlas", 3, 180), (2, "Breeze", 1, 0)])


def test_lifetime_value_allows_tied_ranks_and_breaks_timestamp_ties_by_user_id(
    spark, source
):
    result = lifetime_value(
        user_totals(valid_user_orders(read_table(spark, source, "vehicle_orders")))
    )
    expected = [
        (101, 0, 1, 0.0, 0.0),
        (100, 150, 2, 2 / 3, 75.0),
        (102, 150, 1, 2 / 3, 100.0),
        (104, 60, 1, 1 / 3, 90.0),
    ]
    assert_same_rows(result, [(*row, None, None) for row in expected])


def test_payment_summary_keeps_unpaid_orders_and_customers_without_orders(
    spark, source
):
    result = payment_summary(*read_tables(spark, source, *RETAIL_TABLES)).drop(
        *CUSTOMER_COLUMNS[1:]
    )
    expected = [
        ("c1", 150, 3, 50.0, parse_time("01-31 10:00"), parse_time("01-01")),
        ("c2", 0, 1, 0.0, parse_time("01-10"), parse_time("01-10")),
        ("c3", 70, 2, 35.0, parse_time("01-13"), parse_time("01-12")),
        ("c4", 0, 0, 0.0, None, None),
    ]
    assert_same_rows(result, expected)


def test_duplicate_customer_row_doubles_total_but_not_count_or_mean(spark, source):
    customers_df, orders_df, payments_df = read_tables(spark, source, *RETAIL_TABLES)
    result = payment_summary(
        customers_df.union(customers_df), orders_df, payments_df
    ).filter("customer_id = 'c1'")
    assert_same_rows(
        result.select("sum_of_orders", "count_of_orders", "avg_order_value"),
        [(300, 3, 50.0)],
    )


def test_order_activity_falls_back_to_customer_id(spark, source):
    expected = [
        ("c1", "u1", 3, parse_time("01-01"), parse_time("01-31 10:00")),
        ("c2", "c2", 1, parse_time("01-10"), parse_time("01-10")),
        ("c3", "u1", 2, parse_time("01-12"), parse_time("01-13")),
    ]
    assert_same_rows(
        order_activity(*read_tables(spark, source, *RETAIL_TABLES[:2])), expected
    )


def test_segments_average_per_payment_row_and_window_ends_at_midnight(spark, source):
    result = build_segments(
        *read_tables(spark, source, *RETAIL_TABLES), date(2024, 1, 1), date(2024, 1, 31)
    )
    expected = [
        (
            "c1",
            2,
            120,
            40.0,
            parse_time("01-31"),
            parse_time("01-01"),
            2,
            1,
            "Medium Value",
        ),
        ("c2", 1, 0, 0.0, parse_time("01-10"), parse_time("01-10"), 0, 0, "Low Value"),
        ("c3", 0, 0, 0.0, parse_time("01-15"), parse_time("01-15"), 0, 0, "No Orders"),
        ("c4", 0, 0, 0.0, None, None, 0, 0, "No Orders"),
    ]
    assert_same_rows(result.drop(*CUSTOMER_COLUMNS[1:]), expected)


def test_reversed_date_range_raises_instead_of_resetting_segments(spark, source):
    with pytest.raises(ValueError, match="end before"):
        build_segments(
            *read_tables(spark, source, *RETAIL_TABLES),
            parse_time("01-31 10:00"),
            date(2024, 1, 31),
        )


def test_segment_thresholds(spark):
    segment_names = [
        "No Orders",
        "No Orders",
        "Low Value",
        "Medium Value",
        "Medium Value",
        "High Value",
    ]
    expected = dict(zip([None, 0, 1, 2, 4, 5], segment_names))
    assert_same_rows(
        make_df(spark, orders=expected).withColumn("segment", segment_of("orders")),
        expected.items(),
    )


def test_placeholder_has_one_column_and_no_rows(spark):
    assert placeholder(spark).dtypes == [("dummy_column", "int")]
    assert placeholder(spark).isEmpty()
