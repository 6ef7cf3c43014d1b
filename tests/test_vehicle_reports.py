"""Tests for the vehicle reports on a small shared order history, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from ordermart.quality.reconciliation import vehicle_revenue_reconciliation
from ordermart.reports.vehicle.fleet import car_model_monthly_top, idle_cars_by_model
from ordermart.reports.vehicle.orders import daily_revenue_moving_avg
from ordermart.reports.vehicle.preferences import (
    car_model_affinity,
    car_model_switching,
)
from ordermart.reports.vehicle.retention import (
    cohort_value_retention,
    monthly_user_growth,
)
from ordermart.reports.vehicle.value import lifetime_value_history, value_concentration
from tests.support import assert_same_rows, parse_time, sorted_rows, write_tables

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write source tables with cars 1 (model A), 2 (B, duplicated), 3 (B, never ordered) and 4 (C). March has no orders."""
    return write_tables(
        tmp_path_factory.mktemp("history"),
        car_models=[(1, "A"), (2, "B"), (3, "C"), (4, "no cars"), (5, None)],
        cars=[(1, 1), (2, 2), (2, 2), (3, 2), (4, 3)],
        vehicle_orders=[
            (1, 1, 1, 20, parse_time("01-01")),
            (2, 1, 2, 10, parse_time("01-01")),
            (3, 2, 4, None, parse_time("01-02 23:00")),
            (4, 1, 2, 5, parse_time("02-01")),
            (None, 3, 1, 35, parse_time("02-10")),
            (5, 2, 1, -4, parse_time("04-01")),
            (6, 2, 2, 7, None),
        ],
    )


def test_monthly_top_breaks_ties_by_name_and_takes_previous_rank_from_prior_calendar_month(
    spark, source
):
    expected = [
        (JANUARY, 1, "A", 1, 20, 0.5, None),
        (JANUARY, 2, "B", 2, 20, 0.5, None),
        (JANUARY, 3, "C", 1, 0, 0.0, None),
        (FEBRUARY, 1, "B", 2, 10, 1.0, 2),
        (APRIL, 1, "A", 1, -4, 1.0, None),
    ]
    assert_same_rows(car_model_monthly_top(spark, source), expected)


def test_car_is_idle_from_90th_calendar_day(spark, source):
    expected = [
        ("A", 1, 0, 0, parse_time("04-01")),
        ("B", 2, 1, 0, parse_time("02-01")),
        ("C", 1, 0, 1, parse_time("01-02 23:00")),
    ]
    assert_same_rows(
        idle_cars_by_model(spark, source), [*expected, ("no cars", 0, 0, 0, None)]
    )


def test_affinity_counts_distinct_users_and_includes_null_timestamps(spark, source):
    expected = [
        ("A", "B", 2, 2, 2, 1.0),
        ("A", "C", 1, 2, 1, 1.0),
        ("B", "C", 1, 2, 1, 1.0),
    ]
    assert_same_rows(car_model_affinity(spark, source, min_shared_users=1), expected)


def test_model_switching_orders_by_timestamp_then_id(spark, source):
    expected = [("A", "B", 1, 1, 1.0), ("B", "B", 1, 1, 1.0), ("C", "A", 1, 1, 1.0)]
    assert_same_rows(car_model_switching(spark, source), expected)


def test_cohort_retention_includes_months_without_orders(spark, source):
    january_cohort = [
        (2, 1.0, 30, 15.0),
        (1, 0.5, 5, 17.5),
        (0, 0.0, 0, 17.5),
        (1, 0.5, -4, 15.5),
    ]
    february_cohort = [(1, 1.0, 35, 35.0), (0, 0.0, 0, 35.0), (0, 0.0, 0, 35.0)]
    expected = [
        (JANUARY, index, 2, *metrics) for index, metrics in enumerate(january_cohort)
    ]
    expected += [
        (FEBRUARY, index, 1, *metrics) for index, metrics in enumerate(february_cohort)
    ]
    assert_same_rows(cohort_value_retention(spark, source), expected)


def test_user_growth_counts_new_retained_lapsed_and_returning_users(spark, source):
    expected = [
        (JANUARY, 2, 2, 0, 0, 0),
        (FEBRUARY, 2, 1, 1, 0, 1),
        (MARCH, 0, 0, 0, 0, 2),
        (APRIL, 1, 0, 0, 1, 0),
    ]
    assert_same_rows(monthly_user_growth(spark, source), expected)


def test_lifetime_value_lags_skip_inactive_months_and_ties_share_rank(spark, source):
    expected = [
        (1, JANUARY, 30, 2, None, None, 1.0),
        (2, JANUARY, 0, 1, None, None, 0.0),
        (1, FEBRUARY, 35, 3, 30, 2, 0.0),
        (3, FEBRUARY, 35, 0, None, None, 0.0),
        (2, APRIL, -4, 2, 0, 1, 0.0),
    ]
    assert_same_rows(lifetime_value_history(spark, source), expected)


def test_cumulative_share_can_exceed_one_with_negative_values(spark, source):
    expected = [
        (34, 1, 35, 35, 35, 35 / 66),
        (67, 1, 35, 35, 35, 70 / 66),
        (100, 1, -4, -4, -4, 1.0),
    ]
    assert_same_rows(value_concentration(spark, source), expected)


def test_moving_average_uses_trailing_30_day_window(spark, source):
    daily_rows = sorted_rows(daily_revenue_moving_avg(spark, source))
    assert len(daily_rows) == 92
    expected = [
        (2, 30, 30.0, None),
        (1, 0, 15.0, 30),
        (0, 0, 1.0, 0),
        (0, 0, 0.0, 0),
        (1, 5, 5 / 30, 0),
    ]
    assert [daily_rows[index][1:] for index in (0, 1, 29, 30, 31)] == expected


def test_reconciliation_accounts_for_differences_in_both_model_totals(spark, source):
    expected = [
        (JANUARY, 30, 30, 40, 0, 0, 10),
        (FEBRUARY, 40, 40, 10, 35, 0, 5),
        (APRIL, -4, -4, -4, 0, 0, 0),
        (None, 7, 0, 14, 0, 7, 7),
    ]
    assert_same_rows(vehicle_revenue_reconciliation(spark, source), expected)
