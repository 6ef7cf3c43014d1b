"""Check retail reports and source audits against hand-computed results on a small dataset."""

from __future__ import annotations

from datetime import date

import pytest

from ordermart.plans.orders import order_payment_totals
from ordermart.quality.lateness import late_arrival_profile
from ordermart.quality.reconciliation import (
    order_count_reconciliation,
    payment_reconciliation,
)
from ordermart.quality.source_audits import audit_has_data, orphan_key_audit
from ordermart.reports.retail.fulfilment import delivery_lead_times
from ordermart.reports.retail.geography import (
    geographic_revenue_rollup,
    top_customers_per_state,
)
from ordermart.reports.retail.payments import payment_mix_by_month
from ordermart.reports.retail.people import customer_identity_groups
from tests.support import assert_same_rows, parse_time, write_tables

JANUARY = date(2024, 1, 1)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Account a has a new address and person ID; its new ID links to b and its old ID to c. Order o1 is duplicated."""
    purchased_at = parse_time("01-02")
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        customers=[
            ("a", "p", "9", "old town", "ZZ"),
            ("a", "q", "1", "town", "AA", parse_time("02-01")),
            ("b", "q", "2", "town", "AA"),
            ("c", "p"),
            ("p",),
        ],
        retail_orders=[
            *[
                (
                    "o1",
                    "a",
                    "delivered",
                    purchased_at,
                    parse_time("01-02 00:30"),
                    parse_time("01-03"),
                    parse_time("01-07 23:59"),
                )
            ]
            * 2,
            (
                "o2",
                "b",
                "delivered",
                purchased_at,
                parse_time("01-01"),
                parse_time("01-06"),
                parse_time("01-08"),
            ),
            ("o3", "c", "shipped"),
            ("o4", "stranger", "delivered", purchased_at),
        ],
        order_payments=[
            ("o1", 1, "credit_card", 3, 4),
            ("o1", 1, None, 1, 1),
            ("o2", 1, "credit_card", 1, 10),
            ("o2", 2, "voucher", 1, None),
            ("o3", 1, "voucher", 1, 3),
            ("o4", 1, "credit_card", 2, 5),
            ("lost", 1, "voucher", 1, 6),
            (None, 1, "voucher", 1, 7),
        ],
        vehicle_orders=[
            (1, 1, None, 5, None, parse_time("01-01")),
            (2, None, 8, 5, parse_time("01-01"), parse_time("01-03")),
        ],
    )


def test_accounts_are_linked_through_old_and_new_person_ids(spark, source):
    expected = [("a", "a", 3, 3), ("b", "a", 3, 3), ("c", "a", 3, 3), ("p", "p", 1, 0)]
    assert_same_rows(customer_identity_groups(spark, source), expected)


def test_negative_durations_are_counted_but_excluded_from_statistics(spark, source):
    expected = [
        (JANUARY, "approval", 1, 2, 0.5, 0.5, 0.5),
        (JANUARY, "delivery", 0, 3, 48.0, 24.0, 96.0),
    ]
    assert_same_rows(delivery_lead_times(spark, source), expected)


def test_null_address_forms_a_group_at_every_rollup_level(spark, source):
    expected = [
        ("zip", "AA", "town", "1", 1, 1, 1, 10),
        ("zip", "AA", "town", "2", 1, 1, 1, 10),
        ("city", "AA", "town", None, 2, 2, 2, 20),
        ("state", "AA", None, None, 2, 2, 2, 20),
        *((level, None, None, None, 2, 1, 1, 3) for level in ("zip", "city", "state")),
        ("total", None, None, None, 4, 3, 3, 23),
    ]
    assert_same_rows(geographic_revenue_rollup(spark, source), expected)


def test_top_customers_breaks_spend_ties_by_id(spark, source):
    assert_same_rows(
        top_customers_per_state(spark, source),
        [("a", "AA", 1, 1, 10, 0.5), ("b", "AA", 2, 1, 10, 0.5)],
    )


def test_payment_mix_ignores_duplicate_orders_and_keeps_null_payment_type(
    spark, source
):
    expected = [
        (JANUARY, "credit_card", 3, 3, 2, 19, 0.95),
        (JANUARY, None, 1, 1, 0, 1, 0.05),
    ]
    assert_same_rows(payment_mix_by_month(spark, source), expected)


def test_order_totals_keep_duplicates_and_count_distinct_payment_numbers(spark, source):
    columns = ("order_id", "order_payment_value", "payment_count", "purchase_month")
    expected = [
        *[("o1", 5, 1, JANUARY)] * 2,
        ("o2", 10, 2, JANUARY),
        ("o3", 3, 1, None),
        ("o4", 5, 1, JANUARY),
    ]
    assert_same_rows(order_payment_totals(spark, source).select(*columns), expected)


def test_payment_reconciliation_assigns_first_matching_outcome(spark, source):
    outcomes = {
        "no_order_id": (1, 7, 0),
        "no_value": (1, 0, 1),
        "unknown_order": (1, 6, 1),
        "no_customer": (1, 5, 1),
        "not_delivered": (1, 3, 1),
        "delivered": (3, 15, 2),
    }
    assert_same_rows(
        payment_reconciliation(spark, source),
        [(JANUARY, name, *row) for name, row in outcomes.items()],
    )


def test_order_count_reconciliation_lists_only_mismatched_customers(spark, source):
    assert_same_rows(
        order_count_reconciliation(spark, source),
        [("a", 2, 1, 4, 1), ("c", 1, 1, 1, 0)],
    )


def test_lateness_uses_calendar_days_and_is_never_negative(spark, source):
    retail_rows = [(0, 1, 0.25, True), (5, 2, 0.75, True), (6, 1, 1.0, False)]
    expected = [
        ("vehicle_orders", 2, 1, 1.0, True),
        *(("retail_orders", *row) for row in retail_rows),
    ]
    assert_same_rows(late_arrival_profile(spark, source), expected)


def test_orphan_key_audit_counts_null_orphaned_fan_out_and_unreferenced_keys(
    spark, source
):
    expected = [
        ("vehicle_orders.car_id", 2, 1, 1, 1, 0, 0),
        ("cars.model_id", 0, 0, 0, 0, 0, 0),
        ("retail_orders.customer_id", 5, 0, 1, 1, 2, 1),
        ("order_payments.order_id", 8, 1, 1, 1, 2, 0),
    ]
    assert_same_rows(orphan_key_audit(spark, source), expected)


def test_has_data_audit_fails_for_day_without_loaded_rows(spark, source):
    daily_results = {"user_id": [(1, 0, True), (0, 0, False), (1, 1, False)]}
    daily_results["created_at"] = daily_results["user_id"][::-1]
    expected = [
        (date(2024, 1, day), column, *row)
        for column in daily_results
        for day, row in enumerate(daily_results[column], 1)
    ]
    assert_same_rows(audit_has_data(spark, source), expected)
