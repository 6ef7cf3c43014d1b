"""Report tests on small inputs, with hand-calculated expected results covering ties, nulls and boundary cases."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from ordermart.plans.history import customer_address_history
from ordermart.quality.lateness import lookback_miss_audit
from ordermart.reports.retail.fulfilment import open_order_backlog
from ordermart.reports.retail.geography import state_revenue_at_purchase
from ordermart.reports.retail.migration import segment_migration
from ordermart.reports.retail.payments import installment_schedule
from ordermart.reports.retail.people import person_profile
from ordermart.reports.retail.restatement import month_end_restatement
from ordermart.reports.vehicle.retention import repeat_order_survival
from tests.support import assert_same_rows, parse_time, sorted_rows, write_tables

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in range(1, 6))


def test_lookback_audit_reports_missed_rows(spark, tmp_path):
    orders = [
        # One order arrives just in time for the last run whose lookback window covers it; the other just misses that run.
        (1, 1, 1, 10, parse_time("03-01"), parse_time("03-04 01:59")),
        (2, 2, 1, None, parse_time("03-01"), parse_time("03-04 02:00")),
        # A late-arriving order picked up because of a later purchase, and a duplicated order that arrives after that.
        (3, 3, 1, 5, parse_time("01-01"), parse_time("02-01")),
        (4, 3, 1, 7, parse_time("02-10"), parse_time("02-10")),
        *[(5, 3, 1, 4, parse_time("01-15"), parse_time("02-20"))] * 2,
        (6, None, 1, 9, parse_time("01-01"), parse_time("06-01")),
        (7, 4, 1, 9, None, parse_time("06-01")),
    ]
    expected = [
        (2, None, 1, 0, parse_time("03-01")),
        (3, date(2024, 2, 12), 2, 8, parse_time("01-15")),
    ]
    assert_same_rows(
        lookback_miss_audit(spark, write_tables(tmp_path, vehicle_orders=orders)),
        expected,
    )


def test_revenue_is_attributed_to_customer_state_at_purchase_time(spark, tmp_path):
    def make_customer_row(state: str | None, valid_from: str) -> tuple:
        return "c", None, None, None, state, parse_time(valid_from)

    source = write_tables(
        tmp_path,
        customers=[
            make_customer_row("AA", "01-10"),
            make_customer_row("AA", "01-10"),
            make_customer_row("BB", "02-10"),
            make_customer_row("CC", "02-10"),
        ]
        + [make_customer_row(None, "03-10")],
        retail_orders=[
            ("before any", "c", "", parse_time("01-05")),
            ("just before", "c", "", parse_time("02-09 23:59")),
        ]
        + [("on the move", "c", "", parse_time("02-10"))] * 2
        + [
            ("unpaid", "c", "", parse_time("03-15")),
            ("stranger", "x", "", parse_time("01-05")),
            ("undated", "c"),
        ],
        order_payments=[
            (order_id, 1, "", 1, 10)
            for order_id in ("before any", "just before", "on the move", "stranger")
        ],
    )
    expected = [
        ("AA", JANUARY, 1, 10),
        ("AA", FEBRUARY, 1, 10),
        ("CC", FEBRUARY, 1, 20),
        (None, MARCH, 1, 0),
    ]
    assert_same_rows(state_revenue_at_purchase(spark, source), expected)


def test_installments_are_whole_cents_with_remainder_in_first_installment(
    spark, tmp_path
):
    charges = [
        (3, Decimal("10.00")),
        (3, Decimal("0.02")),
        (None, 1),
        (0, 2),
        (2, 0),
        (2, -5),
    ]
    source = write_tables(
        tmp_path,
        retail_orders=[
            ("o", "c", "canceled", parse_time("01-31 23:59")),
            ("o", "c", "", parse_time("02-01")),
            ("undated", "c"),
        ],
        order_payments=[("o", 1, "credit_card", *charge) for charge in charges]
        + [("o", 1, "voucher", 2, 50), ("undated", 1, "credit_card", 2, 50)],
    )
    expected_schedule = [
        (FEBRUARY, 4, Decimal("6.36")),
        (MARCH, 2, Decimal("3.33")),
        (APRIL, 2, Decimal("3.33")),
    ]
    assert_same_rows(
        installment_schedule(spark, source),
        [(JANUARY, *row) for row in expected_schedule],
    )


def test_backlog_counts_orders_from_open_date_through_day_before_delivery(
    spark, tmp_path
):
    orders = [
        ("never delivered", "c", None, parse_time("01-01 23:59")),
        ("two rows", "c", "shipped", parse_time("01-02")),
        (
            "two rows",
            "c",
            "delivered",
            parse_time("01-01"),
            None,
            parse_time("01-03 00:01"),
        ),
        ("delivered first", "c", "", parse_time("01-02"), None, parse_time("01-01")),
        (
            "same day",
            "c",
            "Canceled",
            parse_time("02-01"),
            None,
            parse_time("02-01 23:00"),
        ),
        ("called off", "c", "shipped", parse_time("03-01")),
        ("called off", "c", "canceled"),
        (None, "c", "", parse_time("01-01")),
    ]
    daily_rows = sorted_rows(
        open_order_backlog(spark, write_tables(tmp_path, retail_orders=orders))
    )
    assert (daily_rows[0][0], daily_rows[-1][0]) == (JANUARY, FEBRUARY)
    assert [row[1:] for row in daily_rows] == [
        (2, 2, 0),
        (1, 2, 0),
        *[(0, 1, 0)] * 29,
        (1, 1, 1),
    ]


def test_segment_migration_includes_quarters_without_orders(spark, tmp_path):
    orders = [
        (f"o{i}", "big", "delivered", parse_time("03-31 23:59")) for i in range(5)
    ]
    orders += [("twice", "small", "delivered", parse_time("01-01"))] * 2
    orders += [
        (order_id, "small", "delivered", parse_time("07-01"))
        for order_id in ("one", "two", None)
    ]
    orders += [
        ("other", "idle", "Delivered", parse_time("07-01")),
        ("stranger", "x", "delivered", parse_time("12-01")),
    ]
    source = write_tables(
        tmp_path,
        customers=[("big",), ("big",), ("small",), ("idle",)],
        retail_orders=orders,
    )
    july = date(2024, 7, 1)
    expected = [
        (APRIL, from_segment, "No Orders", 1, 1.0)
        for from_segment in ("High Value", "Low Value", "No Orders")
    ]
    expected += [
        (july, "No Orders", "Medium Value", 1, 1 / 3),
        (july, "No Orders", "No Orders", 2, 2 / 3),
    ]
    assert_same_rows(segment_migration(spark, source), expected)


def test_address_history_starts_new_period_only_on_address_change(spark, tmp_path):
    customers = [
        ("c", "p1", None, "here", "AA", parse_time("01-01")),
        ("c", "p2", None, "here", "AA", parse_time("02-01")),
        ("c", None, "9", "lost the tie", "ZZ", parse_time("03-01")),
        ("c", "p2", None, "Here", "AA", parse_time("03-01")),
        ("c", "p2", None, "here", "AA", parse_time("04-01")),
        ("blank",),
        (None, "p3", "1", "nowhere", "AA"),
    ]
    expected = [
        ("c", 1, None, "here", "AA", parse_time("01-01"), parse_time("03-01")),
        ("c", 2, None, "Here", "AA", parse_time("03-01"), parse_time("04-01")),
        ("c", 3, None, "here", "AA", parse_time("04-01"), None),
        ("blank", 1, None, None, None, parse_time("01-01"), None),
    ]
    assert_same_rows(
        customer_address_history(spark, write_tables(tmp_path, customers=customers)),
        expected,
    )


def test_person_profile_aggregates_across_accounts(spark, tmp_path):
    source = write_tables(
        tmp_path,
        customers=[
            ("a", "former"),
            ("a", "p", None, None, None, parse_time("02-01")),
            ("b", "p"),
            ("b", None),
            ("alone",),
        ],
        retail_orders=[
            ("o1", "a", "", parse_time("03-01")),
            ("o1", "b", "", parse_time("01-01")),
            ("o2", "b"),
            (None, "a"),
        ],
        order_payments=[("o1", 1, "wallet", 1, 2)] * 3
        + [("o2", 1, "voucher", 1, None), ("o1",), ("o2",)],
    )
    expected = [
        ("p", 2, 2, 12, parse_time("01-01"), parse_time("03-01"), "voucher"),
        ("alone", 1, 0, 0, None, None, None),
    ]
    assert_same_rows(person_profile(spark, source), expected)


def test_survival_keeps_users_without_repeat_orders_at_risk_until_last_observed_day(
    spark, tmp_path
):
    order_times_by_user = {
        1: ["01-01 23:59", "01-03", "01-11"],
        2: ["01-09", "01-09 18:00"],
        3: ["01-01", "01-06"],
        4: ["01-01"],
        5: ["01-11"],
        None: ["06-01"],
    }
    orders = [
        (None, user_id, None, None, parse_time(time))
        for user_id, times in order_times_by_user.items()
        for time in times
    ] + [(1, 4)]
    expected = [
        (0, 5, 0, 1, 1.0),
        (2, 4, 1, 1, 0.75),
        (5, 2, 1, 0, 0.375),
        (10, 1, 0, 1, 0.375),
    ]
    assert_same_rows(
        repeat_order_survival(spark, write_tables(tmp_path, vehicle_orders=orders)),
        expected,
    )


def test_month_is_restated_for_late_payments_late_orders_and_cancellations(
    spark, tmp_path
):
    def make_order_row(order_id: str, status: str, loaded_at: str) -> tuple:
        return (
            order_id,
            None,
            status,
            parse_time("01-20"),
            None,
            None,
            parse_time(loaded_at),
        )

    source = write_tables(
        tmp_path,
        retail_orders=[make_order_row("a", "delivered", "01-31 23:59")] * 2
        + [
            make_order_row("b", "created", "03-01"),
            make_order_row("b", "delivered", "03-01"),
            make_order_row("b", "delivered", "04-01"),
        ]
        + [make_order_row("a", "canceled", "05-01")],
        order_payments=[
            ("a", 1, "", 1, 10, parse_time("01-20")),
            ("a", 2, "", 1, -3, parse_time("02-01")),
            ("b", 1, "", 1, 5),
        ],
    )
    month_end_closes = [
        (JANUARY, 1, 10, 1, 10),
        (FEBRUARY, 1, 7, 0, -3),
        (MARCH, 2, 12, 1, 5),
        (MAY, 1, 5, -1, -7),
    ]
    assert_same_rows(
        month_end_restatement(spark, source),
        [(JANUARY, *close) for close in month_end_closes],
    )
