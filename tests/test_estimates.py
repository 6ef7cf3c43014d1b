"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from ordermart.estimates.payments import approx_payment_quantiles
from tests.support import query_duckdb, sorted_rows, write_tables

VALID_ORDERS_SQL = "FROM vehicle_orders WHERE user_id NOTNULL AND created_at NOTNULL"


@pytest.fixture(params=["messy", "large"])
def source(request, messy, data_dir):
    return messy if request.param == "messy" else str(data_dir / "sf0.1")


def check_heavy_hitters(result, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    estimates = {user_id: estimate for user_id, estimate, _ in result}
    assert len(estimates) == len(result) and {row[2] for row in result} == {total}
    assert {
        user_id for user_id, count in exact_counts.items() if count >= 0.0025 * total
    } <= estimates.keys()
    for user_id, estimate in estimates.items():
        assert (
            exact_counts[user_id] >= 0.002 * total
            and abs(estimate - exact_counts[user_id]) <= 0.0005 * total
        )


def check_quantiles(spark, source: str) -> None:
    sql = """SELECT payment_type, list_sort(list(payment_value)) FROM order_payments
             WHERE order_id NOTNULL AND payment_value NOTNULL GROUP BY ALL"""
    result = sorted_rows(approx_payment_quantiles(spark, source))
    for (payment_type, values), row in zip(
        sorted_rows(query_duckdb(source, sql)), result, strict=True
    ):
        assert (*row[:3], row[-1]) == (payment_type, len(values), values[0], values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:6]):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.002) * len(values) - 1
            )


def test_quantiles_are_observed_values_within_rank_error(spark, source):
    check_quantiles(spark, source)


def test_quantiles_preserve_precision_at_decimal_limits(spark, tmp_path):
    large_amounts = [
        Decimal("9999999999999999.99") - Decimal("1000.01") * step for step in range(20)
    ]
    payments = [
        ("o", 1, payment_type, 1, sign * value)
        for value in large_amounts
        for payment_type, sign in (("in", 1), (None, -1))
    ]
    check_quantiles(
        spark,
        write_tables(tmp_path, order_payments=[*payments, ("o", 1, "small", 1, 5)]),
    )
