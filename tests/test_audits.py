"""Tests for audit rules and the jobs that quarantine invalid rows."""

from __future__ import annotations

import pytest

from ordermart.operators.audits import Audit, AuditError, require_audits_passed
from ordermart.quality.quarantine import audited_load_publish, dropped_row_quarantine
from ordermart.quality.source_audits import build_grain_report
from ordermart.quality.suspect_rows import payment_sequence_audit
from ordermart.sinks import Table
from ordermart.sources import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_time,
    append_source_files,
    make_df,
    stopping,
    write_tables,
)


def test_not_null_fails_on_nulls_and_passes_on_empty_input(spark):
    df = make_df(spark, x=[1, None, 2])
    audit = Audit.not_null("x")
    assert_same_rows(audit.check(df), [("x", 3, 1, False, "x must not be null")])
    with pytest.raises(AuditError, match=r"x must not be null \(1 nulls in 3 rows\)"):
        require_audits_passed(audit.check(df))
    require_audits_passed(audit.check(df.limit(0)))


def test_has_data_fails_on_nulls_and_empty_input(spark):
    df = make_df(spark, x=[1, None, 2])
    audit = Audit.has_data("x")
    assert [
        audit.check(input_df).first().passed
        for input_df in (df, df.dropna(), df.limit(0))
    ] == [False, True, False]


def test_grain_report_counts_all_rows_with_duplicate_keys(spark):
    df = make_df(
        spark,
        key=["a", "a", "b", "b", "c", None],
        left=[1, 1, None, 5, 1, 1],
        right=[2, 2, 5, None, 2, 2],
    )
    assert_same_rows(
        build_grain_report(df, "letters", ["key"]),
        [("letters", 6, 1, 2, 4, 1, 5, False)],
    )


def test_detects_payment_sequence_gaps_across_blocks(spark, tmp_path):
    sequences = {
        "sound": range(1, 65),
        "gap after a full block": [*range(1, 33), 100],
        "gap at the end of a block": [*range(1, 32), 33],
        "late start": [64],
        "repeat only": [*range(1, 41), 32],
        "nothing valid": [None, 0],
    }
    source = write_tables(
        tmp_path,
        order_payments=[
            (order_id, number)
            for order_id in sequences
            for number in sequences[order_id]
        ],
    )
    expected = [
        ("gap after a full block", 33, 0, 0, 67, 33),
        ("gap at the end of a block", 32, 0, 0, 1, 32),
        ("late start", 1, 0, 0, 63, 1),
        ("repeat only", 41, 0, 1, 0, None),
        ("nothing valid", 2, 2, 0, 0, None),
    ]
    assert_same_rows(payment_sequence_audit(spark, source), expected)


def test_quarantine_stores_full_rows_and_is_overwritten_on_rerun(
    spark, messy, tmp_path, target
):
    dropped_row_quarantine(spark, messy, target)
    dropped_row_quarantine(
        spark, write_tables(tmp_path, cars=[(1, 1), (7, None)]), target
    )
    (row,) = Table(spark, f"{target}/dropped_rows").read().collect()
    assert (row.model_name, row.null_columns, tuple(row.cars)) == (
        "car_model_orders",
        "model_id",
        (7, None),
    )


def test_failed_load_is_fully_quarantined_with_failure_reasons(spark, tmp_path, target):
    created_at = parse_time("01-01")
    first_loaded_at = parse_time("01-01 00:05")
    second_loaded_at = parse_time("01-01 00:10")
    orders = [
        (1, 1, 1, None, created_at, first_loaded_at),
        (2, 1, 1, 5, created_at, second_loaded_at),
        (3, None, None, 5, created_at, second_loaded_at),
    ]
    audited_load_publish(spark, write_tables(tmp_path, vehicle_orders=orders), target)
    assert_same_rows(Table(spark, f"{target}/published_loads").read(), orders[:1])
    reasons = ["user_id must not be null", "car_id must not be null"]
    assert_same_rows(
        Table(spark, f"{target}/held_loads").read(),
        [(*order, reasons) for order in orders[1:]],
    )


@pytest.mark.parametrize("unfinished", ["published_loads", "held_loads"])
def test_publish_is_idempotent_after_failed_commit(spark, messy, target, unfinished):
    with stopping(unfinished):
        audited_load_publish(spark, messy, target)
    for _ in range(2):
        assert_matches_sql(
            audited_load_publish(spark, messy, target), audited_load_publish, messy
        )
    published_df, held_df = (
        Table(spark, f"{target}/{name}_loads").read() for name in ("published", "held")
    )
    assert_same_rows(
        published_df.union(held_df.drop("failed_audits")),
        read_table(spark, messy, "vehicle_orders"),
    )


@pytest.mark.parametrize("last_user", [1, None], ids=["passes", "fails in the end"])
def test_load_split_across_files_is_audited_as_one_batch(
    spark, tmp_path, target, last_user
):
    created_at = parse_time("01-01")
    source = append_source_files(
        tmp_path,
        vehicle_orders=[
            (1, 1, 1, 5, created_at),
            (9, 1, 1, 5, created_at, parse_time("01-02")),
        ],
    )
    audited_load_publish(spark, source, target)
    append_source_files(
        tmp_path,
        vehicle_orders=[(2, 1, 1, 5, created_at), (3, last_user, 1, 5, created_at)],
    )
    assert_matches_sql(
        audited_load_publish(spark, source, target), audited_load_publish, source
    )
    published_df, held_df = (
        Table(spark, f"{target}/{name}_loads").read() for name in ("published", "held")
    )
    assert (published_df.count(), held_df.count()) == ((4, 0) if last_user else (1, 3))
