"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ordermart.cli import build_parser, main
from ordermart.quality.source_audits import audit_not_null
from tests.support import assert_matches_sql


def test_job_parameters_become_typed_options():
    parse_args = build_parser().parse_args
    nightly_args = parse_args(
        "nightly_run --target out --start 2024-01-01 --end 2024-02-01T12:00 --no-resume".split()
    )
    assert (nightly_args.target, nightly_args.end, nightly_args.resume) == (
        "out",
        datetime(2024, 2, 1, 12),
        False,
    )
    backfill_args = parse_args(
        "customer_segments_backfill --target out --months 2024-01-01 2024-02-01".split()
    )
    assert backfill_args.months == [date(2024, 1, 1), date(2024, 2, 1)]
    refresh_args = parse_args(
        "lifetime_value_refresh --target out --first-day 2025-01-01 --lookback-days 7".split()
    )
    assert (refresh_args.lookback_days, refresh_args.last_day) == (7, None)


def test_target_and_run_dates_are_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["nightly_run", "--source", "in"])
    assert "--target, --start, --end" in capsys.readouterr().err


def test_job_uses_source_table_overrides_and_writes_output(spark, empty, messy, target):
    overrides = [
        f"--source-table={name}={messy}/{name}.parquet"
        for name in ("vehicle_orders", "car_models")
    ]
    assert (
        main(["audit_not_null", "--source", empty, *overrides, "--output", target]) == 0
    )
    assert_matches_sql(spark.read.parquet(target), audit_not_null, messy)


def test_failed_audit_returns_nonzero_exit_code_and_prints_error(
    spark, empty, target, capsys
):
    assert main(["customer_lifetime_value", "--source", empty, "--target", target]) == 1
    assert "user_id must have data" in capsys.readouterr().err
