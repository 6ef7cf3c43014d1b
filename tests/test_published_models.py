"""Tests for published models: nightly incremental updates, catalog access and change feeds."""

from __future__ import annotations

import math
from datetime import date, datetime, time

from pyspark.sql import functions as F

from ordermart.plain_sql import load_reference_sql
from ordermart.plans.incremental import nightly_incremental_run
from ordermart.plans.nightly import MODEL_JOBS, customer_order_activity, nightly_run
from ordermart.plans.publishing import MODEL_KEYS, register_models
from ordermart.plans.sharing import (
    model_change_feed,
    published_model_catalog,
    diff_rows,
)
from ordermart.sinks import Table
from tests.messy import make_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_time,
    counting_work,
    make_df,
    get_physical_plan,
    query_duckdb,
    stopping,
    write_tables,
)

KEYED_MODELS = {name: key for name, key in MODEL_KEYS.items() if key}


def expected_valid_rows(source: str, name: str):
    """Run a model's reference SQL, excluding all rows with duplicate keys."""
    model_sql = load_reference_sql(MODEL_JOBS[name])
    return query_duckdb(
        source,
        f"FROM ({model_sql}) QUALIFY count(*) OVER (PARTITION BY {MODEL_KEYS[name]}) = 1",
    )


def values_differ(left, right) -> bool:
    return (
        not math.isclose(left, right, rel_tol=1e-6, abs_tol=1e-6)
        if isinstance(left, float)
        else left != right
    )


def test_incremental_runs_match_full_rebuild_when_late_data_is_within_lookback(
    spark, tmp_path, target
):
    old_time = parse_time("01-01")
    first_load = parse_time("03-10 09:00")
    second_load = parse_time("03-11 09:00")
    source = write_tables(
        tmp_path,
        cars=[(1, 1), (2, 2)],
        car_models=[(1, "B"), (2, "A")],
        vehicle_orders=[
            (1, 1, 1, 10, old_time),
            (2, 2, 1, 30, old_time),
            (3, 1, 2, 25, parse_time("03-08"), first_load),
        ]
        + [(4, 3, 1, 5, parse_time("03-09"), second_load)],
        customers=[
            ("idle",),
            ("late order",),
            ("late payment",),
            ("new", None, None, None, None, second_load),
        ],
        retail_orders=[
            ("o1", "late payment", "delivered", old_time),
            ("o2", "new", "delivered", old_time),
        ]
        + [
            (
                "o3",
                "late order",
                "delivered",
                parse_time("03-06"),
                None,
                None,
                first_load,
            )
        ],
        order_payments=[
            ("o1", 1, "credit_card", 2, 7, second_load),
            ("o3", 1, "voucher", 1, 9, first_load),
        ],
    )
    report = nightly_incremental_run(
        spark, source, target, date(2024, 3, 10), date(2024, 3, 11)
    )
    nightly_run(
        spark,
        source,
        f"{target}_rebuilt",
        parse_time("03-06"),
        datetime.combine(second_load, time.max),
    )
    for name in MODEL_KEYS:
        incremental_df, rebuilt_df = (
            Table(spark, f"{folder}/{name}").read()
            for folder in (target, f"{target}_rebuilt")
        )
        assert incremental_df.dtypes == rebuilt_df.dtypes
        assert_same_rows(incremental_df, rebuilt_df)
    payments = report.filter("model_name = 'customer_payment_summary'").select(
        F.day("run_date"), *report.columns[2:]
    )
    assert_same_rows(payments, [(10, 1, 0, 3, 2, 9), (11, 3, 0, 4, 3, 16)])


def test_incremental_run_is_resumable_and_idempotent(spark, messy, target):
    with stopping("customer_lifetime_value", "night 2024-12-31"):
        nightly_incremental_run(spark, messy, target)
    assert Table(spark, f"{target}/night_reports").label() == "2024-12-30"
    for _ in range(2):
        assert_matches_sql(
            nightly_incremental_run(spark, messy, target),
            nightly_incremental_run,
            messy,
        )


def test_incremental_run_does_not_shuffle_history_of_high_volume_user(
    spark, tmp_path, target
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history = [(order_id, 1, 1, 5, parse_time("01-01")) for order_id in range(5000)]
    new_orders = [
        (5000, 1, 1, 7, parse_time(ts), parse_time(ts))
        for ts in ("12-30 02:00", "12-31 02:00")
    ]
    source = write_tables(
        tmp_path,
        cars=[(1, 1)],
        car_models=[(1, "A")],
        vehicle_orders=history + new_orders,
    )
    with counting_work(session) as metrics:
        report = nightly_incremental_run(session, source, target)
    assert_matches_sql(report, nightly_incremental_run, source)
    assert metrics["shuffled"] < len(history)


def test_catalog_names_resolve_to_published_rows(spark, messy, tmp_path, target):
    catalog = published_model_catalog(
        spark, messy, target, "spark_catalog.shared_models"
    )
    expected = [("empty_model", "dummy_column", 1, 0, 0, 0)]
    for name in KEYED_MODELS:
        expected_rows = expected_valid_rows(messy, name)
        registered_df = spark.sql(f"SELECT * FROM shared_models.{name}")
        assert_same_rows(registered_df, expected_rows)
        assert "Exchange" not in get_physical_plan(registered_df)
        for position, (field, values) in enumerate(
            zip(expected_rows.schema, expected_rows.columns), 1
        ):
            distinct_count = (
                None if field.type == "double" else len(values.drop_null().unique())
            )
            expected.append(
                (
                    name,
                    field.name,
                    position,
                    len(expected_rows),
                    values.null_count,
                    distinct_count,
                )
            )
    assert_same_rows(catalog.drop("data_type"), expected)
    expected_types = {
        "int",
        "bigint",
        "string",
        "double",
        "decimal(38,2)",
        "timestamp_ntz",
    }
    assert {
        data_type for (data_type,) in catalog.select("data_type").collect()
    } == expected_types

    spark.sql("DROP SCHEMA shared_models CASCADE")
    register_models(spark, target, "spark_catalog.shared_models")
    customer_order_activity(
        spark,
        write_tables(tmp_path, customers=[("new",)], retail_orders=[("o", "new")]),
        target,
    )
    previous_rows = expected_valid_rows(messy, "customer_order_activity")
    assert (
        spark.table("shared_models.customer_order_activity").count()
        == len(previous_rows) + 1
    )


def test_change_feed_lists_changes_and_replaying_them_reproduces_new_build(
    spark, messy, tmp_path, target
):
    old_tables = {
        name: (
            rows
            if name.startswith("car")
            else [row for row in rows if row[-1] < parse_time("12-01")]
        )
        for name, rows in make_messy_tables().items()
    }
    sources = (write_tables(tmp_path, **old_tables), messy)
    expected = []
    feed = model_change_feed(spark, messy, target)
    for name, key_col in KEYED_MODELS.items():
        old, new = (
            {row[key_col]: row for row in expected_valid_rows(source, name).to_pylist()}
            for source in sources
        )
        expected += [
            (name, str(key), "insert", None) for key in new.keys() - old.keys()
        ]
        expected += [
            (name, str(key), "delete", None) for key in old.keys() - new.keys()
        ]
        for key in old.keys() & new.keys():
            if changed_cols := [
                column
                for column, value in new[key].items()
                if values_differ(value, old[key][column])
            ]:
                expected.append((name, str(key), "update", ",".join(changed_cols)))

        replayed = {key: tuple(row.values()) for key, row in old.items()}
        replayed |= dict(
            Table(spark, f"{target}/{name}_changes")
            .read()
            .select(key_col, "new")
            .collect()
        )
        assert_same_rows(
            filter(None, replayed.values()), [row.values() for row in new.values()]
        )
    assert_same_rows(feed, expected)


def test_diff_rows_uses_float_tolerance_and_null_safe_equality(spark):
    old = make_df(
        spark,
        key=[1, 2, 3, 4, 5],
        size=[0.0, 1e9, 1.0, None, None],
        note=["a", "a", "a", None, None],
    )
    new = make_df(
        spark,
        key=[1, 2, 3, 4, 5],
        size=[1e-7, 1e9 + 900, 1.00001, None, 0.0],
        note=["a", "a", "A", None, ""],
    )
    changes = diff_rows(old, new, "key", 1e-6).select("key", "changed_columns")
    assert_same_rows(changes, [(3, "size,note"), (5, "size,note")])
