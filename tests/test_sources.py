"""Tests for source table resolution and schema enforcement."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ordermart.plans.nightly import customer_order_activity
from ordermart.sources import SCHEMAS, SchemaError, read_table, register_tables
from tests.support import assert_matches_sql, assert_same_rows, parse_time, make_df


def test_reads_sources_by_three_part_name(spark, small, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}'")
    source = {
        "customers": "spark_catalog.shop.clients",
        "retail_orders": "spark_catalog.shop.orders",
    }
    for name, qualified_name in source.items():
        read_table(spark, small, name).drop("loaded_at").write.saveAsTable(
            qualified_name
        )
    assert_matches_sql(
        customer_order_activity(spark, source), customer_order_activity, small
    )


def test_registered_tables_are_queryable_with_sql(spark, small):
    names = register_tables(spark, small)
    assert names.keys() == SCHEMAS.keys() and names["cars"].count(".") == 2
    assert spark.catalog.getTable(names["cars"]).tableType == "EXTERNAL"
    assert_same_rows(
        spark.sql(f"SELECT * FROM {names['cars']}"), read_table(spark, small, "cars")
    )


def test_read_table_reorders_casts_and_prunes_columns(spark):
    raw_df = make_df(
        spark,
        extra=[0],
        created_at=["2024-01-02"],
        grand_total=[1.5],
        car_id=["3"],
        USER_ID=[2],
        id=[1],
    )
    orders = read_table(spark, {"vehicle_orders": raw_df}, "vehicle_orders")
    assert orders.dtypes == list(SCHEMAS["vehicle_orders"].items())[:-1]
    assert_same_rows(orders, [(1, 2, 3, Decimal("1.50"), parse_time("01-02"))])


def test_missing_column_raises_schema_error(spark, tmp_path):
    make_df(spark, id=[1]).write.parquet(str(tmp_path / "cars.parquet"))
    with pytest.raises(SchemaError, match="model_id"):
        read_table(spark, str(tmp_path), "cars")


def test_missing_table_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="cars"):
        read_table(spark, {}, "cars")
