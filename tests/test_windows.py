"""Tests that the sliced window operators match Spark's native window functions."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from ordermart.operators import sequence
from ordermart.operators.as_of import as_of_join
from ordermart.operators.latest import latest_per_key
from ordermart.operators.quantiles import exact_quantiles, value_counts
from ordermart.operators.ranking import (
    with_moving_average,
    with_percent_rank,
    with_row_number,
)
from ordermart.operators.slices import SLICE, SliceBoundaries, with_slices
from tests.support import assert_same_rows, make_df, get_physical_plan, sorted_rows

NUM_ROWS = 1500


@pytest.fixture
def rows(either):
    """Return a skewed DataFrame with two hot keys (one null) and the same value in about a third of the rows."""
    rng = random.Random(1)
    return make_df(
        either,
        id=range(NUM_ROWS),
        key=[
            rng.choice(["hot", None, f"k{rng.randrange(50)}"]) for _ in range(NUM_ROWS)
        ],
        time=[
            rng.choice([None, 7, *rng.sample(range(500), 3)]) for _ in range(NUM_ROWS)
        ],
        value=[
            rng.choice([0, 0, None, *rng.sample(range(-99, 99), 3)])
            for _ in range(NUM_ROWS)
        ],
        rare=[rng.choice([None] * 99 + [rng.random()]) for _ in range(NUM_ROWS)],
    )


def test_window_metrics_match_native_window_functions(rows):
    window = Window.partitionBy("key").orderBy("time", "id")
    pairs = {
        "place": (sequence.row_number(), F.row_number().over(window)),
        "from_end": (
            sequence.reverse_row_number(),
            F.count("*").over(window.rowsBetween(0, NUM_ROWS)),
        ),
        "running": (sequence.running_sum("value"), F.sum("value").over(window)),
        "sparse_running": (sequence.running_sum("rare"), F.sum("rare").over(window)),
        "total": (
            sequence.partition_sum("value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
        "before": (sequence.lag("value"), F.lag("value").over(window)),
        "after": (sequence.lead("value"), F.lead("value").over(window)),
        "known": (
            sequence.last_non_null("rare"),
            F.last("rare", ignorenulls=True).over(window),
        ),
    }
    result = sequence.with_window_metrics(
        rows, ["key"], ["time", "id"], {name: pair[0] for name, pair in pairs.items()}
    )
    assert_same_rows(
        result, rows.withColumns({name: pair[1] for name, pair in pairs.items()})
    )


def test_duplicate_rows_get_consecutive_row_numbers(spread):
    duplicates_df = make_df(spread, key=[1] * 400, value=[5] * 400)
    metrics = {"place": sequence.row_number(), "sum": sequence.running_sum("value")}
    result = sequence.with_window_metrics(duplicates_df, ["key"], ["value"], metrics)
    assert_same_rows(
        result, [(1, 5, row_number, 5 * row_number) for row_number in range(1, 401)]
    )


def test_row_number(rows):
    expected = rows.withColumn(
        "place", F.row_number().over(Window.orderBy("key", "time", "id"))
    )
    assert_same_rows(with_row_number(rows, ["key", "time", "id"], "place"), expected)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_percent_rank(rows, within):
    expected = rows.withColumn(
        "rank", F.percent_rank().over(Window.partitionBy(*within).orderBy("value"))
    )
    assert_same_rows(with_percent_rank(rows, "value", "rank", "id", within), expected)


def test_percent_rank_is_zero_for_single_row(either):
    assert_same_rows(
        with_percent_rank(make_df(either, id=[1], value=[9]), "value", "rank", "id"),
        [(1, 9, 0.0)],
    )


@pytest.mark.parametrize("frame_rows", [1, 30, 700, 2 * NUM_ROWS])
def test_moving_average(rows, frame_rows):
    trailing_window = Window.orderBy("time", "id").rowsBetween(1 - frame_rows, 0)
    result = with_moving_average(rows, "value", ["time", "id"], frame_rows, "mean")
    assert_same_rows(
        result, rows.withColumn("mean", F.avg("value").over(trailing_window))
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda i: Decimal(10**17 + i) / 100,
        lambda i: datetime(2024, 3, 10, 2, 30) + timedelta(microseconds=i),
        lambda i: date(2020, 1, 1) + timedelta(days=i),
        lambda i: ['"\\\n', "Ａ", "\U0001f699", "a"][i % 4] + str(i),
        lambda i: (i - 500) * 1e-300,
    ],
    ids=["decimal", "timestamp", "date", "text", "double"],
)
def test_slices_are_ordered_and_balanced(spread, make):
    slice_ids = [
        slice_id
        for _, slice_id in sorted_rows(
            with_slices(make_df(spread, value=map(make, range(2000))), ["value"])
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, set(slice_ids))) < 2000 / 8


def test_slices_handle_nan_and_infinity(spread):
    df = make_df(
        spread,
        value=[[math.nan, math.inf, -math.inf, float(i)][i % 4] for i in range(800)],
    )
    slice_ids = [
        row[SLICE] for row in with_slices(df, ["value"]).orderBy("value").collect()
    ]
    assert slice_ids == sorted(slice_ids) and len(set(slice_ids)) > 8


def test_search_over_many_boundaries_uses_compact_codegen_expression(spark):
    boundaries = SliceBoundaries.of(list(range(0, 50_000, 2)), LongType())
    sliced_df = boundaries.with_place(
        spark.range(-1, 50_002), F.col("id"), "below"
    ).filter("below >= 0")
    joined_df = sliced_df.join(spark.range(30_000).toDF("below"), "below")
    assert get_physical_plan(joined_df).count(
        "if ("
    ) <= 2 * 15 and "lambda" not in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df,
        [(min(25_000, (value + 1) // 2), value) for value in range(-1, 50_002)],
    )


def test_search_plan_contains_each_boundary_once(spark):
    values = [i + 0.125 for i in range(100, 200)]
    plan = get_physical_plan(
        SliceBoundaries.of(values, DoubleType()).with_place(
            spark.range(300), F.col("id").cast("double")
        )
    )
    assert {plan.count(str(value)) for value in values} == {1}


def test_exact_quantiles(rows):
    values_df = rows.dropna(subset="value").select("key", "value")
    quantiles = {
        "low": Fraction(1, 100),
        "median": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "top": Fraction(1),
    }
    values_by_key = {}
    for key, value in sorted_rows(values_df):
        values_by_key.setdefault(key, []).append(value)
    expected = [
        (key, *(group[math.ceil(q * len(group)) - 1] for q in quantiles.values()))
        for key, group in values_by_key.items()
    ]
    assert_same_rows(
        exact_quantiles(
            value_counts(values_df, ["key"], "value"), ["key"], "value", quantiles
        ),
        expected,
    )


def test_as_of_join_matches_version_valid_at_event_time(either):
    events_df = make_df(
        either, key=["a"] * 200 + ["b", "c", None], time=[*range(200), 5, 5, 5]
    )
    versions_df = make_df(
        either,
        key=[*"aaab", None],
        since=[10, 50, 150, None, 0],
        state=["x", None, "y", "z", "n"],
    )
    expected = [
        ("a", time, "x" if time < 50 else None if time < 150 else "y")
        for time in range(10, 200)
    ]
    assert_same_rows(
        as_of_join(events_df, versions_df, "key", "time", "since"),
        [*expected, ("b", 5, "z")],
    )


def test_latest_per_key_keeps_one_whole_row(spark):
    df = make_df(
        spark,
        key=[1, 1, 1, 1, None],
        time=[1, 2, 2, None, 3],
        note=["z", None, "a", "z", None],
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["time"]), [(1, 2, "a"), (None, 3, None)]
    )
