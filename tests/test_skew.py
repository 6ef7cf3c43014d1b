"""Check that hot keys are detected and distributed across partitions without changing results."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ordermart import settings
from ordermart.operators import membership
from ordermart.operators.ranking import with_moving_average, with_percent_rank
from ordermart.operators.sequence import with_window_metrics, row_number
from ordermart.operators.skew import broadcast_if_small, hot_key_condition, skew_join
from tests.support import assert_same_rows, simulate_executor_loss, get_physical_plan

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data where a third of the rows share one key. AQE is off so small partitions are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.SHUFFLE_PARTITIONS.name, "16")
    session.conf.set(settings.HOT_KEY_ROWS.name, "1000")
    session.conf.set(settings.MIN_SLICE_ROWS.name, "10")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return session.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


def max_partition_share(df, metric_col: str) -> float:
    partition_stats = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count(metric_col), F.max(metric_col))
    )
    return max(count for _, count, _ in partition_stats.collect()) / NUM_ROWS


def make_lookup(df):
    return df.sparkSession.range(0, NUM_ROWS, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("label")
    )


def test_detects_only_the_hot_key(rows):
    assert_same_rows(
        rows.filter(hot_key_condition(rows, ["key"])).select("key").distinct(), [(0,)]
    )
    assert hot_key_condition(rows, ["id"]) is None


def test_hot_key_detection_samples_same_dataframe_only_once(rows, monkeypatch):
    first_condition = hot_key_condition(rows, ["key"])
    monkeypatch.setattr(type(rows), "sample", None)
    assert str(hot_key_condition(rows, ["key"])) == str(first_condition)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(rows, how):
    with_nulls = rows.withColumn("key", F.when(F.col("id") % 3 != 1, F.col("key")))
    lookup = make_lookup(rows).union(make_lookup(rows).filter("key < 10"))
    assert_same_rows(
        skew_join(with_nulls, lookup, "key", how), with_nulls.join(lookup, "key", how)
    )


def test_skew_join_rejects_join_key_types_that_hash_differently(rows):
    with pytest.raises(TypeError):
        skew_join(
            rows, make_lookup(rows).withColumn("key", F.col("key").cast("int")), "key"
        )


@pytest.mark.parametrize(
    "words", [1, 100, 100_000], ids=["full bitmap", "tight bitmap", "sparse bitmap"]
)
def test_semi_and_anti_joins_are_exact_at_any_bitmap_saturation(
    rows, monkeypatch, words
):
    monkeypatch.setattr(
        membership, "IN_MEMORY_ROWS", replace(settings.IN_MEMORY_ROWS, default=words)
    )
    keys = rows.sparkSession.range(0, NUM_ROWS, 50).toDF("key")
    assert_same_rows(membership.semi_join(rows, keys), rows.filter("key % 50 = 0"))
    assert_same_rows(membership.anti_join(rows, keys), rows.filter("key % 50 != 0"))


def test_bitmap_prefilter_drops_most_unmatched_rows(rows, monkeypatch):
    monkeypatch.setattr(
        membership, "IN_MEMORY_ROWS", replace(settings.IN_MEMORY_ROWS, default=100)
    )
    keys = rows.sparkSession.range(0, NUM_ROWS, 50)
    assert (
        keys.count()
        <= membership.prefilter_by_keys(rows, keys).count()
        < 0.15 * NUM_ROWS
    )


def test_skew_join_distributes_hot_key_across_partitions(rows):
    lookup = make_lookup(rows)
    assert max_partition_share(rows.join(lookup, "key"), "label") > 1 / 3
    assert max_partition_share(skew_join(rows, lookup, "key"), "label") < 0.1


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_window_metrics(
            df.selectExpr("key", "key AS time"), ["key"], ["time"], {"x": row_number()}
        ),
        lambda df: with_percent_rank(df, "key", "x", "id"),
        lambda df: with_moving_average(df, "id", ["key", "id"], 30, "x"),
        lambda df: with_moving_average(df, "id", ["key", "id"], NUM_ROWS // 2, "x"),
        lambda df: with_moving_average(df, "id", ["key", "id"], 1_000_000, "x"),
    ],
    ids=["sequence", "percent rank", "moving average", "wide frame", "very wide frame"],
)
def test_window_operators_distribute_hot_key_across_partitions(rows, operator):
    assert max_partition_share(operator(rows), "x") < 0.2


def test_sliced_window_result_is_stable_after_executor_loss(rows):
    """Duplicates are ordered by a nondeterministic tie-breaker, which must not be recomputed."""
    shuffled = rows.repartition(5).withColumn("time", F.col("key"))
    result = with_window_metrics(shuffled, ["key"], ["time"], {"place": row_number()})
    expected = result.collect()
    simulate_executor_loss(rows.sparkSession)
    assert_same_rows(result.collect(), expected)


def test_broadcast_if_small_respects_row_threshold(spread):
    def is_broadcast(num_rows: int) -> bool:
        return "Broadcast" in get_physical_plan(
            spread.range(100).join(broadcast_if_small(spread.range(num_rows)), "id")
        )

    assert is_broadcast(10) and not is_broadcast(11)
