"""Test mix targets against iterative reallocation, and samples against their targets and inclusion probabilities."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm.mixing import mix_sources, round_robin_weights, with_mix_copies
from tests.llm.brute_force import mix_targets
from tests.llm.corpora import keeps_clashing_columns, table, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    get_physical_plan,
    sorted_rows,
)

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark,
        [(source,) for source in (None, "🚙", "Ａ", "a", "a", "B", "")],
        "source string",
    )
    expected = [
        ("", 1.0),
        ("B", 2.0),
        ("a", 3.0),
        ("Ａ", 1.0),
        ("🚙", 2.0),
        (None, 3.0),
    ]
    assert_same_rows(round_robin_weights(docs, (1, 2, 3)), expected)


def test_mix_approximates_capped_targets_and_is_deterministic(spark, scattered):
    rng = random.Random(1)
    weights = {"hot": 1, "mid": 1, "small": 2, "tiny": 3, None: 2}
    counts = [3000, 700, 400, 20, 900]
    sources = [source for source, count in zip(weights, counts) for _ in range(count)]
    rows = [
        (doc_id, source, int(rng.lognormvariate(4, 1.2)))
        for doc_id, source in enumerate(sources)
    ]

    def build_mix(session, input_rows: list[tuple]):
        docs = table(session, input_rows, "doc_id bigint, source string, words int")
        return with_mix_copies(
            docs, table(session, weights.items(), WEIGHTS_SCHEMA), size=F.col("words")
        )

    result = build_mix(spark, rows)
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert_same_rows(build_mix(scattered, rows[::-1]), result)
    simulate_executor_loss(spark)
    result = result.collect()
    sizes = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in weights
    }
    targets = mix_targets(sizes, weights)
    assert targets["small"] == 3 * sizes["small"] > 2 / 9 * sum(sizes.values())
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, rel=0.01
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )


def test_sample_has_fixed_size_and_respects_unequal_inclusion_probabilities(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'s' AS source", "'word' AS text", "id % 3 * 2 + 1 AS liking"
    )
    mixed_df = with_mix_copies(
        docs,
        table(spark, [("s", 1)], WEIGHTS_SCHEMA),
        share=0.3,
        preference=F.col("liking"),
    )
    sample_counts = [
        count for _, count in sorted_rows(mixed_df.groupBy("liking").sum("copies"))
    ]
    assert sum(sample_counts) == 3600 and np.allclose(
        sample_counts, [400, 1200, 2000], atol=80
    )


def test_samples_duplicates_individually_and_excludes_empty_or_unweighted_docs(spark):
    rows = [(None, "same", "two words")] * 1000 + [
        (1, "long", "word " * 200_000),
        (2, "unlisted", "some text"),
    ]
    rows += [(3, "long", None), (4, "long", " \n"), (5, "blank", "")]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, source string, text string")
    )
    weights = table(
        spark,
        [("same", 500), ("long", 400_000), ("blank", 7), ("absent", 9)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mix_sources(docs, weights, share=400_500 / 202_002)
    assert mixed_df.columns == docs.columns and keeps_clashing_columns(mixed_df.first())
    assert_same_rows(mixed_df.groupBy("doc_id").count(), [(None, 250), (1, 2)])
