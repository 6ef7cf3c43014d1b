"""Test text statistics against brute force, and boosted trees for held-out accuracy and monotonic constraints."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm.boosting import fit_boosted_trees
from ordermart.llm.quality import text_statistics, train_quality_model, with_quality
from ordermart.llm.queries import is_held_out
from ordermart.llm.tables import read_corpus_table
from tests.llm.brute_force import base_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    table,
    with_conflicting_columns,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "b ", "a\n", *"\n\r\t\xa0é🚙#|"])).map("".join),
        min_size=1,
    )
)
def test_text_statistics_match_brute_force(texts):
    statistics = text_statistics(pa.array(["ignored", *texts])[1:])
    assert list(zip(*(statistics[name] for name in BASE_METRICS))) == list(
        map(base_statistics, texts)
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1)
        + 2 * (features[:, 0] - features[:, 1])
        + rng.normal(0, 0.3, len(features))
        > 0.5
    )
    model = fit_boosted_trees(features, labels.astype(int), [1, -1, 0], trees=30)

    def compute_slopes(feature_index: int) -> np.ndarray:
        grid = [
            np.where(np.arange(3) == feature_index, value, features[:200])
            for value in np.linspace(-0.1, 1.1, 80)
        ]
        return np.diff(list(map(model.probabilities, grid)), axis=0)

    assert compute_slopes(0).min() >= -1e-12 < compute_slopes(0).max() - 0.01
    assert compute_slopes(1).max() <= 1e-12 > compute_slopes(1).min() + 0.01
    assert compute_slopes(2).min() < -0.01 and compute_slopes(2).max() > 0.01


def test_held_out_predictions_match_labels(spark, medium):
    docs_df, labels_df = (
        read_corpus_table(spark, medium, name) for name in ("documents", "labels")
    )
    scored_df = with_quality(
        docs_df, train_quality_model(docs_df, labels_df.where(~is_held_out()))
    )
    rows = (
        scored_df.where("NOT base_failed")
        .join(labels_df.where(is_held_out()), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert (
        rows.kept[rows.quality == 1].mean() >= 0.98
        and rows.kept[rows.quality == 0].mean() <= 0.2
    )


def test_falls_back_to_base_rules_without_labels(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    expected_kept = {
        **dict.fromkeys(EDGE_CASE_TEXTS, False),
        " ".join(distinct_words[:49]): False,
        " ".join(distinct_words): True,
        " ".join(distinct_words + ["again"] * 50): True,
        " ".join(distinct_words + ["again"] * 51): False,
        random_text(random.Random(2), 500_000): True,
    }
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*expected_kept] * 2,
            [None] * len(expected_kept) + [1] * len(expected_kept),
        )
    )
    model = train_quality_model(
        docs_df,
        table(spark, [(1, None), (None, 0), (99, 0)], "doc_id bigint, quality int"),
    )
    result = with_quality(docs_df, model).collect()
    assert len(result) == 2 * len(expected_kept) and all(
        map(keeps_clashing_columns, result)
    )
    assert all(row.kept == expected_kept[row.text] != row.base_failed for row in result)
