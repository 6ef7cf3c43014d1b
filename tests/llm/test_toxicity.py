"""Test the compression-based toxicity classifier on unseen documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ordermart.llm.queries import is_held_out, toxicity_report
from ordermart.llm.tables import read_corpus_table
from ordermart.llm.toxicity import drop_toxic, train_toxicity_model, with_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    table,
    with_conflicting_columns,
    insert_insults,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [int(doc_id % 5 == 0) for doc_id in range(400)]
    word_counts = [rng.randint(5, 300) for _ in labels]
    texts = [
        insert_insults(rng, random_text(rng, count), label * (2 + count // 50))
        for label, count in zip(labels, word_counts)
    ]
    labels_df = table(
        spark,
        [*enumerate(labels), (0, 0), (400, 0), (None, 1), (1, None)],
        "doc_id bigint, toxic int",
    )
    return train_toxicity_model(
        with_conflicting_columns(documents(spark, [*texts, None])), labels_df
    )


def test_detects_insults_case_insensitively_and_at_end_of_long_text(scattered, model):
    rng = random.Random(2)
    long_text = random_text(rng, 100_000)
    clean = [random_text(rng, 100) for _ in range(30)] + [
        long_text,
        *EDGE_CASE_TEXTS,
    ] * 2
    toxic = [insert_insults(rng, random_text(rng, 100), 4) for _ in range(30)]
    toxic += [
        "SNARFLE! You (Grubwick), you pockmire.",
        f"{long_text} {insert_insults(rng, random_text(rng, 300), 40)}",
    ]
    docs_df = with_conflicting_columns(
        documents(scattered, clean + toxic, [None] * len(clean) + [7] * len(toxic))
    )
    scored_rows = with_toxicity(docs_df, model).collect()
    assert all(
        0 <= row.toxicity <= 1 and (row.toxicity >= 0.7) == (row.doc_id == 7)
        for row in scored_rows
    )
    assert all(map(keeps_clashing_columns, scored_rows))
    assert_same_rows(drop_toxic(docs_df, model), docs_df.where(F.isnull("doc_id")))


def test_held_out_predictions_match_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    report_df = (
        toxicity_report(spark, corpus_dir)
        .where("held_out")
        .join(read_corpus_table(spark, corpus_dir, "labels"), "doc_id")
    )
    rows = report_df.toArrow().to_pandas()
    assert (
        rows.predicted[rows.toxic == 1].mean() >= 0.85
        and rows.predicted[rows.toxic == 0].mean() <= 0.005
    )


def test_held_out_labels_do_not_leak_into_training(spark, small):
    source = {
        name: read_corpus_table(spark, small, name) for name in ("documents", "labels")
    }
    flipped_labels_df = source["labels"].withColumn(
        "toxic", F.col("toxic").bitwiseXOR(is_held_out().cast("int"))
    )
    assert_same_rows(
        toxicity_report(spark, source | {"labels": flipped_labels_df}),
        toxicity_report(spark, source),
    )
