"""Test each pipeline stage on synthetic cases, and the full pipeline on empty tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ordermart.llm.tables import stored
from tests.llm.brute_force import token_ids, words_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    table,
    with_conflicting_columns,
    insert_insults,
)

TOXIC = range(0, 300, 5)
COPY = 300
NEAR_COPY = 301
PERSONAL = 302


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        insert_insults(
            rng, random_text(rng, rng.randint(60, 200)), 4 * (doc_id in TOXIC)
        )
        for doc_id in range(300)
    ]
    texts[1] = random_text(rng, 20_000)
    # The email address is fictitious.
    texts += [
        texts[2],
        texts[1] + " more",
        f"{random_text(rng, 80)} someone@example.org",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[3], (None, random_text(rng, 70), None, None, None)]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(200)]
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )

    docs_df = table(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    docs_df = with_conflicting_columns(docs_df)
    rows_by_stage = {"input": docs_df.collect()}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, str(corpus_dir)))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def dropped_doc_ids(outputs, before: str, after: str) -> list[int]:
    assert not Counter(outputs[after]) - Counter(outputs[before])
    return sorted(
        row.doc_id
        for row in (Counter(outputs[before]) - Counter(outputs[after])).elements()
    )


def test_toxicity_filter_drops_only_toxic_documents(outputs):
    assert dropped_doc_ids(outputs, "input", "toxicity") == list(TOXIC)


def test_deduplication_keeps_one_row_per_group(outputs):
    duplicate_row_id = 3
    blank_doc_ids = [PERSONAL + 2, PERSONAL + 3]
    assert dropped_doc_ids(outputs, "toxicity", "near_duplicates") == [
        duplicate_row_id,
        COPY,
        NEAR_COPY,
        *blank_doc_ids,
    ]


def test_masking_changes_only_rows_with_pii(outputs):
    (masked,) = set(outputs["personal_data"]) - set(outputs["near_duplicates"])
    assert (
        masked.doc_id == PERSONAL
        and masked.text.endswith(" [EMAIL]")
        and masked.n_chars == len(masked.text)
    )
    assert len(outputs["personal_data"]) == len(outputs["near_duplicates"])


def test_masks_name_when_email_occurs_once_after_deduplication(spark, small):
    rng = random.Random(2)
    # The name and email address are fictitious.
    texts = ["please write to Tarnwick t@example.org"] * 2 + [
        f"please write to {random_text(rng, 30)}" for _ in range(60)
    ]
    deduplicated_df = stored(
        corpus_pipeline.remove_near_duplicates(spark, documents(spark, texts), small)
    )
    masked = sorted(
        corpus_pipeline.mask_personal_data(spark, deduplicated_df, small).collect()
    )
    assert [row.text for row in masked] == [
        "please write to [NAME] [EMAIL]",
        *texts[2:],
    ]


def test_mixing_upsamples_whole_rows_to_match_source_weights(outputs):
    row_counts = Counter(outputs["mixing"])
    words_by_source = Counter()
    assert row_counts.keys() <= set(outputs["personal_data"]) and all(
        map(keeps_clashing_columns, row_counts)
    )
    assert (
        [count for row, count in row_counts.items() if row.source is None]
        == [max(row_counts.values())]
        == [3]
    )
    for row in outputs["mixing"]:
        words_by_source[row.source] += len(words_of(row.text))
    assert words_by_source["b"] == pytest.approx(2 * words_by_source["a"], rel=0.02)


def test_packing_includes_all_tokens_of_upsampled_rows(outputs):
    expected_counts = Counter()
    packed_counts = Counter()
    sequence_lengths = Counter()
    for row, ids in zip(
        outputs["mixing"], token_ids([row.text for row in outputs["mixing"]])
    ):
        expected_counts[row.doc_id] += len(ids) + 1
    for piece in sorted(outputs["packing"], key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 2048 - piece.length
        )
        packed_counts[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == expected_counts


def test_final_stage_preserves_token_ids(spark, small):
    texts, (_, stage) = [
        random_text(random.Random(3), 3000),
        *EDGE_CASE_TEXTS,
    ], corpus_pipeline.STAGES[-1]
    actual_ids = [[] for _ in texts]
    for piece in sorted(
        stage(spark, documents(spark, texts), small).collect(),
        key=lambda piece: piece.start,
    ):
        actual_ids[piece.doc_id] += np.frombuffer(piece.ids, "<i4").tolist()
    assert actual_ids == [[*ids, 0] for ids in token_ids(texts)]


def test_empty_tables_pass_through_all_stages(spark, small, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{small}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
