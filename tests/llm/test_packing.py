"""Test token ids against the reference tokenizer, and packed sequences against their input pieces."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import tokens
from ordermart.llm.complements import best_fit, plan_sequences
from ordermart.llm.packing import assemble_sequences, pack_pieces
from ordermart.llm.tokens import CachingEncoder, tokenize_documents, get_tokenizer_path
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import simulate_executor_loss


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_CHUNKS", 300)
    rng = random.Random(1)
    encoder = CachingEncoder(Path(get_tokenizer_path(name)).read_text())
    fragments = [
        *"    \n\t\r\x1c\x85\xa0  　'!1é€あ🚙",
        "'s",
        "'ll",
        "the",
        "Word",
        "<|endoftext|>",
    ]
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(200)]
        for _ in range(15)
    ]
    for texts in [*batches, EDGE_CASE_TEXTS, [None, ""]]:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == token_ids(texts, name)


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_uses_each_piece_once_and_respects_capacity(counts):
    packed_counts = Counter()
    for pattern, repeats in plan_sequences(counts, 40):
        assert repeats > 0 and 0 < sum(pattern.elements()) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == counts


def test_exact_complements_need_fewer_sequences_than_best_fit_alone():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert [
        sum(repeats for _, repeats in planner(counts, 100))
        for planner in (plan_sequences, best_fit)
    ] == [900, 1100]


@pytest.mark.parametrize(
    "lengths", [(5, 1.0), (6.5, 0.8), (6, 0.2)], ids=["short", "long", "alike"]
)
def test_sequence_count_is_within_one_percent_of_lower_bound(lengths):
    samples = (
        np.random.default_rng(2).lognormal(*lengths, 50_000).astype(int) % 2048 + 1
    ).tolist()
    assert sum(
        repeats for _, repeats in plan_sequences(Counter(samples), 2048)
    ) <= 1.01 * math.ceil(sum(samples) / 2048)


def test_documents_round_trip_through_packed_sequences(scattered):
    rng, capacity = random.Random(3), 64
    texts = (
        [random_text(rng, rng.randrange(40)) for _ in range(150)]
        + ["same"] * 80
        + [random_text(rng, 20_000), *EDGE_CASE_TEXTS]
    )
    texts += [" a" * length for length in (capacity - 1, capacity, 2 * capacity - 1)]
    packed_df = pack_pieces(
        tokenize_documents(documents(scattered, texts), get_tokenizer_path(), capacity),
        capacity,
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in assemble_sequences(packed_df).collect()
    }
    # Slot assignment must be deterministic when Spark recomputes it.
    simulate_executor_loss(scattered)
    restored = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == capacity
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == [[*ids, 0] for ids in token_ids(texts)]
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == capacity
    )
    assert len(sequences) <= math.ceil(sum(map(len, restored)) / capacity) + 1


def test_duplicate_rows_get_distinct_slots_and_invalid_lengths_get_null(spark):
    pieces_df = table(
        spark,
        [(None, 5), (None, 5), (1, None), (2, 0), (3, 11)],
        "doc_id bigint, length int",
    )
    packed_rows = (
        pack_pieces(with_conflicting_columns(pieces_df), 10)
        .orderBy("doc_id", "offset")
        .collect()
    )
    assert [(row.sequence_id, row.offset) for row in packed_rows] == [
        (0, 0),
        (0, 5),
        *[(None, None)] * 3,
    ]
    assert all(map(keeps_clashing_columns, packed_rows))
