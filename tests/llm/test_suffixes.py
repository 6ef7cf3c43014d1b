"""Test byte-level substring deduplication against a brute-force count of all sliding windows."""

from __future__ import annotations

import os
import random
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.llm import suffix_runs, suffixes
from ordermart.llm.batches import iter_rows
from ordermart.llm.spans import merged
from ordermart.llm.suffix_runs import decode_run, encode_run, merge_runs
from ordermart.llm.suffixes import PartitionLayout, remove_repeated_bytes
from tests.llm.brute_force import repeated_bytes, find_true_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    with_conflicting_columns,
)


def encode_runs(runs: list[list[bytes]]) -> list[tuple[bytes, bytes]]:
    return [
        encode_run(
            [(suffix, suffix[:2], (0, -1, len(suffix), 7)) for suffix in sorted(run)]
        )
        for run in runs
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("a\x00", max_size=40).map(str.encode), max_size=12),
        min_size=1,
        max_size=9,
    )
)
def test_merge_returns_sorted_suffixes_with_common_prefix_lengths(runs):
    result = list(merge_runs([decode_run(*run) for run in encode_runs(runs)]))
    sorted_suffixes = sorted(suffix for run in runs for suffix in run)
    assert [entry for _, entry in result] == [
        (suffix, suffix[:2], [0, -1, len(suffix), 7]) for suffix in sorted_suffixes
    ]
    adjacent_pairs = zip([b"", *sorted_suffixes], sorted_suffixes)
    assert [lcp for lcp, _ in result] == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_merge_skips_comparing_known_prefixes(monkeypatch):
    rng = random.Random(2)
    bytes_compared = []
    common_prefix = suffix_runs.common_prefix
    runs = encode_runs(
        [[b"x" * 1000 + rng.randbytes(4) for _ in range(100)] for _ in range(8)]
    )

    def spy_common_prefix(left: bytes, right: bytes, known_length: int) -> int:
        bytes_compared.append(common_prefix(left, right, known_length) - known_length)
        return known_length + bytes_compared[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    assert len(list(merge_runs([decode_run(*run) for run in runs]))) == 800
    assert sum(bytes_compared) < 8 * 1000 + 800 * 4


def delivered(texts: list[bytes], layout: PartitionLayout, seed: int = 0) -> pa.Table:
    """Return the runs each range partition receives, simulating one sort task per text and random arrival order."""

    def simulate_shuffle(batches) -> pa.Table:
        runs = pa.Table.from_batches(batches)
        return runs.take(
            random.Random(seed).sample(range(len(runs)), len(runs))
        ).sort_by("range")

    task_batches = [
        pa.record_batch({"doc_id": [doc_id], "text_hash": [0], "text": [text]})
        for doc_id, text in enumerate(texts)
    ]
    runs = simulate_shuffle(suffixes._build_sorted_runs(task_batches, layout))
    for width in layout.widths()[1:]:
        runs = simulate_shuffle(suffixes._repartition_runs(runs.to_batches(), width))
    return runs


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=12, max_size=50), min_size=1, max_size=6),
    st.integers(1, 12),
    st.randoms(),
)
def test_sparse_suffix_array_finds_all_repeats_for_any_layout(texts, window, rng):
    encoded = [text.encode() for text in texts]
    layout = PartitionLayout(
        window,
        rng.randint(1, window),
        splitters=(b"aab", b"ab", b"bab"),
        folds=rng.randint(1, 2),
    )
    substrings = sorted(
        {
            text[start : start + size]
            for text in encoded
            for start in range(50)
            for size in range(13)
        }
    )
    layout = replace(
        layout, crowded=frozenset(substrings[:: rng.randint(1, 4)] * rng.randint(0, 1))
    )
    runs = delivered(encoded, replace(layout, fan_out=rng.choice([2, 3, 8])))
    spans = list(iter_rows(suffixes._merge_ranges(runs.to_batches(), layout)))
    for doc_id, removal_mask in enumerate(repeated_bytes(texts, window)):
        assert list(
            map(tuple, merged(span[2:] for span in spans if span[0] == doc_id))
        ) == find_true_spans(removal_mask)


def make_texts_with_shared_passage(count: int) -> list[str]:
    rng = random.Random(3)
    passage = random_text(rng, 50)[:330]
    return [
        f"{random_text(rng, 40)} {passage} {random_text(rng, 40)}" for _ in range(count)
    ]


def test_two_level_shuffle_produces_longer_runs_and_reduces_skew():
    rng = random.Random(5)
    passage = rng.randbytes(1500)
    texts = [rng.randbytes(2000) for _ in range(400)] + [passage] * 400

    def measure_mean_run_length_and_max_load(fan_out: int) -> tuple[float, int]:
        runs = delivered(texts, PartitionLayout(400, 24, folds=100, fan_out=fan_out))
        range_loads = Counter()
        for range_id, header, body, _ in iter_rows(runs.to_batches()):
            range_loads[range_id] += len(list(decode_run(header, body)))
        return range_loads.total() / len(runs), max(range_loads.values())

    (one_level_length, one_level_load), (two_level_length, two_level_load) = map(
        measure_mean_run_length_and_max_load, (100, 10)
    )
    assert (
        two_level_length > 3 * one_level_length and two_level_load < one_level_load / 4
    )


def test_repartitioning_runs_is_deterministic_on_retry():
    texts = [text.encode() for text in make_texts_with_shared_passage(30)] * 2
    layout = PartitionLayout(100, 24, folds=27, fan_out=3)
    first_attempt, retry = (
        sorted(iter_rows(delivered(texts, layout, seed).to_batches()))
        for seed in (1, 2)
    )
    assert layout.widths() == [9, 3, 1] and first_attempt == retry


@pytest.mark.parametrize(("window", "fan_out"), [(400, 4096), (16, 4096), (400, 2)])
def test_removed_bytes_match_brute_force(scattered, window, fan_out):
    rng = random.Random(4)
    original = random_text(rng, 600)
    long_text = random_text(rng, 45_000)
    passage = rng.randbytes(200).hex()
    texts = make_texts_with_shared_passage(40) + [original] * 15
    texts += [
        original.replace(word, "édité") for word in rng.sample(original.split(), 10)
    ]
    texts += [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[::-1][:399]})",
        f"/{passage[::-1][:399]}/",
        passage[:200],
        passage[200:],
    ]
    texts += [
        f"é{passage.upper()}é",
        f"ĩ{passage.upper()}è",
        "z" * 401,
        "y" * 400,
        "ab" * 3000,
    ]
    texts += [long_text + long_text[:450], *EDGE_CASE_TEXTS]
    result = sorted(
        remove_repeated_bytes(documents(scattered, texts), window, fan_out).collect()
    )
    for row, text, removal_mask in zip(
        result, texts, repeated_bytes(texts, window), strict=True
    ):
        assert list(map(tuple, row.removed)) == find_true_spans(removal_mask)
        assert row.kept_bytes == bytes(
            byte
            for byte, is_removed in zip((text or "").encode(), removal_mask)
            if not is_removed
        )


def test_passage_shared_by_all_documents_does_not_skew_range_partitions(spark):
    texts = [text.encode() for text in make_texts_with_shared_passage(1500)]
    layout = suffixes._sample_layout(
        documents(spark, texts).select(F.col("text").cast("binary")), 400
    )
    parts = {
        part
        for bundle, _, _ in layout.bundles(pa.array(texts))
        for part, _ in layout.refined(bundle)
    }
    assert layout.crowded and max(
        Counter(map(layout.range_of, parts)).values()
    ) < 0.15 * len(parts)


def test_duplicate_row_counts_as_second_occurrence_regardless_of_id(spark):
    docs_df = documents(
        spark,
        ["abcdef", "abcdef", "-uvwxyz", "uvwxyz+", "lonely"],
        [1, 1, None, None, 1],
    )
    result = remove_repeated_bytes(
        with_conflicting_columns(docs_df), window=5
    ).collect()
    assert sorted(row.kept_bytes for row in result) == [b"", b"", b"+", b"-", b"lonely"]
    assert all(map(keeps_clashing_columns, result))
