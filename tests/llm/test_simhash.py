"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations_with_replacement

import numpy as np
import pytest

from ordermart.llm import golay
from ordermart.llm.simhash import (
    bucket_keys,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.brute_force import fingerprint_adjacency, simhash, component_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, sorted_rows


def shared_key_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] == right[:, None, :]).any(axis=(1, 2))


def flip_random_bits(
    rng: np.random.Generator, values: np.ndarray, max_bits: int
) -> np.ndarray:
    return values ^ np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (max_bits, len(values))), axis=0
    )


def test_words_within_two_bits_share_a_codeword():
    error_table = golay.build_error_table()
    words = np.random.default_rng(1).integers(0, 1 << golay.WORD_BITS, 2000)
    indices = golay.nearby_indices(words, error_table)
    assert {len(set(row)) for row in indices.tolist()} == {
        1,
        6,
    } and indices.max() < 4096
    for first_bit, second_bit in combinations_with_replacement(
        range(golay.WORD_BITS), 2
    ):
        assert shared_key_matrix(
            indices,
            golay.nearby_indices(
                words ^ (1 << first_bit | 1 << second_bit), error_table
            ),
        ).all()


@pytest.mark.parametrize("distance", range(5))
def test_similar_fingerprints_share_a_bucket_and_random_ones_rarely_collide(distance):
    rng = np.random.default_rng(2)
    error_table = golay.build_error_table()
    fingerprints = rng.integers(-(2**63), 2**63, 3000)
    keys, neighbour_keys = (
        bucket_keys(batch, distance, error_table)
        for batch in (fingerprints, flip_random_bits(rng, fingerprints, distance))
    )
    assert (
        shared_key_matrix(keys, neighbour_keys).all()
        and shared_key_matrix(keys[1:], keys[:-1]).mean() < 0.005
    )


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 8), (2, 1), (1, 8), (3, 8)])
def test_connected_components_match_brute_force(spark, distance, bucket_size):
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.integers(-(2**63), 2**63, 21), [100] + [2] * 20)
    fingerprints = np.unique(
        [flip_random_bits(rng, centres, max_bits) for max_bits in (1, 2, 3)]
    )
    edges = sorted_rows(
        build_fingerprint_edges(
            make_df(spark, fingerprint=fingerprints), distance, bucket_size
        )
    )
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    adjacency[*np.searchsorted(fingerprints, edges).T] = True
    assert component_labels(adjacency | adjacency.T) == component_labels(
        fingerprint_adjacency(fingerprints.tolist(), distance)
    )


def test_fingerprints_and_duplicate_groups_match_brute_force(scattered):
    rng = random.Random(4)
    original = random_text(rng, 1500)
    texts = [random_text(rng, rng.randrange(1, 200)) for _ in range(30)] + [
        random_text(rng, 70_000),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["Two WORDS", "two\nwords", "É", "é", "tie of two shingles"]
    texts += [original] * 10 + [
        f"{original} {random_text(rng, rng.randrange(1, 30))}" for _ in range(60)
    ]
    fingerprints = list(map(simhash, texts))
    expected = list(
        zip(
            range(len(texts)),
            fingerprints,
            component_labels(fingerprint_adjacency(fingerprints, 2)),
        )
    )
    result = sorted_rows(
        near_duplicate_groups(documents(scattered, texts), bucket_size=5)
    )
    assert [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in result
    ] == expected


def test_deduplication_keeps_one_row_per_group_and_shuffles_texts_once(scattered):
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (None, "A b c"),
        (4, "a b  c"),
        (3, "other"),
        (8, None),
        (9, ""),
    ]
    ids, texts = zip(*rows, (None, "no id at all"), (None, "no id at all"))
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(scattered, texts, ids))
    )
    assert get_physical_plan(deduplicated).count(
        "Exchange hashpartitioning(_doc_id"
    ) == len(["texts", "ids to keep"])
    deduplicated = deduplicated.collect()
    assert sorted_rows(row[:2] for row in deduplicated) == [
        (None, "no id at all"),
        (3, "a b c"),
        (3, "other"),
        (8, None),
    ]
    assert all(map(keeps_clashing_columns, deduplicated))
