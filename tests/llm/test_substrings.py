"""Test word-level substring deduplication against a brute-force set of all sliding windows."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import substrings
from ordermart.llm.automaton import SuffixAutomaton
from ordermart.llm.substrings import remove_repeated_words
from tests.llm.brute_force import repeated_words, find_true_spans, words_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    with_conflicting_columns,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=14), min_size=1, max_size=5), st.data()
)
def test_matching_statistics_return_longest_earlier_match_lengths(passages, data):
    query_id = data.draw(st.integers(0, len(passages) - 1))
    offset = data.draw(st.integers(0, len(passages[query_id]) - 1))
    query_in_shard = data.draw(st.booleans())
    shard = {
        i: " ".join(text).encode()
        for i, text in enumerate(passages)
        if query_in_shard or i != query_id
    }
    text, expected = passages[query_id], []
    for end in range(offset + 1, len(text) + 1):
        preceding_text = "|".join(
            [*passages[:query_id], text[: end - 1] * query_in_shard]
        )
        expected.append(
            max(
                end - start
                for start in range(offset, end + 1)
                if text[start:end] in preceding_text
            )
        )
    words = [letter.encode() for letter in text[offset:]]
    assert (
        SuffixAutomaton.of(shard.items()).matching_statistics(words, query_id, offset)
        == expected
    )


def make_texts_with_duplicates() -> list[str | None]:
    rng = random.Random(1)
    passage = random_text(rng, 60)
    original = random_text(rng, 700)
    long_text = random_text(rng, 40_000)
    texts = [
        f"{random_text(rng, rng.randrange(30))} {passage} {random_text(rng, rng.randrange(30))}"
        for _ in range(30)
    ]
    texts += [original] * 20 + [
        original.replace(word, "edited") for word in rng.sample(original.split(), 10)
    ]
    texts += [" ".join(words_of(passage)[:length]) for length in (19, 20)]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(10)] + [
        "again " * 21,
        "again " * 900,
    ]
    return [
        *texts,
        long_text + "\n" + long_text[:900],
        long_text[-700:].replace(" ", "\t\t"),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(("window", "broadcast_shards"), [(20, 1), (20, 0), (9, 100)])
def test_removed_words_match_brute_force(
    scattered, monkeypatch, window, broadcast_shards
):
    monkeypatch.setattr(substrings, "_SHARD_PASSAGES", 4)
    texts = make_texts_with_duplicates()
    result = sorted(
        remove_repeated_words(
            documents(scattered, texts), window, broadcast_shards
        ).collect()
    )
    for row, text, removal_mask in zip(
        result, texts, repeated_words(texts, window), strict=True
    ):
        assert list(map(tuple, row.removed)) == find_true_spans(removal_mask)
        assert words_of(row.kept_text) == [
            word
            for word, is_removed in zip(words_of(text), removal_mask)
            if not is_removed
        ]
        assert any(removal_mask) or row.kept_text == text


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    texts = ["a b c", "a b c", "a b c", "x\ny  a b\tc z\n", "p q r one", "p q r two"]
    docs_df = with_conflicting_columns(documents(spark, texts, [None, -5, -5, 7, 9, 9]))
    result = (
        remove_repeated_words(docs_df, window=3)
        .orderBy("doc_id", "kept_text")
        .collect()
    )
    assert [row.kept_text for row in result[:4]] == ["", "a b c", "a b c", "x\ny  z\n"]
    assert sorted(len(row.removed) for row in result[4:]) == [0, 1]
    assert all(map(keeps_clashing_columns, result))
