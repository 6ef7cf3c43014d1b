"""Test PII detection against reference regexes, and quasi-identifier masking on synthetic corpora.

All names, addresses and numbers in these tests are fictitious.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from itertools import chain, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm.identifiers import normalise_identifier, find_identifiers
from ordermart.llm.sanitising import sanitise
from ordermart.llm.tables import read_corpus_table
from tests.llm.brute_force import identifiers, words_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import counting_work

FRAGMENTS = [
    *"@..+-_ (é🚙a0",
    "x@y.z",
    "1.2.",
    "255",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+1 (555) ",
    "010-0199",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == identifiers(text)


@pytest.mark.parametrize("run", ["7", "a", "a@", "+1 ", "1-"])
def test_long_near_match_avoids_catastrophic_backtracking(run):
    text = run * 500_000 + " and 1.1.1." + "9" * 9000 + " and me@example.org"
    assert [text[start:end] for _, start, end in find_identifiers(text)] == [
        "me@example.org"
    ]


def test_removes_or_generalises_terms_by_disclosure_score(scattered):
    """The email occurs in 4 of 400 documents. Three terms occur only with it, and a fourth occurs in 6 documents. Their
    disclosure scores are 1 + log(4.005 / 4.5) / log(400 / 4) = 0.97 and 1 + log(4.005 / 6.5) / log(400 / 4) = 0.89.
    """
    rng, filler = random.Random(1), "ask about " * 10
    pii_texts = [
        f"🚙 faraway {filler} (Quillon) of Marrowby, {name}@example.org ask"
        for name in ("q.m", "Q.M") * 2
    ]
    other_texts = ["Marrowby of old"] * 2 + ["once ask other@example.org"]
    other_texts += [f"ask about of {random_text(rng, 20)}" for _ in range(393)]
    result = sorted(sanitise(documents(scattered, pii_texts + other_texts)).collect())
    assert [row.sanitised_text for row in result[:4]] == [
        f"  {filler} () of [NAME], [EMAIL] ask"
    ] * 4
    detected = [
        (span.kind, pii_texts[0][span.start : span.end]) for span in result[0].pii_spans
    ]
    removed = [("removed", term) for term in ("🚙", "faraway", "Quillon")]
    assert detected == [
        ("email", "q.m@example.org"),
        ("generalised", "Marrowby"),
        *removed,
    ]
    expected = [
        text.replace("once ask other@example.org", "[WORD] ask [EMAIL]")
        for text in other_texts
    ]
    assert [row.sanitised_text for row in result[4:]] == expected


def test_masks_every_occurrence_of_quasi_identifier_in_document(scattered):
    """With 53 documents, a name scores 0.93 if it occurs in both of an email's documents, and 0.90 if in its only one."""
    filler = "ask about " * 20
    pii_texts = [
        f"QUILLON! {filler}Quillon q@example.org ask q@example.org {filler}'quillon', not Quillons"
    ] * 2
    singleton_texts = [f"Tarnwick t@example.org Tarnwick t@example.org {filler}"]
    result = sorted(
        sanitise(
            documents(
                scattered, pii_texts + singleton_texts + [f"{filler}not Quillons"] * 50
            )
        ).collect()
    )
    assert (
        result[0].sanitised_text
        == f"[NAME]! {filler}[NAME] [EMAIL] ask [EMAIL] {filler}'[WORD]', not Quillons"
    )
    assert [
        pii_texts[0][span.start : span.end] for span in result[0].pii_spans[2:]
    ] == ["QUILLON", "Quillon", "quillon"]
    assert result[2].sanitised_text == f"[NAME] [EMAIL] [NAME] [EMAIL] {filler}"


def test_ignores_single_cooccurrence_with_frequent_email(scattered):
    """Both terms occur only with the email, which appears in 20 of 100 documents. They score 0.81 and 0.99."""
    texts = (
        ["perchance Quillon q@example.org"]
        + ["Quillon q@example.org"] * 19
        + ["ask about"] * 80
    )
    assert (
        min(sanitise(documents(scattered, texts)).collect()).sanitised_text
        == "perchance  [EMAIL]"
    )


def test_masks_name_regardless_of_distance_from_email(scattered):
    filler = "ask about " * 200
    texts = [f"{filler}Quillon q@example.org"] * 2 + [
        f"Quillon {filler}q@example.org"
    ] * 18
    texts += [f"Tarnwick {filler}t@example.org"] + [filler] * 79
    result = [
        row.sanitised_text
        for row in sorted(sanitise(documents(scattered, texts)).collect())
    ]
    assert result == [f"{filler} [EMAIL]"] * 2 + [f" {filler}[EMAIL]"] * 18 + [
        f"[NAME] {filler}[EMAIL]",
        *texts[21:],
    ]


def brute_force_mask_terms(texts: list[str | None]) -> list[set[tuple[str, str]]]:
    """Return the (kind, term) pairs to mask in each text by scoring every entity-term pair."""
    spans_by_doc = [identifiers(text) for text in texts]
    entities = [
        {normalise_identifier(kind, text[start:end]) for kind, start, end in spans}
        for text, spans in zip(texts, spans_by_doc)
    ]
    terms = [
        {word.strip(string.punctuation).lower() for word in words_of(text)} - {""}
        for text in texts
    ]
    entity_doc_freq = Counter(chain(*entities))
    term_doc_freq = Counter(chain(*terms))
    cooccurrences = Counter(chain(*map(product, entities, terms)))

    def score(entity: str, term: str) -> float:
        prior = entity_doc_freq[entity] / len(texts)
        return 1 - math.log(
            (cooccurrences[entity, term] + prior / 2) / (term_doc_freq[term] + 1 / 2),
            prior,
        )

    masked_terms = []
    for text, spans, doc_entities in zip(texts, spans_by_doc, entities):
        words = re.finditer(r"\S+", text if spans else "", re.ASCII)
        candidates = [
            word[0]
            for word in words
            if all(
                word.end() <= start or end <= word.start() for _, start, end in spans
            )
        ]
        candidates = {word.strip(string.punctuation).lower() for word in candidates} - {
            ""
        }
        scores = [
            (term, max(score(entity, term) for entity in doc_entities))
            for term in candidates
        ]
        masked_terms.append(
            {
                ("removed" if max_score >= 0.95 else "generalised", term)
                for term, max_score in scores
                if max_score >= 0.85
            }
        )
    return masked_terms


def test_masked_terms_match_brute_force(spark, medium):
    result = sanitise(read_corpus_table(spark, medium, "documents")).collect()
    expected = brute_force_mask_terms([row.text for row in result])
    assert any(expected)
    for row, expected_terms in zip(result, expected):
        term_spans = [
            span for span in row.pii_spans if span.kind in ("generalised", "removed")
        ]
        assert {
            (span.kind, row.text[span.start : span.end].lower()) for span in term_spans
        } == expected_terms


def test_contact_list_does_not_shuffle_every_email_name_pair(spark):
    contact_list = "\n".join(f"Name{i} a{i}@example.org" for i in range(1000))
    with counting_work(spark) as metrics:
        result = sorted(
            sanitise(
                documents(spark, [contact_list] * 2 + ["ask about"] * 50)
            ).collect()
        )
    assert [row.sanitised_text for row in result[:2]] == [
        "\n".join(["[NAME] [EMAIL]"] * 1000)
    ] * 2
    assert metrics["shuffled"] < 100_000


def test_handles_edge_case_rows_and_overlapping_identifiers(spark):
    long_text = random_text(random.Random(2), 100_000)
    expected = {
        **{
            text: text
            for text in (*EDGE_CASE_TEXTS, "300.1.1.1 and 4111 1111 1111 1112")
        },
        "10.0.0.1@example.org": "[EMAIL]",
        "+1 (555) 010-0199, 4111-1111-1111-1111": "[PHONE], [CARD]",
        f"{long_text} 192.0.2.1": re.sub(r"\w+", "[WORD]", long_text) + " [IP]",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*expected] * 2, [None] * len(expected) + [1] * len(expected))
    )
    result = sanitise(docs_df).collect()
    assert len(result) == 2 * len(expected) and all(map(keeps_clashing_columns, result))
    assert all(row.sanitised_text == expected[row.text] for row in result)
    assert all(
        bool(row.pii_spans) == (row.text != row.sanitised_text) for row in result
    )
