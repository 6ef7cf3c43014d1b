"""Mask PII and the terms that could re-identify it (based on Sánchez and Batet, "C-sanitized", 2016).

The protected entities are the identifiers found by regex. Masking an address is of little use if the name next to it
only ever occurs with that address. This disclosure risk is measured from corpus-wide document frequencies:

    disclosure(entity, term) = log(P(entity | term) / P(entity)) / -log P(entity)

This is their pointwise mutual information, normalised by the entity's information content. It is 0 for a term that
is independent of the entity, and approaches 1 for a term that never occurs without it.

A rare term may co-occur with an entity by chance, so each term is smoothed with a pseudo-count of half a document at
the entity's base rate. This lowers the score most for the rarest terms, while still scoring every pair:

    P(entity | term) = (documents with both + P(entity) / 2) / (documents with the term + 1 / 2)
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from ordermart.llm.batches import (
    chunk_slices,
    to_record_batches,
    iter_rows,
    make_text_udf,
)
from ordermart.llm.identifiers import normalise_identifier, find_identifiers
from ordermart.llm.spans import merged
from ordermart.llm.tables import temp_column_name, stored
from ordermart.llm.words import WORD_PATTERN, EncodedWords, normalise_terms

GENERALISED, REMOVED = "generalised", "removed"

_PRIOR_DOCUMENTS = 0.5
_CHUNK_BYTES = 5 << 20
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SANITISED_TYPE = pa.struct({"spans": _SPANS_TYPE, "text": pa.string()})
_MENTION_SCHEMA = pa.schema({"entity": pa.string(), "row": pa.int64()})


def sanitise(
    docs: DataFrame,
    generalise_threshold: float = 0.85,
    remove_threshold: float = 0.95,
    text_column: str = "sanitised_text",
    spans_column: str = "pii_spans",
) -> DataFrame:
    """Add the PII spans (kind, start, end), with offsets in code points, and the text with those spans masked.

    Identifiers become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. A term co-occurs with an entity if it appears
    anywhere in the same document, and is scored even if that happens only once. It is replaced by its class
    (``[NAME]``, ``[NUMBER]`` or ``[WORD]``) if its disclosure score reaches ``generalise_threshold``, and deleted if
    it reaches ``remove_threshold``. This applies to every occurrence in those documents, since leaving one would
    disclose just as much. Term spans are listed after the identifier spans, with the kinds ``generalised`` and
    ``removed``. Documents without identifiers have nothing to disclose, and are neither changed nor shuffled.

    Texts are scanned in full regardless of length, and a null text stays null with no spans. Ids are ignored, and
    duplicate rows count as separate documents. Empty input returns an empty DataFrame.
    """
    pii_col = temp_column_name("identifiers")
    row_col = temp_column_name("row")
    terms_col = temp_column_name("terms")
    detect_pii = make_text_udf(
        lambda texts: pa.array(
            [find_identifiers(text) if text else [] for text in texts.to_pylist()],
            _SPANS_TYPE,
        ),
        from_arrow_type(_SPANS_TYPE).simpleString(),
    )
    # Every identifier contains a digit or an at sign, so this prefilter lets most texts skip the Python UDF.
    is_candidate = F.coalesce(F.col("text").rlike("[0-9@]"), F.lit(False))
    candidates = stored(
        docs.where(is_candidate).withColumns(
            {pii_col: detect_pii("text"), row_col: F.monotonically_increasing_id()}
        )
    )
    pii_docs = candidates.where(F.size(pii_col) > 0)

    numbered = pii_docs.select(
        F.col(row_col).alias("row"), "text", F.col(pii_col).alias("spans")
    )
    disclosures = find_disclosures(
        docs, numbered, min(generalise_threshold, remove_threshold)
    )
    kind = F.when(F.max("disclosure") >= remove_threshold, REMOVED).otherwise(
        GENERALISED
    )
    term_kinds = disclosures.groupBy("row", "term").agg(kind.alias("kind"))
    doc_terms = term_kinds.groupBy(F.col("row").alias(row_col)).agg(
        F.collect_list(F.array("term", "kind")).alias(terms_col)
    )

    result = F.arrow_udf(_sanitise_texts, from_arrow_type(_SANITISED_TYPE))(
        "text", pii_col, terms_col
    )
    masked = pii_docs.join(doc_terms, row_col, "left").withColumn(pii_col, result)
    masked = masked.withColumns(
        {spans_column: F.col(pii_col)["spans"], text_column: F.col(pii_col)["text"]}
    )
    clean = docs.where(~is_candidate).union(
        candidates.where(F.size(pii_col) == 0).drop(pii_col, row_col)
    )
    unchanged = clean.withColumns(
        {
            spans_column: F.array().cast(from_arrow_type(_SPANS_TYPE)),
            text_column: F.col("text"),
        }
    )
    return unchanged.union(masked.drop(pii_col, row_col, terms_col))


def find_disclosures(
    docs: DataFrame, pii_docs: DataFrame, threshold: float
) -> DataFrame:
    """Return ``row``, ``term`` and ``disclosure`` for terms that reach ``threshold`` for an entity in their document.

    ``pii_docs`` holds the ``docs`` that contain identifiers, with a unique ``row``, the ``text`` and its ``spans``.
    """
    p_entity = F.col("with_entity") / docs.count()
    prior = _PRIOR_DOCUMENTS * p_entity
    p_entity_given_term = (F.col("with_both") + prior) / (
        F.col("with_term") + _PRIOR_DOCUMENTS
    )
    disclosure = F.try_divide(F.log(p_entity_given_term / p_entity), -F.log(p_entity))
    # A term above this document frequency cannot reach the threshold, even if it is in every document with the entity.
    max_doc_freq = F.ceil(
        (F.col("with_entity") + prior) / F.pow(p_entity, 1 - threshold)
        - _PRIOR_DOCUMENTS
    )

    entities = _build_entity_index(pii_docs)
    (global_max_doc_freq,) = entities.agg(F.max(max_doc_freq)).first()
    frequencies = docs.select("text").mapInArrow(
        _term_frequencies, "term string, documents bigint"
    )
    terms = frequencies.groupBy("term").agg(F.sum("documents").alias("with_term"))
    terms = stored(terms.where(F.col("with_term") <= (global_max_doc_freq or 0)))
    doc_terms = pii_docs.select("row", "text").mapInArrow(
        _extract_distinct_terms, "row bigint, term string"
    )
    cooccurrences = stored(
        doc_terms.join(terms, "term")
        .join(entities, "row")
        .where(F.col("with_term") <= max_doc_freq)
    )

    pair_keys = ["rows_hash", "with_entity", "term"]
    counts = cooccurrences.groupBy(*pair_keys, "with_term").agg(
        F.count("*").alias("with_both")
    )
    risky_pairs = stored(
        counts.select(*pair_keys, disclosure.alias("disclosure")).where(
            F.col("disclosure") >= threshold
        )
    )
    return cooccurrences.join(risky_pairs, pair_keys).select(
        "row", "term", "disclosure"
    )


def _build_entity_index(pii_docs: DataFrame) -> DataFrame:
    """Map each ``row`` to its entities, keyed by the size (``with_entity``) and ``rows_hash`` of their document sets.

    Entities in exactly the same documents have the same scores and are deduplicated, which avoids join fan-out between
    a long address list and its terms. A 64-bit hash collision could cause over-masking, but never under-masking.
    """
    mentions = stored(
        pii_docs.select("row", "text", "spans").mapInArrow(
            _extract_mentions, from_arrow_schema(_MENTION_SCHEMA)
        )
    )
    aggregations = F.count("*").alias("with_entity"), F.bit_xor(
        F.xxhash64("row")
    ).alias("rows_hash")
    entity_stats = stored(mentions.groupBy("entity").agg(*aggregations))
    return stored(mentions.join(entity_stats, "entity").drop("entity").distinct())


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct entity in each document."""

    def iter_mentions() -> Iterator[tuple]:
        for row_id, text, spans in iter_rows(batches):
            entities = (
                normalise_identifier(span["kind"], text[span["start"] : span["end"]])
                for span in spans
            )
            yield from ((entity, row_id) for entity in dict.fromkeys(entities))

    return to_record_batches(iter_mentions(), _MENTION_SCHEMA)


def _extract_distinct_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct term in each document, skipping punctuation-only words."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
            terms = EncodedWords.of(batch["text"][chunk]).terms()
            vocab_size = max(len(terms.vocabulary), 1)
            text_indices, ids = np.divmod(
                np.unique(terms.owners * vocab_size + terms.ids), vocab_size
            )
            doc_terms = pa.record_batch(
                {
                    "row": batch["row"][chunk].take(text_indices),
                    "term": terms.vocabulary.take(ids),
                }
            )
            yield doc_terms.filter(pc.not_equal(doc_terms["term"], ""))


def _normalise_words(words: list[str]) -> list[str]:
    return (
        normalise_terms(pa.array(words, pa.string()))
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _words_outside_spans(text: str, spans: list[dict]) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of the words that overlap none of the ``spans``."""
    span_stack = [
        [len(text), len(text)],
        *reversed(merged((span["start"], span["end"]) for span in spans)),
    ]
    for word in re.finditer(WORD_PATTERN, text):
        start, end = word.span()
        while span_stack[-1][1] <= start:
            span_stack.pop()
        if end <= span_stack[-1][0]:
            yield start, end


def _term_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
            terms = EncodedWords.of(batch["text"][chunk]).terms()
            yield pa.record_batch(
                {"term": terms.vocabulary, "documents": terms.text_frequencies()}
            )


def _sanitise_texts(
    texts: pa.Array, identifiers: pa.Array, revealing: pa.Array
) -> pa.Array:
    results = []
    for text, spans, term_kinds in zip(
        texts.to_pylist(), identifiers.to_pylist(), revealing.to_pylist()
    ):
        if term_kinds:
            spans += sorted(
                _find_term_spans(text, spans, dict(term_kinds)),
                key=itemgetter("kind", "start"),
            )
        results.append((spans, _mask_spans(text, spans)))
    return pa.array(results, _SANITISED_TYPE)


def _find_term_spans(
    text: str, identifiers: list[dict], term_kinds: dict[str, str]
) -> Iterator[dict]:
    """Yield every span of the terms in ``term_kinds`` outside the identifiers, excluding surrounding punctuation."""
    word_spans = list(_words_outside_spans(text, identifiers))
    for (start, end), term in zip(
        word_spans, _normalise_words([text[start:end] for start, end in word_spans])
    ):
        if term in term_kinds:
            stripped = text[start:end].lstrip(string.punctuation)
            start = end - len(stripped)
            yield {
                "kind": term_kinds[term],
                "start": start,
                "end": start + len(stripped.rstrip(string.punctuation)),
            }


def _mask_spans(text: str, spans: list[dict]) -> str:
    """Replace spans with mask tokens. Nested spans are skipped, and partially overlapping spans each get a token."""
    parts, cursor = [], 0
    for span in sorted(spans, key=itemgetter("start")):
        if span["end"] > cursor:
            parts += text[cursor : span["start"]], _mask_token(
                span["kind"], text[span["start"] : span["end"]]
            )
            cursor = span["end"]
    return "".join([*parts, text[cursor:]])


def _mask_token(kind: str, raw_value: str) -> str:
    if kind == REMOVED:
        return ""
    if kind == GENERALISED:
        kind = (
            "number"
            if raw_value[0].isdigit()
            else "name" if raw_value[0].isupper() else "word"
        )
    return f"[{kind.upper()}]"
