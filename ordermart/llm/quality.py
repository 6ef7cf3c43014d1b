"""Assess document quality with two fixed rules and a boosted tree model over text statistics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import text_bytes, make_text_udf
from ordermart.llm.boosting import BoostedTrees, fit_boosted_trees
from ordermart.llm.tables import sample_labelled_docs, temp_column_name
from ordermart.llm.words import EncodedWords

# The ASCII characters that each of these statistics counts.
_CHARACTER_COUNTS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!",
    "n_stops": b".,",
}

STATISTICS = (
    *(
        "n_words",
        "word_chars",
        "n_distinct_words",
        "n_top_word",
        "n_repeat_words",
        "n_lines",
        "n_dup_lines",
    ),
    *_CHARACTER_COUNTS,
)

# Maps each (numerator, denominator) feature to its monotonic constraint: -1 decreasing, 1 increasing, 0 unconstrained.
FEATURES: Mapping[tuple[str, str | None], int] = {
    ("n_words", None): 0,
    ("word_chars", "n_words"): 0,
    ("n_words", "n_lines"): 0,
    ("n_stops", "n_words"): 0,
    ("n_digits", "word_chars"): 0,
    ("n_distinct_words", "n_words"): 1,
    ("n_top_word", "n_words"): -1,
    ("n_repeat_words", "n_words"): -1,
    ("n_dup_lines", "n_lines"): -1,
    ("n_symbols", "n_words"): -1,
    ("n_exclamations", "n_words"): -1,
    ("n_capitals", "word_chars"): -1,
}

_REPEAT_WINDOW = 3


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> BoostedTrees:
    """Fit boosted trees on at most ``max_rows`` documents whose ``labels.quality`` is 1 (good) or 0 (bad).

    Features are collected to the driver, but the texts are not. Without labels, the model scores every text 0.5.
    """
    features_udf = make_text_udf(
        lambda texts: pa.array(list(_build_feature_matrix(text_statistics(texts)))),
        "array<double>",
    )
    sample = sample_labelled_docs(docs, labels, "quality", max_rows)
    sample = (
        sample.select("doc_id", "label", features_udf("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_boosted_trees(
        feature_matrix, sample["label"].to_numpy(), list(FEATURES.values())
    )


def with_quality(
    docs: DataFrame,
    model: BoostedTrees,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``STATISTICS`` of each full text, the model's ``quality_score``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    its words are in repeated trigrams. Otherwise it is kept if it scores at least ``min_score``.

    A null text is treated as empty, so it fails. Rows are scored independently, regardless of id. Empty input returns
    an empty DataFrame.
    """
    schema = ", ".join(
        [*(f"{name} bigint" for name in STATISTICS), "quality_score double"]
    )
    temp_col = temp_column_name("quality")
    scored = docs.withColumn(
        temp_col, make_text_udf(partial(_score_texts, model=model), schema)("text")
    )
    scored = scored.withColumns(
        {name: F.col(temp_col)[name] for name in (*STATISTICS, "quality_score")}
    ).drop(temp_col)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("quality_score") >= min_score)}
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` of each text. Texts must not be null, and blank lines are not counted."""
    words = EncodedWords.of(texts)
    vocab_size = max(len(words.vocabulary), 1)
    text_word_ids, distinct_pairs = pd.factorize(words.owners * vocab_size + words.ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts, distinct_pairs // vocab_size, np.bincount(text_word_ids)
    )
    lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(words.vocabulary)),
        "n_distinct_words": np.bincount(
            distinct_pairs // vocab_size, minlength=len(texts)
        ),
        "n_top_word": top_word_counts,
        "n_repeat_words": _count_repeated_words(words, text_word_ids),
        "n_lines": np.array([len(text_lines) for text_lines in lines]),
        "n_dup_lines": np.array(
            [len(text_lines) - len(set(text_lines)) for text_lines in lines]
        ),
        **_character_counts(texts),
    }


def _count_repeated_words(words: EncodedWords, text_word_ids: np.ndarray) -> np.ndarray:
    """Count the words in each text that are part of a repeated n-gram.

    ``text_word_ids`` has one id per distinct (text, word) pair, so n-grams only match within the same text.
    """
    last_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    ngram_ids = text_word_ids[starts]
    for offset in range(1, _REPEAT_WINDOW):
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids, _ = pd.factorize(
            ngram_ids[is_repeated] * len(words.vocabulary) + words.ids[starts + offset]
        )
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(words.ids), bool)
    in_repeated_ngram[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(words.owners[in_repeated_ngram], minlength=len(words.counts))


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, text_offsets = text_bytes(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_COUNTS.values(), 1):
        class_lookup[list(characters)] = class_id
    byte_classes = np.frombuffer(
        data.tobytes().translate(class_lookup.tobytes()), np.uint8
    )
    positions = {
        name: np.flatnonzero(byte_classes == class_id)
        for class_id, name in enumerate(_CHARACTER_COUNTS, 1)
    }
    return {
        name: np.diff(np.searchsorted(indices, text_offsets))
        for name, indices in positions.items()
    }


def _build_feature_matrix(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [stats[numer] / np.maximum(stats.get(denom, 1), 1) for numer, denom in FEATURES]
    )


def _score_texts(texts: pa.Array, model: BoostedTrees) -> pa.Array:
    stats = text_statistics(texts)
    columns = [
        *(stats[name] for name in STATISTICS),
        model.probabilities(_build_feature_matrix(stats)),
    ]
    return pa.StructArray.from_arrays(
        list(map(pa.array, columns)), [*STATISTICS, "quality_score"]
    )
