"""Score toxicity by comparing a text's compressed size under a toxic and a non-toxic dictionary.

A toxic document is mostly ordinary text with a few abusive words. Dictionaries trained on whole documents would
barely differ, and in a long window the few bytes saved would be lost in noise. Each Zstandard dictionary is therefore
trained on the terms that distinguish its class, and the sliding window is a single term with its surrounding spaces.
Unseen spellings and compounds still compress better through partial matches.

A window is a hit if the toxic dictionary compresses it to a few bytes and the non-toxic one needs more. Logistic
regression maps a text's hit counts at several such thresholds to a probability. It is calibrated on out-of-fold
documents, which the dictionaries were not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import chunk_slices, make_text_udf
from ordermart.llm.boosting import sigmoid
from ordermart.llm.tables import sample_labelled_docs, stored
from ordermart.llm.words import EncodedWords

_FOLDS = 4
_DICTIONARY_BYTES = 64 << 10
_CHUNK_BYTES = 5 << 20
_COMPRESSION_BATCH_SIZE = 20_000
_L2_PENALTY = 0.3

# Hit thresholds as (max bytes with the toxic dictionary, min extra bytes with the non-toxic dictionary).
_THRESHOLDS = np.array([(1, 2), (2, 2), (2, 3), (2, 4), (4, 2), (4, 4)])

# Minimum toxic document frequency and toxic-to-non-toxic frequency ratio for a term or stem to indicate toxicity.
_MIN_DOC_FREQUENCY = 3
_MIN_CONTRAST = 40
_STEM_LENGTHS = (5, 6, 7, 8)
_MAX_TERM_BYTES = 64

# Zstandard leaves tiny inputs uncompressed. Padding each window on both sides forces compression at almost no cost.
_PADDING = bytes(24)


class Dictionaries(NamedTuple):
    """Raw content of the toxic and non-toxic Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def hits(self, terms: np.ndarray) -> np.ndarray:
        """Return a boolean matrix indicating which thresholds each term meets."""
        max_bytes, min_gain = _THRESHOLDS.T
        toxic_lengths = _compressed_lengths(terms, self.toxic)
        gains = np.zeros_like(toxic_lengths)
        is_short = toxic_lengths <= max_bytes.max()
        gains[is_short] = (
            _compressed_lengths(terms[is_short], self.ordinary)
            - toxic_lengths[is_short]
        )
        return (toxic_lengths[:, None] <= max_bytes) & (gains[:, None] >= min_gain)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: intercept, log length, and the log hit count and sqrt hit rate per threshold."""
        terms = EncodedWords.of(texts).terms()
        vocab_hits = self.hits(
            terms.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        hit_positions = np.flatnonzero(vocab_hits.any(axis=1)[terms.ids])
        hit_counts = np.zeros((len(texts), len(_THRESHOLDS)))
        np.add.at(
            hit_counts,
            terms.owners[hit_positions],
            vocab_hits[terms.ids[hit_positions]],
        )
        hit_rates = 100 * hit_counts / (terms.counts[:, None] + 50)
        return np.column_stack(
            [
                np.ones(len(texts)),
                np.log1p(terms.counts),
                np.log1p(hit_counts),
                np.sqrt(hit_rates),
            ]
        )


class ToxicityModel(NamedTuple):
    dictionaries: Dictionaries
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.dictionaries.evidence(texts) @ self.weights))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 200_000
) -> ToxicityModel:
    """Train on the full text of up to ``max_rows`` documents whose ``labels.toxic`` is 1 or 0.

    Identical texts are deduplicated. The dictionaries are built from the ``max_terms`` most frequent terms in either
    class, and no document text is collected to the driver. Without labels, the model scores every text 0.5.
    """
    sample = (
        sample_labelled_docs(docs, labels, "toxic", max_rows)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    # Encode fold and label in a single group id: ``2 * fold + label``.
    group = 2 * F.pmod(F.xxhash64("text"), _FOLDS) + F.col("label")
    sample = stored(sample.select(group.cast("int").alias("group"), "text"))
    sizes = dict(sample.groupBy("group").count().collect())
    sizes = np.reshape(
        [sizes.get(group, 0) for group in range(2 * _FOLDS)], (_FOLDS, 2)
    )
    terms, counts = _term_counts(sample, sizes.sum(axis=0), max_terms)

    train_masks = [np.arange(_FOLDS) != fold for fold in range(_FOLDS)]
    trials = [
        _train_dictionaries(terms, counts[:, mask].sum(axis=1), sizes[mask].sum(axis=0))
        for mask in train_masks
    ]
    held_out = sample.mapInArrow(
        partial(_out_of_fold_evidence, trials=trials), "evidence array<double>"
    ).toArrow()
    rows = (
        pc.list_flatten(held_out["evidence"])
        .to_numpy()
        .reshape(-1, 3 + 2 * len(_THRESHOLDS))
    )
    rows = rows[np.lexsort(rows.T)]
    dictionaries = _train_dictionaries(terms, counts.sum(axis=1), sizes.sum(axis=0))
    return ToxicityModel(
        dictionaries, _fit_logistic_regression(rows[:, 1:], rows[:, 0])
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that a document is toxic, based only on its full text.

    Null text is treated as empty and gets the model's baseline score. Rows are scored independently, regardless
    of id, and empty input produces empty output.
    """
    return docs.withColumn(
        "toxicity", make_text_udf(model.scores, "double", _CHUNK_BYTES)("text")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose ``with_toxicity`` score is below ``threshold``, with their columns unchanged."""
    return docs.filter(
        make_text_udf(model.scores, "double", _CHUNK_BYTES)("text") < threshold
    )


def _term_counts(
    sample: DataFrame, class_sizes: np.ndarray, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent terms and their document frequencies, indexed by term, fold and label."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, texts in _texts_by_group(batches):
            terms = EncodedWords.of(texts).terms()
            groups = np.full(len(terms.vocabulary), group)
            yield pa.record_batch(
                {
                    "term": terms.vocabulary,
                    "group": groups,
                    "texts": terms.text_frequencies(),
                }
            )

    counts = [
        F.sum(F.when(F.col("group") == group, F.col("texts")).otherwise(0))
        for group in range(2 * _FOLDS)
    ]
    relative_freqs = [
        sum(counts[label::2]) / max(int(size), 1)
        for label, size in enumerate(class_sizes)
    ]
    table = (
        sample.mapInArrow(count_terms, "term string, group bigint, texts bigint")
        .filter(F.octet_length("term").between(1, _MAX_TERM_BYTES))
        .groupBy("term")
        .agg(
            F.array(*counts).alias("counts"), F.greatest(*relative_freqs).alias("share")
        )
        .orderBy(F.desc("share"), F.xxhash64("term"))
        .limit(max_terms)
        .toArrow()
    )
    return table["term"].combine_chunks(), pc.list_flatten(
        table["counts"]
    ).to_numpy().reshape(-1, _FOLDS, 2)


def _train_dictionaries(
    terms: pa.Array, counts: np.ndarray, class_sizes: np.ndarray
) -> Dictionaries:
    """Build a toxic dictionary from indicator terms and a non-toxic one from common terms and false positives."""
    ordinary_counts, toxic_counts = counts.T

    def indicates_toxicity(
        toxic_freq: np.ndarray, ordinary_freq: np.ndarray
    ) -> np.ndarray:
        is_discriminative = (
            toxic_freq * class_sizes[0]
            >= _MIN_CONTRAST * ordinary_freq * class_sizes[1]
        )
        return is_discriminative & (toxic_freq >= _MIN_DOC_FREQUENCY)

    scores = toxic_counts * indicates_toxicity(toxic_counts, ordinary_counts)
    for length in _STEM_LENGTHS:
        stems = (
            pc.utf8_slice_codeunits(terms, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        toxic_freq, ordinary_freq = (
            np.bincount(stems, toxic_counts)[stems],
            np.bincount(stems, ordinary_counts)[stems],
        )
        scores = np.maximum(
            scores,
            toxic_freq
            * indicates_toxicity(toxic_freq / 2, ordinary_freq)
            * (toxic_counts > 0),
        )

    vocab = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    toxic_content = _build_dictionary_content(
        vocab[np.argsort(-scores, kind="stable")[: np.count_nonzero(scores)]]
    )
    by_frequency = np.argsort(-ordinary_counts, kind="stable")
    benign = vocab[by_frequency[((scores == 0) & (ordinary_counts > 0))[by_frequency]]]
    is_false_positive = (
        Dictionaries(toxic_content, _build_dictionary_content(benign))
        .hits(benign)
        .any(axis=1)
    )
    return Dictionaries(
        toxic_content,
        _build_dictionary_content(benign)
        + _build_dictionary_content(benign[is_false_positive]),
    )


def _build_dictionary_content(terms: Sequence[bytes]) -> bytes:
    """Pack as many leading terms as fit, in reverse order so that the first get the shortest match offsets."""
    included_terms = (b" ".join(terms) + b" ")[:_DICTIONARY_BYTES].split(b" ")[:-1]
    return b" ".join([b"\n" * 8, *reversed(included_terms), b"\n" * 8])


def _compressed_lengths(terms: Sequence[bytes], content: bytes) -> np.ndarray:
    """Return each term's compressed size in bytes with the given dictionary, minus that of an empty window."""
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=128,
        dict_size=_DICTIONARY_BYTES,
        search_log=5,
        write_content_size=False,
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    lengths = []
    for batch in batched(terms, _COMPRESSION_BATCH_SIZE):
        frames = compressor.multi_compress_to_buffer(
            [b"%b %b %b" % (_PADDING, term, _PADDING) for term in batch]
        )
        lengths += [len(frames[index]) for index in range(len(batch))]
    return np.array(lengths, np.int64) - len(
        compressor.compress(_PADDING + b" " + _PADDING)
    )


def _texts_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for group in pc.unique(batch["group"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["group"], group))
            yield from (
                (group, texts[row_slice])
                for row_slice in chunk_slices(texts, _CHUNK_BYTES)
            )


def _out_of_fold_evidence(
    batches: Iterator[pa.RecordBatch], trials: Sequence[Dictionaries]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's label followed by its features, using the dictionaries trained without its fold."""
    for group, texts in _texts_by_group(batches):
        fold, label = divmod(group, 2)
        yield pa.record_batch(
            {
                "evidence": list(
                    np.insert(trials[fold].evidence(texts), 0, label, axis=1)
                )
            }
        )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression with damped Newton steps and return the weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        predicted = sigmoid(features @ weights)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        weights += 0.5 * np.linalg.solve(
            hessian, features.T @ (labels - predicted) - _L2_PENALTY * weights
        )
    return weights
