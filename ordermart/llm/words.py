"""Split text into words (delimited by ASCII whitespace) and terms (normalised words)."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def normalise_terms(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.ascii_trim(words, string.punctuation))


class EncodedWords(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded."""

    vocabulary: pa.Array
    ids: np.ndarray
    """The vocabulary index of each word."""
    owners: np.ndarray
    """The index of the text that each word belongs to."""
    counts: np.ndarray
    """The word count of each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.not_equal(words, "")
        encoded = words.filter(is_non_empty).dictionary_encode()
        doc_idx = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            doc_idx,
            np.bincount(doc_idx, minlength=len(texts)),
        )

    def bounds(self) -> np.ndarray:
        """Return the offset of each text's first word, followed by the total word count."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    def terms(self) -> EncodedWords:
        """Return a copy with the words normalised to terms."""
        encoded = normalise_terms(self.vocabulary).dictionary_encode()
        return self._replace(
            vocabulary=encoded.dictionary, ids=encoded.indices.to_numpy()[self.ids]
        )

    def totals(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return np.bincount(
            self.owners, np.asarray(values)[self.ids], len(self.counts)
        ).astype(np.int64)

    def text_frequencies(self) -> np.ndarray:
        """Return the document frequency of each vocabulary entry."""
        vocab_size = len(self.vocabulary)
        return np.bincount(
            pd.unique(self.owners * vocab_size + self.ids) % max(vocab_size, 1),
            minlength=vocab_size,
        )
