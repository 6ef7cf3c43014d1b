"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import batched, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ordermart.llm.batches import chunk_slices, text_bytes

_CHUNK_BYTES = 4 << 20
_REMEMBERED_CHUNKS = 600_000
_ENCODE_BATCH_SIZE = 256

# Lookup table of bytes that cannot start a whitespace character. Non-ASCII whitespace has one of four lead bytes.
_BEGINS_TEXT = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) for each piece.

    Each document is tokenized in full and ``eos_id`` is appended. Special-token strings are encoded as plain text.
    Only documents longer than ``max_length`` are split: the first piece holds the remainder and the rest are full.
    The file at ``tokenizer_path`` only needs to exist on the driver.

    Null or empty text yields one piece containing only ``eos_id``. Document ids may be null, and duplicate rows
    yield duplicate pieces. Other columns are ignored, and empty input produces empty output.
    """
    if max_length < 1:
        raise ValueError("capacity must be at least 1.")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_broadcast.value)
            for row_slice in chunk_slices(batch["text"], _CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                with_eos = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                    len(offsets)
                )
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], *with_eos, max_length
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class CachingEncoder:
    """Tokenizer wrapper that produces the same token ids but caches them per distinct word.

    With a plain byte-level tokenizer, there is always a token boundary before a space or newline that precedes
    non-whitespace, and between an ASCII letter and a following period or comma. Texts are split into chunks at these
    boundaries, and the ids of recent chunks are cached. For other tokenizers, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._cuts_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        # In a byte-level vocabulary, each character of a token represents one byte.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._cuts_words &= vocabulary.keys() >= set(
            pre_tokenizers.ByteLevel.alphabet()
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        data, text_offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            space_positions = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            is_boundary[space_positions] = _BEGINS_TEXT[data[space_positions + 1]]
            before_punctuation = np.flatnonzero(
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        chunks = chunks.dictionary_encode()
        encoded = self._ids_of(chunks.dictionary).take(chunks.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, unique_chunks: pa.Array) -> pa.LargeListArray:
        if (
            len(self._places) > _REMEMBERED_CHUNKS
            or self._ids.nbytes > 64 * _REMEMBERED_CHUNKS
        ):
            self._forget()
        chunks = unique_chunks.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._places.get, chunks, repeat(-1)), np.int64, len(chunks)
        )
        is_word = (
            np.asarray(pc.match_substring_regex(unique_chunks, r"^[ \n]\pL"))
            & self._cuts_words
        )
        id_arrays = [self._ids]
        for mask, encode in (
            (is_word, self._encode_together),
            (~is_word, self._encode_singly),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = len(self._places) + np.arange(
                len(cache_misses)
            )
            self._places.update(
                zip(chunks[cache_misses], cache_indices[cache_misses].tolist())
            )
            id_arrays += map(encode, batched(chunks[cache_misses], _ENCODE_BATCH_SIZE))
        self._ids = pa.concat_arrays(id_arrays)
        return self._ids.take(cache_indices)

    def _encode_singly(self, chunks: Sequence[str]) -> pa.LargeListArray:
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _encode_together(self, words: Sequence[str]) -> pa.LargeListArray:
        """Encode words as one string, which is twice as fast. Their leading whitespace preserves token boundaries."""
        ids = self._encode_singly(["".join(words)]).values
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        word_offsets = np.cumsum([0, *map(len, map(str.encode, words))])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, word_offsets, "right"), ids
        )

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._ids = pa.array([], pa.large_list(pa.uint32()))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(doc_offsets) // max_length)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    offsets = np.concatenate(
        [
            [0],
            doc_offsets[doc_idx + 1]
            - (piece_counts[doc_idx] - 1 - piece_idx) * max_length,
        ]
    )
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": offsets[:-1] - doc_offsets[doc_idx],
            "length": np.diff(offsets),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )
