"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
_ROW_BATCH_SIZE = 512


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes. Texts are never split, so a slice can be larger."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    yield from _group_slices((np.cumsum(lengths) - lengths) // chunk_bytes)
    # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory while they are idle.
    pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts, treating nulls as empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                yield func(texts[chunk].fill_null(""))

    return F.arrow_udf(apply, return_type)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting ``_ROW_BATCH_SIZE`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_BATCH_SIZE).columns
                )
            )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of about ``CHUNK_BYTES`` bytes."""
    text_indices = [
        index
        for index, field in enumerate(schema)
        if field.type in (pa.string(), pa.binary())
    ]
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += 8 * len(row) + sum(
            [len(row[index] or "") for index in text_indices]
        )
        if buffer_size >= CHUNK_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal ``key_columns``. Keys must not be null."""

    def iter_keyed_chunks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [
                batch[name].to_numpy(zero_copy_only=False) for name in key_columns
            ]
            for group_slice in _group_slices(*columns):
                yield tuple(column[group_slice.start] for column in columns), batch[
                    group_slice
                ]

    for _, group in groupby(iter_keyed_chunks(), itemgetter(0)):
        first, *rest = (chunk for _, chunk in group)
        yield pa.concat_batches([first, *rest]) if rest else first


def _group_slices(*columns: np.ndarray) -> Iterator[slice]:
    if len(columns[0]):
        boundaries = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in columns], axis=0)
            )
            + 1
        )
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *boundaries.tolist(), len(columns[0])])
        )
