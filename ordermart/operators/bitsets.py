"""Bitsets over a zero-indexed item catalog, stored as arrays of 64-bit words.

A bitset has a small, fixed size regardless of the input row count, so building one is a regular hash aggregate.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 64
_BATCHES_PER_SUM = 50
_CELLS_IN_MEMORY = 1_000_000


def single_bit(place: Column) -> Column:
    """Return a 64-bit mask with only the bit at index ``place`` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int"))


def bitset_agg(item: str, size: int) -> Column:
    """Aggregate the indices in column ``item`` into a bitset for a catalog of ``size`` items."""
    mask = single_bit(F.col(item) % _WORD_BITS)
    word_masks = [
        F.when(F.floor(F.col(item) / _WORD_BITS) == index, mask).otherwise(0)
        for index in _word_indices(size)
    ]
    return F.array(*map(F.bit_or, word_masks))


def bitset_union_agg(bitset_col: str, size: int) -> Column:
    """Aggregate the bitsets in ``bitset_col`` into their union."""
    return F.array(
        *(F.bit_or(F.col(bitset_col)[index]) for index in _word_indices(size))
    )


def count_cooccurrences(df: DataFrame, bitset_col: str, size: int) -> DataFrame:
    """Count the bitsets that contain both ``item_a`` and ``item_b``, for ``item_a <= item_b``.

    A self-pair counts the bitsets containing that item, and the row with both items null holds the total number
    of bitsets. Bitsets are never exploded into pairs: each task treats its bitsets as a binary matrix X,
    computes ``X.T @ X``, and emits partial counts per item pair.
    """
    counts = df.select(bitset_col).mapInArrow(
        partial(_partial_cooccurrence_counts, size),
        "item_a bigint, item_b bigint, sets bigint",
    )
    return counts.groupBy("item_a", "item_b").agg(F.sum("sets").alias("sets"))


def iter_matrix_blocks(
    bitsets: pa.Array, size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Unpack bitsets into a binary matrix with one column per item, yielding (row offset, block). Runs on executors."""
    words = (
        bitsets.flatten()
        .to_numpy()
        .astype("<i8")
        .reshape(len(bitsets), len(_word_indices(size)))
    )
    for row_offset in range(0, len(words), _block_length(size)):
        block = words[row_offset : row_offset + _block_length(size)].view(np.uint8)
        yield row_offset, np.unpackbits(block, axis=1, bitorder="little")[
            :, :size
        ].astype(np.float32)


def _partial_cooccurrence_counts(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial co-occurrence counts, multiplying in chunks to bound memory use for any catalog size."""
    columns = ["item_a", "item_b", "sets"]
    chunk_size = _block_length(size)
    for batch_group in batched(batches, _BATCHES_PER_SUM):
        for start in range(0, size, chunk_size):
            counts = np.zeros(
                (min(chunk_size, size - start), size - start), dtype=np.int64
            )
            for batch in batch_group:
                for _, block in iter_matrix_blocks(batch.column(0), size):
                    counts += (
                        block[:, start : start + chunk_size].T @ block[:, start:]
                    ).astype(np.int64)
            row_idx, col_idx = np.nonzero(np.triu(counts))
            yield pa.record_batch(
                [row_idx + start, col_idx + start, counts[row_idx, col_idx]], columns
            )
        null_item = pa.nulls(1, pa.int64())
        yield pa.record_batch(
            [null_item, null_item, pa.array([sum(map(len, batch_group))])], columns
        )


def _word_indices(size: int) -> range:
    return range(size // _WORD_BITS + 1)


def _block_length(size: int) -> int:
    return max(1, _CELLS_IN_MEMORY // max(1, size))
