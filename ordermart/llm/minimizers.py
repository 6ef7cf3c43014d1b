"""Select a minimizer for every window of a text by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's minimizer is its k-gram with the smallest hash, the leftmost on a tie, and its anchor is the start of that
k-gram. Identical windows have the same minimizer at the same offset, and adjacent windows usually share an anchor.
Comparing texts only at their anchors therefore finds every repeated window.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# 2**64 divided by the golden ratio, the usual multiplier for hashing.
_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are offsets into the concatenated texts."""

    owners: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    """Start offset of the run's first window."""
    ends: np.ndarray
    """End offset of the run's last window."""


def rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` symbols. Symbols must be unsigned 32-bit or 64-bit integers."""
    bits = 8 * symbols.itemsize
    multiplier = symbols.dtype.type(_MULTIPLIER >> (64 - bits))

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * multiplier
        combined += right
        combined ^= combined >> bits // 2
        combined *= multiplier
        return combined

    return _sliding_reduce(symbols, length, combine_hashes)


def anchor_windows(
    kgram_hashes: np.ndarray, text_offsets: np.ndarray, window: int, kgram_length: int
) -> AnchorRuns:
    """Group windows by anchor, dropping those that cross a text boundary in ``text_offsets``."""
    sort_keys = kgram_hashes.astype(np.uint64) << 32
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    min_keys = _sliding_reduce(sort_keys, window - kgram_length + 1, np.minimum)
    text_boundaries = np.clip(
        np.concatenate([text_offsets, text_offsets - window + 1]), 0, len(min_keys)
    )
    run_boundaries = np.union1d(
        np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1, text_boundaries
    )
    starts = run_boundaries[:-1]
    ends = run_boundaries[1:] + window - 1
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    in_bounds = ends <= text_offsets[text_indices + 1]
    anchors = (min_keys[starts] & 0xFFFFFFFF).astype(np.int64)
    return AnchorRuns(
        text_indices[in_bounds], anchors[in_bounds], starts[in_bounds], ends[in_bounds]
    )


def _sliding_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by repeated doubling. The last step's halves may overlap."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
