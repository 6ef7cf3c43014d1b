"""Plan sequence packing from a histogram of piece lengths.

Runtime and plan size depend on the capacity, not on the number of pieces: a pattern that fills a sequence is
repeated until one of its lengths is exhausted.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import itemgetter

import numpy as np

# (piece counts by length in one sequence, number of sequences that use this pattern)
Pattern = tuple[Counter[int], int]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack all pieces, trying exact fills longest first and falling back to best fit."""
    inventory = _PieceInventory(counts, capacity)
    patterns = []
    residuals = {}
    for length in sorted(counts, reverse=True):
        while inventory.counts[length]:
            if lengths := inventory.exact_fill(length):
                patterns.append((lengths, inventory.consume(lengths)))
            else:
                residuals[length] = inventory.consume(Counter([length]))
    return patterns + best_fit(residuals, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack pieces with best-fit decreasing, processing sequences with the same pattern as a group."""
    by_gap: list[tuple[int, Counter[int], int]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(by_gap, length, key=itemgetter(0))
            gap, lengths, num_sequences = (
                by_gap.pop(index)
                if index < len(by_gap)
                else (capacity, Counter(), remaining)
            )
            per_seq = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_seq)
            remaining -= num_filled * per_seq
            insort(
                by_gap,
                (
                    gap - per_seq * length,
                    lengths + Counter({length: per_seq}),
                    num_filled,
                ),
                key=itemgetter(0),
            )
            if lengths and num_filled < num_sequences:
                insort(
                    by_gap,
                    (gap, lengths, num_sequences - num_filled),
                    key=itemgetter(0),
                )
    return [(lengths, num_sequences) for _, lengths, num_sequences in by_gap]


class _PieceInventory:
    """Pieces left to pack, with a subset-sum table counting the combinations of 1, 2 or 3 lengths for each total."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in counts:
            for num_pieces in (1, 2, 3):
                self._ways[num_pieces, length:] += self._ways[num_pieces - 1, :-length]

    def exact_fill(self, length: int) -> Counter[int] | None:
        """Return lengths, including ``length``, that fill a sequence exactly, or None if no fill is found.

        Long pieces are added greedily until at most three more can fill the remaining gap.
        """
        available = self.counts.copy()
        selected = Counter()
        gap = self.capacity
        while True:
            count = max(1, min(int(available[length]), gap // length - 3))
            available[length] -= count
            selected[length] += count
            gap -= count * length
            for num_pieces in range(4):
                if (
                    complement := self._complement(gap, num_pieces, available)
                ) is not None:
                    return selected + Counter(complement)
            candidates = np.flatnonzero(available[: gap // 2 + 1])
            if not len(candidates):
                return None
            length = int(candidates[-1])

    def consume(self, lengths: Counter[int]) -> int:
        """Remove ``lengths`` from the inventory as many times as possible and return the repeat count."""
        repeats = int(
            min(self.counts[length] // count for length, count in lengths.items())
        )
        for length, count in lengths.items():
            self.counts[length] -= repeats * count
            if not self.counts[length]:
                for num_pieces in (3, 2, 1):
                    self._ways[num_pieces, length:] -= self._ways[
                        num_pieces - 1, :-length
                    ]
        return repeats

    def _complement(
        self, gap: int, num_pieces: int, available: np.ndarray
    ) -> list[int] | None:
        """Return ``num_pieces`` available lengths that sum to ``gap``, or None if there are none.

        Near-equal lengths are preferred, which saves short pieces for small gaps.
        """
        if not self._ways[num_pieces, gap]:
            return None
        if num_pieces <= 1:
            return [gap] * num_pieces if not num_pieces or available[gap] else None
        shortest = np.arange(gap // num_pieces, 0, -1)
        for length in shortest[
            (available[shortest] > 0) & (self._ways[num_pieces - 1, gap - shortest] > 0)
        ].tolist():
            available[length] -= 1
            rest = self._complement(gap - length, num_pieces - 1, available)
            available[length] += 1
            if rest is not None:
                return [length, *rest]
        return None
