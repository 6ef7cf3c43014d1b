"""Front-code sorted runs of suffixes and merge them with a loser tree that tracks longest common prefixes (LCPs).

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# (suffix, left context, location). The location holds the document key, the byte position and the target range.
Entry = tuple[bytes, bytes, Sequence[int]]

_EXHAUSTED = (-1, None)
_HEADER_FIELDS = 7


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the length of the common prefix. The first ``known`` bytes are assumed to match and are skipped."""
    end = min(len(one), len(other))
    if known == end or one[known] != other[known]:
        return known
    # Most strings differ within a few bytes, and the rest tend to match to the end.
    for stop in (min(known + 16, end), end):
        left, right = one[known:stop], other[known:stop]
        if left != right:
            return (
                stop
                - ((int.from_bytes(left) ^ int.from_bytes(right)).bit_length() + 7) // 8
            )
        known = stop
    return end


def encode_run(entries: Sequence[Entry]) -> tuple[bytes, bytes]:
    """Encode sorted entries as a compressed header and body, omitting each suffix's LCP with the previous one."""
    header, body, previous = [], [], b""
    for suffix, left_context, location in entries:
        lcp = common_prefix(previous, suffix)
        header.append((lcp, len(left_context), len(suffix) - lcp, *location))
        body += left_context, suffix[lcp:]
        previous = suffix
    compress = zstandard.ZstdCompressor(level=1).compress
    return compress(np.array(header, "<i8").T.tobytes()), compress(b"".join(body))


def decode_run(header: bytes, body: bytes) -> Iterator[tuple[int, Entry]]:
    """Decode a run into (lcp, entry) pairs, where lcp is the prefix length shared with the previous suffix."""
    fields = np.frombuffer(zstandard.decompress(header), "<i8").reshape(
        _HEADER_FIELDS, -1
    )
    body = zstandard.decompress(body)
    suffix = b""
    end = 0
    for lcp, context_length, tail_length, *location in fields.T.tolist():
        start = end
        tail_start = end + context_length
        end = end + context_length + tail_length
        suffix = suffix[:lcp] + body[tail_start:end]
        yield lcp, (suffix, body[start:tail_start], location)


def merge_runs(
    runs: Sequence[Iterator[tuple[int, Entry]]],
) -> Iterator[tuple[int, Entry]]:
    """Merge decoded runs into a single sorted run of (lcp, entry) pairs.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner. The LCPs of a new
    entry and of the losers on its path to the root are all relative to the last emitted suffix. The entry with the
    longer LCP is smaller, so no bytes need to be read. On a tie, comparison starts after the known prefix.
    """
    heads: list[Entry | None] = [None] * len(runs)
    losers: list[int | None] = [None] * len(runs)
    loser_lcps = [0] * len(runs)

    def advance_run(run: int) -> tuple[int, int] | None:
        """Move the run's next suffix up the tree. During initialization, stop at the first empty node."""
        lcp, heads[run] = next(runs[run], _EXHAUSTED)
        node = len(runs) + run
        while node := node >> 1:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                return None
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                current = heads[run][0]
                other = heads[other_run][0]
                pair_lcp = loser_lcps[node] = common_prefix(current, other, lcp)
                if other[pair_lcp : pair_lcp + 1] < current[pair_lcp : pair_lcp + 1]:
                    losers[node], run = run, other_run
        return run, lcp

    winner, lcp = [advance_run(run) for run in range(len(runs))][-1]
    while lcp >= 0:
        yield lcp, heads[winner]
        winner, lcp = advance_run(winner)
