"""Remove byte strings that occur more than once, by sorting the suffixes of the whole corpus.

The suffix array is sparse. Windows that share a minimizer form a bundle, and one suffix, starting at the core
that they all contain, stands for them: it reaches to the end of the last window and carries the bytes back to
the start of the first. Equal windows have equal cores, so the result is that of the full array.

1. A bounded sample gives the splitters of the sort, and the cores that are too frequent for one range.
2. Each task sorts its suffixes and sends every range a front-coded run. Exact repeats are settled on the spot and
   travel once. Bundles with a crowded core are halved until their longer cores spread over the ranges.
3. Each range merges its runs in a loser tree, which also yields the common prefix of neighbours. With millions of
   ranges a run would hold a single suffix, so the exchange has as many levels as keep the runs long: a run is sent
   towards a group of ranges, merged there with others, rid of exact repeats again, and cut for narrower groups.
4. Two suffixes whose common prefix and common lead add up to a window mark a repeat in both documents.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain, groupby
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.llm.batches import portions, record_batches, row_tuples, text_bytes
from ordermart.llm.minimizers import anchor_windows, rolling_hashes
from ordermart.llm.spans import SPAN_ROWS, SPAN_TYPE, document_key, merged, with_spans
from ordermart.llm.suffix_runs import (
    Entry,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from ordermart.settings import SHUFFLE_PARTITIONS

_CORE_BYTES = 24
_HASHED_AT_ONCE = 128 << 10
_RUN_BYTES = 14 << 20
_RANGE_BYTES = 8 << 20
_RANGES_PER_TASK = 2
_FAN_OUT = 4096
# These two bound the sample, and with it the splitters and crowded cores that every task gets.
_MAX_SPLITTERS = 4096
_SAMPLED_BYTES_PER_SPLITTER = 8 << 10

_RUN_ROWS = pa.schema(
    {
        "range": pa.int32(),
        "header": pa.binary(),
        "body": pa.binary(),
        "settled": pa.binary(),
    }
)

# A suffix and its lead, then the size of the block of window starts that share the suffix's first bytes as their
# core. The last start of the block is the suffix's own.
Bundle = tuple[bytes, bytes, int]


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, fan_out: int = _FAN_OUT
) -> DataFrame:
    """Cut every byte that lies in ``window`` consecutive UTF-8 bytes which also start anywhere else in the input.

    All occurrences go, also overlapping ones within one document; no match crosses the end of a document. Adds
    ``removed``, the maximal spans (start, end) counted in bytes, and ``kept_bytes``, which is binary because a
    span may end inside a character. No sorted batch is cut into more than ``fan_out`` runs; that changes no result.
    ``docs`` is read several times and must give its rows in the same order each time, so pass a table or a checkpoint.

    A null text counts as empty, and texts of any length are compared whole. Ids play no part: they may be null
    or repeated, and a repeated row is a second occurrence. No rows give no rows.
    """
    if window < 1 or fan_out < 2:
        raise ValueError("window must be at least 1, and fan_out at least 2.")
    texts = docs.select(*document_key(), F.col("text").cast("binary")).where(
        F.octet_length("text") >= window
    )
    layout = replace(_sampled_layout(texts, window), fan_out=fan_out)

    def exchanged(runs: DataFrame) -> DataFrame:
        return runs.repartitionById(
            SHUFFLE_PARTITIONS.of(docs), "range"
        ).sortWithinPartitions("range")

    runs = texts.mapInArrow(
        partial(_sorted_runs, layout=layout), from_arrow_schema(_RUN_ROWS)
    )
    for width in layout.widths()[1:]:
        runs = exchanged(runs).mapInArrow(
            partial(_relayed_runs, width=width), runs.schema
        )
    spans = exchanged(runs).mapInArrow(
        partial(_merged_ranges, layout=layout), SPAN_TYPE
    )
    cut = F.arrow_udf(_without_bytes, "binary")
    data = F.coalesce("text", F.lit("")).cast("binary")
    return with_spans(docs, spans, "removed").withColumn(
        "kept_bytes", cut(data, "removed")
    )


@dataclass(frozen=True)
class Layout:
    """How windows are bundled and where their suffixes go. It steers the load, never the result."""

    window: int
    core: int
    crowded: frozenset[bytes] = frozenset()
    splitters: tuple[bytes, ...] = ()
    folds: int = 1
    """Into how many ranges the cores between two splitters are dealt by hash, for corpora that need more."""
    fan_out: int = _FAN_OUT

    def bundles(self, texts: pa.Array) -> Iterator[tuple[Bundle, int, int]]:
        """Every bundle with the index of its text and the position of its suffix there."""
        block = self.window - self.core + 1
        for portion in portions(texts, _HASHED_AT_ONCE):
            data, bounds = text_bytes(texts[portion])
            for offset in range(0, len(data) - self.window + 1, 2 * _HASHED_AT_ONCE):
                part = data[offset : offset + 2 * _HASHED_AT_ONCE + self.window - 1]
                hashes = rolling_hashes(part.astype(np.uint32), self.core)
                found = anchor_windows(hashes, bounds - offset, self.window, self.core)
                positions, part = (
                    offset + found.anchors - bounds[found.owners],
                    part.tobytes(),
                )
                for owner, anchor, start, end, position in zip(
                    *(column.tolist() for column in (*found, positions))
                ):
                    yield (
                        part[anchor:end],
                        part[start:anchor],
                        block,
                    ), portion.start + owner, position

    def core_of(self, bundle: Bundle) -> bytes:
        return bundle[0][: self.window - bundle[2] + 1]

    def refined(
        self, bundle: Bundle, position: int = 0
    ) -> Iterator[tuple[Bundle, int]]:
        """Halve the block while its core is crowded. That goes by content, so equal windows stay together."""
        suffix, lead, block = bundle
        if block == 1 or self.core_of(bundle) not in self.crowded:
            yield bundle, position
            return
        late, text = block // 2, lead + suffix
        first_late = len(lead) - late + 1
        last = len(text) - self.window
        if first_late <= last:
            yield from self.refined(
                (suffix, lead[max(first_late, 0) :], late), position
            )
        if first_late > 0:
            start = first_late - 1
            early = (
                text[start : min(start, last) + self.window],
                text[:start],
                block - late,
            )
            yield from self.refined(early, position - late)

    def range_of(self, bundle: Bundle) -> int:
        core = self.core_of(bundle)
        return (
            bisect_right(self.splitters, core) * self.folds
            + zlib.crc32(core) % self.folds
        )

    def widths(self) -> list[int]:
        """How many ranges a run covers at each level of the exchange, down to 1."""
        ranges = (len(self.splitters) + 1) * self.folds
        levels = next(level for level in range(1, 64) if self.fan_out**level >= ranges)
        fan_out = min(self.fan_out, math.ceil(ranges ** (1 / levels)))
        return [fan_out**level for level in reversed(range(levels))]


def _sampled_layout(texts: DataFrame, window: int) -> Layout:
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    ranges = max(
        _RANGES_PER_TASK * SHUFFLE_PARTITIONS.of(texts), math.ceil(total / _RANGE_BYTES)
    )
    folds = math.ceil(ranges / _MAX_SPLITTERS)
    ranges, excerpt = math.ceil(ranges / folds), 8 * window
    sampled_bytes = ranges * _SAMPLED_BYTES_PER_SPLITTER
    excerpts = (
        texts.select(
            "text",
            F.explode(
                F.sequence(F.lit(1), F.octet_length("text"), F.lit(excerpt))
            ).alias("start"),
        )
        .sample(min(0.25, sampled_bytes / total), seed=0)
        .select(F.substring("text", F.col("start"), excerpt))
        .limit(2 * sampled_bytes // window)
    )
    layout = Layout(window, min(_CORE_BYTES, math.ceil(window / 2)), folds=folds)
    sample = {
        bundle
        for bundle, _, _ in layout.bundles(excerpts.toArrow()[0].combine_chunks())
    }
    fair_share = max(8, len(sample) // ranges)
    while True:
        counts = Counter(map(layout.core_of, sample))
        if not (
            crowded := {core for core, count in counts.items() if count > fair_share}
        ):
            break
        layout = replace(layout, crowded=layout.crowded | crowded)
        sample = {part for bundle in sample for part, _ in layout.refined(bundle)}
    cores = sorted(counts.elements())
    return replace(
        layout,
        splitters=tuple(
            cores[len(cores) * cut // ranges] for cut in range(1, ranges) if cores
        ),
    )


def _sorted_runs(
    batches: Iterator[pa.RecordBatch], layout: Layout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for portion in portions(batch["text"], _RUN_BYTES):
            rows = batch[portion]
            keys = list(row_tuples([rows.drop_columns("text")]))
            found = (
                (bundle, (*keys[owner], position))
                for bundle, owner, position in layout.bundles(rows["text"])
            )
            # A very long or very monotonous text has more bundles than one run may hold.
            for bundles in batched(
                found, 4 * _RUN_BYTES // max(layout.window, 256) + 1
            ):
                yield from record_batches(_runs_by_range(bundles, layout), _RUN_ROWS)


class _Repeats:
    """The spans of suffixes that were seen more than once with the same lead, and so need no further comparing."""

    def __init__(self) -> None:
        self._spans = defaultdict(set)

    def distinct(
        self, placed: Iterable[tuple[tuple, tuple]]
    ) -> Iterable[tuple[tuple, tuple]]:
        """The first place of each key, in order. A key begins with a suffix and its lead."""
        places = {}
        for key, place in placed:
            if (first := places.setdefault(key, place)) is not place:
                for doc_id, text_hash, position in (first, place):
                    self._spans[doc_id, text_hash].add(
                        (position - len(key[1]), position + len(key[0]))
                    )
        return places.items()

    def spans(self) -> np.ndarray:
        rows = [
            (*key, *span)
            for key, spans in self._spans.items()
            for span in merged(spans)
        ]
        return np.array(rows, "<i8").reshape(-1, len(SPAN_ROWS))


def _runs_by_range(
    bundles: Iterable[tuple[Bundle, tuple]], layout: Layout
) -> Iterator[tuple]:
    repeats = _Repeats()
    parts = (
        (part, (doc_id, text_hash, moved))
        for bundle, (doc_id, text_hash, position) in repeats.distinct(bundles)
        for part, moved in layout.refined(bundle, position)
    )
    entries = [
        (part[0], part[1], (*place, layout.range_of(part)))
        for part, place in repeats.distinct(parts)
    ]
    entries.sort(key=itemgetter(0))
    return _dealt(entries, repeats.spans(), layout.widths()[0])


def _dealt(entries: list[Entry], settled: np.ndarray, width: int) -> Iterator[tuple]:
    """Of sorted entries, a run for every ``width`` ranges. It goes to any one of them, with a share of ``settled``."""
    runs = defaultdict(list)
    for entry in entries:
        runs[entry[2][-1] // width].append(entry)
    for share, (number, run) in enumerate(runs.items()):
        header, body = encode_run(run)
        yield number * width + zlib.crc32(header) % width, header, body, settled[
            share :: len(runs)
        ].tobytes()


def _received(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Iterator[tuple[int, Entry]], np.ndarray]]:
    """Each range's merged runs and settled spans. Neither depends on the order of arrival, so a rerun task agrees."""
    for _, rows in groupby(row_tuples(batches), itemgetter(0)):
        _, headers, bodies, settled = zip(*sorted(rows))
        known = np.frombuffer(b"".join(settled), "<i8").reshape(-1, len(SPAN_ROWS))
        yield merge_runs(list(map(decode_run, headers, bodies))), known


def _relayed_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for suffixes, settled in _received(batches):
        repeats = _Repeats()
        placed = (
            ((suffix, lead, goal), place)
            for _, (suffix, lead, (*place, goal)) in suffixes
        )
        entries = [
            (suffix, lead, (*place, goal))
            for (suffix, lead, goal), place in repeats.distinct(placed)
        ]
        yield from record_batches(
            _dealt(entries, np.vstack([settled, repeats.spans()]), width), _RUN_ROWS
        )


def _merged_ranges(
    batches: Iterator[pa.RecordBatch], layout: Layout
) -> Iterator[pa.RecordBatch]:
    for suffixes, settled in _received(batches):
        yield from record_batches(
            chain(settled.tolist(), _repeated_spans(suffixes, layout)), SPAN_ROWS
        )


@dataclass(slots=True)
class _Member:
    """A suffix within a cluster, with the extent of its repeats so far."""

    backwards: bytes
    place: list[int]
    before: int = 0
    after: int = 0


def _repeated_spans(
    suffixes: Iterator[tuple[int, Entry]], layout: Layout
) -> Iterator[tuple]:
    """Walk the tree of common prefixes bottom up, joining the clusters of suffixes that agree the longest first."""
    waiting, cluster = [], []
    for shared, (_, lead, place) in chain(suffixes, [(0, (b"", b"", None))]):
        while waiting and waiting[-1][0] >= shared:
            cluster = _joined(cluster, *waiting.pop(), layout.window)
        if shared >= layout.core:
            waiting.append((shared, cluster))
        elif len(cluster) > 1:
            for member in filter(attrgetter("after"), cluster):
                doc_id, text_hash, position, _ = member.place
                yield doc_id, text_hash, position - member.before, position + member.after
        cluster = [_Member(lead[::-1], place)]


def _joined(
    cluster: list[_Member], shared: int, other: list[_Member], window: int
) -> list[_Member]:
    """Put the smaller cluster into the larger, both ordered by their leads read backwards.

    Only neighbours in that order need comparing. A member further away agrees at least as far with the one in
    between, in both directions, and has been marked by that.
    """
    small, large = sorted((cluster, other), key=len)
    for member in small:
        index = bisect_left(large, member.backwards, key=attrgetter("backwards"))
        for neighbour in large[max(index - 1, 0) : index + 1]:
            before = common_prefix(member.backwards, neighbour.backwards)
            if before + shared >= window:
                for marked in (member, neighbour):
                    marked.before, marked.after = max(marked.before, before), max(
                        marked.after, shared
                    )
        large.insert(index, member)
    return large


def _without_bytes(texts: pa.Array, removed: pa.Array) -> pa.Array:
    is_cut = pc.greater(pc.list_value_length(removed), 0)
    kept = []
    for data, spans in zip(
        texts.filter(is_cut).to_pylist(), removed.filter(is_cut).to_pylist()
    ):
        edges = [0, *(edge for span in spans for edge in span.values()), len(data)]
        kept.append(b"".join(data[start:end] for start, end in batched(edges, 2)))
    return pc.replace_with_mask(texts, is_cut, pa.array(kept, texts.type))
