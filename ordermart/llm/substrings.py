"""Remove runs of words that occurred earlier in the corpus, by streaming text through suffix automata.

The corpus is its own reference, and streaming all of it past every shard of itself would take quadratic time.
Hashes therefore narrow down who must meet whom. They decide nothing: every span comes from an automaton.

1. Text whose minimizers occur only once cannot repeat. The rest is cut into short numbered passages.
2. Each window of those names an earlier passage with the same hash. The named passages form the reference.
3. The reference is dealt into shards of bounded size, each with a suffix automaton. The shards in most demand,
   such as boilerplate and much-copied documents, are broadcast, so their many readers stay where they are.
   The reference grows with the corpus, so the other shards are built in the tasks to which their readers are sent.
4. Matching statistics give the maximal spans that reach the length threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.llm.automaton import Automaton
from ordermart.llm.batches import portions, record_batches, row_tuples
from ordermart.llm.minimizers import anchor_windows, rolling_hashes
from ordermart.llm.spans import (
    KEY,
    SPAN_ROWS,
    SPAN_TYPE,
    document_key,
    merged,
    with_spans,
)
from ordermart.llm.tables import stored
from ordermart.llm.words import Words

_PASSAGE_WINDOWS = 256
_SHARD_PASSAGES = 256
_BROADCAST_PASSAGE_BYTES = 16 << 10
_PORTION_BYTES = 4 << 20

_PASSAGE_ROWS = pa.schema(
    {**dict.fromkeys([*KEY, "start"], pa.int64()), "text": pa.string()}
)
_READER_COLUMNS = ("passage", "text", "offset", *KEY, "start")


def remove_repeated_words(
    docs: DataFrame, window: int = 20, broadcast_shards: int = 4
) -> DataFrame:
    """Cut every word that lies in ``window`` consecutive words which also start earlier in the input.

    Earlier means in a document with a smaller id, or further up in the same one. Adds ``removed``, the maximal
    spans (start, end) counted in words, and ``kept_text``, in which the other words keep their white space.
    At most ``broadcast_shards`` automata, over 4 MiB of text each at most, are broadcast; that changes no result.

    A null, empty or short text stays as it is, and texts of any length are compared whole. Null ids come last.
    Rows with the same id and text are one document and all get its result; different texts under one id are
    ordered by their hash. No rows give no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    passages = _repeatable_passages(docs.select(*document_key(), "text"), window)
    requests = _requests(passages, window)
    demand = requests.groupBy(F.col("holder").alias("passage")).count()
    reference = stored(
        passages.join(demand, "passage").select(
            "passage", F.col("text").cast("binary"), "count"
        )
    )

    popular = _most_requested(reference, broadcast_shards * _SHARD_PASSAGES)
    is_popular = F.expr(f"holder IN ({', '.join(map(str, [-1, *popular]))})")

    asked = F.expr(
        "substring_index(substring_index(text, ' ', offset + length), ' ', -length)"
    )
    readers = requests.join(passages, "passage").withColumn(
        "text", asked.cast("binary")
    )
    spans = _match_by_broadcast(readers.where(is_popular), popular, window).union(
        _match_by_shuffle(readers.where(~is_popular), reference, window)
    )
    cut = F.arrow_udf(_without_words, "string")
    return with_spans(docs, spans, "removed").withColumn(
        "kept_text", cut("text", "removed")
    )


def _repeatable_passages(texts: DataFrame, window: int) -> DataFrame:
    """Passages, numbered in corpus order, that hold every window whose core occurs more than once."""
    texts = texts.withColumn("document", F.xxhash64(*KEY))
    anchors = texts.select("document", "text").mapInArrow(
        partial(_anchors, window=window),
        "hash bigint, repeated boolean, document bigint, start int, end int",
    )
    holders = F.count("*").over(Window.partitionBy(F.coalesce("hash", "document")))
    shared = anchors.withColumn("holders", holders).where(
        F.col("repeated") | (F.col("holders") > 1)
    )
    stretches = stored(
        shared.groupBy("document").agg(
            F.collect_set(F.array("start", "end")).alias("stretches")
        )
    )
    passages = (
        texts.join(stretches, "document")
        .select(*KEY, F.col("text").cast("binary"), "stretches")
        .mapInArrow(
            partial(_cut_passages, window=window), from_arrow_schema(_PASSAGE_ROWS)
        )
    )
    return stored(
        passages.distinct()
        .orderBy(*KEY, "start")
        .withColumn("passage", F.monotonically_increasing_id())
    )


def _requests(passages: DataFrame, window: int) -> DataFrame:
    """Which words (``offset``, ``length``) of a ``passage`` must be compared with which earlier ``holder``."""
    windows = passages.select("passage", "text").mapInArrow(
        partial(_windows, window=window),
        "hash bigint, holder bigint, passage bigint, offset int",
    )
    earliest = F.min("passage").over(Window.partitionBy(F.coalesce("hash", "passage")))
    named = windows.withColumn("earliest", earliest).withColumn(
        "holder", F.coalesce("holder", F.nullif("earliest", "passage"))
    )
    reach = F.max("offset") - F.min("offset") + window
    pairs = named.where(F.isnotnull("holder")).groupBy("passage", "holder")
    return stored(pairs.agg(F.min("offset").alias("offset"), reach.alias("length")))


def _most_requested(reference: DataFrame, count: int) -> dict[int, bytes]:
    """The texts of at most ``count`` passages. They are chosen by number first, so that no other text is fetched."""
    small = reference.where(F.octet_length("text") <= _BROADCAST_PASSAGE_BYTES)
    chosen = (
        small.select("passage", "count")
        .orderBy(F.desc("count"), "passage")
        .limit(count)
    )
    return dict(
        reference.join(F.broadcast(chosen), "passage", "left_semi")
        .select("passage", "text")
        .collect()
    )


def _match_by_broadcast(
    readers: DataFrame, reference: dict[int, bytes], window: int
) -> DataFrame:
    shards = [
        tuple(Automaton.of(shard))
        for shard in batched(reference.items(), _SHARD_PASSAGES)
    ]
    shared = readers.sparkSession.sparkContext.broadcast(shards)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = {
            passage: shard
            for shard in map(Automaton._make, shared.value)
            for passage in shard.passages
        }
        spans = (
            span
            for holder, *row in row_tuples(batches)
            for span in _spans(automata[holder], window, *row)
        )
        return record_batches(spans, SPAN_ROWS)

    return readers.select("holder", *_READER_COLUMNS).mapInArrow(match, SPAN_TYPE)


def _match_by_shuffle(
    readers: DataFrame, reference: DataFrame, window: int
) -> DataFrame:
    """Sorting puts each shard's reference before its readers, so a task holds one automaton at a time."""
    shards = max(1, math.ceil(reference.count() / _SHARD_PASSAGES))
    holders = reference.select("passage", "text", F.col("passage").alias("holder"))
    rows = holders.unionByName(readers, allowMissingColumns=True).select(
        F.pmod(F.xxhash64("holder"), shards).alias("shard"),
        F.isnotnull("offset").alias("reads"),
        *_READER_COLUMNS,
    )

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, reads), group in groupby(row_tuples(batches), itemgetter(0, 1)):
            if not reads:
                automaton = Automaton.of(row[2:4] for row in group)
                continue
            for row in group:
                yield from _spans(automaton, window, *row[2:])

    ordered = rows.repartition("shard").sortWithinPartitions("shard", "reads")
    return ordered.mapInArrow(
        lambda batches: record_batches(spans(batches), SPAN_ROWS), SPAN_TYPE
    )


def _spans(
    automaton: Automaton,
    window: int,
    passage: int,
    text: bytes,
    offset: int,
    doc_id: int,
    text_hash: int,
    start: int,
) -> Iterator[tuple]:
    """The matches of at least ``window`` words that the next word does not prolong."""
    lengths = automaton.matching_statistics(text.split(), passage, offset)
    for end, (length, following) in enumerate(
        zip(lengths, [*lengths[1:], 0]), start + offset + 1
    ):
        if following <= length >= window:
            yield doc_id, text_hash, end - length, end


def _anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """A row per anchor. Only the first of equal cores in a portion bears its hash, so that no hash is hot."""
    core = math.ceil(window / 3)
    for batch in batches:
        for portion in portions(batch["text"], _PORTION_BYTES):
            documents, distinct = np.unique(
                batch["document"][portion].to_numpy(), return_index=True
            )
            words = Words.of(batch["text"][portion].take(distinct))
            hashes = rolling_hashes(_word_hashes(words), core)
            bounds = words.bounds()
            owners, anchors, starts, ends = anchor_windows(hashes, bounds, window, core)
            firsts, is_later = _first_occurrences(hashes[anchors])
            yield pa.record_batch(
                {
                    "hash": pa.array(hashes[anchors].view(np.int64), mask=is_later),
                    "repeated": np.bincount(firsts)[firsts] > 1,
                    "document": documents[owners],
                    "start": (starts - bounds[owners]).astype(np.int32),
                    "end": (ends - bounds[owners]).astype(np.int32),
                }
            )


def _cut_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    def passages() -> Iterator[tuple]:
        for doc_id, text_hash, text, stretches in row_tuples(batches):
            words = text.split()
            for first, end in merged(stretches):
                for start in range(first, end - window + 1, _PASSAGE_WINDOWS):
                    stop = min(end, start + _PASSAGE_WINDOWS + window - 1)
                    yield doc_id, text_hash, start, b" ".join(words[start:stop])

    return record_batches(passages(), _PASSAGE_ROWS)


def _windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """A row per window, with an earlier holder if its own portion has one, and otherwise with its hash."""
    for batch in batches:
        for portion in portions(batch["text"], _PORTION_BYTES):
            rows = batch[portion].sort_by("passage")
            words = Words.of(rows["text"])
            offsets = np.arange(len(words.ids)) - words.bounds()[words.owners]
            starts = np.flatnonzero(offsets + window <= words.counts[words.owners])
            hashes = rolling_hashes(_word_hashes(words), window)[starts]
            passages = rows["passage"].to_numpy()[words.owners[starts]]
            firsts, is_later = _first_occurrences(hashes)
            yield pa.record_batch(
                {
                    "hash": pa.array(hashes.view(np.int64), mask=is_later),
                    "holder": pa.array(passages[firsts], mask=~is_later),
                    "passage": passages,
                    "offset": offsets[starts].astype(np.int32),
                }
            )


def _word_hashes(words: Words) -> np.ndarray:
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.ids]


def _first_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the index at which it first occurs, and whether that is an earlier one."""
    _, firsts, inverse = np.unique(values, return_index=True, return_inverse=True)
    return firsts[inverse], firsts[inverse] < np.arange(len(values))


def _without_words(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each span goes with the white space after it."""
    is_cut = pc.greater(pc.list_value_length(removed), 0)
    kept = []
    for text, spans in zip(texts.filter(is_cut), removed.filter(is_cut).to_pylist()):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        in_word = np.concatenate(
            [[False], (data != 0x20) & ((data < 0x09) | (data > 0x0D))]
        )
        word_starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(data))
        edges = [
            0,
            *word_starts[[edge for span in spans for edge in span.values()]],
            len(data),
        ]
        kept.append(b"".join(data[start:end] for start, end in batched(edges, 2)))
    return pc.replace_with_mask(texts, is_cut, pa.array(kept, texts.type))
