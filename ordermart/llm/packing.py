"""Pack pieces into as few fixed-size sequences as possible, with one plan for the whole corpus.

Pieces of equal length are interchangeable, so the plan is built from the length histogram, which has at most
``capacity`` entries. Each piece is then assigned a slot by its index among the pieces of the same length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.complements import Pattern, plan_sequences
from ordermart.llm.tables import stored
from ordermart.settings import SHUFFLE_PARTITIONS

_SALT_BUCKETS_PER_TASK = 8


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows contiguously into sequences by their ``length``, adding a zero-based ``sequence_id`` and ``offset``.

    Duplicate rows are separate pieces, and slot assignment among pieces of equal length is unspecified.
    A row whose length is null, below 1 or above ``capacity`` gets nulls. Empty input returns an empty DataFrame.
    """
    size = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("bigint")
    )
    rows = stored(
        pieces.select(
            F.struct("*").alias("piece"),
            size.alias("size"),
            F.monotonically_increasing_id().alias("turn"),
        )
    )
    histogram = dict(rows.groupBy("size").count().collect())
    patterns = plan_sequences(
        {size: count for size, count in histogram.items() if size}, capacity
    )
    slots = _build_lookup_table(
        pieces,
        _iter_pattern_slots(patterns),
        "size",
        "first",
        "stop",
        "each",
        "sequence",
        "place",
    )
    numbered = _with_index_per_size(rows, histogram).select(
        "piece", F.col("size").alias("length"), "number"
    )
    assigned = numbered.join(
        slots, F.expr("length = size AND first <= number AND number < stop"), "left"
    )
    piece = F.col("piece").withField(
        "sequence_id", F.expr("sequence + (number - first) DIV each")
    )
    piece = piece.withField("offset", F.expr("place + (number - first) % each * size"))
    return assigned.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its pieces' ``ids`` concatenated in order and their ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _with_index_per_size(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add ``number``, each row's zero-based index among the rows of the same size.

    To avoid skew, frequent sizes are salted into enough buckets to keep each well below a task's share of the rows.
    """
    rows_per_bucket = sum(histogram.values()) / (
        _SALT_BUCKETS_PER_TASK * SHUFFLE_PARTITIONS.of(df)
    )
    bucket_counts = (
        (size, math.ceil(count / rows_per_bucket)) for size, count in histogram.items()
    )
    salted = df.join(_build_lookup_table(df, bucket_counts, "size", "hands"), "size")
    salted = salted.withColumn("hand", F.pmod(F.xxhash64("turn"), F.col("hands")))
    offsets, running_counts = [], Counter()
    for size, salt, count in sorted(salted.groupBy("size", "hand").count().collect()):
        offsets.append((size, salt, running_counts[size]))
        running_counts[size] += count
    index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("size", "hand").orderBy("turn"))
        - 1
    )
    salted = salted.join(
        _build_lookup_table(df, offsets, "size", "hand", "before"), ["size", "hand"]
    )
    return salted.withColumn("number", index)


def _build_lookup_table(
    df: DataFrame, rows: Iterable[tuple[int, ...]], *column_names: str
) -> DataFrame:
    """Build a broadcast table of integers. All such tables here are bounded by the capacity and the number of tasks."""
    columns = np.array(list(rows), np.int64).reshape(-1, len(column_names)).T
    return F.broadcast(
        df.sparkSession.createDataFrame(pa.table(dict(zip(column_names, columns))))
    )


def _iter_pattern_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield (length, start index, stop index, pieces per sequence, first sequence, offset) per pattern and length."""
    assigned, sequence_id = Counter(), 0
    for length_counts, num_sequences in patterns:
        offset = 0
        for length, count in sorted(length_counts.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + count * num_sequences, count, sequence_id, offset
            assigned[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
