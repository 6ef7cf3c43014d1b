"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated first, then split into three segments. The pigeonhole principle bounds the number of
differing bits in some of those segments, so decoding them to nearby Golay codewords yields join keys for candidate
pairs. Each candidate pair is then verified by its Hamming distance.

A large bucket of near-duplicates would make that self-join quadratic. Its members are linked through midpoint
fingerprints instead, which produces the same connected components with a linear number of edges.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import golay
from ordermart.llm.batches import make_text_udf
from ordermart.llm.spans import DOC_KEY, document_key
from ordermart.llm.tables import temp_column_name, stored
from ordermart.operators.components import connected_components

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_MAX_DISTANCE = 4
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and ``component_id`` for every input row.

    The fingerprint is the bitwise majority of the XXH64 hashes of all shingles of ``shingle_words`` words, after
    ASCII lowercasing. Fingerprints within Hamming distance ``max_distance`` (at most 4) are linked, and
    ``component_id`` is the smallest id in the connected component. Buckets larger than ``bucket_size`` skip the
    pairwise join; this does not affect the result.

    Texts are never truncated. A text with too few words forms a single shingle; a null or blank text has
    fingerprint 0 and is linked like any other. Duplicate rows are preserved. Rows with a null id are also linked,
    and ``component_id`` is null only if every id in the group is null. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    fingerprints, groups = _group_by_fingerprint(
        docs, shingle_words, max_distance, bucket_size
    )
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 64,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the ``near_duplicate_groups``, with all its columns."""
    _, groups = _group_by_fingerprint(docs, shingle_words, max_distance, bucket_size)
    # Plain key columns let the join reuse the deduplication shuffle, so the texts are shuffled only once.
    key_cols = [temp_column_name(name) for name in DOC_KEY]
    deduped = docs.withColumns(dict(zip(key_cols, document_key()))).dropDuplicates(
        key_cols
    )
    return deduped.join(
        groups.filter("leads").select("first.*").toDF(*key_cols), key_cols, "left_semi"
    ).drop(*key_cols)


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits."""
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {_MAX_DISTANCE}.")
    error_table = golay.build_error_table()

    @F.arrow_udf("array<bigint>")
    def compute_keys(fingerprints: pa.Array) -> pa.Array:
        keys = bucket_keys(fingerprints.to_numpy(), max_distance, error_table)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    entries = stored(
        distinct_fingerprints.select(
            "fingerprint",
            F.explode(F.array_distinct(compute_keys("fingerprint"))).alias("key"),
        )
    )
    bucket_counts = stored(entries.groupBy("key").count().filter(F.col("count") > 1))
    collisions = stored(entries.join(bucket_counts, "key"))
    is_oversized = F.col("count") > bucket_size

    small_buckets = collisions.filter(~is_oversized).select("key", "fingerprint")
    pairs = (
        small_buckets.toDF("key", "a")
        .join(small_buckets.toDF("key", "b"), "key")
        .filter(F.col("a") < F.col("b"))
        .select("a", "b")
    )
    oversized_members = collisions.filter(is_oversized).select("fingerprint").distinct()
    candidates = pairs.union(_link_via_midpoints(oversized_members, max_distance))
    return candidates.filter(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    )


def bucket_keys(
    fingerprints: np.ndarray, max_distance: int, error_table: np.ndarray
) -> np.ndarray:
    """Return a row of bucket keys per fingerprint, such that any two within ``max_distance`` bits share a key.

    Each key covers two adjacent segments. With up to 2 bit errors, one segment is unchanged, so it is used as is and
    only the next is decoded. With up to 5, at most one segment exceeds the code's tolerance, so both are decoded.
    """
    segments = [
        fingerprints >> bit_offset & (1 << width) - 1 for bit_offset, width in _SEGMENTS
    ]
    decoded = [golay.nearby_indices(segment, error_table) for segment in segments]
    keys = []
    for index, segment in enumerate(segments):
        first = (
            segment[:, None]
            if max_distance <= golay.TOLERATED_ERRORS
            else decoded[index]
        )
        second = decoded[(index + 1) % len(segments)]
        packed_keys = (
            index << golay.WORD_BITS | first[:, :, None]
        ) << golay.INDEX_BITS | second[:, None, :]
        keys.append(
            packed_keys.reshape(len(fingerprints), first.shape[1] * second.shape[1])
        )
    return np.hstack(keys)


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's first row, flagged if it represents its group."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")
    simhash_udf = make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprints = stored(
        docs.select(
            "doc_id",
            F.struct(*document_key()).alias("key"),
            simhash_udf("text").alias("fingerprint"),
        )
    )
    deduped = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.min("doc_id").alias("doc_id")
        )
    )
    components = connected_components(
        build_fingerprint_edges(deduped, max_distance, bucket_size)
    )
    members = stored(
        deduped.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    )
    linked = members.filter(F.isnotnull("component"))
    singletons = members.filter(F.isnull("component"))
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("leader"), F.min("doc_id").alias("component_id")
    )
    groups = linked.join(stored(representatives), "component").unionByName(
        singletons.withColumns(
            {"leader": F.col("first"), "component_id": F.col("doc_id")}
        )
    )
    return fingerprints, groups.withColumn(
        "leads", F.col("first") == F.col("leader")
    ).drop("doc_id")


def _link_via_midpoints(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Link fingerprints within ``max_distance`` bits through shared midpoints instead of a pairwise join.

    Each such pair has a midpoint within half the distance of both, rounded down for one and up for the other. Every
    fingerprint within a midpoint's outer radius is close enough to any within its inner radius, so edges to one
    such hub suffice. The number of fingerprints per midpoint is bounded by the number of bit-flip masks.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(outer_radius + 1)
        for bits in combinations(range(64), count)
    ]
    exploded = distinct_fingerprints.withColumn(
        "flip", F.explode(F.lit(np.array(masks, np.uint64).view(np.int64)))
    )
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    hub = F.min(F.when(F.bit_count("flip") <= inner_radius, F.col("fingerprint"))).over(
        midpoint_window
    )
    return exploded.select(F.col("fingerprint").alias("a"), hub.alias("b"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(
        fingerprint_bits, texts.cast(pa.large_binary()).to_pylist()
    ):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
        bit_votes = np.zeros(64, np.int64)
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                bits
            )
        row_bits[:] = bit_votes > 0
    return pa.array(np.packbits(fingerprint_bits).view(">i8").astype(np.int64))
