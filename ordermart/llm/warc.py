"""Write web pages as sharded WARC archives, and read them back.

Pages are range-partitioned into shards and sorted by id, and each shard rolls over to a new file by compressed size.
File names and contents are deterministic, regardless of input order or cluster. Each file is written to a temporary
path and renamed once complete, so task retries are idempotent. The manifest is written last and commits the archive:
readers open only the files it lists and ignore orphaned files from failed tasks.
"""

from __future__ import annotations

import hashlib
import io
import math
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.files import Location
from ordermart.llm.batches import to_record_batches, iter_rows
from ordermart.llm.tables import stored
from ordermart.llm.warc_records import (
    ArchiveError,
    OriginalPage,
    Record,
    encode_warcinfo_record,
    encode_page_record,
    read_records,
)
from ordermart.operators.slices import SliceBoundaries

_SORT_KEY = ("page_id", "payload_hash")
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 16
# The shard count is the square root of the input size in these units: 62 for 1 GB and about 20,000 for 100 TB.
_SHARD_UNIT_BYTES = 256 << 10

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "pages": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    zip(
        Record._fields,
        [
            pa.int64(),
            pa.string(),
            pa.string(),
            pa.int64(),
            pa.string(),
            pa.int64(),
            pa.string(),
        ],
    )
)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    crawled_at: datetime = datetime.fromtimestamp(0, UTC),
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 100,
    shards: int | None = None,
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a response record
    and the rest get revisit records. A file exceeds ``max_file_bytes`` only if a single page does. ``archive_dir``
    must not already contain an archive, and must be on a file system accessible to both Spark and PyArrow.

    Null html is written as an empty payload, and a null or empty url is read back as null. Duplicate rows each get a
    record, with ties for the response broken by url. Null ids rank last when choosing the response and are omitted
    from the record. Other columns are ignored, and empty input produces an archive with no WARC files.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.xxhash64(payload).alias("payload_hash"),
        "url",
        payload.alias("payload"),
    )
    page_index = stored(
        pages.select(
            *_SORT_KEY,
            "url",
            F.octet_length("payload").alias("size"),
            F.sha2("payload", 256).alias("digest"),
        )
    )
    boundaries = _compute_shard_boundaries(page_index, shards)

    # Each revisit target row sorts just before its page, so payloads are shuffled once and never joined.
    rows = pages.unionByName(
        _find_revisit_targets(page_index, min_revisit_bytes), allowMissingColumns=True
    )
    rows = boundaries.with_place(rows, F.struct(*_SORT_KEY), "shard")
    rows = rows.select("shard", *_SORT_KEY, "digest", "original", "url", "payload")
    sorted_rows = rows.repartitionById(
        boundaries.length + 1, "shard"
    ).sortWithinPartitions(*_SORT_KEY, F.isnull("digest"), "url", "payload")
    date = crawled_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_shards,
        uri=_resolve_arrow_uri(spark, archive_dir),
        date=date,
        max_file_bytes=max_file_bytes,
    )
    sorted_rows.mapInArrow(write, from_arrow_schema(_MANIFEST_SCHEMA)).write.json(
        f"{archive_dir}/manifest"
    )
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``file``, ``shard``, ``pages``, ``bytes`` and ``sha256`` for each file in a committed archive."""
    if Location(spark, f"{archive_dir}/manifest/_SUCCESS").modified_at() is None:
        raise ArchiveError(f"There is no finished archive in {archive_dir}.")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{archive_dir}/manifest"
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row of ``Record`` fields per archived page. A missing, truncated or modified file fails the job."""
    manifest = read_manifest(spark, archive_dir)
    files = manifest.repartitionById(
        (manifest.agg(F.max("shard")).first()[0] or 0) + 1, "shard"
    )
    uri = _resolve_arrow_uri(spark, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for manifest_row in iter_rows(batches)
            for record in _read_file(uri, *manifest_row)
        )
        return to_record_batches(records, _RECORD_SCHEMA)

    return files.select("file", "pages", "bytes").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _compute_shard_boundaries(
    page_index: DataFrame, shards: int | None
) -> SliceBoundaries:
    """Compute boundaries for shards of roughly equal byte size, from a size-weighted hash sample of the pages."""
    weight = F.col("size") + _HEADER_BYTES
    total_bytes = page_index.agg(F.sum(weight)).first()[0] or 1
    shards = shards or math.ceil(math.sqrt(total_bytes / _SHARD_UNIT_BYTES))
    sample_interval = math.ceil(total_bytes / (shards * _SAMPLES_PER_SHARD))
    keys = (
        page_index.where(F.pmod(F.xxhash64(*_SORT_KEY), sample_interval) < weight)
        .select(*_SORT_KEY)
        .distinct()
    )
    sample = sorted(
        keys.collect(),
        key=lambda key: (key.page_id is not None, key.page_id or 0, key.payload_hash),
    )
    boundary_indices = sorted(
        {len(sample) * shard // shards for shard in range(1, shards) if sample}
    )
    return SliceBoundaries.of(
        [sample[i].asDict() for i in boundary_indices], keys.schema
    )


def _find_revisit_targets(page_index: DataFrame, min_bytes: int) -> DataFrame:
    """For each page with a duplicated payload, return the id (``original``) and ``url`` of the canonical page."""
    pages = page_index.where(F.col("size") >= min_bytes)
    first = F.min(F.struct(F.isnull("page_id").alias("nameless"), "page_id", "url"))
    dupes = (
        pages.groupBy("digest")
        .agg(first.alias("first"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    originals = stored(
        dupes.select("digest", F.col("first.page_id").alias("original"), "first.url")
    )
    return pages.select(*_SORT_KEY, "digest").join(originals, "digest")


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(iter_rows(batches), itemgetter(0)):
        yield from to_record_batches(
            _write_rolling_files(
                _encode_page_records(rows, date), uri, shard, date, max_file_bytes
            ),
            _MANIFEST_SCHEMA,
        )


def _encode_page_records(rows: Iterable[tuple], date: str) -> Iterator[bytes]:
    for (page_id, _), group in groupby(rows, itemgetter(1, 2)):
        originals, occurrences = {}, Counter()
        for *_, target_digest, original_id, url, payload in group:
            if target_digest:
                originals[target_digest] = OriginalPage(original_id, url)
                continue
            digest = hashlib.sha256(payload).hexdigest()
            page = OriginalPage(page_id, url)
            original = originals.get(digest)
            is_original = page == original and not occurrences[digest]
            yield encode_page_record(
                page,
                payload,
                digest,
                occurrences[digest],
                None if is_original else original,
                date,
            )
            occurrences[digest] += 1


def _write_rolling_files(
    members: Iterator[bytes], uri: str, shard: int, date: str, max_file_bytes: int
) -> Iterator[tuple]:
    """Write the files of one shard and yield their manifest rows."""
    fs, archive_dir = FileSystem.from_uri(uri)
    fs.create_dir(archive_dir)
    member = next(members, None)
    file_numbers = count()
    while member:
        name = f"pages-{shard:05d}-{next(file_numbers):05d}.warc.gz"
        temp_path = f"{archive_dir}/.{name}.{uuid.uuid4().hex}.open"
        warcinfo = encode_warcinfo_record(name, date)
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        page_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            file.write(warcinfo)
            while member and (not page_count or size + len(member) <= max_file_bytes):
                file.write(member)
                checksum.update(member)
                size, page_count, member = (
                    size + len(member),
                    page_count + 1,
                    next(members, None),
                )
        fs.move(temp_path, f"{archive_dir}/{name}")
        yield name, shard, page_count, size, checksum.hexdigest()


def _read_file(uri: str, name: str, pages: int, expected_size: int) -> Iterator[Record]:
    fs, archive_dir = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{archive_dir}/{name}") as file:
        if file.size() != expected_size:
            raise ArchiveError(
                f"{name} has {file.size()} bytes, but the manifest says {expected_size}."
            )
        pages_read = 0
        for pages_read, record in enumerate(
            read_records(io.BufferedReader(pa.CompressedInputStream(file, "gzip"))), 1
        ):
            yield record
    if pages_read != pages:
        raise ArchiveError(
            f"{name} has {pages_read} pages, but the manifest says {pages}."
        )


def _resolve_arrow_uri(spark: SparkSession, archive_dir: str) -> str:
    """Resolve the directory as Spark does, so a path without a scheme never points to an executor's local disk."""
    return re.sub("^s3[an]:", "s3:", Location(spark, archive_dir).uri())
