"""Tests for WARC archives: lossless round trips, deterministic output, and error handling."""

from __future__ import annotations

import gzip
import io
import random
import re
from pathlib import Path

import pytest

from ordermart.llm.warc import read_archive, write_archive
from ordermart.llm.warc_records import ArchiveError, read_records
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"
SETTINGS = {"max_file_bytes": 8000, "shards": 4}


def make_pages() -> list[tuple]:
    rng = random.Random(1)
    payloads = [random_text(rng, rng.randrange(20, 200)) for _ in range(80)] + [
        random_text(rng, 100)
    ] * 40
    payloads += [
        "x" * 99,
        "é" * 50,
        "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4,
        *EDGE_CASE_TEXTS,
    ] * 2 + [random_text(rng, 9000)]
    rng.shuffle(payloads)
    return [
        (index - 5, f"https://example.org/{index}", html)
        for index, html in enumerate(payloads)
    ]


def read_warc_files(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


@pytest.fixture(scope="module")
def archive(scattered, tmp_path_factory):
    folder = tmp_path_factory.mktemp("crawl") / "first run"
    return (
        folder,
        write_archive(
            table(scattered, make_pages(), SCHEMA), str(folder), **SETTINGS
        ).collect(),
    )


def test_round_trip_deduplicates_large_payloads(spark, archive):
    first_id_by_payload, expected = {}, []
    for page_id, url, html in make_pages():
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_type, *rest = (
            ("response", None, html or "")
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        expected.append(
            (page_id, url, record_type, len(payload), sha256(payload), *rest)
        )
    (archive[0] / ".left by a lost task.open").write_bytes(b"half a file")
    assert_same_rows(read_archive(spark, str(archive[0])), expected)


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(archive):
    folder, manifest = archive
    files = read_warc_files(folder)
    assert {row.file: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(data), sha256(data)) for name, data in files.items()
    }
    assert len({row.shard for row in manifest}) == 4 < len(manifest)
    assert all(
        row.bytes <= SETTINGS["max_file_bytes"] or row.pages == 1 for row in manifest
    )

    text = gzip.decompress(b"".join(files.values())).decode()
    assert list(map(int, re.findall(r"\nPage-ID: (\S+)", text))) == [
        page[0] for page in make_pages()
    ]
    records = re.findall(r"WARC-Type: (\w+)\r\nWARC-Record-ID: (\S+)", text)
    assert len({record_id for _, record_id in records}) == len(make_pages()) + len(
        files
    )
    assert {
        ("response", referenced_id)
        for referenced_id in re.findall(r"WARC-Refers-To: (\S+)", text)
    } <= set(records)


def test_output_is_deterministic_and_never_overwritten(spark, archive, tmp_path):
    write_archive(
        table(spark, make_pages()[::-1], SCHEMA).repartition(7),
        f"file://{tmp_path}",
        **SETTINGS,
    )
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])
    with pytest.raises(Exception, match="already exists"):
        write_archive(table(spark, make_pages()[:1], SCHEMA), str(tmp_path))
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])


def test_handles_null_ids_duplicate_rows_and_header_injection_in_urls(spark, target):
    html_a, html_b = "a" * 100, "b" * 100
    pages = [
        (2, "u", html_a),
        (2, "u", html_a),
        (None, None, html_a),
        (None, "v w\r\nX: y", html_b),
        (None, "z", html_b),
    ]
    write_archive(with_conflicting_columns(table(spark, pages, SCHEMA)), target)
    expected = [
        (2, "u", "response", None),
        (2, "u", "revisit", 2),
        (None, None, "revisit", 2),
    ]
    expected += [
        (None, "v%20w%0D%0AX:%20y", "response", None),
        (None, "z", "revisit", None),
    ]
    assert_same_rows(
        read_archive(spark, target).select(
            "page_id", "url", "record_type", "refers_to"
        ),
        expected,
    )


def test_rejects_incomplete_or_corrupt_archive(spark, tmp_path):
    with pytest.raises(ArchiveError, match="no finished archive"):
        read_archive(spark, str(tmp_path))
    write_archive(table(spark, [(1, "u", "the true text")], SCHEMA), str(tmp_path))
    ((name, data),) = read_warc_files(tmp_path).items()
    # Simulate corruption: a truncated file, then a record with a modified payload.
    (tmp_path / name).write_bytes(data[:-9])
    with pytest.raises(Exception, match="the manifest says"):
        read_archive(spark, str(tmp_path)).collect()
    with pytest.raises(ArchiveError, match="damaged"):
        list(read_records(io.BytesIO(gzip.decompress(data).replace(b"true", b"fake"))))
