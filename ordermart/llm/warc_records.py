"""Encode and parse WARC 1.1 records (ISO 28500). Encoding is deterministic, with one gzip member per record."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NO_URL = "urn:x-page:no-url"
_GZIP_LEVEL = 3


class ArchiveError(ValueError):
    """Raised when an archive is incomplete or does not match its manifest or digests."""


class OriginalPage(NamedTuple):
    """The page whose record stores a given payload."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed page record. Revisit records have the size and digest of the full payload, but no ``html``."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    html: bytes | None


def encode_warcinfo_record(file_name: str, date: str) -> bytes:
    """Encode the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        headers, b"software: ordermart\r\nformat: WARC File Format 1.1\r\n"
    )


def encode_page_record(
    page: OriginalPage,
    payload: bytes,
    digest: str,
    occurrence: int,
    original: OriginalPage | None,
    date: str,
) -> bytes:
    """Encode a response record, or a revisit record if ``original`` is given.

    ``occurrence`` is the number of earlier records with the same id and payload.
    """
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page.page_id, digest, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page.url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _encode_gzip_member(headers, _HTTP_HEAD % len(payload) + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, original.page_id, digest, 0),
        "WARC-Refers-To-Target-URI": _escape_uri(original.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _encode_gzip_member(headers | revisit_headers, _HTTP_HEAD % len(payload))


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the page records from a decompressed stream, validating every length and digest."""
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers.get("Content-Length", 0)))
        if (version, stream.read(4), headers.get("WARC-Block-Digest")) != (
            _VERSION,
            _BLANK_LINE,
            _digest(block),
        ):
            raise ArchiveError(f"Record {headers.get('WARC-Record-ID')} is damaged.")
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page_record(headers, block)


def _parse_page_record(headers: Mapping[str, str], block: bytes) -> Record:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    record_type, url, digest = (
        headers[f"WARC-{name}"] for name in ("Type", "Target-URI", "Payload-Digest")
    )
    size = len(payload)
    if record_type == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http_headers)[1])
        payload = None
    elif digest != _digest(payload):
        raise ArchiveError(
            f"The payload of record {headers['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id,
        None if url == _NO_URL else url,
        record_type,
        size,
        digest.partition(":")[2],
        refers_to,
        payload,
    )


def _encode_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        _VERSION + header_text.encode() + b"\r\n" + block + _BLANK_LINE,
        _GZIP_LEVEL,
        wbits=31,
    )


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters, since a line break would end the header."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else _NO_URL
    )
