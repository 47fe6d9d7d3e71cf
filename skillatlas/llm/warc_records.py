"""Read and write WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import json
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


class Capture(NamedTuple):
    """The fields that identify a record: page ID, URL, payload SHA-1 and duplicate index."""

    id: str | None
    url: str | None
    sha1: str
    repeat: int = 0


class StoredPage(NamedTuple):
    """A parsed response or revisit record. The size and digest describe the full payload."""

    id: str | None
    url: str
    record_id: str
    record_type: str
    refers_to: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_warcinfo_record(filename: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of a file."""
    fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    block = b"software: skillatlas\r\nformat: WARC File Format 1.1\r\n"
    return _build_record(
        "warcinfo", _make_record_id([filename, date]), date, fields, block
    )


def response(capture: Capture, payload: bytes, date: str) -> bytes:
    """Build a response record containing the HTTP headers and the payload."""
    block = _build_http_headers(len(payload)) + payload
    return _build_record(
        "response", _make_record_id(capture), date, _build_page_headers(capture), block
    )


def revisit(
    capture: Capture, payload_bytes: int, date: str, original: Capture
) -> bytes:
    """Build a revisit record with HTTP headers only, referencing ``original`` for the payload."""
    fields = _build_page_headers(capture) | {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original),
        "WARC-Refers-To-Target-URI": _percent_encode_url(
            original.url or PLACEHOLDER_URL
        ),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Source-ID": original.id and quote(original.id),
    }
    return _build_record(
        "revisit",
        _make_record_id(capture),
        date,
        fields,
        _build_http_headers(payload_bytes),
    )


def compress_record(record: bytes, level: int) -> bytes:
    """Gzip a record without a timestamp, so the output is deterministic."""
    return zlib.compress(record, level, _GZIP_WBITS)


def read_pages(stream: BinaryIO) -> Iterator[StoredPage]:
    """Yield the response and revisit records from an uncompressed stream.

    Raises ValueError if a record is corrupt.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"A record starts with {version[:20]!r}.")
        fields = _fields(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(fields["content-length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or fields["warc-block-digest"] != f"sha1:{_sha1_base32(block)}"
        ):
            raise ValueError(f"The record {fields['warc-record-id']} is damaged.")
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(_BLANK_LINE)
        if fields["warc-type"] == "response":
            size, digest = len(payload), _sha1_base32(payload)
        else:
            size = int(_fields(http_headers.split(b"\r\n")[1:])["content-length"])
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            payload = None
        yield StoredPage(
            fields.get("warc-source-id"),
            fields["warc-target-uri"],
            fields["warc-record-id"],
            fields["warc-type"],
            fields.get("warc-refers-to-source-id"),
            size,
            digest,
            payload,
        )


def _build_http_headers(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % payload_bytes
    )


def _build_page_headers(capture: Capture) -> dict[str, str | None]:
    return {
        "WARC-Target-URI": _percent_encode_url(capture.url or PLACEHOLDER_URL),
        "WARC-Source-ID": capture.id and quote(capture.id),
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(capture.sha1))}",
        "Content-Type": "application/http; msgtype=response",
    }


def _build_record(
    record_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _fields(lines) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _make_record_id(key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts)).urn}>"


def _percent_encode_url(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters."""
    return quote(url, safe=string.punctuation)


def _sha1_base32(data: bytes) -> str:
    return _base32(hashlib.sha1(data).digest())


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
