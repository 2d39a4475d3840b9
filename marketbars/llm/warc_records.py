"""Serialization and parsing of individual WARC records (ISO 28500)."""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from marketbars.llm.zip_directory import CorruptArchiveError

BLANK_LINE = b"\r\n\r\n"

# Some servers end their header lines with a bare line feed.
_HTTP_HEAD_END = re.compile(rb"\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_READ_CHUNK_BYTES = 1 << 20
_MAX_LINE_BYTES = 16 << 20
_COMPRESSION_LEVEL = 4


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so it can be read independently. Null headers are omitted."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def open_decompressed(stream: io.BufferedReader) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its payload.

    The payload is the raw body for HTTP messages and the entire content block for other records.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("expected the start of a WARC record")
        headers = _parse_headers(stream)
        block = _read_block(stream, headers.get("content-length", ""))
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, _extract_http_body(block) if is_http else block


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    """Read a content block in chunks, so a corrupt length cannot allocate more memory than the stream's size."""
    if not content_length.isdecimal():
        raise CorruptArchiveError("a WARC record does not state its length")
    chunks, remaining = [], int(content_length)
    while remaining:
        if not (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
            raise CorruptArchiveError("a WARC record does not have its stated length")
        chunks.append(chunk)
        remaining -= len(chunk)
    return b"".join(chunks)


def _extract_http_body(message: bytes) -> bytes:
    header_end = _HTTP_HEAD_END.search(message)
    return message[header_end.end() :] if header_end else b""


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip(" \t")
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            headers[name] = value.strip(" \t")
    return headers
