"""Locate the members of a ZIP or ZIP64 archive by reading only its central directory."""

import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record types as (signature, struct format) pairs. Unused fields are skipped.
_EOCD = b"PK\x05\x06", "<8xIIH"
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<36xQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"
_END_BYTES = 22
_END64_LOCATOR_BYTES = 20
_END64_BYTES = 56
_LOCAL_HEADER_BYTES = 30
_MAX_COMMENT_BYTES = 0xFFFF

_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_TAG = 1
_UTF8_FLAG = 0x800
_READ_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    stored_bytes: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data.

        This requires reading the local header, whose extra field can differ from the central directory's.
        """
        header = open_range(file, self.header_offset, _LOCAL_HEADER_BYTES)
        return (
            self.header_offset + _LOCAL_HEADER_BYTES + sum(_read(header, _LOCAL_HEADER))
        )


def read_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the entries of the central directory."""
    size, offset = _locate_central_directory(file)
    directory = open_range(file, offset, size)
    while directory.peek(1):
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _read(directory, _CENTRAL_HEADER)
        )
        name, extra, _ = (directory.read(length) for length in lengths)
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        yield ZipMember(
            name.decode("utf-8" if flags & _UTF8_FLAG else "cp437"),
            method,
            compressed_size,
            header_offset,
        )


def open_range(
    file: pa.NativeFile, offset: int, length: int, method: int = STORED
) -> io.BufferedReader:
    """Open a stream over a byte range of the file, decompressing on the fly if ``method`` is ``DEFLATED``."""
    if method not in (STORED, DEFLATED):
        raise CorruptArchiveError(f"unsupported compression method {method}")
    if (end := offset + length) > file.size():
        raise CorruptArchiveError("a range lies beyond the end of the file")
    chunks = (
        file.read_at(min(_READ_CHUNK_BYTES, end - start), start)
        for start in range(offset, end, _READ_CHUNK_BYTES)
    )
    return io.BufferedReader(
        _ChunkStream(_inflate_chunks(chunks) if method == DEFLATED else chunks)
    )


def _inflate_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for chunk in chunks:
        yield decompressor.decompress(chunk, _READ_CHUNK_BYTES)
        while decompressor.unconsumed_tail and not decompressor.eof:
            yield decompressor.decompress(
                decompressor.unconsumed_tail, _READ_CHUNK_BYTES
            )
    yield decompressor.flush()


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        unread = self._unread or memoryview(next(self._chunks, b""))
        count = min(len(buffer), len(unread))
        buffer[:count], self._unread = unread[:count], unread[count:]
        return count


def _read(stream: BinaryIO, record_type: tuple[bytes, str]) -> tuple[int, ...]:
    signature, struct_format = record_type
    actual_signature = stream.read(len(signature))
    fields = stream.read(struct.calcsize(struct_format))
    if actual_signature != signature or len(fields) < struct.calcsize(struct_format):
        raise CorruptArchiveError(f"expected the ZIP record {signature!r}")
    return struct.unpack(struct_format, fields)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's size and offset. An EOCD record is valid only if its comment ends at EOF."""
    tail_bytes = min(
        file.size(), _END64_LOCATOR_BYTES + _END_BYTES + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_bytes, file.size() - tail_bytes)
    signature, struct_format = _EOCD
    search_end = max(len(tail) - struct.calcsize(struct_format), 0)
    while (start := tail.rfind(signature, 0, search_end)) >= 0:
        size, offset, comment_bytes = _read(io.BytesIO(tail[start:]), _EOCD)
        if start + _END_BYTES + comment_bytes == len(tail):
            locator = tail[max(start - _END64_LOCATOR_BYTES, 0) : start]
            if not locator.startswith(_ZIP64_EOCD_LOCATOR[0]):
                return size, offset
            (zip64_eocd_offset,) = _read(io.BytesIO(locator), _ZIP64_EOCD_LOCATOR)
            return _read(open_range(file, zip64_eocd_offset, _END64_BYTES), _ZIP64_EOCD)
        search_end = start
    raise CorruptArchiveError("the file has no ZIP directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores them in the same order."""
    while _ZIP64_SENTINEL in values and len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_TAG:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values
