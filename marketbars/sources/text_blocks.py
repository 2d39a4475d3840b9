"""Chunk non-splittable CSV streams, such as compressed files, into blocks of complete records.

A single task must read the stream, but it buffers only one block at a time, and blocks can be parsed in parallel.
"""

import codecs
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20
BLOCK_SCHEMA = "file_path string, block_no bigint, header string, text string"


def read_blocks(stream: BinaryIO, file_path: str, block_bytes: int) -> Iterator[dict]:
    """Yield one or more ``BLOCK_SCHEMA`` rows, each with a copy of the header including its line ending."""
    header = _read_to_record_end(b"", stream).removeprefix(codecs.BOM_UTF8)
    while header in (b"\n", b"\r\n"):
        header = _read_to_record_end(b"", stream)
    file_metadata = {"file_path": file_path, "header": header.decode(errors="replace")}
    blocks = iter(lambda: _read_to_record_end(stream.read(block_bytes), stream), b"")
    for block_no, block in enumerate(chain([next(blocks, b"")], blocks)):
        yield file_metadata | {
            "block_no": block_no,
            "text": block.decode(errors="replace"),
        }


def _read_to_record_end(prefix: bytes, stream: BinaryIO) -> bytes:
    """Return ``prefix`` plus the bytes from ``stream`` through the next unquoted line ending."""
    parts, quote_count = [prefix], prefix.count(b'"')
    while line := stream.readline():
        parts.append(line)
        quote_count += line.count(b'"')
        if quote_count % 2 == 0:
            break
    return b"".join(parts)


def map_files(
    files: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition of ``files``, emitting Arrow batches of about ``BLOCK_BYTES``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(file for batch in batches for file in batch.to_pylist()):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row.values() if isinstance(value, str)
            )
            if buffer_size >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files.mapInArrow(process_partition, schema)
