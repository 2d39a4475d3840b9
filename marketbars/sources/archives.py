"""Read ZIP archives in place, without extracting them to disk.

The unit of work is a *split* of adjacent members, not an archive: a task opens the archive on shared
storage and seeks to its assigned members. Work is therefore distributed across the cluster even when
one archive holds most of the data, and task memory is independent of archive and member size.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.csv_text import parse_header_layout, split_lines
from marketbars.functions.file_names import file_kind
from marketbars.schema import PRICE_HEADERS
from marketbars.session import get_partition_count
from marketbars.sources.folders import TaskFolder, list_files
from marketbars.sources.price_text import LINE_ORDER, parse_listings, parse_price_lines
from marketbars.sources.text_blocks import (
    BLOCK_BYTES,
    BLOCK_SCHEMA,
    map_files,
    read_blocks,
)
from marketbars.storage import Location, materialize

MIN_SPLIT_BYTES = 256 << 10
MAX_SPLIT_BYTES = 128 << 20

# Exceptions raised by zipfile and its codecs for unreadable content.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    ValueError,
    RuntimeError,
    OSError,
)
_REPORT_COLUMNS = (
    "archive",
    "member_path",
    "kind",
    "status",
    "size_bytes",
    "line_feeds",
)
_MEMBER_SCHEMA = (
    "archive string, member_no bigint, share_no bigint, member_path string, "
    "status string, size_bytes bigint, line_feeds bigint"
)
_ARCHIVE_BLOCK_SCHEMA = f"archive string, {BLOCK_SCHEMA}"


class ArchiveReader:
    """Reads price rows and listings from all ``*.zip`` files under a directory.

    Every member is validated once on initialization and the results are materialized. Only valid
    members are read afterwards, so a corrupt member never produces partial output.
    """

    row_order = ("archive", *LINE_ORDER)

    def __init__(self, spark: SparkSession, root: str, block_bytes: int = BLOCK_BYTES):
        self._uri = Location(spark, root).uri()
        self._tasks = get_partition_count(spark)
        self._block_bytes = block_bytes
        archives_df = list_files(spark, root).where(F.lower("path").endswith(".zip"))
        validated_df = self._visit(
            _list_members(archives_df, self._uri, self._tasks),
            _validate_member,
            _MEMBER_SCHEMA,
        )
        kind = F.when(F.col("status") != "unreadable", file_kind(F.col("member_path")))
        self._members = materialize(
            validated_df.withColumn("kind", kind), "archive-members"
        )

    def report(self) -> DataFrame:
        """Return one row per member (``ok`` or ``damaged``) and one per ``unreadable`` archive."""
        return self._members.select(*_REPORT_COLUMNS)

    def listings(self) -> DataFrame:
        """Return the combined symbol listings from all archives."""
        blocks_df = self._text_blocks("symbols")
        return parse_listings(
            blocks_df.select("file_path", F.concat("header", "text").alias("file_text"))
        )

    def price_rows(self) -> DataFrame:
        """Return the rows of all valid price files, including the ``row_order`` columns."""
        lines_df = (
            self._text_blocks("prices")
            .withColumn(
                "layout",
                parse_header_layout(
                    F.get(split_lines(F.col("header")), 0), PRICE_HEADERS
                ),
            )
            .select(
                "*", F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")
            )
            .withColumn("is_row", F.lit(True))
            .drop("header", "text")
        )
        return parse_price_lines(lines_df)

    def _text_blocks(self, kind: str) -> DataFrame:
        """Read valid members of the given kind as text blocks.

        A large member is decompressed by one task, then its blocks are repartitioned for parallel parsing.
        """
        block_bytes = self._block_bytes

        def read_members(members_df: DataFrame) -> DataFrame:
            return self._visit(
                members_df,
                lambda zipped, member: _read_member(zipped, member, block_bytes),
                _ARCHIVE_BLOCK_SCHEMA,
            )

        valid_df = self._members.where(
            (F.col("status") == "ok") & (F.col("kind") == kind)
        )
        is_large = F.col("size_bytes") > 4 * block_bytes
        if valid_df.where(is_large).isEmpty():
            return read_members(valid_df)
        repartitioned_df = read_members(valid_df.where(is_large)).repartition(
            self._tasks, "archive", "file_path", "block_no"
        )
        return read_members(valid_df.where(~is_large)).unionByName(repartitioned_df)

    def _visit(
        self,
        members_df: DataFrame,
        process_member: Callable[[zipfile.ZipFile, dict], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Repartition by archive and split, then call ``process_member`` on each member with its open archive."""
        uri = self._uri

        def process_partition(rows: Iterator[dict]) -> Iterator[dict]:
            folder = TaskFolder(uri)
            for (archive, status), archive_members in groupby(
                rows, itemgetter("archive", "status")
            ):
                if status == "unreadable":
                    yield from archive_members
                    continue
                with folder.open(archive) as file, zipfile.ZipFile(
                    _ArchiveFile(file)
                ) as zipped:
                    for member in archive_members:
                        yield from process_member(zipped, member)

        partitioned_df = members_df.repartition(
            self._tasks, "archive", "share_no"
        ).sortWithinPartitions("archive", "member_no")
        return map_files(partitioned_df, process_partition, schema)


class StorageError(Exception):
    """Raised when reading an archive from storage fails. The task fails and Spark retries it."""


class _ArchiveFile(io.RawIOBase):
    """Seekable archive file wrapper that distinguishes storage failures from data corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("the archive points before its own start")
        self._position = min(position, self._size)
        return self._position

    def read(self, size: int = -1) -> bytes:
        remaining_bytes = self._size - self._position
        try:
            content = self._file.read_at(
                remaining_bytes if size < 0 else min(size, remaining_bytes),
                self._position,
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        self._position += len(content)
        return content


def _list_members(archives_df: DataFrame, uri: str, tasks: int) -> DataFrame:
    """List each archive's members and assign them to splits, reading only the central directory."""

    def list_partition_members(files: Iterator[dict]) -> Iterator[dict]:
        folder = TaskFolder(uri)
        for archive in map(itemgetter("path"), files):
            with folder.open(archive) as file:
                yield from _iter_archive_members(archive, _ArchiveFile(file), tasks)

    return map_files(
        archives_df.repartition(tasks, "path"), list_partition_members, _MEMBER_SCHEMA
    )


def _iter_archive_members(
    archive: str, content: _ArchiveFile, tasks: int
) -> Iterator[dict]:
    try:
        entries = zipfile.ZipFile(content).infolist()
    except _CORRUPTION_ERRORS:
        yield {"archive": archive, "member_path": "", "status": "unreadable"}
        return
    target_split_bytes = sum(entry.file_size for entry in entries) // (4 * tasks)
    split_bytes = min(max(target_split_bytes, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
    assigned_bytes = 0
    for member_no, entry in enumerate(entries):
        if not entry.filename.endswith("/"):
            split_assignment = {
                "member_no": member_no,
                "share_no": assigned_bytes // split_bytes,
            }
            yield {
                "archive": archive,
                "member_path": entry.filename,
                **split_assignment,
            }
            assigned_bytes += min(entry.file_size, split_bytes)


def _validate_member(zipped: zipfile.ZipFile, member: dict) -> list[dict]:
    size_bytes = line_feeds = 0
    try:
        with zipped.open(zipped.infolist()[member["member_no"]]) as stream:
            while block := stream.read(BLOCK_BYTES):
                size_bytes += len(block)
                line_feeds += block.count(b"\n")
    except _CORRUPTION_ERRORS:
        return [member | {"status": "damaged"}]
    return [
        member | {"status": "ok", "size_bytes": size_bytes, "line_feeds": line_feeds}
    ]


def _read_member(
    zipped: zipfile.ZipFile, member: dict, block_bytes: int
) -> Iterator[dict]:
    with zipped.open(zipped.infolist()[member["member_no"]]) as stream:
        for block in read_blocks(stream, member["member_path"], block_bytes):
            yield block | {"archive": member["archive"]}
