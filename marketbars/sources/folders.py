"""List, read and write individual files from Spark tasks.

Spark's file sources cannot seek within a file, control output file names or list empty files. These
helpers can, on the file systems that pyarrow supports: local mounts, HDFS, S3, GCS and Azure.
"""

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.urls import decode_path
from marketbars.session import get_partition_count
from marketbars.storage import Location

# Spark fails on names containing ":", and file systems differ in which other characters they allow.
# Unsafe names are therefore percent-encoded and prefixed with this marker.
_ESCAPE_MARKER = "%%"
_SAFE_NAME_PATTERN = re.compile(
    r"(?:[A-Za-z0-9]|[_.](?=.*\.csv\Z))[A-Za-z0-9._ #+=$^-]*(?<!_)"
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20

# Prefix of temporary files that are still being written or were left behind by a failed task.
_TEMP_FILE_MARKER = ".draft-"
_TEMP_FILE_PATTERN = re.compile(re.escape(_TEMP_FILE_MARKER) + "[0-9a-f]{32}")


def stored_path(path: str) -> str:
    """Encode a relative path for storage. The result never resolves outside its folder."""
    segments = path.split("/")
    return "/".join(
        name if _SAFE_NAME_PATTERN.fullmatch(name) else _ESCAPE_MARKER + quote(name)
        for name in segments
    )


def decode_stored_path(encoded_path: Column) -> Column:
    """Decode a path encoded by ``stored_path``."""
    marker_pattern = f"(?<![^/]){_ESCAPE_MARKER}"
    return F.when(
        encoded_path.rlike(marker_pattern),
        decode_path(F.regexp_replace(encoded_path, marker_pattern, "")),
    ).otherwise(encoded_path)


class TaskFolder:
    """Provides access to a folder from within a Spark task, given the URI of its ``Location``."""

    def __init__(self, uri: str):
        self._files, self._root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        self._made_folders: set[str] = set()

    @classmethod
    def reaches(cls, uri: str) -> bool:
        """Return whether ``uri`` is a folder accessible without Spark's connectors and credentials."""
        try:
            folder = cls(uri)
            return (
                folder._files.get_file_info(folder._root).type == fs.FileType.Directory
            )
        except (OSError, pa.ArrowException):
            return False

    def entries(self, subfolder: str, recursive: bool) -> Iterator[pa.RecordBatch]:
        """Yield each entry's relative ``path`` and size in ``bytes`` (null for folders) in small batches."""
        for batch in batched(self._walk(subfolder, recursive), _ENTRIES_PER_BATCH):
            paths, sizes = zip(*batch, strict=True)
            yield pa.record_batch(
                {
                    "path": pa.array(paths, pa.string()),
                    "bytes": pa.array(sizes, pa.int64()),
                }
            )

    def _walk(
        self, subfolder: str, recursive: bool
    ) -> Iterator[tuple[str, int | None]]:
        for name, size in self._children(posixpath.join(self._root, subfolder)):
            if not _TEMP_FILE_PATTERN.fullmatch(name):
                yield (path := posixpath.join(subfolder, name)), size
                if recursive and size is None:
                    yield from self._walk(path, recursive)

    def _children(self, folder: str) -> Iterator[tuple[str, int | None]]:
        """List a folder's children, lazily for local mounts. For other storage, pyarrow only returns full listings."""
        if isinstance(self._files, fs.LocalFileSystem):
            return (
                (entry.name, None if entry.is_dir() else entry.stat().st_size)
                for entry in os.scandir(folder)
            )
        listing = self._files.get_file_info(fs.FileSelector(folder))
        return (
            (entry.base_name, entry.size if entry.is_file else None)
            for entry in listing
        )

    def open(self, path: str) -> pa.NativeFile:
        return self._files.open_input_file(posixpath.join(self._root, path))

    def chunks(self, path: str) -> Iterator[bytes]:
        """Yield a file's content in chunks. Buffers are sized to each chunk to avoid over-allocating for small files."""
        with self.open(path) as file:
            remaining_bytes = file.size()
            while remaining_bytes and (
                chunk := file.read(min(remaining_bytes, _BYTES_PER_BATCH))
            ):
                remaining_bytes -= len(chunk)
                yield chunk

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and move it into place on success, so that task retries are safe."""
        target_path = posixpath.join(self._root, stored_path(path))
        folder = posixpath.dirname(target_path)
        temp_path = posixpath.join(folder, f"{_TEMP_FILE_MARKER}{uuid.uuid4().hex}")
        if folder not in self._made_folders:
            self._files.create_dir(folder)
            self._made_folders.add(folder)
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._files.move(temp_path, target_path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``path`` and ``bytes`` of every file under a folder, listing subfolders in parallel."""
    uri = Location(spark, folder).uri()

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from TaskFolder(uri).entries("", recursive=False)

    def expand_subfolders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        root = TaskFolder(uri)
        for batch in batches:
            yield batch
            for subfolder in batch.filter(batch["bytes"].is_null())["path"].to_pylist():
                yield from root.entries(subfolder, recursive=True)

    schema = "path string, bytes bigint"
    entries = (
        spark.range(0, 1, 1, 1)
        .mapInArrow(list_top_level, schema)
        .repartition(get_partition_count(spark), "path")
    )
    return entries.mapInArrow(expand_subfolders, schema).where(
        F.col("bytes").isNotNull()
    )


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the binary ``content`` at each relative ``path``. Each task buffers one small batch at a time."""
    uri = Location(files.sparkSession, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = TaskFolder(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_read, path in enumerate(batch["path"].to_pylist(), start=1):
                with root.open(path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or num_read == len(batch):
                    paths = batch["path"][num_read - len(contents) : num_read]
                    yield pa.record_batch(
                        {"path": paths, "content": pa.array(contents, pa.binary())}
                    )
                    contents, buffered_bytes = [], 0

    return files.select("path").mapInArrow(
        read_partition, "path string, content binary"
    )


def with_digests(files: DataFrame, folder: str) -> DataFrame:
    """Add the SHA-256 ``digest`` of the file at each relative ``path``, reading it in chunks."""
    uri = Location(files.sparkSession, folder).uri()

    def compute_digests(paths: pa.Array) -> pa.Array:
        root, digests = TaskFolder(uri), []
        for path in paths.to_pylist():
            hasher = hashlib.sha256()
            for chunk in root.chunks(path):
                hasher.update(chunk)
            digests.append(hasher.digest())
        return pa.array(digests, pa.binary())

    partitioned_files = files.repartition(
        get_partition_count(files.sparkSession), "path"
    )
    return partitioned_files.withColumn(
        "digest", F.arrow_udf(compute_digests, "binary")("path")
    )


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's binary ``content`` to its relative ``path`` and return the number of files."""
    target_location = Location(files.sparkSession, folder)
    target_location.make_folder()
    uri = target_location.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = TaskFolder(uri)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                with root.create(path) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    return (
        files.select("path", "content")
        .mapInArrow(write_partition, "path string")
        .count()
    )


def copy_folder(spark: SparkSession, source: str, folder: str) -> int:
    """Copy every file under ``source`` into ``folder`` in parallel and return the number of files."""
    source_location = Location(spark, source)
    target_location = Location(spark, folder)
    if not source_location.exists():
        raise FileNotFoundError(source)
    target_location.make_folder()
    source_uri = source_location.uri()
    target_uri = target_location.uri()

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_root = TaskFolder(source_uri)
        target_root = TaskFolder(target_uri)
        for batch in batches:
            for file in batch.to_pylist():
                with target_root.create(file["path"]) as writer:
                    for chunk in source_root.chunks(file["stored"]):
                        writer.write(chunk)
            yield batch.select(["path"])

    encoded_path = F.col("path")
    files = list_files(spark, source).select(
        encoded_path.alias("stored"), decode_stored_path(encoded_path).alias("path")
    )
    return (
        files.repartition(get_partition_count(spark), "stored")
        .mapInArrow(copy_partition, "path string")
        .count()
    )
