"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

The first step reads each package's central directory and indexes to find the records' byte ranges. The
second distributes those ranges across tasks and fetches them. Large packages are therefore read in
parallel, and filtering the ranges between the steps avoids reading unneeded records.
"""

import gzip
import itertools
import json
import posixpath
import struct
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbars.llm.warc_records import BLANK_LINE, open_decompressed, parse_records
from marketbars.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    ZipMember,
    open_range,
    read_members,
)
from marketbars.operators.joins import lookup_join
from marketbars.session import get_partition_count
from marketbars.sources.folders import TaskFolder, list_files
from marketbars.storage import Location, materialize

MANIFEST = "manifest"
RANGE_SCHEMA = "path string, member string, url string, offset bigint, length bigint, method int, error string"
RECORD_SCHEMA = (
    "path string, member string, record_id string, record_type string, url string, date string, "
    "refers_to string, stated_digest string, payload binary, error string"
)

_WARC_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

# Input split size. Records that start in the same split of a package are read by the same task.
_RANGE_BYTES = 1 << 20
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 10_000


class WebArchives:
    """Reader for the packages in a folder's manifest, or all ``.wacz`` and ``.zip`` files if there is no manifest.

    Corrupt data never fails the job: it produces a row with the package's ``path`` and an ``error``. Storage
    errors propagate so that Spark retries the task. A folder with no packages produces no rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)

    def packages(self) -> DataFrame:
        if (manifest := self._folder / MANIFEST).exists():
            return self._spark.read.schema("path string").parquet(manifest.path)
        return (
            list_files(self._spark, self._folder.path)
            .where(F.col("path").rlike(r"\.(wacz|zip)$"))
            .select("path")
        )

    def ranges(self) -> DataFrame:
        """Return the ``url`` and byte range of every indexed record.

        Each part of a WARC member not covered by a CDXJ index becomes a single range with a null URL, as
        does each ZIP-compressed member. No records are lost if an index is missing, partial or corrupt.
        """
        packages_df = self.packages().repartition(
            get_partition_count(self._spark), "path"
        )
        return self._read(
            packages_df, lambda file, _: _locate_records(file), RANGE_SCHEMA
        )

    def records(self, ranges: DataFrame | None = None) -> DataFrame:
        """Read the records in the given subset of ``ranges()``, or all records by default.

        Revisit records have an empty payload. A record listed in multiple indexes is read only once.
        """
        ranges_df = self.ranges() if ranges is None else ranges
        partitioned_df = (
            ranges_df.withColumn("stretch", F.floor(F.col("offset") / _RANGE_BYTES))
            .repartition(get_partition_count(self._spark), "path", "stretch")
            .dropDuplicates(["path", "stretch", "offset", "error"])
        )
        return self._read(
            partitioned_df.sortWithinPartitions("path", "stretch", "offset"),
            _fetch_records,
            RECORD_SCHEMA,
        )

    def _read(
        self,
        requests_df: DataFrame,
        read_fn: Callable[[pa.NativeFile, dict], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Apply ``read_fn`` to each read request. Consecutive requests for the same package share a file handle."""
        uri = self._folder.uri()
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            folder = TaskFolder(uri)
            requests = (request for batch in batches for request in batch.to_pylist())
            for path, package_requests in itertools.groupby(
                requests, key=lambda request: request["path"]
            ):
                with folder.open(path) as file:
                    for request in package_requests:
                        yield from (
                            {"path": path} | row
                            for row in _capture_read_errors(read_fn(file, request))
                        )

        return requests_df.mapInArrow(
            lambda batches: _to_record_batches(read_partition(batches), arrow_schema),
            schema,
        )


def resolve_revisits(
    records_df: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` from the record it references, or with nulls if that record is missing.

    ``records_df`` is scanned several times, so materialize it first. Only revisits and their originals are joined.
    """
    columns = list(columns)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit)
    non_revisits_df = records_df.where(~is_revisit)
    originals_df = (
        non_revisits_df.select(F.col("record_id").alias("refers_to"), *columns)
        .join(revisits_df.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    lookup_df = materialize(originals_df, "originals")
    return non_revisits_df.unionByName(
        lookup_join(
            revisits_df.drop(*columns), lookup_df, ["refers_to"], "left", ["record_id"]
        )
    )


def _locate_records(file: pa.NativeFile) -> Iterator[dict]:
    members = list(read_members(file))
    data_offsets = {
        member: member.data_offset(file)
        for member in members
        if member.name.endswith(_WARC_SUFFIXES)
    }
    seekable_warcs = {
        posixpath.basename(warc.name): warc
        for warc in data_offsets
        if warc.method == STORED
    }
    indexed_bounds = {warc: array("q") for warc in data_offsets}

    def iter_indexed_ranges(index: ZipMember) -> Iterator[dict]:
        for name, url, offset, length in _read_index_entries(file, index):
            if warc := seekable_warcs.get(name):
                if not 0 <= offset < offset + length <= warc.stored_bytes:
                    raise CorruptArchiveError(f"the index points outside {warc.name}")
                indexed_bounds[warc].extend((offset, offset + length))
                yield _build_range_row(warc, data_offsets[warc] + offset, length) | {
                    "url": url
                }

    for member in members:
        if member.name.endswith(_INDEX_SUFFIXES):
            yield from _capture_read_errors(iter_indexed_ranges(member))
    for warc, start in data_offsets.items():
        yield from (
            _build_range_row(warc, start + offset, length)
            for offset, length in _find_unindexed_ranges(
                indexed_bounds[warc], warc.stored_bytes
            )
        )


def _build_range_row(warc: ZipMember, offset: int, length: int) -> dict:
    return {
        "member": warc.name,
        "offset": offset,
        "length": length,
        "method": warc.method,
    }


def _find_unindexed_ranges(
    indexed_bounds: array, size: int
) -> Iterator[tuple[int, int]]:
    """Return the offset and length of each unindexed gap, allowing for indexes that omit trailing blank lines."""
    starts, ends = np.sort(np.array(indexed_bounds, np.int64).reshape(-1, 2), axis=0).T
    offsets = np.append(0, ends)
    lengths = np.append(starts, size) - offsets
    is_gap = lengths > len(BLANK_LINE)
    return zip(offsets[is_gap].tolist(), lengths[is_gap].tolist(), strict=True)


def _read_index_entries(
    file: pa.NativeFile, index: ZipMember
) -> Iterator[tuple[str, str | None, int, int]]:
    """Yield the member name, URL, offset and length from each CDXJ line (``<sort key> <timestamp> <JSON>``)."""
    for line in open_decompressed(
        open_range(file, index.data_offset(file), index.stored_bytes, index.method)
    ):
        json_block = line.split(b" ", 2)[-1]
        if json_block.startswith(b"{") and not line.startswith(b"!meta "):
            entry = {
                name: str(value)
                for name, value in json.loads(json_block).items()
                if value is not None
            }
            yield posixpath.basename(entry["filename"]), entry.get("url"), int(
                entry["offset"]
            ), int(entry["length"])


def _fetch_records(file: pa.NativeFile, place: dict) -> Iterator[dict]:
    if place["error"]:
        yield {"error": place["error"]}
        return
    stream = open_decompressed(
        open_range(file, place["offset"], place["length"], place["method"])
    )
    for headers, payload in parse_records(stream):
        fields = {
            column: headers.get(name) for column, name in _WARC_HEADER_BY_COLUMN.items()
        }
        yield fields | {"member": place["member"], "payload": payload}


def _capture_read_errors(rows: Iterable[dict]) -> Iterator[dict]:
    try:
        yield from rows
    except (
        ValueError,
        KeyError,
        EOFError,
        struct.error,
        zlib.error,
        gzip.BadGzipFile,
    ) as exc:
        yield {"error": repr(exc)}


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, payload_bytes = [], 0
    for row in rows:
        batch.append(row)
        payload_bytes += len(row.get("payload", b""))
        if payload_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, payload_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
