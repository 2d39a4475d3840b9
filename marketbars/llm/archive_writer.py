"""Write pages as WACZ-style web archive packages: ZIP files containing a WARC file and its index."""

import hashlib
import itertools
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.archive_reader import MANIFEST, WebArchives
from marketbars.llm.text_arrays import iter_text_slices, limit_arrow_batch_size
from marketbars.llm.warc_records import format_record
from marketbars.operators.joins import lookup_join
from marketbars.sources.folders import TaskFolder
from marketbars.storage import Location, materialize

MIN_REVISIT_BYTES = 1000
PACKAGE_BYTES = 1 << 30

# Cap the record count because each package's index is sorted in task memory.
_MAX_PACKAGE_RECORDS = 200_000

_RECORD_ID_PREFIX = "<urn:x-page:"
_WARC_NAME = "data.warc.gz"
_INDEX_PATH = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_web_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
) -> WebArchives:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    The payload is the UTF-8 encoded HTML, with no size limit; null is written as empty. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a response
    record and the rest as revisit records. Duplicate rows produce duplicate records, so rows tied for the
    highest id are all responses. A page with a null id is always a response, and one with a null URL has no
    target URI. Whitespace in URLs is percent-encoded.

    A manifest lists the packages from successful task attempts, so orphaned files from a lost executor
    are never read.
    """
    target = Location(pages_df.sparkSession, folder)
    if target.names(hidden=True):
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    uri = target.uri()
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
            for page in batch[row_slice].to_pylist()
        )
        for first_page in pages:
            path = f"pages-{uuid.uuid4().hex}.wacz"
            with TaskFolder(uri).create(path) as stream:
                _write_package(
                    stream,
                    itertools.chain([first_page], pages),
                    capture_time,
                    package_bytes,
                )
            yield pa.record_batch({"path": [path]})

    limit_arrow_batch_size(pages_df.sparkSession)
    _with_revisit_targets(pages_df, min_revisit_bytes).mapInArrow(
        write_partition, "path string"
    ).write.parquet(f"{folder}/{MANIFEST}")
    return WebArchives(pages_df.sparkSession, folder)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id, returning null for records from other writers."""
    return F.regexp_extract(record_id, rf"^{_RECORD_ID_PREFIX}(-?\d+)>", 1).try_cast(
        "bigint"
    )


def _with_revisit_targets(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's revisit target, if any, as ``original``. Groups by digest rather than by full payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    is_dedup_candidate = (F.octet_length(payload) >= min_revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    digest = F.when(is_dedup_candidate, F.unhex(F.sha2(payload, 256)))
    captures_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), digest.alias("content")
    )
    duplicates_df = (
        captures_df.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("content").alias("copies"))
        .where(F.col("copies") > 1)
    )
    joined_df = lookup_join(
        captures_df,
        materialize(duplicates_df, "repeated-payloads"),
        ["content"],
        "left",
        ["page_id"],
    )
    return joined_df.select(
        "page_id", "url", "payload", F.nullif("original", "page_id").alias("original")
    )


def _write_package(
    stream: pa.NativeFile,
    pages: Iterator[dict],
    capture_time: datetime,
    package_bytes: int,
) -> None:
    """Write pages until the package is full. Members use ``ZIP_STORED`` to allow random access to records."""
    index_lines = []
    offset = 0
    warc_hash = hashlib.sha256()
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for page in pages:
                record, url = _build_warc_record(
                    page, capture_time
                ), _escape_target_uri(page["url"])
                index_entry = {
                    "url": url,
                    "filename": _WARC_NAME,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_surt_key(url)} {timestamp} {json.dumps(index_entry)}\n".encode()
                )
                warc_hash.update(record)
                offset += warc.write(record)
                if offset >= package_bytes or len(index_lines) >= _MAX_PACKAGE_RECORDS:
                    break
        index_content = b"".join(sorted(index_lines))
        package.writestr(_INDEX_PATH, index_content)
        resources = [
            _build_resource_entry(
                f"archive/{_WARC_NAME}", offset, warc_hash.hexdigest()
            ),
            _build_resource_entry(
                _INDEX_PATH,
                len(index_content),
                hashlib.sha256(index_content).hexdigest(),
            ),
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )


def _build_resource_entry(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _build_warc_record(page: dict, capture_time: datetime) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page["page_id"]),
        "WARC-Date": f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original_id is None:
        return format_record(headers, http_head.encode() + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original_id),
    }
    return format_record(headers | revisit_headers, http_head.encode())


def _make_record_id(page_id: int | None) -> str:
    return (
        f"<{uuid.uuid4().urn}>" if page_id is None else f"{_RECORD_ID_PREFIX}{page_id}>"
    )


def _escape_target_uri(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _surt_key(url: str | None) -> str:
    """Build a SURT sort key by reversing the host labels, so a site's pages are adjacent in the index."""
    host, _, path = (url or "").lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
