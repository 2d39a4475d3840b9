import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketbars.llm.archive_reader import WebArchives, resolve_revisits
from marketbars.llm.archive_writer import extract_page_id, write_web_archives
from marketbars.llm.queries import archive_pages
from marketbars.llm.tables import SCHEMAS
from marketbars.llm.warc_records import format_record, parse_records
from marketbars.llm.zip_directory import CorruptArchiveError, open_range, read_members
from marketbars.session import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_ROWS, with_conflicting_columns

PAGES = [
    *(
        (page_id, f"https://example.com/{page_id}", "é" * 500)
        for page_id in range(-30, 1)
    ),
    (0, "https://example.com/0", "é" * 500),
    (1, None, "x" * 999),
    (2, "no url\r\nWARC-Type: metadata", "x" * 999),
    (3, "", "\r\n\r\nWARC/1.1\r\n\r\nPK\x05\x06"),
    *((page_id, "http://example.org/ü", html) for page_id, html in EDGE_CASE_ROWS),
]


def handwritten_record(name: str) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: {name}\r\n folded\r\nContent-Length: {len(name)}"
    return f"{header}\r\n\r\n{name}\r\n\r\n".encode()


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "empty": b"",
        "ä/stored": b"PK\x05\x06" * 50,
        "deflated": b"abc" * 1_000_000,
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = b"PK\x05\x06" + b"not the end record, only a comment"
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == zip64
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        assert contents == {
            member.name: open_range(
                file, member.data_offset(file), member.stored_bytes, member.method
            ).read()
            for member in read_members(file)
        }


def test_pages_round_trip_through_interoperable_packages(spark, tmp_path, no_broadcast):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, PAGES, SCHEMAS["pages"])
    )
    archives = write_web_archives(
        pages_df.coalesce(2), str(tmp_path), package_bytes=3000
    )
    package_paths = sorted(tmp_path.glob("*.wacz"))
    assert len(package_paths) > 2
    for path in package_paths:
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
    (tmp_path / "left-by-a-lost-executor.wacz").write_bytes(
        package_paths[0].read_bytes()
    )

    records_df = resolve_revisits(archives.records()).select(
        extract_page_id("record_id"), F.col("payload").cast("string")
    )
    assert Counter(map(tuple, records_df.collect())) == Counter(
        (page_id, html or "") for page_id, _, html in PAGES
    )
    [record] = archives.records(
        archives.ranges().where(F.col("url") == "https://example.com/-7")
    ).collect()
    assert (record.record_type, record.refers_to, record.payload) == (
        "revisit",
        "<urn:x-page:0>",
        b"",
    )
    with pytest.raises(FileExistsError):
        write_web_archives(pages_df, str(tmp_path))


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_only_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, pages
):
    create_small_dataframe(spark, pages, SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 0) if html == "é" * 500 and page_id != 0 else ("response", None)
        )
        expected[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref
        ] += 1
    assert (
        Counter(map(tuple, archive_pages(spark, str(tmp_path)).collect())) == expected
    )


def test_reads_third_party_packages_and_reports_corruption(spark, tmp_path):
    # The corrupt record and the truncated file are synthetic.
    valid = gzip.compress(handwritten_record("indexed"))
    corrupt = gzip.compress(handwritten_record("lost"))[:30]
    byte_ranges = [(0, len(corrupt)), (len(corrupt), len(valid))]
    entries = [
        json.dumps(
            {"filename": "a.warc.gz", "offset": str(offset), "length": str(size)}
        )
        for offset, size in byte_ranges
    ]
    with zipfile.ZipFile(tmp_path / "foreign.zip", "w") as package:
        package.writestr("archive/a.warc.gz", corrupt + valid)
        package.writestr(
            "indexes/index.cdx.gz",
            gzip.compress("".join(f"k 1 {entry}\n" for entry in entries).encode()),
        )
        package.writestr(
            "archive/plain.warc",
            handwritten_record("first") + handwritten_record("second"),
        )
        package.writestr(
            "archive/packed.warc", handwritten_record("deflated"), zipfile.ZIP_DEFLATED
        )
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "foreign.zip").read_bytes()[:-9])
    rows = WebArchives(spark, str(tmp_path)).records().collect()
    names = ("deflated", "first", "indexed", "second")
    assert {row.url: row.payload.decode() for row in rows if not row.error} == {
        f"{name} folded": name for name in names
    }
    assert sorted(row.path for row in rows if row.error) == ["cut.wacz", "foreign.zip"]


def test_reads_each_record_once_with_partial_duplicate_or_corrupt_index(
    spark, tmp_path
):
    # The malformed index entries are synthetic.
    names = "abcd"
    record_size = len(handwritten_record("a"))
    second_entry = {
        "filename": "a.warc",
        "url": "b",
        "offset": record_size,
        "length": record_size - len("\r\n\r\n"),
    }
    indexes = {
        "partial.zip": [second_entry],
        "repeated.zip": [second_entry, second_entry],
        "outside.zip": [second_entry, second_entry | {"offset": 9 * record_size}],
        "mistyped.zip": [
            second_entry | {"url": 7},
            second_entry | {"offset": [], "filename": None},
        ],
    }
    for path, entries in indexes.items():
        with zipfile.ZipFile(tmp_path / path, "w") as package:
            package.writestr("archive/a.warc", b"".join(map(handwritten_record, names)))
            package.writestr(
                "indexes/index.cdxj",
                "".join(f"k 1 {json.dumps(entry)}\n" for entry in entries),
            )
    rows = WebArchives(spark, str(tmp_path)).records().collect()
    actual = sorted((row.path, row.payload.decode()) for row in rows if not row.error)
    assert actual == sorted((path, name) for path in indexes for name in names)
    assert sorted(row.path for row in rows if row.error) == [
        "mistyped.zip",
        "outside.zip",
    ]


@pytest.mark.parametrize("length", [10**15, 10**30, -1, ""])
def test_invalid_content_length_raises_without_allocating_memory(length):
    # The Content-Length values are synthetic.
    stream = io.BufferedReader(
        io.BytesIO(f"WARC/1.1\r\nContent-Length: {length}\r\n\r\nshort".encode())
    )
    with pytest.raises(CorruptArchiveError):
        list(parse_records(stream))


@pytest.mark.parametrize("line_end", [b"\r\n", b"\n"])
def test_http_body_starts_after_first_crlf_or_lf_blank_line(line_end):
    body = b"one\r\n\r\ntwo\n\nthree"
    message = line_end.join([b"HTTP/1.0 200 OK", b"Server: old", b"", body])
    record = gzip.decompress(
        format_record({"Content-Type": "application/http"}, message)
    )
    assert [payload for _, payload in parse_records(io.BytesIO(record))] == [body]
