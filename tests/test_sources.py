import csv
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketbars.operators.cleaning import clean_bars
from marketbars.queries import ingestion, inputs, steps
from marketbars.schema import NUMERIC_COLUMNS
from marketbars.session import create_small_dataframe
from marketbars.sources import archives
from marketbars.sources.archives import ArchiveReader
from marketbars.sources.downloads import Download
from marketbars.sources.folders import (
    TaskFolder,
    list_files,
    decode_stored_path,
    stored_path,
)
from marketbars.sources.prediction_log import write_prediction_log
from marketbars.sources.price_text import audit_files
from marketbars.sources.published import (
    read_symbol_dataset,
    write_sorted,
    write_symbol_datasets,
)
from marketbars.sources.tables import read_table
from tests import made_up
from tests.comparison import assert_rows, assert_same_table
from tests.made_up import bar, make_bars_df, make_price_csv, write_folder, zipped
from tests.unzipping import read_unzipped, unzip_all

PRICE_ROW_COLUMNS = ("file_path", "symbol", "trade_date", *NUMERIC_COLUMNS)


def collect_in_file_order(reader: Download | ArchiveReader) -> list:
    return (
        reader.price_rows()
        .orderBy(*reader.row_order)
        .select(*PRICE_ROW_COLUMNS)
        .collect()
    )


def test_csv_fields_are_mapped_by_header_name(spark, tmp_path):
    files = {
        "etfs/A B+.X.csv": 'Volume,Note,"Date",Open\r\n1.2e3,"a,b",2023-13-45,halted\r\n7\r\n'
    }
    files["etfs/B.txt"] = "x\n1"
    assert collect_in_file_order(
        Download(spark, write_folder(tmp_path / "a b%20#", files))
    ) == [
        ("etfs/A B+.X.csv", "A B+", "2023-13-45", None, None, None, None, None, 1200.0),
        ("etfs/A B+.X.csv", "A B+", None, None, None, None, None, None, 7.0),
    ]


def test_listings_preserve_quotes_newlines_and_null_like_tickers(spark, tmp_path):
    files = {"symbols_a.csv": 'Security Name,X,Symbol\n"A ""B"",\nInc.",,NA\n,,007\n'}
    assert_rows(
        Download(spark, write_folder(tmp_path, files)).listings(),
        [("NA", 'A "B",\nInc.'), ("007", None)],
    )


def test_split_file_reads_match_whole_file_reads(spark, awkward_dir, configure):
    folder = inputs.prepare_download_folder(spark, awkward_dir)
    expected_rows = collect_in_file_order(Download(spark, folder))
    expected_listings = Download(spark, folder).listings().toArrow()
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.sources.binaryFile.maxLength", 9)
    split_reader = Download(spark, folder, whole_file_bytes=9)
    assert split_reader.price_rows().where(F.col("block_no") > 0).count() > 100
    assert collect_in_file_order(split_reader) == expected_rows
    assert_same_table(split_reader.listings().toArrow(), expected_listings)


@pytest.mark.parametrize("whole_file_bytes", [50, 1 << 20])
def test_audit_matches_for_folder_and_table_sources(
    spark, awkward_dir, whole_file_bytes
):
    expected = ingestion.audit_price_files(spark, awkward_dir).toArrow()
    reader = Download(
        spark, inputs.prepare_download_folder(spark, awkward_dir), whole_file_bytes
    )
    assert_same_table(reader.audit().toArrow(), expected)
    assert_same_table(
        audit_files(
            read_table(spark, awkward_dir, "price_files"), whole_file_bytes
        ).toArrow(),
        expected,
    )


def test_stored_paths_stay_inside_folder_and_round_trip(spark, awkward_dir):
    files_df = list_files(spark, inputs.prepare_download_folder(spark, awkward_dir))
    assert_rows(
        files_df.select(decode_stored_path(F.col("path"))),
        [(path,) for path in made_up.DOWNLOAD_FILES],
    )
    assert stored_path("stocks/A B+.csv") == "stocks/A B+.csv"


def test_failed_task_leaves_no_partial_file_and_can_be_retried(spark, tmp_path):
    folder = TaskFolder(tmp_path.as_uri())
    with pytest.raises(SystemExit), folder.create("etfs/A.csv") as stream:
        stream.write(b"half")
        raise SystemExit
    assert_rows(list_files(spark, str(tmp_path)), [])
    for _ in range(2):
        with folder.create("etfs/A.csv") as stream:
            stream.write(b"whole")
    assert_rows(list_files(spark, str(tmp_path)), [("etfs/A.csv", 5)])


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_archive_ingestion_matches_reference_implementation(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    members = unzip_all(data_dir)

    def classify_member(path: str) -> str:
        folder, _, name = path.rpartition("/")
        if name.endswith(".csv") and folder in ("etfs", "stocks"):
            return "prices"
        return (
            "symbols"
            if name == path and name.startswith("symbols") and name.endswith(".csv")
            else "other"
        )

    assert_rows(
        ingestion.unpack_archives(spark, data_dir),
        [
            (
                (
                    archive_id,
                    path,
                    classify_member(path),
                    "ok",
                    len(content),
                    content.count(b"\n"),
                )
                if content is not None
                else (
                    archive_id,
                    path or "",
                    path and classify_member(path),
                    "damaged" if path else "unreadable",
                    None,
                    None,
                )
            )
            for archive_id, path, content in members
        ],
    )

    price_rows, names_by_symbol = read_unzipped(data_dir, tmp_path)
    assert_rows(steps.scan_zip_archives(spark, data_dir), price_rows)
    assert_rows(
        ingestion.archives_to_raw_table(spark, data_dir),
        [
            (archive_id, symbol, name, *rest)
            for archive_id, _, symbol, *rest in price_rows
            for name in names_by_symbol.get(symbol, [None])
        ],
    )


def test_chunked_member_reads_match_whole_member_reads(spark, awkward_dir):
    folder = inputs.prepare_archive_folder(spark, awkward_dir)
    default_reader = ArchiveReader(spark, folder)
    chunked_reader = ArchiveReader(spark, folder, block_bytes=9)
    assert collect_in_file_order(chunked_reader) == collect_in_file_order(
        default_reader
    )
    assert_same_table(
        chunked_reader.listings().toArrow(), default_reader.listings().toArrow()
    )


def test_large_archive_is_read_in_parallel(spark, tmp_path):
    members = {f"stocks/S{i}.csv": make_price_csv(range(2000)) for i in range(60)}
    prices_df = ArchiveReader(
        spark, write_folder(tmp_path, {"all.zip": zipped(members)})
    ).price_rows()
    rows_per_partition = [
        count
        for _, count in prices_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 120_000
    assert max(rows_per_partition) < 120_000 / 3


def test_storage_error_is_not_treated_as_archive_corruption():
    class FailingFile(pa.BufferReader):
        def read_at(self, size, offset):
            raise OSError("connection reset")

    archive_file = archives._ArchiveFile(FailingFile(zipped({"a": "b"})))
    with pytest.raises(archives.StorageError):
        list(archives._iter_archive_members("a.zip", archive_file, tasks=1))


def read_ids_in_filename_order(folder: Path) -> list[int]:
    return [
        bar_id
        for file in sorted(folder.glob("*.parquet"))
        for bar_id in pq.read_table(file)["bar_id"].to_pylist()
    ]


def test_write_sorted_orders_rows_across_files_by_filename(
    spark, awkward_dir, tmp_path
):
    numbered_df = write_sorted(
        inputs.load_clean_bars(spark, awkward_dir), str(tmp_path / "sorted")
    )
    assert len(list((tmp_path / "sorted").glob("*.parquet"))) > 4
    assert read_ids_in_filename_order(tmp_path / "sorted") == [
        row.bar_id for row in numbered_df.orderBy("row_no").collect()
    ]


def test_symbol_datasets_are_sorted_partitioned_and_overwritten(spark, tmp_path):
    path = str(tmp_path / "by-symbol")
    write_symbol_datasets(clean_bars(make_bars_df(spark, [bar("GONE")])), path)
    edge_case_symbols = ["ab", "007", "7", "NA", "NULL", "", "A B+=#", "a/b"]
    bars = [bar("AB", -day) for day in range(200)] + [
        bar(symbol) for symbol in edge_case_symbols
    ]
    assert write_symbol_datasets(
        clean_bars(make_bars_df(spark, bars)), path
    ).count() == len(bars)

    partition_dirs = [
        folder.name.lower() for folder in Path(path).iterdir() if folder.is_dir()
    ]
    assert len(set(partition_dirs)) == len(partition_dirs) == len(edge_case_symbols) + 1
    assert len(list(Path(path, "symbol_key=AB").glob("*.parquet"))) > 4
    assert read_ids_in_filename_order(Path(path, "symbol_key=AB")) == list(
        reversed(range(200))
    )
    for symbol in edge_case_symbols:
        assert [
            row.symbol for row in read_symbol_dataset(spark, path, symbol).collect()
        ] == [symbol]


def test_prediction_log_is_standard_csv(spark, tmp_path):
    rows = [
        (call_id, text, math.pi / 10**call_id)
        for call_id, text in enumerate(made_up.RESPONSES)
    ]
    log_df = create_small_dataframe(
        spark, rows, "call_id bigint, vol_prediction string, duration_s double"
    ).coalesce(1)
    write_prediction_log(log_df, str(tmp_path / "log"))
    with next((tmp_path / "log").glob("*.csv")).open(newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["call_id", "vol_prediction", "duration (in seconds)"]
    parsed_rows = [
        (int(call_id), text, float(seconds)) for call_id, text, seconds in records
    ]
    assert parsed_rows == [
        (call_id, text or "", seconds) for call_id, text, seconds in rows
    ]


def test_filtered_read_of_many_small_files_limits_partition_count(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    num_partitions = max(8, 2 * spark.sparkContext.defaultParallelism)
    source_dir = write_folder(
        tmp_path / "source",
        {f"etfs/S{n}.csv": make_price_csv(range(3)) for n in range(5 * num_partitions)},
    )
    prices_df = Download(spark, source_dir).price_rows(
        only=create_small_dataframe(spark, [("etfs/S7.csv",)], "file_path string")
    )
    assert prices_df.rdd.getNumPartitions() == num_partitions
    assert [row.symbol for row in prices_df.collect()] == ["S7"] * 3
