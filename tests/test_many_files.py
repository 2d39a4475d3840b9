"""Test reading downloads that contain a large number of small files."""

import pytest
from pyspark.sql import DataFrameReader

from marketbars.queries import inputs
from marketbars.sources import folders
from marketbars.sources.downloads import Download
from marketbars.sources.folders import TaskFolder, list_files, read_files
from marketbars.storage import Location
from tests.comparison import assert_rows, assert_same_table
from tests.made_up import make_price_csv, write_folder


def test_file_listing_runs_only_on_executors(spark, tmp_path, monkeypatch):
    for cls, method in (
        (DataFrameReader, "load"),
        (DataFrameReader, "text"),
        (Location, "has_match"),
    ):
        monkeypatch.setattr(
            cls,
            method,
            lambda *_, **__: pytest.fail("the folder was listed outside a task"),
        )
    files = {
        "symbols.csv": "Symbol,Security Name\nA,B\n",
        "etfs/A.csv": make_price_csv(range(3)),
    }
    reader = Download(
        spark, write_folder(tmp_path, files | {"etfs/_B.csv": make_price_csv(range(2))})
    )
    assert_rows(reader.listings(), [("A", "B")])
    assert_rows(reader.price_rows().groupBy("symbol").count(), [("A", 3), ("_B", 2)])


@pytest.mark.parametrize("whole_file_bytes", [300, 1 << 20])
def test_spark_reader_fallback_matches_direct_read(
    spark, awkward_dir, monkeypatch, whole_file_bytes
):
    folder = inputs.prepare_download_folder(spark, awkward_dir)
    direct = Download(spark, folder, whole_file_bytes)
    assert not TaskFolder.reaches("elsewhere://store/download")
    monkeypatch.setattr(TaskFolder, "reaches", lambda _: False)
    fallback = Download(spark, folder, whole_file_bytes)
    assert_same_table(
        *(
            reader.price_rows().drop("block_no", "line_no").toArrow()
            for reader in (fallback, direct)
        )
    )
    assert_same_table(fallback.listings().toArrow(), direct.listings().toArrow())


def test_read_files_preserves_paths_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_BYTES_PER_BATCH", 10)
    files = {f"{size}.txt": "x" * size for size in range(15)}
    source = write_folder(tmp_path, files)
    contents_df = read_files(list_files(spark, source).coalesce(1), source)
    assert dict(contents_df.collect()) == {
        path: text.encode() for path, text in files.items()
    }
