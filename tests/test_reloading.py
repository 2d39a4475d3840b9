from hashlib import sha256

import pytest

from marketbars.plans.etl import ingest_download
from marketbars.plans.reloading import ReloadableTables
from marketbars.session import create_small_dataframe
from marketbars.sources.downloads import Download
from marketbars.sources.folders import with_digests
from marketbars.storage import Journal
from tests.comparison import assert_rows, assert_same_table
from tests.made_up import make_price_csv, write_folder

INITIAL_FILES = {
    "symbols.csv": "Symbol,Security Name\nSAME,Same\nNAMED,Old\n",
    **{
        f"stocks/{name}.csv": make_price_csv(range(35))
        for name in ("SAME", "NAMED", "GONE", "_EDIT", "TWO.A", "TWO.B")
    },
}
UPDATED_FILES = {
    path: text
    for path, text in INITIAL_FILES.items()
    if path not in ("stocks/GONE.csv", "stocks/TWO.A.csv")
} | {
    "symbols.csv": "Symbol,Security Name\nSAME,Same\nNAMED,New\n",
    "stocks/_EDIT.csv": make_price_csv(range(35), 200),
    "etfs/NEW.csv": make_price_csv(range(3)),
}


def test_incremental_update_reloads_only_changes_and_matches_full_load(
    spark, tmp_path, monkeypatch
):
    tables = ReloadableTables(spark, str(tmp_path / "store"))
    updated_dir = write_folder(tmp_path / "later", UPDATED_FILES)
    tables.update(write_folder(tmp_path / "earlier", INITIAL_FILES))

    def raise_os_error(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", raise_os_error)
        tables.update(updated_dir)
    assert tables.raw().count() == 6 * 35

    expected_changes = {
        "etfs/NEW": "added",
        "stocks/_EDIT": "changed",
        "stocks/GONE": "removed",
        "stocks/TWO.A": "removed",
    }
    assert_rows(
        tables.update(updated_dir),
        [(f"{name}.csv", change) for name, change in expected_changes.items()],
    )
    assert_rows(tables.update(updated_dir), [])
    full_load = ingest_download(spark, updated_dir, str(tmp_path / "full"))
    for stored_df, expected_df in (
        (tables.raw(), full_load.raw),
        (tables.features(), full_load.features),
    ):
        assert_same_table(stored_df.drop("load_no").toArrow(), expected_df.toArrow())
        load_no_by_symbol = dict(stored_df.select("symbol", "load_no").collect())
        assert load_no_by_symbol == {
            "SAME": 0,
            "NAMED": 1,
            "_EDIT": 1,
            "TWO": 1,
            "NEW": 1,
        }


def test_update_lists_files_once_and_reads_unchanged_files_only_for_digests(
    spark, tmp_path
):
    source_dir = write_folder(tmp_path, INITIAL_FILES)
    reader = Download(spark, source_dir)
    digests_df = with_digests(reader.price_files(), source_dir).select(
        "file_path", "digest"
    )
    write_folder(tmp_path, {"etfs/LATE.csv": make_price_csv(range(3))})
    price_paths = [path for path in INITIAL_FILES if path != "symbols.csv"]
    assert dict(digests_df.collect()) == {
        path: sha256((tmp_path / path).read_bytes()).digest() for path in price_paths
    }

    (tmp_path / "stocks/SAME.csv").unlink()
    changed_files_df = create_small_dataframe(
        spark, [("stocks/TWO.B.csv",)], "file_path string"
    )
    assert [
        row.symbol for row in reader.price_rows(only=changed_files_df).collect()
    ] == ["TWO"] * 35
