from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from marketbars.operators.versions import (
    BAR_KEY,
    build_merged_features,
    read_versions,
    prefilter_recent_versions,
    build_revision_history,
    get_versions_as_of,
)
from marketbars.plans.maintenance import BarStore, FeatureStore
from marketbars.schema import FEATURES
from marketbars.session import create_small_dataframe
from marketbars.sources.keyed_table import KeyedTable
from marketbars.storage import (
    Journal,
    Location,
    materialize,
    get_shared_folder,
    write_table,
)
from tests.comparison import assert_rows, assert_same_table
from tests.made_up import bar, make_bars_df, make_df, make_timestamp, update

SCHEMA = "name string, version int"


def test_materialize_writes_to_shared_folder(spark):
    root = Location(spark, get_shared_folder(spark)).uri().removeprefix("file:")
    assert all(
        root in file for file in materialize(spark.range(3), "numbers").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_local_mode_sets_default_shared_folder():
    session = Mock(
        conf={}, sparkContext=Mock(master="local[2]", getCheckpointDir=lambda: None)
    )
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_marker_file_is_never_overwritten(spark, tmp_path):
    marker = Location(spark, str(tmp_path)) / "ledger" / "0"
    marker.create("first")
    with pytest.raises(FileExistsError):
        marker.create("second")
    assert marker.read_text() == "first"


def test_journal_tracks_entries_after_each_append(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() is None
    for number in range(10):
        journal.append({"number": number})
        assert (len(journal), journal.latest()) == (number + 1, {"number": number})
    assert [entry["number"] for entry in journal] == list(range(10))


@pytest.mark.parametrize("name", ["notes.txt", ".profile"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError, match=name):
            write_table(spark.range(1), str(path))
    assert (tmp_path / name).read_text() == "keep me"


@pytest.mark.parametrize(("newest_by", "version_of_a"), [((), 1), (["version"], 9)])
def test_merge_and_compaction_preserve_upserts(
    spark, tmp_path, newest_by, version_of_a
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], newest_by, merge_every=2)
    assert_rows(table.read(), [])
    for batch in (
        [("a", 9), ("b", 1)],
        [("a", 2), ("c", 1)],
        [],
        [("c", 2)],
        [("a", 1)],
    ):
        table.upsert(create_small_dataframe(spark, batch, SCHEMA))
    expected = [("a", version_of_a), ("b", 1), ("c", 2)]
    assert_rows(table.read(), expected)
    assert len(table.obsolete_folders()) == 6

    table.compact()
    assert_rows(table.read(), expected)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_merge_can_be_retried_after_failure_before_commit(spark, tmp_path, monkeypatch):
    store = BarStore(spark, str(tmp_path))
    store.load(
        make_bars_df(
            spark, [bar(day=0), bar(day=1, volume=1.0), bar(day=1, volume=2.0)]
        )
    )
    updates = [
        update(1, 5, day=0, volume=None),
        update(2, 4, day=0),
        update(3, 0, day=2),
    ]
    updates.append(update(4, 9, day=1, open_price=None))

    def raise_os_error(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "create", raise_os_error)
        store.merge(make_df(spark, "bar_updates", updates))
    assert_rows(
        store.table.read().select("volume", "outcome"), [(100.0, "kept"), (2.0, "kept")]
    )

    expected = [(None, "updated"), (2.0, "kept"), (100.0, "inserted")]
    for batch in (updates, updates, updates[1:]):
        store.merge(make_df(spark, "bar_updates", batch))
        assert_rows(store.table.read().select("volume", "outcome"), expected)
    assert pq.read_table(store.rejected_path)["reason"].to_pylist() == ["no_open"]


def test_refresh_writes_only_affected_rows_and_matches_full_rebuild(spark, tmp_path):
    bars = [
        bar(symbol, 3 * n, volume=float(n * n))
        for symbol in ("AB", "CD")
        for n in range(300)
    ]
    history_df = make_bars_df(spark, bars)
    first_batch = [
        update(1, 0, day=150, volume=7.0),
        update(2, 0, day=601),
        update(3, 0, day=2000),
    ]
    second_batch = [
        update(4, 1, day=153, volume=None),
        update(0, 0, day=150, volume=8.0),
    ]
    store = FeatureStore(spark, str(tmp_path))
    store.load(history_df)
    for batch in (first_batch, first_batch, second_batch):
        store.refresh(make_df(spark, "bar_updates", batch))

    assert [
        pq.read_table(folder).num_rows for folder in sorted(tmp_path.glob("data/*"))
    ] == [600, 30 + 30 + 1, 30]
    rebuilt_df = build_merged_features(
        history_df, make_df(spark, "bar_updates", first_batch + second_batch)
    )
    assert_same_table(
        *(
            df.select(*BAR_KEY, *FEATURES).toArrow()
            for df in (store.table.read(), rebuilt_df)
        )
    )


def test_refresh_handles_multi_block_series_with_duplicates_and_null_keys(
    spark, tmp_path, small_blocks
):
    # The null symbols and the malformed date are synthetic cases for this test.
    bars = [
        bar(symbol, day, bar_id=day) for symbol in ("AB", None) for day in range(100)
    ]
    updates = [
        update(1, 0, day=50, volume=130.0),
        update(2, 0, None, 50),
        update(3, 0, trade_date="?"),
    ]
    store = FeatureStore(spark, str(tmp_path))
    store.load(make_df(spark, "daily_bars", bars + bars))
    for batch in ([], updates + updates, [update(4, -1, day=50, volume=0.0)]):
        store.refresh(make_df(spark, "bar_updates", batch))
    assert_rows(
        store.table.read().groupBy("symbol", "refreshed", "vol_moving_avg").count(),
        [
            *[
                ("AB", False, None, 29),
                ("AB", False, 100.0, 41),
                ("AB", True, 101.0, 30),
            ],
            *[(None, False, None, 29), (None, False, 100.0, 71), (None, True, None, 1)],
        ],
    )


def test_revision_history_supports_point_in_time_queries(spark):
    updates = [
        update(1, 10, volume=1.0),
        update(2, 10, volume=2.0),
        update(3, 60, day=1, volume=3.0),
    ]
    revisions_df = build_revision_history(
        make_bars_df(spark, [bar()]), make_df(spark, "bar_updates", updates)
    )
    for minute, volumes in {9: [100.0], 10: [2.0], 60: [2.0, 3.0]}.items():
        assert_rows(
            get_versions_as_of(revisions_df, make_timestamp(minute)).select("volume"),
            zip(volumes),
        )


def test_prefilter_retains_all_versions_of_recent_bars(spark):
    days_by_id = {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 10**9: 2, 10**9 + 1: 0}
    history_df = make_bars_df(
        spark, [bar(day=day, bar_id=bar_id) for bar_id, day in days_by_id.items()]
    )
    recent_df = prefilter_recent_versions(read_versions(history_df), count=2).select(
        "version_id"
    )
    assert_rows(recent_df, zip([2, 3, 4, 5, 10**9, 10**9 + 1]))
