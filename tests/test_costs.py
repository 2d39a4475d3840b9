"""Check how many rows the main jobs read and shuffle on their large-data code paths."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from marketbars.operators.hindsight import compute_live_and_final_means
from marketbars.operators.joins import BROADCAST_THRESHOLD_CONF
from marketbars.operators.series import BLOCK_ROWS_CONF
from marketbars.operators.versions import build_merged_features
from marketbars.plans.etl import ingest_download
from marketbars.plans.flow import Flow
from marketbars.plans.maintenance import BarStore, FeatureStore
from marketbars.queries import features, quality
from marketbars.sources import published
from marketbars.sources.downloads import Download
from marketbars.sources.tables import read_table
from tests.comparison import assert_same_table
from tests.made_up import (
    bar,
    make_df,
    make_price_csv,
    update,
    write_folder,
    write_tables,
)

SYMBOL_DAYS = {"HOT": 2000} | {f"S{i}": 50 for i in range(360)}
BARS = [
    bar(symbol, day, bar_id=10_000 * i + day, volume=day)
    for i, (symbol, days) in enumerate(SYMBOL_DAYS.items())
    for day in range(days)
]


@contextmanager
def counting_rows(spark, job_group: str) -> Iterator[Counter]:
    """Yield a counter of rows ``read`` and ``shuffled``, populated on exit as multiples of ``len(BARS)``."""
    sc, metrics = spark.sparkContext, Counter()
    sc.setJobGroup(job_group, job_group)
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords() / len(BARS),
                shuffled=stage.shuffleWriteRecords() / len(BARS),
            )


@pytest.mark.parametrize("query", [features.build_feature_table, quality.validate_bars])
def test_bars_are_shuffled_at_most_about_twice(spark, tmp_path, configure, query):
    configure(BLOCK_ROWS_CONF, 700)
    configure(BROADCAST_THRESHOLD_CONF, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    names = [{"symbol": symbol, "security_name": "name"} for symbol in SYMBOL_DAYS]
    data_dir = write_tables(
        tmp_path, daily_bars=[*BARS, bar("HOT", bar_id=-1)], symbol_meta=names
    )
    with counting_rows(spark, query.__name__) as metrics:
        query(spark, data_dir)
    assert 1 <= metrics["shuffled"] < 2.2


def test_ingest_download_does_not_cache(spark, tmp_path, monkeypatch):
    for method in ("cache", "persist"):
        monkeypatch.setattr(
            type(spark.range(0)), method, lambda *_: pytest.fail("a table was cached")
        )
    source = write_folder(tmp_path / "source", {"etfs/A.csv": make_price_csv(range(3))})
    assert (
        ingest_download(spark, source, str(tmp_path / "output")).features.count() == 3
    )


def test_incremental_update_avoids_full_scan_and_matches_rebuild(spark, tmp_path):
    history_df = make_df(spark, "daily_bars", BARS)
    updates_df = make_df(spark, "bar_updates", [update(1, 0, "S7", 25)])
    bar_store = BarStore(spark, str(tmp_path))
    feature_store = FeatureStore(spark, str(tmp_path / "features"))
    for store, apply_updates in (
        (bar_store, bar_store.merge),
        (feature_store, feature_store.refresh),
    ):
        store.load(history_df)
        with counting_rows(spark, apply_updates.__name__) as metrics:
            apply_updates(updates_df)
        assert 0 < metrics["read"] < 0.3
    rebuilt_df = build_merged_features(history_df, updates_df)
    assert_same_table(
        feature_store.table.read().select(*rebuilt_df.columns).toArrow(),
        rebuilt_df.toArrow(),
    )


def test_sorted_file_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "SORTED_FILE_ROWS", len(BARS) // 20)
    written_df = published.write_sorted(
        make_df(spark, "daily_bars", BARS), str(tmp_path)
    )
    assert len(list(tmp_path.glob("part-*"))) == 20
    expected = sorted((row["symbol"], row["bar_id"]) for row in BARS)
    assert written_df.sort("row_no").select("symbol", "bar_id").collect() == expected


def test_small_price_files_are_packed_into_few_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    tasks = max(8, 2 * spark.sparkContext.defaultParallelism)
    source = write_folder(
        tmp_path / "source",
        {f"etfs/S{n}.csv": make_price_csv(range(3)) for n in range(5 * tasks)},
    )
    prices_df = Download(spark, source).price_rows()
    assert (prices_df.rdd.getNumPartitions(), prices_df.count()) == (tasks, 15 * tasks)


def test_feature_store_load_shuffles_bars_about_once(spark, tmp_path, configure):
    configure(BLOCK_ROWS_CONF, 700)
    duplicates = [
        bar(symbol, 40, bar_id=10**9 + n, volume=-1.0)
        for n, symbol in enumerate(["HOT", "S7", "S7"])
    ]
    history_df = make_df(spark, "daily_bars", [*duplicates, *BARS])
    store = FeatureStore(spark, str(tmp_path))
    with counting_rows(spark, "loading features") as metrics:
        store.load(history_df)
    assert 1 <= metrics["shuffled"] < 1.3

    timestamped = [
        update(1, 0, "S7", 25),
        update(2, 0, "HOT", 690),
        update(3, 0, "HOT", 2000),
        update(4, 0, "NEW", 1),
    ]
    missing_timestamp = [
        update(i, 0, "S9", i % 7, volume=7.0) | {"received_at": None}
        for i in (5, 10**10)
    ]
    updates_df = make_df(spark, "bar_updates", timestamped + missing_timestamp)
    store.refresh(updates_df)
    rebuilt_df = build_merged_features(history_df, updates_df)
    assert_same_table(
        store.table.read().select(*rebuilt_df.columns).toArrow(), rebuilt_df.toArrow()
    )


def test_live_and_final_means_shuffle_bars_about_once_despite_overlapping_windows(
    spark, configure
):
    configure(BLOCK_ROWS_CONF, 700)
    keys = [
        (symbol, days - offset)
        for symbol, days in SYMBOL_DAYS.items()
        for offset in range(3)
    ]
    updates_df = make_df(
        spark, "bar_updates", [update(i, i, *key) for i, key in enumerate(keys)]
    )
    with counting_rows(spark, "means in hindsight") as metrics:
        assert len(
            compute_live_and_final_means(
                make_df(spark, "daily_bars", BARS), updates_df
            ).collect()
        ) == len(keys)
    assert metrics["shuffled"] < 1.7


def test_feature_store_scans_three_times_on_load_and_twice_on_refresh(
    spark, tmp_path, configure
):
    configure(BLOCK_ROWS_CONF, 700)
    updates = [update(day, 0, "HOT", day) for day in range(0, 2000, 50)] + [
        update(1, 0, "S7", 25)
    ]
    updates += [update(10_000 + i, 0, f"S{i}", 50) for i in range(100)]
    data_dir = write_tables(tmp_path, daily_bars=BARS, bar_updates=updates)
    history_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("daily_bars", "bar_updates")
    )
    store = FeatureStore(spark, str(tmp_path / "features"))
    with counting_rows(spark, "scans of a load") as load_metrics:
        store.load(history_df)
    with counting_rows(spark, "scans of a refresh") as refresh_metrics:
        store.refresh(updates_df)
    rebuilt_df = build_merged_features(history_df, updates_df)
    assert_same_table(
        store.table.read().select(*rebuilt_df.columns).toArrow(), rebuilt_df.toArrow()
    )
    assert (round(load_metrics["read"]), round(refresh_metrics["read"])) == (3, 2)


def test_flow_counts_and_sizes_tables_without_extra_scans(spark, tmp_path):
    files = {
        f"etfs/{symbol}.csv": make_price_csv(range(days))
        for symbol, days in SYMBOL_DAYS.items()
    }
    flow = Flow(
        spark,
        write_folder(tmp_path / "source", files),
        str(tmp_path / "output"),
        "load",
    )
    with counting_rows(spark, "scans of a flow") as run_metrics:
        flow.run(stop_after="roll")
    with counting_rows(spark, "scans of an inventory") as inventory_metrics:
        assert flow.inventory() == (0, len(BARS), len(BARS), False)
    assert (round(run_metrics["read"]), round(inventory_metrics["read"])) == (6, 0)
    assert spark.conf.get("spark.sql.sources.useV1SourceList", None) is None
