"""Streaming jobs reach the same final state regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.models.scoring import score_requests
from marketbars.queries import inputs, streams, streams_sql
from marketbars.sources.tables import read_feed, read_table
from marketbars.streaming.bars import CurrentBars, LatestFeatures, PriceFileLoader
from marketbars.streaming.monitoring import (
    CallerSessions,
    LatencyWindows,
    ModelErrors,
    RequestCounts,
)
from marketbars.streaming.serving import RequestService
from tests import made_up
from tests.comparison import assert_rows, assert_same_table, run_sql
from tests.made_up import make_timestamp, make_price_csv, make_request, write_folder


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the sink write and the batch commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


class CrashRecoveryReplay:
    """Replays a table as a stream in two shuffled batches, simulating a crash between them."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self._spark = spark
        self._data_dir = data_dir
        self._inbox = folder / "inbox"
        self.output = str(folder / "output")

    def run(
        self, table_name: str, start_query: Callable[[DataFrame], StreamingQuery]
    ) -> None:
        table = pq.read_table(f"{self._data_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(3).sample(
            range(table.num_rows), table.num_rows
        )
        self._inbox.mkdir()
        for part in range(2):
            pq.write_table(
                table.take(shuffled_indices[part::2]), self._inbox / f"{part}.parquet"
            )
            start_query(
                read_feed(self._spark, str(self._inbox), table_name)
            ).awaitTermination()
            delete_last_commit(Path(self.output))

    def check(self, actual_df: DataFrame, sql: str) -> None:
        expected = run_sql(self._data_dir, sql)
        assert_same_table(actual_df.select(*expected.column_names).toArrow(), expected)


@pytest.fixture
def replay(spark, awkward_dir, tmp_path) -> CrashRecoveryReplay:
    return CrashRecoveryReplay(spark, awkward_dir, tmp_path)


@pytest.fixture
def history(spark, awkward_dir) -> DataFrame:
    return read_table(spark, awkward_dir, "daily_bars")


@pytest.fixture
def forest(spark, awkward_dir):
    return inputs.forest(spark, awkward_dir)


def test_requests_are_processed_exactly_once(spark, replay, forest):
    service = RequestService(spark, replay.output)
    replay.run(
        "predict_requests", lambda requests_df: service.start(requests_df, forest)
    )
    replay.check(service.answers(), streams_sql.PREDICTION_RESPONSES)


def test_current_bars_ignore_late_arriving_stale_versions(spark, replay, awkward_dir):
    job = CurrentBars(spark, replay.output)
    replay.run("bar_updates", job.start)
    replay.check(
        job.table.read().withColumnRenamed("version_id", "update_id"),
        streams_sql.LATEST_BAR_UPDATES,
    )
    assert pq.read_table(f"{replay.output}/quarantine").num_rows == 7


def test_latest_features_preserve_window_state_across_restarts(
    spark, replay, history, forest
):
    job = LatestFeatures(spark, replay.output)
    replay.run("bar_updates", lambda updates_df: job.start(history, updates_df, forest))
    replay.check(job.table.read(), streams_sql.LATEST_FEATURES)


def test_model_errors_count_each_update_once(spark, replay, history, forest):
    job = ModelErrors(spark, replay.output)
    replay.run("bar_updates", lambda updates_df: job.start(history, updates_df, forest))
    replay.check(job.table.read(), streams_sql.DAILY_FORECAST_ERRORS)


def test_request_counts_count_each_request_once(spark, replay):
    job = RequestCounts(spark, replay.output)
    replay.run("predict_requests", job.start)
    replay.check(job.table.read(), streams_sql.HOURLY_REQUESTS)


def test_latency_windows_count_each_call_once(spark, replay):
    job = LatencyWindows(spark, replay.output)
    replay.run("probe_log", job.start)
    replay.check(job.table.read(), streams_sql.SLIDING_LATENCY)


def test_sessions_stay_open_across_restarts(spark, replay):
    job = CallerSessions(spark, replay.output)
    replay.run("predict_requests", job.start)
    replay.check(job.sessions(), streams_sql.CALLER_SESSIONS)


def test_late_request_merges_two_sessions(spark, tmp_path):
    job = CallerSessions(spark, str(tmp_path / "output"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_batch(filename: str, requests: list[dict]) -> DataFrame:
        pq.write_table(
            made_up.table("predict_requests", requests), input_dir / filename
        )
        job.start(
            read_feed(spark, str(input_dir), "predict_requests")
        ).awaitTermination()
        return job.sessions().drop("caller")

    initial_sessions_df = process_batch(
        "a", [make_request(1, 0), make_request(2, 60), make_request(3, 90.001)]
    )
    assert_rows(
        initial_sessions_df,
        [
            (make_timestamp(minute), make_timestamp(minute), 1, 0)
            for minute in (0, 60, 90.001)
        ],
    )
    merged_sessions_df = process_batch(
        "b", [make_request(4, 30, volume="-1"), make_request(1, 0)]
    )
    assert_rows(
        merged_sessions_df,
        [
            (make_timestamp(0), make_timestamp(60), 3, 1),
            (make_timestamp(90.001), make_timestamp(90.001), 1, 0),
        ],
    )


def test_requests_are_counted_once_regardless_of_lateness(spark, tmp_path):
    job = RequestCounts(spark, str(tmp_path / "output"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for filename, requests in {
        "a": [make_request(1, 5000)],
        "b": [make_request(1, 5000), make_request(2, 4000), make_request(3, 0)],
    }.items():
        pq.write_table(
            made_up.table("predict_requests", requests), input_dir / filename
        )
        job.start(
            read_feed(spark, str(input_dir), "predict_requests")
        ).awaitTermination()
    assert_rows(
        job.table.read(),
        [
            (make_timestamp(4965), "ok", 1),
            (make_timestamp(3945), "ok", 1),
            (make_timestamp(-15), "ok", 1),
        ],
    )


def test_price_files_are_loaded_once_regardless_of_modification_time(spark, tmp_path):
    source_dir = tmp_path / "download"
    output_dir = tmp_path / "output"
    loader = PriceFileLoader(spark, str(output_dir))
    loader.start(
        write_folder(source_dir, {"symbols.csv": "Symbol,Security Name\nA,Alpha\n"})
    ).awaitTermination()
    assert loader.raw_rows().count() == 0

    write_folder(
        source_dir,
        {
            "etfs/A.csv": make_price_csv(range(3)),
            "etfs/B.csv": make_price_csv(range(4)),
        },
    )
    loader.start(str(source_dir), files_per_batch=1).awaitTermination()
    delete_last_commit(output_dir)
    write_folder(
        source_dir,
        {
            "stocks/C.csv": make_price_csv(range(5)),
            "stocks/old/D.csv": make_price_csv([1]),
        },
    )
    os.utime(source_dir / "stocks" / "C.csv", (1, 1))
    loader.start(str(source_dir)).awaitTermination()

    counts_df = loader.raw_rows().groupBy("symbol", "security_name").count()
    assert_rows(counts_df, [("A", "Alpha", 3), ("B", None, 4), ("C", None, 5)])


def test_running_service_hot_swaps_to_promoted_model(spark, awkward_dir):
    responses_df = streams.stream_model_swap(spark, awkward_dir)
    batches_by_model = dict(
        responses_df.groupBy("model_name").agg(F.collect_set("batch_no")).collect()
    )
    assert max(batches_by_model["served"]) < min(batches_by_model["candidate"])

    requests_df = read_table(spark, awkward_dir, "predict_requests")
    assert responses_df.count() == requests_df.count()
    for model_name in batches_by_model:
        model_responses_df = responses_df.where(F.col("model_name") == model_name)
        model_requests_df = requests_df.join(model_responses_df, "request_id", "semi")
        expected_df = score_requests(
            model_requests_df, inputs.forest(spark, awkward_dir, model_name)
        )
        assert_same_table(
            model_responses_df.select(
                "request_id", "accepted", "vol_prediction"
            ).toArrow(),
            expected_df.select(
                "request_id",
                (F.col("status") == "ok").alias("accepted"),
                "vol_prediction",
            ).toArrow(),
        )
