"""Queries that run the streaming jobs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.requests import is_accepted
from marketbars.operators.versions import BAR_KEY
from marketbars.queries import inputs
from marketbars.schema import NUMERIC_COLUMNS
from marketbars.session import default_settings, get_file_listing_settings
from marketbars.sources.tables import read_feed, read_table, stream_table
from marketbars.storage import new_scratch_path
from marketbars.streaming.bars import CurrentBars, LatestFeatures, PriceFileLoader
from marketbars.streaming.monitoring import (
    CallerSessions,
    LatencyWindows,
    ModelErrors,
    RequestCounts,
)
from marketbars.streaming.runner import await_available_files
from marketbars.streaming.serving import ReloadingRequestService, RequestService


def serve_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve prediction requests as they arrive."""
    service = RequestService(spark, new_scratch_path(spark, "service"))
    requests = stream_table(spark, data_dir, "predict_requests")
    service.start(requests, inputs.forest(spark, data_dir)).awaitTermination()
    return service.answers()


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests against a running service and promote the candidate model halfway through."""
    requests = read_table(spark, data_dir, "predict_requests")
    registry = inputs.registry(spark, data_dir)
    min_id, max_id = (
        requests.agg(F.min("request_id"), F.max("request_id")).fillna(0).first()
    )
    is_first_half = F.col("request_id") <= (min_id + max_id) // 2
    input_path = new_scratch_path(spark, "inbox")
    requests.where(is_first_half).write.parquet(input_path)

    service = ReloadingRequestService(
        spark, new_scratch_path(spark, "service"), interval="100 milliseconds"
    )
    query = service.start(read_feed(spark, input_path, "predict_requests"), registry)
    try:
        registry.add("candidate", inputs.load_model_trees(spark, data_dir, "candidate"))
        query.processAllAvailable()
        registry.promote("candidate")
        requests.where(~is_first_half).write.mode("append").parquet(input_path)
        await_available_files(query)
    finally:
        query.stop()
    accepted = is_accepted().alias("accepted")
    return service.answers().select(
        "request_id", accepted, "batch_no", "model_name", "vol_prediction"
    )


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price files into the raw table as they arrive."""
    loader = PriceFileLoader(spark, new_scratch_path(spark, "loader"))
    with default_settings(spark, get_file_listing_settings(spark)):
        loader.start(inputs.prepare_download_folder(spark, data_dir)).awaitTermination()
    return loader.raw_rows()


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars from the update feed, keeping the latest version of each."""
    job = CurrentBars(spark, new_scratch_path(spark, "current-bars"))
    job.start(stream_table(spark, data_dir, "bar_updates")).awaitTermination()
    return job.table.read().select(
        *BAR_KEY,
        F.col("version_id").alias("update_id"),
        "received_at",
        *NUMERIC_COLUMNS
    )


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each symbol's features and predicted volume as updates arrive."""
    history = read_table(spark, data_dir, "daily_bars")
    updates = stream_table(spark, data_dir, "bar_updates")
    job = LatestFeatures(spark, new_scratch_path(spark, "latest-features"))
    job.start(history, updates, inputs.forest(spark, data_dir)).awaitTermination()
    return job.table.read().drop("window")


def stream_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the served model's error per trading day as actual volumes arrive."""
    history = read_table(spark, data_dir, "daily_bars")
    updates = stream_table(spark, data_dir, "bar_updates")
    job = ModelErrors(spark, new_scratch_path(spark, "model-errors"))
    job.start(history, updates, inputs.forest(spark, data_dir)).awaitTermination()
    return job.table.read()


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per hour and status as they arrive."""
    job = RequestCounts(spark, new_scratch_path(spark, "request-counts"))
    job.start(stream_table(spark, data_dir, "predict_requests")).awaitTermination()
    return job.table.read()


def stream_latency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor failures and latency over a one-hour sliding window."""
    job = LatencyWindows(spark, new_scratch_path(spark, "latency"))
    job.start(stream_table(spark, data_dir, "probe_log")).awaitTermination()
    return job.table.read()


def stream_caller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each caller's requests into sessions."""
    job = CallerSessions(spark, new_scratch_path(spark, "sessions"))
    job.start(stream_table(spark, data_dir, "predict_requests")).awaitTermination()
    return job.sessions()
