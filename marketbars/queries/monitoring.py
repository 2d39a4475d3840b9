"""Monitoring reports on service traffic and probe calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.values import nan_to_null
from marketbars.models.evaluation import compare_with_logged_predictions
from marketbars.operators.distributions import compute_daily_drift
from marketbars.operators.probes import compute_hourly_latency, summarize_log
from marketbars.operators.requests import get_accepted_requests, find_frequent_pairs
from marketbars.queries import inputs
from marketbars.schema import FEATURES
from marketbars.sources.prediction_log import write_prediction_log
from marketbars.sources.tables import read_table
from marketbars.storage import new_scratch_path


def probe_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize probe call counts, successful responses and latency."""
    return summarize_log(read_table(spark, data_dir, "probe_log"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles for each hour of the day."""
    return compute_hourly_latency(read_table(spark, data_dir, "probe_log"))


def export_probe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the probe log as CSV and return the rows read back from the output."""
    duration = nan_to_null(F.col("duration_s")).alias("duration_s")
    probe_log = read_table(spark, data_dir, "probe_log").select(
        "call_id", *FEATURES, "vol_prediction", duration
    )
    return write_prediction_log(probe_log, new_scratch_path(spark, "probe-log"))


def replay_probe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served model's predictions with the logged predictions for each probe run."""
    return compare_with_logged_predictions(
        read_table(spark, data_dir, "probe_log"), inputs.forest(spark, data_dir)
    )


def approx_frequent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cache candidates: feature pairs that appear in at least 0.5% of accepted requests."""
    accepted = get_accepted_requests(read_table(spark, data_dir, "predict_requests"))
    return find_frequent_pairs(accepted).withColumnRenamed(
        "requests", "estimated_count"
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in ``vol_moving_avg`` between accepted requests and the training data."""
    accepted = get_accepted_requests(read_table(spark, data_dir, "predict_requests"))
    return compute_daily_drift(
        inputs.load_training_bars(spark, data_dir), accepted, "vol_moving_avg"
    )
