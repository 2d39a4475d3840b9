"""Queries that score requests, raw HTTP calls and symbols with the served model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.models.explanation import (
    with_feature_contributions,
    with_prediction_spread,
)
from marketbars.models.scoring import (
    score_requests,
    forecast_recursively,
    with_prediction,
)
from marketbars.operators.cleaning import normalize_bar_types
from marketbars.operators.features import get_latest_windows, with_features_as_of
from marketbars.operators.probes import generate_random_pairs
from marketbars.operators.requests import get_accepted_requests, validate_http_calls
from marketbars.queries import inputs
from marketbars.schema import FEATURES
from marketbars.sources.prediction_log import write_prediction_log
from marketbars.sources.tables import read_table
from marketbars.storage import new_scratch_path


def score_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict volume for each feature pair in the probe log, without validation."""
    features = [F.col(name).cast("double") for name in FEATURES]
    feature_pairs = read_table(spark, data_dir, "probe_log").select(
        "call_id", *features
    )
    return with_prediction(feature_pairs, inputs.forest(spark, data_dir))


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted volume or a rejection reason for every request."""
    responses = score_requests(
        read_table(spark, data_dir, "predict_requests"), inputs.forest(spark, data_dir)
    )
    return responses.select("request_id", "status", *FEATURES, "vol_prediction")


def replay_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, decode, validate and score raw HTTP calls in batch."""
    calls = validate_http_calls(read_table(spark, data_dir, "access_log"))
    return with_prediction(calls, inputs.forest(spark, data_dir)).select(
        "line_id", "status", "vol_prediction"
    )


def probe_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score one random feature pair per probe log row and write the results as CSV."""
    feature_pairs = generate_random_pairs(
        spark, read_table(spark, data_dir, "probe_log").count()
    )
    predictions = with_prediction(feature_pairs, inputs.forest(spark, data_dir))
    return write_prediction_log(predictions, new_scratch_path(spark, "probes"))


def prediction_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted request's prediction with the spread of the per-tree predictions."""
    accepted = get_accepted_requests(read_table(spark, data_dir, "predict_requests"))
    return with_prediction_spread(accepted, inputs.forest(spark, data_dir)).drop(
        "received_at", *FEATURES
    )


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each accepted request's prediction into a base value and per-feature contributions."""
    accepted = get_accepted_requests(read_table(spark, data_dir, "predict_requests"))
    return with_feature_contributions(accepted, inputs.forest(spark, data_dir)).drop(
        "received_at", *FEATURES
    )


def latest_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest features and the volume predicted from them."""
    latest_features = get_latest_windows(inputs.load_clean_bars(spark, data_dir)).drop(
        "window"
    )
    return with_prediction(latest_features, inputs.forest(spark, data_dir))


def forecast_volume_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's volume for the next five bars, using each prediction as input to the next."""
    return forecast_recursively(
        get_latest_windows(inputs.load_clean_bars(spark, data_dir)),
        inputs.forest(spark, data_dir),
    )


def score_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted volume for each bar update, using only history before its trade date."""
    dated_updates = normalize_bar_types(
        read_table(spark, data_dir, "bar_updates")
    ).where(F.col("trade_date").isNotNull())
    updates = dated_updates.select(
        "update_id", "symbol", "trade_date", "volume"
    ).distinct()
    updates_with_features = with_features_as_of(
        updates, inputs.load_clean_bars(spark, data_dir), ["update_id"]
    )
    return with_prediction(
        updates_with_features.drop("trade_date"), inputs.forest(spark, data_dir)
    )
