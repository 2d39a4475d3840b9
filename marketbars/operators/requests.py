"""Prediction request validation. Checks are row-level, so they work on both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.urls import get_query_param, url_path
from marketbars.functions.values import is_finite, parse_float
from marketbars.schema import FEATURES

# Route and allowed HTTP methods of the prediction endpoint.
PREDICT_PATH = "/predict"
PREDICT_METHODS = ("GET", "HEAD")


def is_accepted() -> Column:
    return F.col("status") == "ok"


def validate_requests(
    requests: DataFrame, upstream_error: Column | None = None
) -> DataFrame:
    """Add ``status`` and parse both request arguments as numbers, leaving them null unless the status is ``ok``.

    The first failed check sets the status: ``upstream_error``, then ``missing`` or ``not_numeric`` for each
    argument in turn, then ``negative`` for the volume, then ``not_finite``. Negative prices are allowed.
    """
    parsed_cols = {name: f"parsed_{name}" for name in FEATURES}
    volume, price = (F.col(name) for name in parsed_cols.values())
    errors = [] if upstream_error is None else [upstream_error]
    for raw_col, parsed_col in parsed_cols.items():
        errors.append(
            F.when(F.isnull(raw_col), "missing").when(
                F.isnull(parsed_col), "not_numeric"
            )
        )
    errors.append(
        F.when(volume < 0, "negative").when(
            ~is_finite(volume) | ~is_finite(price), "not_finite"
        )
    )
    return (
        requests.withColumns(
            {
                parsed_col: parse_float(F.col(raw_col))
                for raw_col, parsed_col in parsed_cols.items()
            }
        )
        .withColumn("status", F.coalesce(*errors, F.lit("ok")))
        .withColumns(
            {
                raw_col: F.when(is_accepted(), F.col(parsed_col))
                for raw_col, parsed_col in parsed_cols.items()
            }
        )
        .drop(*parsed_cols.values())
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with ``received_at``, an ``accepted`` flag and, if accepted, its parsed arguments.

    Redeliveries are exact duplicates, and partial aggregation combines them before the shuffle.
    """
    return (
        validate_requests(requests)
        .groupBy("request_id")
        .agg(*(F.min(name).alias(name) for name in ("received_at", *FEATURES)))
        .withColumn("accepted", F.col(FEATURES[0]).isNotNull())
    )


def get_accepted_requests(requests: DataFrame) -> DataFrame:
    return deduplicate_requests(requests).where("accepted").drop("accepted")


def validate_http_calls(calls: DataFrame) -> DataFrame:
    """Route and decode raw HTTP calls (``http_method``, ``url``), then validate them as requests.

    Calls with the wrong path or method get the status ``not_found`` or ``bad_method``.
    """
    url = F.col("url")
    routing_error = F.when(url_path(url) != PREDICT_PATH, "not_found").when(
        ~F.col("http_method").isin(*PREDICT_METHODS), "bad_method"
    )
    decoded_df = calls.withColumns(
        {name: get_query_param(url, name) for name in FEATURES}
    )
    return validate_requests(decoded_df, routing_error)


def find_frequent_pairs(
    accepted_df: DataFrame, min_fraction: float = 0.005
) -> DataFrame:
    """Return argument pairs that make up at least ``min_fraction`` of the requests, with their ``requests`` count."""
    counts = accepted_df.groupBy(*FEATURES).agg(F.count("*").alias("requests"))
    total = counts.select(F.sum("requests")).scalar()
    return counts.where(F.col("requests") / total >= min_fraction)
