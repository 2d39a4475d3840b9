"""Queries that expose the output of individual pipeline steps for inspection or export."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.models.scoring import with_prediction
from marketbars.models.training import feature_assembler
from marketbars.operators.features import (
    MODEL_FEATURES,
    filter_training_rows,
    with_features,
)
from marketbars.operators.requests import validate_requests
from marketbars.operators.splits import is_test, split_by_chance
from marketbars.plans.etl import (
    OutputPaths,
    clean_and_report_invalid_dates,
    publish_features,
)
from marketbars.queries import inputs
from marketbars.queries.serving import serve_requests
from marketbars.schema import FEATURES, LABEL, NUMERIC_COLUMNS, RAW_COLUMNS
from marketbars.sources.archives import ArchiveReader
from marketbars.sources.bundles import parse_archive_id
from marketbars.sources.downloads import Download
from marketbars.sources.prediction_log import write_prediction_log
from marketbars.sources.published import read_published, write_raw_table
from marketbars.sources.tables import read_table
from marketbars.storage import new_scratch_path

_PRICE_ROW_COLUMNS = ("file_path", "symbol", "trade_date", *NUMERIC_COLUMNS)


def scan_symbol_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings from the downloaded symbol files."""
    return Download(spark, inputs.prepare_download_folder(spark, data_dir)).listings()


def scan_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the downloaded ETF and stock files, deriving the symbol from each file name."""
    return (
        Download(spark, inputs.prepare_download_folder(spark, data_dir))
        .price_rows()
        .select(*_PRICE_ROW_COLUMNS)
    )


def scan_zip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid price files in the archives, tagging each row with its source archive and member."""
    price_rows = ArchiveReader(
        spark, inputs.prepare_archive_folder(spark, data_dir)
    ).price_rows()
    return price_rows.select(parse_archive_id(F.col("archive")), *_PRICE_ROW_COLUMNS)


def join_security_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw daily bars with their security names."""
    return inputs.load_raw_bars_with_names(spark, data_dir).select(
        "bar_id", "asset_class", "source_file", *RAW_COLUMNS
    )


def sink_raw_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily bars and their security names as the nine-column raw table."""
    return write_raw_table(
        inputs.load_raw_bars_with_names(spark, data_dir), new_scratch_path(spark, "raw")
    )


def drop_missing_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize column types and drop bars with a missing open price or an invalid date."""
    return inputs.load_clean_bars(spark, data_dir)


def rolling_volume_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar moving average of volume for each bar."""
    return _compute_single_feature(
        inputs.load_clean_bars(spark, data_dir), "vol_moving_avg"
    )


def rolling_adj_close_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar moving average of the adjusted close for each bar."""
    return _compute_single_feature(
        inputs.load_clean_bars(spark, data_dir), "adj_close_rolling_med"
    )


def _compute_single_feature(bars: DataFrame, name: str) -> DataFrame:
    return with_features(bars, {name: MODEL_FEATURES[name]}).select(
        "bar_id", "symbol", "trade_date", name
    )


def scan_feature_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table and read back the rows eligible for training."""
    output_paths = OutputPaths(new_scratch_path(spark, "etl"))
    publish_features(
        clean_and_report_invalid_dates(
            inputs.load_raw_bars_with_names(spark, data_dir), output_paths
        ),
        output_paths,
    )
    return filter_training_rows(read_published(spark, output_paths.features))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows: bars with no nulls in any numeric or feature column."""
    return inputs.load_training_bars(spark, data_dir).select(
        "bar_id", "symbol", "trade_date", *NUMERIC_COLUMNS, *FEATURES
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each training row's features into one array and return it with the label."""
    assembled = feature_assembler().transform(
        inputs.load_training_bars(spark, data_dir)
    )
    return assembled.select(
        "bar_id", vector_to_array("features").alias("features"), LABEL
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training rows, assigning each to the test set with probability 0.2."""
    examples = inputs.load_training_bars(spark, data_dir).select(
        "bar_id", *FEATURES, LABEL
    )
    return split_by_chance(examples, inputs.BAR_ID_COLUMNS)


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's predictions and the actual volumes for the exact split's test set."""
    test_rows = (
        inputs.load_split_examples(spark, data_dir).where(is_test()).drop("subset")
    )
    return with_prediction(test_rows, inputs.forest(spark, data_dir))


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and parsed arguments, without scoring it."""
    return validate_requests(read_table(spark, data_dir, "predict_requests")).select(
        "request_id", "status", *FEATURES
    )


def reject_negative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests rejected for a negative volume, with the caller and the raw input value."""
    requests = read_table(spark, data_dir, "predict_requests").withColumn(
        "sent_volume", F.col("vol_moving_avg")
    )
    rejected = validate_requests(requests).where(F.col("status") == "negative")
    return rejected.select("request_id", "received_at", "caller", "sent_volume")


def sink_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prediction responses as CSV and return the rows read back from the output."""
    return write_prediction_log(
        serve_requests(spark, data_dir), new_scratch_path(spark, "answers")
    )
