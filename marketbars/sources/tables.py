"""Schemas and readers for the tables in a data folder. Each is ``NAME.parquet``, a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.schema import NUMERIC_COLUMNS_DDL

_BAR_DDL = f"symbol string, asset_class string, source_file string, trade_date string, {NUMERIC_COLUMNS_DDL}"
NODES_TYPE = "array<struct<feature: int, threshold: double, left_child: int, right_child: int, node_value: double>>"

SCHEMAS = {
    "daily_bars": f"bar_id bigint, {_BAR_DDL}",
    "symbol_meta": (
        "symbol string, security_name string, listing_exchange string, etf_flag string, round_lot_size int"
    ),
    "bar_updates": f"update_id bigint, received_at timestamp_ntz, {_BAR_DDL}",
    "price_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "price_archives": "archive_id bigint, archive_name string, zip_bytes binary",
    "predict_requests": (
        "request_id bigint, received_at timestamp_ntz, caller string, "
        "vol_moving_avg string, adj_close_rolling_med string"
    ),
    "access_log": "line_id bigint, logged_at timestamp_ntz, http_method string, url string",
    "probe_log": (
        "call_id bigint, run_id bigint, sent_at timestamp_ntz, vol_moving_avg bigint, "
        "adj_close_rolling_med bigint, vol_prediction string, duration_s double"
    ),
    "forest_trees": f"tree_id bigint, model_name string, nodes {NODES_TYPE}",
}

# By default a file stream ignores files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}
BYTES_PER_BATCH = 8 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of table ``name``.

    A backlog is processed in micro-batches of about ``bytes_per_batch``, which bounds the size of every shuffle.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    ).parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. File streams require a folder or a glob, and a glob also matches a single file."""
    return read_feed(spark, table_path(data_dir, "{" + name + "}"), name)
