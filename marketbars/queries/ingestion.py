"""Queries that ingest downloaded price files and archives into published tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.models.training import EXACT_FOREST
from marketbars.plans.etl import (
    InvalidDatesError,
    OutputPaths,
    ingest_and_train,
    ingest_download,
    read_prices_with_names,
    open_archives,
)
from marketbars.plans.flow import STAGES, Flow
from marketbars.queries import inputs
from marketbars.schema import NUMERIC_COLUMNS, RAW_COLUMNS
from marketbars.session import create_small_dataframe
from marketbars.sources.archives import ArchiveReader
from marketbars.sources.bundles import parse_archive_id
from marketbars.sources.downloads import Download
from marketbars.sources.price_text import audit_files
from marketbars.sources.published import (
    write_raw_table,
    write_sorted,
    write_symbol_datasets,
)
from marketbars.sources.tables import read_table
from marketbars.storage import new_scratch_path


def ingest_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ETF and stock files, with their security names, as the uncleaned raw table."""
    reader = Download(spark, inputs.prepare_download_folder(spark, data_dir))
    return write_raw_table(
        read_prices_with_names(reader), new_scratch_path(spark, "raw")
    )


def files_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw and feature tables from an extracted download, and return the feature table."""
    return ingest_download(
        spark,
        inputs.prepare_download_folder(spark, data_dir),
        new_scratch_path(spark, "etl"),
    ).features


def audit_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file in a download would be loaded, along with any data quality issues."""
    return audit_files(read_table(spark, data_dir, "price_files"))


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every member of every archive to identify the corrupt ones."""
    report = ArchiveReader(
        spark, inputs.prepare_archive_folder(spark, data_dir)
    ).report()
    return report.select(parse_archive_id(F.col("archive")), "*").drop("archive")


def archives_to_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw table directly from the zip archives, skipping corrupt members."""
    outputs = OutputPaths(new_scratch_path(spark, "etl"))
    named_prices = read_prices_with_names(
        open_archives(spark, inputs.prepare_archive_folder(spark, data_dir), outputs)
    )
    return write_raw_table(
        named_prices.select(parse_archive_id(F.col("archive")), *RAW_COLUMNS),
        outputs.raw,
        ["archive_id"],
    )


def run_etl_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from archives to saved model, and return a one-row summary."""
    source = inputs.prepare_archive_folder(spark, data_dir)
    output = new_scratch_path(spark, "etl")
    tables, training_run = ingest_and_train(spark, source, output, zipped=True)
    report = training_run.report
    row_counts = (
        tables.raw.count(),
        tables.features.count(),
        report.train_rows,
        report.test_rows,
    )
    mean_vol_moving_avg = training_run.rows.agg(F.avg("vol_moving_avg")).first()[0]
    return create_small_dataframe(
        spark,
        [
            (
                *row_counts,
                mean_vol_moving_avg,
                report.mae,
                report.mse,
                report.baseline_mae,
            )
        ],
        "raw_rows bigint, feature_rows bigint, train_rows bigint, test_rows bigint, "
        "mean_vol_moving_avg double, mae double, mse double, baseline_mae double",
    )


def run_flow_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flow up to the raw table, resume it to completion, and return the stage statuses."""
    source = inputs.prepare_download_folder(spark, data_dir)
    output = new_scratch_path(spark, "flow")
    Flow(spark, source, output, run_id="initial-load").run(stop_after="combine")
    return Flow(spark, source, output, run_id="initial-load").run()


def run_with_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files, train and save a forest with exact split search, and return per-node sample counts."""
    source = inputs.prepare_download_folder(spark, data_dir)
    output = new_scratch_path(spark, "etl")
    _, training_run = ingest_and_train(spark, source, output, EXACT_FOREST)
    return training_run.nodes


def stop_flow_on_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the flow on invalid dates, resume with them quarantined, and report each attempt's status and outputs."""
    source = inputs.prepare_download_folder(spark, data_dir)
    output = new_scratch_path(spark, "flow")
    rows = []
    for attempt_no, strict in ((1, True), (2, False)):
        flow = Flow(
            spark, source, output, run_id="checked-load", stop_on_invalid_dates=strict
        )
        with suppress(InvalidDatesError):
            flow.run()
        statuses = dict.fromkeys(STAGES, "not_run") | dict(
            flow.status().select("stage", "status").collect()
        )
        bad_rows, *output_stats = flow.inventory()
        rows += [
            (
                attempt_no,
                stage_no,
                name,
                status,
                bad_rows if name == "clean" else None,
                *output_stats,
            )
            for stage_no, (name, status) in enumerate(statuses.items(), start=1)
        ]
    return create_small_dataframe(
        spark,
        rows,
        "attempt_no int, stage_no int, stage string, status string, "
        "bad_rows bigint, raw_rows bigint, feature_rows bigint, model_saved boolean",
    )


def clean_sorted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned bars globally sorted, and return them with their row numbers."""
    sorted_bars = write_sorted(
        inputs.load_clean_bars(spark, data_dir), new_scratch_path(spark, "sorted-bars")
    )
    return sorted_bars.select(
        "bar_id", "row_no", "symbol", "trade_date", *NUMERIC_COLUMNS
    )


def write_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one dataset per symbol, and return summary statistics for each."""
    datasets = write_symbol_datasets(
        inputs.load_clean_bars(spark, data_dir), new_scratch_path(spark, "by-symbol")
    )
    return datasets.groupBy("symbol").agg(
        F.count("*").alias("bar_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.sum("volume").alias("total_volume"),
    )
