"""ETL pipeline that turns a download into the raw table, the feature table and a saved model."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.models.training import SERVED_FOREST, ForestSettings
from marketbars.operators.cleaning import (
    all_present,
    join_security_names,
    clean_bars,
    fill_unknown_names,
    get_invalid_date_rows,
)
from marketbars.operators.features import with_features
from marketbars.operators.joins import fits_broadcast
from marketbars.operators.quality import with_rule_violations
from marketbars.plans.stages import stage
from marketbars.plans.training import TrainingRun, train_on_feature_table
from marketbars.schema import SERIES_ORDER
from marketbars.sources.archives import ArchiveReader
from marketbars.sources.downloads import Download
from marketbars.sources.published import write_feature_table, write_raw_table
from marketbars.storage import materialize, check_safe_to_overwrite, write_table

log = logging.getLogger(__name__)


class InvalidDatesError(ValueError):
    """Raised when the input has invalid dates and ``stop_on_invalid_dates`` is set."""


class OutputPaths:
    """Output paths under a run's root directory. Each is overwritten on a rerun."""

    def __init__(self, root: str):
        self.raw = f"{root}/raw"
        self.features = f"{root}/features"
        self.model = f"{root}/model"
        self.invalid_dates = f"{root}/invalid_dates"
        self.skipped_members = f"{root}/skipped_members"


@dataclass(frozen=True)
class PublishedTables:
    """DataFrames that read the two published tables, using the library's column names."""

    raw: DataFrame
    features: DataFrame


def open_archives(
    spark: SparkSession, input_dir: str, paths: OutputPaths
) -> ArchiveReader:
    """Open a directory of zip files and report corrupt members and unreadable archives."""
    with stage("checking archives"):
        reader = ArchiveReader(spark, input_dir)
        skipped_df = write_table(
            reader.report().where(F.col("status") != "ok"), paths.skipped_members
        )
        if count := skipped_df.count():
            log.warning(
                "skipping %d damaged members or unreadable archives: %s",
                count,
                paths.skipped_members,
            )
    return reader


def open_source(
    spark: SparkSession, input_dir: str, paths: OutputPaths, zipped: bool
) -> Download | ArchiveReader:
    return (
        open_archives(spark, input_dir, paths) if zipped else Download(spark, input_dir)
    )


def read_prices_with_names(reader: Download | ArchiveReader) -> DataFrame:
    """Read raw price rows with their security names and source positions."""
    return join_security_names(
        reader.price_rows(),
        materialize(reader.listings(), "listings"),
        reader.row_order,
    )


def join_names_for_reuse(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Like ``join_security_names``, but for reused DataFrames: materialize the result if the join needs a shuffle."""
    names = listings.select("symbol", "security_name")
    if fits_broadcast(names):
        return df.join(F.broadcast(names), "symbol", "left")
    return materialize(join_security_names(df, names), "named")


def count_bad_rows(invalid_dates_df: DataFrame) -> int:
    """Count the rows dropped solely because of an invalid date."""
    return invalid_dates_df.where(all_present("open_price")).count()


def clean_and_report_invalid_dates(
    prices: DataFrame, paths: OutputPaths, stop_on_invalid_dates: bool = False
) -> DataFrame:
    """Write rows with invalid dates to a separate table, then return the cleaned bars.

    Rows without an open price would be dropped anyway, so they never fail the job.
    """
    if count := count_bad_rows(
        write_table(get_invalid_date_rows(prices), paths.invalid_dates)
    ):
        message = (
            f"{count} rows have an open price but no valid date: {paths.invalid_dates}"
        )
        if stop_on_invalid_dates:
            raise InvalidDatesError(message)
        log.warning(message)
    return fill_unknown_names(clean_bars(prices))


def publish_features(
    bars: DataFrame,
    paths: OutputPaths,
    row_order: Sequence[str] = SERIES_ORDER[1:],
    lineage: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Write the feature table, including warm-up rows, from cleaned bars with security names.

    ``row_order`` sorts bars within a day. The security name is the final tie-breaker, for bars duplicated
    by the listings join. ``sizes`` optionally provides each symbol's precomputed ``count``.
    """
    features_df = with_features(
        bars, order=("trade_date", *row_order, "security_name"), sizes=sizes
    )
    return write_feature_table(features_df, paths.features, lineage)


def publish_tables(
    reader: Download | ArchiveReader,
    paths: OutputPaths,
    stop_on_invalid_dates: bool = False,
) -> PublishedTables:
    """Write the raw table and the feature table, parsing the source once."""
    with stage("raw table"):
        prices = materialize(read_prices_with_names(reader), "named")
        raw_df = write_raw_table(prices, paths.raw)
    with stage("feature table"):
        bars = clean_and_report_invalid_dates(prices, paths, stop_on_invalid_dates)
        return PublishedTables(raw_df, publish_features(bars, paths, reader.row_order))


def ingest_download(
    spark: SparkSession,
    input_dir: str,
    output: str,
    *,
    zipped: bool = False,
    stop_on_invalid_dates: bool = False,
) -> PublishedTables:
    """Ingest an extracted download, or a directory of zip files if ``zipped``, into the raw and feature tables."""
    paths = OutputPaths(output)
    return publish_tables(
        open_source(spark, input_dir, paths, zipped), paths, stop_on_invalid_dates
    )


def ingest_and_train(
    spark: SparkSession,
    input_dir: str,
    output: str,
    settings: ForestSettings = SERVED_FOREST,
    *,
    zipped: bool = False,
    stop_on_invalid_dates: bool = False,
) -> tuple[PublishedTables, TrainingRun]:
    """Run the full pipeline: ``ingest_download``, then train, evaluate and save a random forest."""
    tables = ingest_download(
        spark,
        input_dir,
        output,
        zipped=zipped,
        stop_on_invalid_dates=stop_on_invalid_dates,
    )
    paths = OutputPaths(output)
    return tables, train_on_feature_table(spark, paths.features, paths.model, settings)


def quarantine_bars(raw_df: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Validate raw rows against the market rules and return the passed and quarantined rows.

    Both are written in one pass, to the ``verdict=passed`` and ``verdict=quarantine`` partitions.
    """
    verdict = F.when(F.col("reasons") == "", "passed").otherwise("quarantine")
    validated_df = with_rule_violations(raw_df).withColumn("verdict", verdict)
    with stage("validation"):
        check_safe_to_overwrite(raw_df.sparkSession, output, ("verdict=",))
        writer = validated_df.write.partitionBy("verdict").option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(output)
    output_df = raw_df.sparkSession.read.schema(validated_df.schema).parquet(output)
    passed_df, quarantined_df = (
        output_df.where(F.col("verdict") == name).drop("verdict")
        for name in ("passed", "quarantine")
    )
    return passed_df.drop("reasons"), quarantined_df
