"""Data quality reports on the bars and the symbol list."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import quality
from marketbars.operators.distributions import approx_bin_boundaries
from marketbars.plans.etl import quarantine_bars
from marketbars.queries import inputs
from marketbars.schema import FEATURES, LABEL
from marketbars.sources.tables import read_table
from marketbars.storage import new_scratch_path


def null_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw table."""
    raw_bars = read_table(spark, data_dir, "daily_bars")
    listings = read_table(spark, data_dir, "symbol_meta")
    return quality.count_missing(raw_bars, listings)


def reconcile_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag symbols without a name, listings without bars and duplicate listings that cause join fan-out."""
    raw_bars = read_table(spark, data_dir, "daily_bars")
    listings = read_table(spark, data_dir, "symbol_meta")
    return quality.reconcile_with_listings(raw_bars, listings)


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bars that fail market data validation and return them with all failure reasons."""
    _, quarantined = quarantine_bars(
        read_table(spark, data_dir, "daily_bars"), new_scratch_path(spark, "validated")
    )
    return quarantined.select("bar_id", "symbol", "reasons")


def merged_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report symbols with multiple source files and count the windows that span more than one file."""
    return quality.find_multi_source_symbols(inputs.load_clean_bars(spark, data_dir))


def trading_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's trading days, which 30-bar windows silently span."""
    return quality.find_trading_day_gaps(inputs.load_clean_bars(spark, data_dir))


def training_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped per symbol at each step from raw bars to training rows."""
    return quality.compute_row_funnel(read_table(spark, data_dir, "daily_bars"))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded per month, per year and overall."""
    return quality.active_symbols(inputs.load_clean_bars(spark, data_dir))


def approx_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate boundaries of 32 equal-frequency bins for each feature and for volume."""
    return approx_bin_boundaries(
        inputs.load_training_bars(spark, data_dir), [*FEATURES, LABEL]
    )
