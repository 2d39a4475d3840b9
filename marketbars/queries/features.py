"""Queries that build the feature table and its variants."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators.cleaning import clean_bars
from marketbars.operators.drawdowns import compute_rolling_drawdowns
from marketbars.operators.features import (
    compute_ticker_features,
    find_top_volume_spikes,
    with_calendar_features,
    with_features,
    with_prior_day_features,
)
from marketbars.operators.resampling import resample
from marketbars.operators.rolling import RollingSpec
from marketbars.operators.smoothing import compute_volume_ewm
from marketbars.plans.etl import (
    OutputPaths,
    clean_and_report_invalid_dates,
    join_names_for_reuse,
    publish_features,
)
from marketbars.queries import inputs
from marketbars.schema import FEATURES, NUMERIC_COLUMNS
from marketbars.sources.tables import read_table
from marketbars.storage import new_scratch_path

# Weekly, monthly and yearly window sizes in bars, mapped to the minimum non-null count (80%).
WINDOW_SIZES = {5: 4, 30: 24, 250: 200}


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned bars with security names and 30-bar rolling means of volume and adjusted close."""
    outputs = OutputPaths(new_scratch_path(spark, "etl"))
    named_prices = join_names_for_reuse(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "symbol_meta"),
    )
    bars = clean_and_report_invalid_dates(named_prices, outputs)
    return publish_features(bars, outputs, lineage=["bar_id"])


def rolling_median_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 30-bar rolling medians of adjusted close and volume, which are robust to outliers."""
    medians = {
        f"{column}_median": RollingSpec(column, statistic="median")
        for column in ("adj_close", "volume")
    }
    return with_features(inputs.load_clean_bars(spark, data_dir), medians).select(
        "bar_id", "symbol", "trade_date", *medians
    )


def multi_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly and yearly rolling means that tolerate up to 20% missing values."""
    means = {
        f"{prefix}_avg_{size}": RollingSpec(column, size, min_periods)
        for prefix, column in (("vol", "volume"), ("adj", "adj_close"))
        for size, min_periods in WINDOW_SIZES.items()
    }
    return with_features(inputs.load_clean_bars(spark, data_dir), means).select(
        "bar_id", *means
    )


def calendar_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over 30 calendar days instead of 30 bars, excluding bars with missing numeric values."""
    complete_bars = clean_bars(
        read_table(spark, data_dir, "daily_bars"), required=NUMERIC_COLUMNS
    )
    return with_calendar_features(complete_bars).select(
        "bar_id", "symbol", "trade_date", "window_rows", *FEATURES
    )


def share_class_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features per full ticker, so that share classes keep their own series and names."""
    features = compute_ticker_features(
        inputs.load_clean_bars(spark, data_dir),
        read_table(spark, data_dir, "symbol_meta"),
    )
    return features.select("ticker", "trade_date", "bar_id", "security_name", *FEATURES)


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each bar's volume with features known before its trade date, to avoid target leakage."""
    features = with_prior_day_features(inputs.load_clean_bars(spark, data_dir))
    return features.select(
        "bar_id", "symbol", "trade_date", "volume", "feature_date", *FEATURES
    )


def apply_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted mean of volume per symbol using pandas."""
    return compute_volume_ewm(inputs.load_clean_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bars per day, ranked by the ratio of volume to its moving average."""
    spikes = find_top_volume_spikes(
        with_features(inputs.load_clean_bars(spark, data_dir))
    )
    return spikes.select("trade_date", "place", "bar_id", "symbol", "ratio")


def apply_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar mean volume and maximum drawdown using pandas with a lookback."""
    return compute_rolling_drawdowns(inputs.load_clean_bars(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's daily bars to weekly and monthly bars."""
    return resample(inputs.load_clean_bars(spark, data_dir))
