"""Queries that apply new and restated bars to existing tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketbars.models.scoring import prediction
from marketbars.operators import versions
from marketbars.operators.hindsight import VIEWS, compute_live_and_final_means
from marketbars.operators.versions import BAR_KEY, build_revision_history
from marketbars.plans.maintenance import BarStore, FeatureStore
from marketbars.queries import inputs
from marketbars.schema import FEATURES, NUMERIC_COLUMNS
from marketbars.sources.tables import read_table
from marketbars.storage import new_scratch_path, write_table

DEFAULT_AS_OF_TIME = datetime(2024, 1, 10, 22)


def upsert_bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned history into a table, upsert the updates, and return the result."""
    store = BarStore(spark, new_scratch_path(spark, "bar-store"))
    store.load(read_table(spark, data_dir, "daily_bars"))
    store.merge(read_table(spark, data_dir, "bar_updates"))
    return store.table.read().select(*BAR_KEY, *NUMERIC_COLUMNS, "outcome")


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from history, refresh the rows affected by updates, and return the result."""
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    store.load(read_table(spark, data_dir, "daily_bars"))
    store.refresh(read_table(spark, data_dir, "bar_updates"))
    return store.table.read().select(*BAR_KEY, *FEATURES, "refreshed")


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each bar with its validity interval (SCD Type 2)."""
    history = read_table(spark, data_dir, "daily_bars")
    updates = read_table(spark, data_dir, "bar_updates")
    return write_table(
        build_revision_history(history, updates), new_scratch_path(spark, "revisions")
    )


def features_as_of(
    spark: SparkSession, data_dir: str, as_of_time: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Rebuild the point-in-time feature table for ``as_of_time`` (UTC) from the revision history."""
    features = versions.get_features_as_of(
        bar_revision_history(spark, data_dir), as_of_time
    )
    return features.select(*BAR_KEY, "valid_from", *NUMERIC_COLUMNS, *FEATURES)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update's features and prediction, both at arrival time and after all updates are applied."""
    means = compute_live_and_final_means(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "bar_updates"),
    )
    forest = inputs.forest(spark, data_dir)
    columns = []
    for view in VIEWS:
        feature_columns = f"{view}_vol_avg", f"{view}_adj_avg"
        columns += [
            *feature_columns,
            prediction(forest, feature_columns).alias(f"{view}_prediction"),
        ]
    return means.select("update_id", "symbol", "trade_date", *columns)
