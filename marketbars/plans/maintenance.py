"""Incrementally update stored tables with new and restated bars, without reloading the history."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.operators.cleaning import get_rejected_rows, normalize_bar_types
from marketbars.operators.joins import lookup_join
from marketbars.operators.versions import (
    BAR_KEY,
    VERSION_SCHEMA,
    get_latest_versions,
    get_history_versions,
    compute_latest_version_features,
    read_versions,
    find_superseding_versions,
)
from marketbars.plans.stages import stage
from marketbars.schema import FEATURES, WINDOW_BARS
from marketbars.sources.keyed_table import KeyedTable
from marketbars.storage import materialize, write_table

log = logging.getLogger(__name__)


class BarStore:
    """Stores the latest version of each bar. ``outcome`` is its merge result relative to the loaded history."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            f"{path}/bars",
            f"{VERSION_SCHEMA}, outcome string",
            BAR_KEY,
            bucket_by="symbol",
        )
        self.rejected_path = f"{path}/rejected_updates"

    def load(self, history: DataFrame) -> None:
        with stage("loading bars"):
            self.table.replace(
                get_history_versions(history).withColumn("outcome", F.lit("kept"))
            )

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates newer than the stored versions, and write invalid ones to ``rejected_path``."""
        with stage("merging updates"):
            if rejected_count := write_table(
                get_rejected_rows(updates), self.rejected_path
            ).count():
                log.warning(
                    "%d updates have no open price or no valid date: %s",
                    rejected_count,
                    self.rejected_path,
                )
            new_versions = find_superseding_versions(
                self.table.read(around=updates), updates, inherit=("outcome",)
            )
            in_history = F.col("replaced.outcome").isin("kept", "updated")
            self.table.upsert(
                new_versions.withColumn(
                    "outcome", F.when(in_history, "updated").otherwise("inserted")
                )
            )


class FeatureStore:
    """Stores the features of each current bar. ``refreshed`` flags rows whose window contains an update."""

    def __init__(self, spark: SparkSession, path: str):
        features_ddl = ", ".join(f"{name} double" for name in FEATURES)
        schema = f"{VERSION_SCHEMA}, {features_ddl}, refreshed boolean"
        self.table = KeyedTable(spark, path, schema, BAR_KEY, bucket_by="symbol")

    def load(self, history: DataFrame) -> None:
        """Compute and store the history's features. All but oversized symbols are shuffled directly by bucket."""
        with stage("loading features"):
            versions = read_versions(history)
            latest = get_history_versions(history)
            features = compute_latest_version_features(
                versions,
                latest,
                normalize_bar_types(history),
                shuffle=self.table.gather,
            )
            self.table.replace(features, is_gathered=True)

    def refresh(self, updates: DataFrame) -> None:
        """Recompute and upsert only the rows whose rolling window contains a new version."""
        with stage("refreshing features"):
            stored = self.table.read(around=updates)
            new_versions = find_superseding_versions(
                _filter_possibly_newer_bars(stored, updates), updates
            )
            changes = materialize(new_versions.drop("replaced"), "changed-bars")
            if changes.isEmpty():
                return
            stored, is_new = stored.select(*changes.columns), F.col("is_new")
            months = materialize(
                _find_affected_months(stored, changes), "changed-months"
            )
            context_bars = _filter_bars_by_months(stored, months).withColumn(
                "is_new", F.lit(False)
            )
            versions = context_bars.unionByName(
                changes.withColumn("is_new", F.lit(True))
            )
            latest = get_latest_versions(versions)
            recomputed = compute_latest_version_features(
                versions, latest, stored.union(changes), is_new, sizes=months
            )
            self.table.upsert(recomputed.where("refreshed"))


def _filter_possibly_newer_bars(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return stored bars that could supersede an update. History bars supersede only updates with no timestamp.

    Every updated bar is ``refreshed``. Unlike ``received_at``, that flag enables file skipping via statistics.
    """
    updated = stored.where(F.col("refreshed") & F.isnotnull("received_at"))
    return updated if updates.where(F.isnull("received_at")).isEmpty() else stored


def _month() -> Column:
    return F.unix_date(F.trunc("trade_date", "month")).alias("month")


def _find_affected_months(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each changed symbol's row ``count`` and changed ``months``, padded on both sides to cover a window.

    Rows are first aggregated by symbol and month, so each window partition is bounded by the number of months.
    """
    monthly_counts = (
        stored.select("symbol", _month(), F.lit(False).alias("is_change"))
        .union(changes.select("symbol", _month(), F.lit(True)))
        .groupBy("symbol", "month")
        .agg(
            F.count_if(~F.col("is_change")).alias("bars"),
            F.count_if("is_change").alias("changes"),
        )
    )

    def is_near_change(order: Column) -> Column:
        running_window = (
            Window.partitionBy("symbol")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        cumulative_bars = F.sum("bars").over(running_window)
        bars_at_last_change = F.max(F.when(F.col("changes") > 0, cumulative_bars)).over(
            running_window
        )
        return cumulative_bars - F.col("bars") - bars_at_last_change < WINDOW_BARS - 1

    row_count = F.sum(F.col("bars") + F.col("changes")).over(
        Window.partitionBy("symbol")
    )
    flagged = monthly_counts.withColumn(
        "needed", is_near_change(F.asc("month")) | is_near_change(F.desc("month"))
    )
    affected = flagged.withColumn("count", row_count).where("needed")
    return affected.groupBy("symbol").agg(
        F.collect_list("month").alias("months"), F.max("count").alias("count")
    )


def _filter_bars_by_months(stored: DataFrame, months: DataFrame) -> DataFrame:
    """Filter stored bars to the listed months. One array per symbol keeps the lookup broadcastable for many symbols."""
    joined = lookup_join(
        stored, months.select("symbol", "months"), ["symbol"], "inner", BAR_KEY
    )
    return joined.where(F.array_contains("months", _month())).drop("months")
