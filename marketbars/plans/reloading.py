"""Incrementally load repeated full snapshots of a download, recomputing only the changed symbols.

Each update is a numbered *load*. It stores the download's file digests and listings, the symbols whose
files or listings changed since the previous load, and the raw and feature rows of only those symbols. A
symbol's current rows come from the latest load that includes it; it has none if its files were removed. A
load is committed by its journal entry, so an interrupted load leaves the tables unchanged.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.file_names import symbol_of
from marketbars.operators.cleaning import join_security_names
from marketbars.operators.joins import lookup_join
from marketbars.plans.etl import (
    OutputPaths,
    clean_and_report_invalid_dates,
    publish_features,
)
from marketbars.plans.stages import stage
from marketbars.schema import PUBLISHED_HEADERS
from marketbars.sources.downloads import Download
from marketbars.sources.folders import with_digests
from marketbars.sources.published import write_raw_table
from marketbars.storage import Journal, materialize, read_if_present, write_table

log = logging.getLogger(__name__)


class ReloadableTables:
    """The raw and feature tables of the latest download. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._loads = f"{path}/loads"
        self._journal = Journal(spark, f"{path}/journal")

    def update(self, source: str) -> DataFrame:
        """Update both tables to match a full load of ``source``, and return the changed price files.

        ``change`` is ``added``, ``changed`` or ``removed``, based on path and content digest. Nothing is
        written if nothing has changed.
        """
        with stage("reloading"):
            reader = Download(self._spark, source)
            load_no = len(self._journal)
            files = materialize(
                with_digests(reader.price_files(), source).drop("path"), "digests"
            )
            listings = materialize(reader.listings(), "listings")
            old_files, old_listings = (
                read_if_present(
                    self._spark,
                    f"{self._folder(load_no - 1)}/{name}",
                    df.schema.toDDL(),
                )
                for name, df in (("files", files), ("listings", listings))
            )
            changes = _detect_changed_files(old_files, files)
            listing_diff = listings.exceptAll(old_listings).union(
                old_listings.exceptAll(listings)
            )
            affected = changes.select(
                symbol_of(F.col("file_path")).alias("symbol")
            ).union(listing_diff.select("symbol"))
            symbols = materialize(affected.dropna().distinct(), "changed-symbols")
            if (symbol_count := symbols.count()) or load_no == 0:
                folder = self._folder(load_no)
                self._publish(reader, files, listings, symbols, OutputPaths(folder))
                metadata_tables = {
                    "files": files,
                    "listings": listings,
                    "symbols": symbols,
                    "changes": changes,
                }
                for name, df in metadata_tables.items():
                    write_table(df, f"{folder}/{name}")
                self._journal.append({"symbols": symbol_count})
                log.info(
                    "reloaded %d symbols; the changed files are listed in %s/changes",
                    symbol_count,
                    folder,
                )
            return changes

    def raw(self) -> DataFrame:
        """Return the current raw rows, each with the ``load_no`` that wrote it."""
        return self._current("raw")

    def features(self) -> DataFrame:
        """Return the current feature rows, each with the ``load_no`` that wrote it."""
        return self._current("features")

    @staticmethod
    def _publish(
        reader: Download,
        files: DataFrame,
        listings: DataFrame,
        symbols: DataFrame,
        outputs: OutputPaths,
    ) -> None:
        files_to_load = files.join(
            symbols, symbol_of(F.col("file_path")) == F.col("symbol"), "left_semi"
        )
        prices = reader.price_rows(
            only=materialize(files_to_load.select("file_path"), "changed-files")
        )
        named_prices = materialize(
            join_security_names(prices, listings, reader.row_order), "named"
        )
        write_raw_table(named_prices, outputs.raw)
        publish_features(
            clean_and_report_invalid_dates(named_prices, outputs),
            outputs,
            reader.row_order,
        )

    def _current(self, table: str) -> DataFrame:
        df = self._all_loads(table).withColumnsRenamed(
            {header: name for name, header in PUBLISHED_HEADERS.items()}
        )
        reloads = self._all_loads("symbols").where(F.col("load_no") > 0)
        latest_loads = reloads.groupBy("symbol").agg(F.max("load_no").alias("latest"))
        joined = lookup_join(
            df, latest_loads, ["symbol"], "left", ["trade_date", "volume"]
        )
        return joined.where(F.col("load_no") == F.zeroifnull("latest")).drop("latest")

    def _all_loads(self, table: str) -> DataFrame:
        paths = [
            f"{self._folder(load_no)}/{table}" for load_no in range(len(self._journal))
        ]
        if not paths:
            raise FileNotFoundError(f"nothing has been loaded into {self._loads}")
        load_no = F.regexp_extract(
            "_metadata.file_path", rf"/(\d+)/{table}/[^/]+$", 1
        ).cast("int")
        return self._spark.read.parquet(*paths).withColumn("load_no", load_no)

    def _folder(self, load_no: int) -> str:
        return f"{self._loads}/{load_no:06d}"


def _detect_changed_files(old_files: DataFrame, new_files: DataFrame) -> DataFrame:
    old, new = F.col("old_digest"), F.col("digest")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    joined = old_files.withColumnRenamed("digest", "old_digest").join(
        new_files, "file_path", "full"
    )
    return joined.select("file_path", change_type.alias("change")).dropna()
