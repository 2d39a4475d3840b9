"""Streaming jobs for market data: incoming price files and the feed of new and restated bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.models.forest import Forest
from marketbars.models.scoring import with_prediction
from marketbars.operators.cleaning import join_security_names, get_rejected_rows
from marketbars.operators.features import get_latest_windows
from marketbars.operators.versions import (
    BAR_KEY,
    CURRENT_ORDER,
    VERSION_ORDER,
    VERSION_SCHEMA,
    get_latest_versions,
    get_update_versions,
    read_versions,
    prefilter_recent_versions,
)
from marketbars.schema import NUMERIC_COLUMNS_DDL
from marketbars.sources.downloads import FILES_PER_BATCH, Download, parse_price_batch
from marketbars.sources.keyed_table import KeyedTable
from marketbars.sources.published import read_published, write_raw_table
from marketbars.storage import Journal, materialize
from marketbars.streaming.runner import StreamJob, append_batch, batch_partition_path

_RAW_ROW_SCHEMA = f"file_path string, symbol string, security_name string, trade_date string, {NUMERIC_COLUMNS_DDL}"
_LATEST_WINDOW_SCHEMA = (
    "symbol string, last_date date, vol_moving_avg double, adj_close_rolling_med double, "
    "vol_prediction double, window array<struct<trade_date: date, source_file: string, volume: double, "
    "adj_close: double, received_at: timestamp_ntz, version_id: bigint>>"
)


class PriceFileLoader(StreamJob):
    """Appends each price file to the raw table exactly once, as it lands in a download's folders."""

    def start(
        self, root: str, files_per_batch: int = FILES_PER_BATCH
    ) -> StreamingQuery:
        """Start ingesting the download at ``root``. Symbol lists are read only at startup.

        Hidden files (``_`` or ``.`` prefix) do not trigger a batch. They are loaded at startup and with every batch.
        """
        reader = Download(self.spark, root)
        listings = materialize(reader.listings(), "listings")

        def load_batch(lines: DataFrame, batch_no: int) -> None:
            enriched_df = join_security_names(
                parse_price_batch(lines), listings, reader.row_order
            )
            write_raw_table(
                enriched_df,
                batch_partition_path(f"{self.output}/raw", batch_no),
                lineage=["file_path"],
            )
            self._load_hidden_files(reader, listings)

        self._load_hidden_files(reader, listings)
        return self.start_writer(
            reader.arriving_lines(files_per_batch).writeStream.foreachBatch(load_batch)
        )

    def raw_rows(self) -> DataFrame:
        return read_published(self.spark, f"{self.output}/raw", _RAW_ROW_SCHEMA).drop(
            "batch_no"
        )

    def _load_hidden_files(self, reader: Download, listings: DataFrame) -> None:
        """Load new hidden files as batches -1, -2 and so on. A load is retried until committed to the journal."""
        if (hidden_files := reader.hidden_files()) is None:
            return
        journal = Journal(self.spark, f"{self.output}/hidden_loads")
        raw_path = f"{self.output}/raw"
        num_committed = len(journal)
        raw_df = read_published(
            self.spark, raw_path, f"{_RAW_ROW_SCHEMA}, batch_no bigint"
        )
        loaded_files = (
            raw_df.where(F.col("batch_no").between(-num_committed, -1))
            .select("file_path")
            .distinct()
        )
        new_files = materialize(
            hidden_files.join(loaded_files, "file_path", "left_anti"), "hidden-files"
        )
        if not new_files.isEmpty():
            enriched_df = join_security_names(
                reader.rows_of_hidden_files(new_files), listings, reader.row_order
            )
            if row_count := write_raw_table(
                enriched_df,
                batch_partition_path(raw_path, -num_committed - 1),
                lineage=["file_path"],
            ).count():
                journal.append({"rows": row_count})


class CurrentBars(StreamJob):
    """Maintains the latest version of every bar in the update feed. Invalid updates go to ``quarantine``.

    The table resolves versions itself, so batches are stateless and do not need to read it.
    """

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/bars",
            VERSION_SCHEMA,
            BAR_KEY,
            newest_by=VERSION_ORDER,
        )

    def start(self, updates: DataFrame) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
            append_batch(
                get_rejected_rows(batch_df), f"{self.output}/quarantine", batch_no
            )
            self.table.upsert(get_latest_versions(get_update_versions(batch_df)))

        return self.start_writer(updates.writeStream.foreachBatch(upsert_batch))


class LatestFeatures(StreamJob):
    """Maintains the latest features and predicted volume for each symbol.

    Each symbol's row stores its last 30 bars. Bars are never deleted, so a bar that has left the window
    cannot re-enter it, and even a late update only needs to be compared with those 30.
    """

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/latest",
            _LATEST_WINDOW_SCHEMA,
            ["symbol"],
            bucket_by="symbol",
        )

    def start(
        self, history: DataFrame, updates: DataFrame, forest: Forest
    ) -> StreamingQuery:
        """Start the stream, bootstrapping the table from ``history`` on the first run only."""
        table = self.table

        def score_latest_windows(current_bars: DataFrame) -> DataFrame:
            return with_prediction(
                get_latest_windows(current_bars, CURRENT_ORDER, keep=VERSION_ORDER),
                forest,
            )

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            incoming_bars = get_update_versions(batch_df)
            affected_rows = table.read(around=incoming_bars).join(
                incoming_bars.select("symbol").distinct(), "symbol", "left_semi"
            )
            existing_bars = affected_rows.select("symbol", F.inline("window"))
            table.upsert(
                score_latest_windows(
                    get_latest_versions(
                        existing_bars.unionByName(
                            incoming_bars.select(*existing_bars.columns)
                        )
                    )
                )
            )

        if not table.exists():
            table.replace(
                score_latest_windows(
                    get_latest_versions(
                        prefilter_recent_versions(read_versions(history))
                    )
                )
            )
        return self.start_writer(updates.writeStream.foreachBatch(upsert_batch))
