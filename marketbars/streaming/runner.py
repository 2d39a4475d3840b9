"""Helpers for starting streaming queries, with two exactly-once write modes: upsert and idempotent append."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketbars.session import (
    SHUFFLE_PARTITIONS_SETTING,
    default_settings,
    get_partition_count,
)
from marketbars.sources.keyed_table import KeyedTable

# Counting late rows requires large state. RocksDB keeps it off-heap and checkpoints only the changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """Base class for streaming jobs, defining the output and checkpoint location and the trigger interval.

    Without an ``interval`` such as ``"30 seconds"``, the job processes all available input and then stops.
    """

    spark: SparkSession
    output: str
    interval: str | None = None

    def start_writer(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_settings = {
            SHUFFLE_PARTITIONS_SETTING: str(get_partition_count(self.spark))
        }
        with default_settings(self.spark, STATE_STORE_SETTINGS | shuffle_settings):
            return (
                writer.option("checkpointLocation", f"{self.output}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def start_upserts(
        self, aggregated_df: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Upsert a streaming aggregation into ``table``. Each batch writes only the groups it updated."""
        writer = aggregated_df.writeStream.outputMode("update")
        return self.start_writer(
            writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
        )


def batch_partition_path(path: str, batch_no: int) -> str:
    return f"{path}/batch_no={batch_no}"


def append_batch(df: DataFrame, path: str, batch_no: int) -> None:
    """Append to a Parquet table partitioned by ``batch_no``. A replayed batch overwrites its own partition."""
    df.write.mode("overwrite").parquet(batch_partition_path(path, batch_no))


def await_available_files(query: StreamingQuery) -> None:
    """Block until a running query has processed every file that has landed so far.

    The first call can return based on a file listing that started before the last file landed; the second cannot.
    """
    query.processAllAvailable()
    query.processAllAvailable()
