"""Streaming jobs that monitor the prediction service and its model.

There is no watermark, so late rows are always counted and every row ID stays in the state store. All
aggregates use partial aggregation before the shuffle, and each batch writes only the groups it updated.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.models.evaluation import error_metrics
from marketbars.models.forest import Forest
from marketbars.models.scoring import with_prediction
from marketbars.operators.cleaning import clean_bars, normalize_bar_types
from marketbars.operators.features import get_latest_windows
from marketbars.operators.joins import lookup_join
from marketbars.operators.probes import parse_log
from marketbars.operators.requests import is_accepted, validate_requests
from marketbars.schema import FEATURES, LABEL
from marketbars.sources.keyed_table import KeyedTable
from marketbars.streaming.runner import StreamJob

SESSION_GAP = timedelta(minutes=30)


class RequestCounts(StreamJob):
    """Counts deduplicated requests by status in one-hour tumbling windows."""

    @property
    def table(self) -> KeyedTable:
        schema = "hour_start timestamp_ntz, status string, requests bigint"
        return KeyedTable(
            self.spark, f"{self.output}/counts", schema, ["hour_start", "status"]
        )

    def start(self, requests: DataFrame) -> StreamingQuery:
        counts = (
            validate_requests(requests)
            .select("request_id", "received_at", "status")
            .dropDuplicates(["request_id"])
            .groupBy(F.window("received_at", "1 hour"), "status")
            .agg(F.count("*").alias("requests"))
        )
        return self.start_upserts(
            counts.withColumn("hour_start", F.col("window.start")), self.table
        )


class LatencyWindows(StreamJob):
    """Aggregates probe failures and latency over one-hour windows that slide every 15 minutes."""

    @property
    def table(self) -> KeyedTable:
        schema = "window_start timestamp_ntz, calls bigint, failed bigint, mean_s double, max_s double"
        return KeyedTable(
            self.spark, f"{self.output}/windows", schema, ["window_start"]
        )

    def start(self, probe_log: DataFrame) -> StreamingQuery:
        window_stats = (
            parse_log(probe_log)
            .groupBy(F.window("sent_at", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("calls"),
                F.count_if(F.isnull("answer")).alias("failed"),
                F.avg("duration_s").alias("mean_s"),
                F.max("duration_s").alias("max_s"),
            )
        )
        return self.start_upserts(
            window_stats.withColumn("window_start", F.col("window.start")), self.table
        )


class CallerSessions(StreamJob):
    """Sessionizes each caller's requests, using ``SESSION_GAP`` as the inactivity timeout.

    ``session_window`` would sort all of a high-volume caller's requests in one task. This job instead
    aggregates per caller and time slot of length ``SESSION_GAP``. A slot cannot span two sessions, so sessions
    are sequences of slots, and a late request that merges two sessions only updates its own slot.
    """

    @property
    def table(self) -> KeyedTable:
        schema = (
            "caller string, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz, "
            "requests bigint, refused bigint"
        )
        return KeyedTable(
            self.spark, f"{self.output}/slots", schema, ["caller", "slot"]
        )

    def start(self, requests: DataFrame) -> StreamingQuery:
        slot_stats = (
            validate_requests(requests.where(F.col("caller").isNotNull()))
            .select("request_id", "received_at", "caller", "status")
            .dropDuplicates(["request_id"])
            .groupBy(
                "caller", F.window("received_at", f"{SESSION_GAP.seconds} seconds")
            )
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                F.count("*").alias("requests"),
                F.count_if(~is_accepted()).alias("refused"),
            )
        )
        return self.start_upserts(
            slot_stats.withColumn("slot", F.col("window.start")), self.table
        )

    def sessions(self) -> DataFrame:
        """Return all sessions, including open ones. Slots per caller are bounded by elapsed time, not traffic."""
        caller_window = Window.partitionBy("caller").orderBy("slot")
        is_new_session = F.col("first_at") > F.lag("last_at").over(
            caller_window
        ) + F.lit(SESSION_GAP)
        return (
            self.table.read()
            .withColumn("after_break", is_new_session)
            .withColumn("session_no", F.count_if("after_break").over(caller_window))
            .groupBy("caller", "session_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("requests").alias("requests"),
                F.sum("refused").alias("refused"),
            )
            .drop("session_no")
        )


class ModelErrors(StreamJob):
    """Computes error metrics per trading day, comparing each symbol's fixed forecast with incoming volumes."""

    @property
    def table(self) -> KeyedTable:
        schema = "trade_date date, scored bigint, mae double, mse double"
        return KeyedTable(self.spark, f"{self.output}/errors", schema, ["trade_date"])

    def start(
        self, history: DataFrame, updates: DataFrame, forest: Forest
    ) -> StreamingQuery:
        """Start the stream. Forecasts are computed from ``history`` on the first run and never refreshed."""
        schema = "symbol string, last_date date, vol_prediction double"
        forecasts = KeyedTable(
            self.spark, f"{self.output}/forecasts", schema, ["symbol"]
        )
        if not forecasts.exists():
            features_df = get_latest_windows(clean_bars(history)).dropna(
                subset=list(FEATURES)
            )
            forecasts.replace(with_prediction(features_df, forest))
        errors = (
            normalize_bar_types(updates)
            .select("update_id", "received_at", "symbol", "trade_date", LABEL)
            .dropna()
            .dropDuplicates(["update_id"])
            .transform(
                lookup_join,
                forecasts.read(),
                ["symbol"],
                "inner",
                ["update_id"],
                sized_like=history,
            )
            .where(F.col("trade_date") > F.col("last_date"))
            .groupBy("trade_date")
            .agg(F.count("*").alias("scored"), *error_metrics(F.col("vol_prediction")))
        )
        return self.start_upserts(errors, self.table)
