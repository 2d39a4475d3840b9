"""Streaming prediction service: every incoming request is either scored or rejected."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.models.forest import Forest
from marketbars.models.scoring import score_requests
from marketbars.models.store import ModelRegistry
from marketbars.storage import read_if_present
from marketbars.streaming.runner import StreamJob, append_batch

RESPONSE_COLUMNS = ("request_id", "received_at", "status", "vol_prediction")
_RESPONSE_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, status string, vol_prediction double"
)


class RequestService(StreamJob):
    """Scores requests with a fixed forest model. The query is stateless and requires no shuffle."""

    def start(self, requests: DataFrame, forest: Forest) -> StreamingQuery:
        responses = score_requests(requests, forest).select(*RESPONSE_COLUMNS)
        return self.start_writer(
            responses.writeStream.format("parquet").option(
                "path", f"{self.output}/answers"
            )
        )

    def answers(self) -> DataFrame:
        return read_if_present(self.spark, f"{self.output}/answers", _RESPONSE_SCHEMA)


class ReloadingRequestService(StreamJob):
    """Scores each batch with the registry's current model, so promoting a model does not require a restart."""

    def start(self, requests: DataFrame, registry: ModelRegistry) -> StreamingQuery:
        load_cached_model = lru_cache(maxsize=1)(registry.load)

        def score_batch(batch_df: DataFrame, batch_no: int) -> None:
            model_name = registry.current_name()
            responses = score_requests(batch_df, load_cached_model(model_name)).select(
                *RESPONSE_COLUMNS, F.lit(model_name).alias("model_name")
            )
            append_batch(responses, f"{self.output}/answers", batch_no)

        return self.start_writer(requests.writeStream.foreachBatch(score_batch))

    def answers(self) -> DataFrame:
        schema = f"{_RESPONSE_SCHEMA}, model_name string, batch_no bigint"
        return read_if_present(self.spark, f"{self.output}/answers", schema)
