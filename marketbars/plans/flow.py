"""Resumable six-stage pipeline from price files to a trained model.

Stages are idempotent: each reads only the persisted output of earlier stages and overwrites its own.
Stage results are recorded in the run's ledger, and a restart skips the completed stages.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketbars.models.training import SERVED_FOREST, ForestSettings
from marketbars.operators.cleaning import all_present
from marketbars.plans.etl import (
    OutputPaths,
    clean_and_report_invalid_dates,
    count_bad_rows,
    read_prices_with_names,
    open_source,
    publish_features,
)
from marketbars.plans.stages import stage, with_retries
from marketbars.plans.training import train_on_feature_table
from marketbars.schema import FEATURES
from marketbars.session import create_small_dataframe
from marketbars.sources.archives import ArchiveReader
from marketbars.sources.downloads import Download
from marketbars.sources.folders import copy_folder
from marketbars.sources.published import write_raw_table
from marketbars.storage import Journal, Location, count_stored, write_table

STAGES = ("fetch", "combine", "clean", "split", "roll", "train")
FETCH_RETRIES = 3


class Inventory(NamedTuple):
    bad_rows: int | None
    raw_rows: int | None
    feature_rows: int | None
    model_saved: bool


class Flow:
    """A pipeline run. Reusing a ``run_id`` resumes it; a new one starts over and overwrites the outputs."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        run_id: str,
        settings: ForestSettings = SERVED_FOREST,
        *,
        zipped: bool = False,
        stop_on_invalid_dates: bool = False,
        retry_delay_s: float = 10.0,
    ):
        self.outputs = OutputPaths(output)
        self._spark = spark
        self._source = source
        self._settings = settings
        self._zipped = zipped
        self._stop_on_invalid_dates = stop_on_invalid_dates
        self._work = f"{output}/runs/{run_id}"
        self._ledger = Journal(spark, f"{self._work}/ledger")
        self._retry_delay_s = retry_delay_s

    def run(self, stop_after: str = STAGES[-1]) -> DataFrame:
        """Run the incomplete stages up to and including ``stop_after``. A failure aborts the run."""
        actions = (
            self._fetch,
            self._combine,
            self._clean,
            self._split,
            self._roll,
            self._train,
        )
        completed = {
            name
            for name, outcome in self._outcomes().items()
            if outcome["status"] == "completed"
        }
        for name, action in list(zip(STAGES, actions, strict=True))[
            : STAGES.index(stop_after) + 1
        ]:
            if name not in completed:
                self._run_stage(name, action)
        return self.status()

    def status(self) -> DataFrame:
        """Return the latest status and row count of each attempted stage."""
        outcomes = [
            (STAGES.index(name) + 1, name, outcome["status"], outcome.get("row_count"))
            for name, outcome in self._outcomes().items()
        ]
        return create_small_dataframe(
            self._spark,
            outcomes,
            "stage_no int, stage string, status string, row_count bigint",
        )

    def inventory(self) -> Inventory:
        """Return the output row counts (``None`` for a missing table) and whether a model is saved."""

        def count_if_exists(
            path: str, count_fn: Callable[[SparkSession, str], int] = count_stored
        ) -> int | None:
            return (
                count_fn(self._spark, path)
                if Location(self._spark, path).exists()
                else None
            )

        def read_bad_row_count(spark: SparkSession, path: str) -> int:
            return count_bad_rows(spark.read.schema("open_price double").parquet(path))

        row_counts = count_if_exists(self.outputs.raw), count_if_exists(
            self.outputs.features
        )
        has_model = Location(self._spark, self.outputs.model).exists()
        return Inventory(
            count_if_exists(self.outputs.invalid_dates, read_bad_row_count),
            *row_counts,
            has_model,
        )

    def _fetch(self) -> dict:
        """Copy the source folder. Each attempt writes to a new folder, so a partial copy is never used."""

        def copy_source() -> dict:
            folder = f"download-{uuid.uuid4().hex[:12]}"
            return {
                "row_count": copy_folder(
                    self._spark, self._source, f"{self._work}/{folder}"
                ),
                "folder": folder,
            }

        return with_retries(copy_source, FETCH_RETRIES, self._retry_delay_s)

    def _combine(self) -> dict:
        download_path = f"{self._work}/{self._outcomes()['fetch']['folder']}"
        reader = open_source(self._spark, download_path, self.outputs, self._zipped)
        named_prices = write_table(
            read_prices_with_names(reader), f"{self._work}/named"
        )
        write_raw_table(named_prices, self.outputs.raw)
        return {"row_count": count_stored(self._spark, self.outputs.raw)}

    def _clean(self) -> dict:
        bars = clean_and_report_invalid_dates(
            self._stored("named"), self.outputs, self._stop_on_invalid_dates
        )
        return {"row_count": self._store(bars, "cleaned")}

    def _split(self) -> dict:
        """Write the row count per symbol. The next stage's shuffle partitions the rows themselves."""
        symbol_counts = self._stored("cleaned").groupBy("symbol").count()
        return {"row_count": self._store(symbol_counts, "series")}

    def _roll(self) -> dict:
        row_order = (ArchiveReader if self._zipped else Download).row_order
        features = publish_features(
            self._stored("cleaned"),
            self.outputs,
            row_order,
            sizes=self._stored("series"),
        )
        return {"row_count": features.where(all_present(*FEATURES)).count()}

    def _train(self) -> dict:
        report = train_on_feature_table(
            self._spark, self.outputs.features, self.outputs.model, self._settings
        ).report
        return {"row_count": report.train_rows, "mae": report.mae, "mse": report.mse}

    def _store(self, df: DataFrame, name: str) -> int:
        """Write an intermediate table for later stages and return its row count."""
        write_table(df, f"{self._work}/{name}")
        return count_stored(self._spark, f"{self._work}/{name}")

    def _stored(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._work}/{name}")

    def _run_stage(self, name: str, action: Callable[[], dict]) -> None:
        try:
            with stage(name):
                result = action()
        except Exception as error:
            self._ledger.append(
                {"stage": name, "status": "failed", "error": repr(error)}
            )
            raise
        self._ledger.append({"stage": name, "status": "completed", **result})

    def _outcomes(self) -> dict[str, dict]:
        return {entry["stage"]: entry for entry in self._ledger}
