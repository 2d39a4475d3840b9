"""Shared storage utilities: scratch folders, intermediate tables and metadata files that track progress."""

import json
import re
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketbars.session import default_settings, is_local_mode, create_small_dataframe

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Marker files and staging folders that Spark writes alongside its output. Checksum files add a leading dot.
_METADATA_FILE_PREFIXES = ("_", "spark-staging-")

# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="marketbars-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. An application's scratch paths all have the same parent."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/marketbars-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def check_safe_to_overwrite(
    spark: SparkSession, path: str, allowed_prefixes: tuple[str, ...] = ("part-",)
) -> None:
    """Raise if ``path`` contains anything but previous output of the same kind, to guard against mistyped paths."""
    names = Location(spark, path).names(hidden=True)
    if unexpected := [
        name
        for name in names
        if not name.removeprefix(".").startswith(
            (*allowed_prefixes, *_METADATA_FILE_PREFIXES)
        )
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]!r}, which is no earlier output; not replacing it"
        )


def write_table(
    df: DataFrame, path: str, allowed_prefixes: tuple[str, ...] = ("part-",)
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    check_safe_to_overwrite(df.sparkSession, path, allowed_prefixes)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_stored(spark: SparkSession, path: str) -> int:
    """Count the rows of a Parquet table from its file footers, avoiding a full scan."""
    with default_settings(spark, _AGGREGATE_PUSHDOWN_SETTINGS):
        return spark.read.schema(StructType()).parquet(path).count()


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    if not Location(spark, path).exists():
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table so that it is computed once and survives executor loss."""
    return write_table(df, new_scratch_path(df.sparkSession, prefix))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class Location:
    """A path on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves identically on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has_match(self, pattern: str) -> bool:
        """Return whether a glob pattern, relative to this folder, matches any entry, including hidden ones."""
        escaped_path = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self.path)
        return (
            len(
                self._files.globStatus(
                    Location(self._spark, f"{escaped_path}/{pattern}")._path
                )
                or ()
            )
            > 0
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, hidden: bool = False) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = Location(
            self._spark,
            f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}",
        )
        stream = self._files.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)


class Journal:
    """An append-only log of small JSON files, numbered from 0. Appends are atomic and entries are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def __len__(self) -> int:
        """Count entries by exponential search, because listing the folder of a long-running stream is slow."""
        upper_bound = 1
        while self._entry(upper_bound - 1).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            lo=upper_bound // 2,
            key=lambda index: not self._entry(index).exists(),
        )

    def __iter__(self) -> Iterator[dict]:
        return (
            json.loads(self._entry(index).read_text()) for index in range(len(self))
        )

    def latest(self) -> dict | None:
        count = len(self)
        return json.loads(self._entry(count - 1).read_text()) if count else None

    def append(self, entry: dict) -> None:
        self._entry(len(self)).create(json.dumps(entry))

    def _entry(self, index: int) -> Location:
        return self._folder / f"{index:010d}.json"
