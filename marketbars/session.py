"""Spark session creation and configuration.

Every job runs in a caller-supplied session. ``build_session`` is for the CLI and for callers
that want the settings the jobs were tuned with.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Recording the Python call site of every column makes plans several times slower to build, and a single
# job with many steps is enough to overflow the default codegen cache of 100 classes.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
CONCURRENT_JOBS = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster configuration and ``settings`` override ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.appName("marketbars").config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in (SQL_DEFAULTS | get_file_listing_settings(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for stages that AQE cannot size, such as those that open files by path.

    Use the session's shuffle partition count if set, otherwise one partition per core. On a cluster,
    executors may not have registered yet, so that fallback is never lower than Spark's default.
    """
    if configured := spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None):
        return int(configured)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_local_mode(spark)
        else max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))
    )


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism. By default Spark starts one task per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_partition_count(spark)
        )
    }


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark jobs concurrently so that their short stages share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few result rows, using Arrow so that reading them launches no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
