"""Parquet tables published for downstream teams. Every writer overwrites the previous run's output."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketbars.functions.values import is_full_match
from marketbars.schema import (
    FEATURE_COLUMNS,
    PUBLISHED_HEADERS,
    RAW_COLUMNS,
    SERIES_ORDER,
)
from marketbars.session import (
    default_settings,
    get_file_listing_settings,
    create_small_dataframe,
    get_partition_count,
)
from marketbars.storage import read_if_present, check_safe_to_overwrite, write_table

# Spark zero-pads part file numbers to five digits; beyond that, file names would not sort in order.
MAX_SORTED_FILES = 100_000
SORTED_FILE_ROWS = 5_000_000
SYMBOL_PARTITION_COLUMN = "symbol_key"
ROW_POSITION = ("file_name", "row_index")

_COLUMN_NAMES = {header: name for name, header in PUBLISHED_HEADERS.items()}


def write_raw_table(
    rows: DataFrame, path: str, lineage: Sequence[str] = ()
) -> DataFrame:
    """Write any ``lineage`` columns, followed by the nine raw columns under their published names."""
    return _publish(rows.select(*lineage, *RAW_COLUMNS), path)


def write_feature_table(
    features_df: DataFrame, path: str, lineage: Sequence[str] = ()
) -> DataFrame:
    """Write any ``lineage`` columns, followed by the raw columns and both feature columns."""
    return _publish(features_df.select(*lineage, *FEATURE_COLUMNS), path)


def _publish(rows: DataFrame, path: str) -> DataFrame:
    return write_table(
        rows.withColumnsRenamed(PUBLISHED_HEADERS), path
    ).withColumnsRenamed(_COLUMN_NAMES)


def read_published(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a raw or feature table. Both the result and ``schema`` use the library's internal column names."""
    if schema is None:
        return spark.read.parquet(path).withColumnsRenamed(_COLUMN_NAMES)
    published_schema = StructType()
    for field in StructType.fromDDL(schema):
        published_schema.add(
            PUBLISHED_HEADERS.get(field.name, field.name), field.dataType
        )
    return read_if_present(spark, path, published_schema.toDDL()).withColumnsRenamed(
        _COLUMN_NAMES
    )


def with_row_position(parquet_df: DataFrame) -> DataFrame:
    """Add the ``ROW_POSITION`` metadata columns, which uniquely identify rows in a Parquet table with no key."""
    return parquet_df.select(
        "*", *(F.col("_metadata")[name].alias(name) for name in ROW_POSITION)
    )


def write_sorted(
    bars: DataFrame, path: str, order: Sequence[str] = SERIES_ORDER
) -> DataFrame:
    """Write bars globally sorted by symbol and ``order``, in file name order, and return them with ``row_no``.

    Range partitioning uses the full sort key, so a skewed symbol is split across files. ``row_no`` is the
    row's position in its file plus the row count of all earlier files. At most MAX_SORTED_FILES are written.
    """
    sorted_bars = _range_partition_and_sort(bars, ["symbol", *order])
    stored_bars = with_row_position(write_table(sorted_bars, path))
    row_counts = dict(sorted(stored_bars.groupBy("file_name").count().collect()))
    file_offsets = zip(
        row_counts, accumulate(row_counts.values(), initial=0), strict=False
    )
    offsets_df = create_small_dataframe(
        bars.sparkSession, file_offsets, "file_name string, rows_before bigint"
    )
    row_no = F.col("rows_before") + F.col("row_index") + 1
    return stored_bars.join(F.broadcast(offsets_df), "file_name").select(
        row_no.alias("row_no"), *bars.columns
    )


def write_symbol_datasets(
    bars: DataFrame, path: str, order: Sequence[str] = SERIES_ORDER
) -> DataFrame:
    """Write one partition per symbol, sorted by ``order`` in file name order, and return all written bars."""
    spark = bars.sparkSession
    check_safe_to_overwrite(spark, path, (SYMBOL_PARTITION_COLUMN,))
    keyed_bars = bars.withColumn(
        SYMBOL_PARTITION_COLUMN, _symbol_partition_value(F.col("symbol"))
    )
    writer = _range_partition_and_sort(
        keyed_bars, [SYMBOL_PARTITION_COLUMN, *order]
    ).write.partitionBy(SYMBOL_PARTITION_COLUMN)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    with default_settings(spark, get_file_listing_settings(spark)):
        return (
            spark.read.schema(bars.schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )


def read_symbol_dataset(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """Read one symbol's bars without listing or scanning any other partition."""
    partition_value = (
        spark.range(1).select(_symbol_partition_value(F.lit(symbol))).first()[0]
    )
    return spark.read.parquet(f"{path}/{SYMBOL_PARTITION_COLUMN}={partition_value}")


def _symbol_partition_value(symbol: Column) -> Column:
    """Return uppercase alphanumeric tickers as is and hash the rest, so paths cannot collide on any file system."""
    is_path_safe = is_full_match(symbol, "[A-Z][A-Z0-9]{0,31}")
    return F.when(is_path_safe, symbol).otherwise(
        F.concat(F.lit("sha1-"), F.sha1(symbol))
    )


def _range_partition_and_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort, using the session's partition count or more if the row count requires it."""
    required_partitions = math.ceil(rows.count() / SORTED_FILE_ROWS)
    num_partitions = min(
        max(get_partition_count(rows.sparkSession), required_partitions),
        MAX_SORTED_FILES,
    )
    return rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)
