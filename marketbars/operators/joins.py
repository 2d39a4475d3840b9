"""Skew-aware joins between a large DataFrame and a lookup table of any size."""

import itertools
import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from marketbars.schema import SEED
from marketbars.session import get_partition_count

BROADCAST_THRESHOLD_CONF = "spark.marketbars.join.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD_BYTES = 64 << 20

_BYTES_PER_FIELD = 24
_BYTES_PER_NUMBER = 8
_SAMPLE_RATE = 0.02

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: JoinType,
    row_id: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join to a lookup table without sending all rows of a hot key to one task.

    The lookup is scanned first to estimate its size, so it should be materialized. A small lookup is
    broadcast; a larger one falls back to ``salted_join``.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, how, row_id, sized_like)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: JoinType,
    row_id: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge equi-join that salts hot keys.

    Each hot key's rows are hashed by ``row_id`` into a number of salt buckets proportional to its row
    count, and its lookup rows are replicated to every bucket. Adaptive query execution handles skew
    only in some plans, and never in a stateful stream.

    Hot keys are detected in ``sized_like`` if provided. It is required for streaming input.
    """
    shuffled_lookup = lookup.hint("merge")
    salt_counts = _compute_salt_counts(rows if sized_like is None else sized_like, key)
    if not salt_counts:
        return rows.join(shuffled_lookup, list(key), how)
    key_hash = F.xxhash64(*key)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)).cast("array<bigint>"),
        F.lit(list(salt_counts.values())),
    )
    num_salts = F.when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    salt_col = make_unique_column_name("salt", rows, lookup)
    salted = rows.withColumn(salt_col, F.pmod(F.hash(*row_id), num_salts))
    replicated_lookup = shuffled_lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*key, salt_col], how).drop(salt_col)


def make_unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{base_name}{suffix or ''}") not in existing_names
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup's estimated size is within the broadcast threshold.

    The estimate uses row contents, because a Parquet file can be 100 times smaller than its data in memory.
    """
    size_bytes = (
        lookup.agg(F.sum(_estimate_size_bytes(F.struct("*"), lookup.schema))).first()[0]
        or 0
    )
    return size_bytes <= int(
        lookup.sparkSession.conf.get(
            BROADCAST_THRESHOLD_CONF, str(DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the memory a value uses in a broadcast table, erring on the high side."""
    base_size = F.lit(_BYTES_PER_FIELD).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            return base_size + F.zeroifnull(F.octet_length(value))
        case ArrayType(elementType=NumericType()):
            return (
                base_size
                + F.zeroifnull(F.array_size(value)).cast("bigint") * _BYTES_PER_NUMBER
            )
        case ArrayType(elementType=element_type):
            return F.coalesce(
                F.aggregate(
                    value,
                    base_size,
                    lambda acc, item: acc + _estimate_size_bytes(item, element_type),
                ),
                base_size,
            )
        case StructType():
            return sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                F.lit(0),
            )
    return base_size


def _compute_salt_counts(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Estimate, per hot key hash, the salt buckets needed to keep each within half an average partition."""
    target_buckets = 2 * get_partition_count(rows.sparkSession)
    sample_counts = (
        rows.sample(_SAMPLE_RATE, SEED)
        .select(F.xxhash64(*key).alias("key_hash"))
        .rollup("key_hash")
        .count()
    )
    top_counts = dict(sample_counts.orderBy(F.desc("count")).take(target_buckets + 1))
    total = top_counts.pop(None, 0)
    salt_counts = {
        key_hash: math.ceil(target_buckets * count / total)
        for key_hash, count in top_counts.items()
    }
    return {key_hash: count for key_hash, count in salt_counts.items() if count > 1}
