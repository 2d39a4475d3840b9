"""Skew-aware window calculations that stay parallel when one series dominates the table.

``Window.partitionBy("symbol")`` sends all rows of a symbol to one task. ``Series`` first estimates the
size of each series and splits the long ones into blocks of consecutive rows. Each block then runs in
its own task and receives only the data it needs from other blocks:

* a sliding window gets a few overlap rows from across the block boundary;
* a running sum, a forward fill or a whole-series total gets one summary value per block.

Block boundaries are positions in the full sort order, so they can also split a single skewed date.
They come from a sample, but affect only partitioning, never results. A table without long series
is not split and uses the standard plan: one shuffle, one sort, one window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.search import encode_boundary, with_bucket_index
from marketbars.schema import SEED
from marketbars.session import get_partition_count
from marketbars.storage import cached

BLOCK_COL = "_block"
OVERLAP_COL = "_borrowed"

# Sets a fixed block size. If unset, blocks are sized so that each core gets a few.
BLOCK_ROWS_CONF = "spark.marketbars.series.blockRows"
MIN_BLOCK_ROWS = 25_000
MAX_BLOCK_ROWS = 1_000_000
BLOCKS_PER_CORE = 4

# Cap on the block count, which takes precedence over MAX_BLOCK_ROWS. It limits the boundaries
# embedded in the query plan and the per-block summaries that are broadcast.
MAX_BLOCKS = 50_000

_SIZING_SAMPLES_PER_BLOCK = 100
_BOUNDARY_SAMPLES_PER_BLOCK = 40


@dataclass(frozen=True, eq=False)
class Series:
    """Rows partitioned by ``key`` and sorted by ``order``, with long series split into blocks.

    Ties in ``order`` are allowed only between interchangeable rows. Long series are read more than
    once, so the input must be deterministic.
    """

    blocked: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    is_long: Column | None = None
    shuffled: bool = False
    estimated_rows: float = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        sized_like: DataFrame | None = None,
        *,
        sizes: DataFrame | None = None,
        sample_once: bool = False,
    ) -> "Series":
        """Estimate series sizes and split the long series into blocks.

        Pass ``sized_like`` to estimate from a DataFrame that is cheaper to compute than ``rows``, such as
        the same data before an aggregation.

        This scans the keys once and, if any series is long, scans again for block boundaries. With ``sizes``, a
        materialized table of each key's ``count``, only the long series are read. With ``sample_once``, both
        steps share one scan, but it reads the ``order`` columns even if no series is long.
        """
        sizing_df = (rows if sized_like is None else sized_like).select(*key, *order)
        input_fraction = (
            _get_sizing_sample_rate(rows.sparkSession) if sample_once else 1.0
        )
        with (
            cached(sizing_df.sample(input_fraction, SEED))
            if sample_once
            else nullcontext(sizing_df)
        ) as sizing_df:
            long_series, block_rows, total_rows = _find_long_series(
                sizing_df, input_fraction, key, sizes
            )
            if not long_series:
                return cls(rows, (*key,), (*order,), estimated_rows=total_rows)
            if sizes is not None:
                leading_keys = [
                    series.leading_key
                    for series in long_series
                    if series.leading_key is not None
                ]
                sizing_df = sizing_df.where(
                    F.col(key[0]).isin(leading_keys) | F.isnull(key[0])
                )
            is_long, boundaries = _choose_block_boundaries(
                sizing_df,
                input_fraction,
                key,
                order,
                [series.id for series in long_series],
                block_rows,
            )
        blocked = with_bucket_index(rows, BLOCK_COL, [*key, *order], boundaries)
        return cls(blocked, (*key,), (*order,), is_long, estimated_rows=total_rows)

    @classmethod
    def uncut(
        cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> "Series":
        """Create a ``Series`` without sampling or splitting, for series known to be short."""
        return cls(rows, (*key,), (*order,))

    @property
    def is_cut(self) -> bool:
        return self.is_long is not None

    @property
    def block_key(self) -> tuple[str, ...]:
        """The columns of ``blocked`` that identify a block."""
        return (*self.key, BLOCK_COL) if self.is_cut else self.key

    @property
    def block_no(self) -> Column:
        """The block index of each row in ``blocked``, non-decreasing when sorted by ``key`` and ``order``."""
        return F.col(BLOCK_COL) if self.is_cut else F.lit(0)

    @property
    def tasks(self) -> int:
        """The block shuffle's partition count: the session's, increased if partitions would exceed MAX_BLOCK_ROWS."""
        min_partitions = min(
            math.ceil(self.estimated_rows / MAX_BLOCK_ROWS), MAX_BLOCKS
        )
        return max(get_partition_count(self.blocked.sparkSession), min_partitions)

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(BLOCK_COL)

    def where(self, condition: Column) -> "Series":
        return replace(self, blocked=self.blocked.where(condition))

    def with_window(
        self,
        add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
        preceding: int = 0,
        following: int = 0,
    ) -> "Series":
        """Add window columns that look at most ``preceding`` rows back and ``following`` rows ahead."""
        if not self.is_cut:
            return replace(self, blocked=add_columns(self.blocked, self._window))
        windowed_df = add_columns(*self.padded(preceding, following))
        return replace(
            self,
            blocked=windowed_df.where(~F.col(OVERLAP_COL)).drop(OVERLAP_COL),
            shuffled=True,
        )

    def padded(
        self, preceding: int = 0, following: int = 0
    ) -> tuple[DataFrame, WindowSpec]:
        """Return the blocks padded with overlap rows (flagged by ``OVERLAP_COL``) and the per-block window spec."""
        padded_df = self.blocked.withColumn(OVERLAP_COL, F.lit(False))
        if not self.is_cut:
            return padded_df, self._window
        for overlap_size, direction in ((preceding, 1), (following, -1)):
            if overlap_size:
                padded_df = padded_df.unionByName(
                    self._lent_rows(overlap_size, direction)
                )
        return self._spread(padded_df), self._window

    def with_running_sum(self, name: str, amount: Column) -> "Series":
        """Add the running sum of ``amount`` within each series. ``amount`` must not be null."""
        block_running_sum = F.sum(amount).over(
            self._window.rowsBetween(Window.unboundedPreceding, 0)
        )
        if not self.is_cut:
            return replace(
                self, blocked=self.blocked.withColumn(name, block_running_sum)
            )
        preceding_sums = self._from_earlier_blocks(F.sum(amount), F.sum("_summary"))
        return self._with_summary(
            preceding_sums, name, block_running_sum + F.coalesce("_summary", F.lit(0))
        )

    def fill_forward(self, name: str) -> "Series":
        """Forward-fill nulls in a column with the last non-null value in the series."""
        running_window = self._window.rowsBetween(Window.unboundedPreceding, 0)
        filled_in_block = F.last(name, ignorenulls=True).over(running_window)
        if not self.is_cut:
            return replace(self, blocked=self.blocked.withColumn(name, filled_in_block))
        last_value = F.max_by(
            name, F.when(F.col(name).isNotNull(), F.struct(*self.order))
        )
        preceding_values = self._from_earlier_blocks(
            last_value, F.last("_summary", ignorenulls=True)
        )
        return self._with_summary(
            preceding_values, name, F.coalesce(filled_in_block, "_summary")
        )

    def with_totals(self, name: str, aggregates: Mapping[str, Column]) -> "Series":
        """Add a struct of aggregates, each computed over the row's entire series."""
        block_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        block_totals = F.struct(
            *(
                expr.over(block_window).alias(field)
                for field, expr in aggregates.items()
            )
        )
        if not self.is_cut:
            return replace(self, blocked=self.blocked.withColumn(name, block_totals))
        series_totals = self._long_rows.groupBy(
            F.struct(*self.key).alias("_series")
        ).agg(
            F.struct(*(expr.alias(field) for field, expr in aggregates.items())).alias(
                "_summary"
            )
        )
        return self._with_summary(
            series_totals, name, F.coalesce("_summary", block_totals)
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.block_key).orderBy(*self.order)

    @property
    def _long_rows(self) -> DataFrame:
        return self.blocked.where(self.is_long)

    def _spread(self, blocked: DataFrame) -> DataFrame:
        """Repartition by block. Otherwise Spark would reuse an existing partitioning on the key alone."""
        return blocked.repartition(self.tasks, *self.block_key)

    def _lent_rows(self, overlap_size: int, direction: int) -> DataFrame:
        """Copy rows within ``overlap_size`` of a later (1) or earlier (-1) block and assign the copies to that block.

        Spark applies the rank limit before the shuffle, so only ``overlap_size`` rows per block and input
        partition are shuffled. If a block is shorter than ``overlap_size``, the overlap extends to the next one.
        """
        edge_order = [
            F.desc(name) if direction > 0 else F.asc(name) for name in self.order
        ]
        edge_rank = F.row_number().over(
            Window.partitionBy(*self.block_key).orderBy(*edge_order)
        )
        edge_rows = self._long_rows.withColumn("_depth", edge_rank).where(
            F.col("_depth") <= overlap_size
        )

        directed_window = Window.partitionBy(*self.key).orderBy(
            F.col(BLOCK_COL) * direction, F.desc("_depth")
        )
        series_window = directed_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        last_target_block = F.coalesce(
            F.lead(BLOCK_COL, overlap_size).over(directed_window),
            F.last(BLOCK_COL).over(series_window),
        )
        return (
            edge_rows.withColumn("_farthest", last_target_block)
            .where(F.col("_farthest") != F.col(BLOCK_COL))
            .withColumn(
                BLOCK_COL,
                F.explode(F.sequence(F.col(BLOCK_COL) + direction, "_farthest")),
            )
            .withColumn(OVERLAP_COL, F.lit(True))
            .drop("_depth", "_farthest")
        )

    def _from_earlier_blocks(self, block_agg: Column, merge_agg: Column) -> DataFrame:
        """Return one row per block of a long series, with an aggregate over all its preceding blocks."""
        preceding_window = (
            Window.partitionBy("_series")
            .orderBy(BLOCK_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self._long_rows.groupBy(F.struct(*self.key).alias("_series"), BLOCK_COL)
            .agg(block_agg.alias("_summary"))
            .withColumn("_summary", merge_agg.over(preceding_window))
        )

    def _with_summary(self, summaries: DataFrame, name: str, value: Column) -> "Series":
        """Broadcast join ``summaries`` (at most about MAX_BLOCKS rows) and add a column computed from ``_summary``."""
        partitioned_df = self.blocked if self.shuffled else self._spread(self.blocked)
        join_keys = [column for column in summaries.columns if column != "_summary"]
        joined_df = partitioned_df.withColumn("_series", F.struct(*self.key)).join(
            F.broadcast(summaries), join_keys, "left"
        )
        return replace(
            self,
            blocked=joined_df.withColumn(name, value).drop("_series", "_summary"),
            shuffled=True,
        )


def _get_configured_block_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_ROWS_CONF, "0"))


def _get_sizing_sample_rate(spark: SparkSession) -> float:
    return min(
        1.0,
        _SIZING_SAMPLES_PER_BLOCK
        / (_get_configured_block_rows(spark) or MIN_BLOCK_ROWS),
    )


def _find_long_series(
    rows: DataFrame,
    input_fraction: float,
    key: Sequence[str],
    known_sizes: DataFrame | None,
) -> tuple[list[Row], int, float]:
    """Return the series that fill at least two blocks, the block size and the table's row count.

    A series' ``id`` is its key hash. With ``known_sizes``, each series also has a ``leading_key``. Otherwise,
    sizes are estimated from ``rows``, a sample containing ``input_fraction`` of the table.
    """
    spark = rows.sparkSession
    configured_size = _get_configured_block_rows(spark)
    sample_rate = _get_sizing_sample_rate(spark)
    min_size = configured_size or MIN_BLOCK_ROWS
    if known_sizes is None:
        sizing_df = rows.sample(sample_rate / input_fraction, SEED)
        size_aggs = [(F.count("*") / sample_rate).alias("size")]
    else:
        sizing_df = known_sizes
        size_aggs = [F.sum("count").alias("size"), F.min(key[0]).alias("leading_key")]
    series_by_size = (
        sizing_df.withColumn("_series", F.xxhash64(*key))
        .rollup("_series")
        .agg(*size_aggs)
        .withColumnRenamed("_series", "id")
        .where(F.col("size") >= 2 * min_size)
        .orderBy(F.desc("size"))
    )
    # A series excluded by the limit is no larger than the average collected series, so it fits in one block.
    largest_series = {
        series.id: series for series in series_by_size.limit(MAX_BLOCKS + 1).collect()
    }
    total_rows = largest_series.pop(None).size if None in largest_series else 0
    balanced_size = total_rows / (
        BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    target_size = configured_size or min(
        max(balanced_size, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
    )
    block_rows = math.ceil(
        max(
            target_size,
            sum(series.size for series in largest_series.values()) / MAX_BLOCKS,
        )
    )
    return (
        [series for series in largest_series.values() if series.size >= 2 * block_rows],
        block_rows,
        total_rows,
    )


def _choose_block_boundaries(
    rows: DataFrame,
    input_fraction: float,
    key: Sequence[str],
    order: Sequence[str],
    long_series_ids: list[int],
    block_rows: int,
) -> tuple[Column, list[str]]:
    """Return a predicate matching rows of long series, and their block boundaries in ascending order."""
    is_long = F.xxhash64(*key).isin(long_series_ids)
    sample_rate = min(1.0, _BOUNDARY_SAMPLES_PER_BLOCK / block_rows)
    boundary = F.struct(
        *key, *order, encode_boundary([*key, *order]).alias("_boundary")
    )
    boundaries, leading_keys = (
        rows.where(is_long)
        .sample(sample_rate / input_fraction, SEED)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))
        )
        .where(F.col("_rank") % round(block_rows * sample_rate) == 0)
        .agg(F.sort_array(F.collect_set(boundary)).alias("cuts"))
        .select("cuts._boundary", F.array_distinct(F.col("cuts")[key[0]]))
        .first()
    )
    if all(isinstance(value, str) for value in leading_keys):
        # Filter on the leading key for predicate pushdown; the hash cannot be checked against Parquet statistics.
        is_long = F.col(key[0]).isin(leading_keys) & is_long
    return is_long, boundaries
