"""Point-in-time features at each update's arrival, compared with the final features seen in training.

Each update queries the last 30 bars of its symbol before its date. A symbol's updates share a timeline:
their queries and the symbol's bar versions, ordered by arrival. A single pass evaluates every query, so
a bar is shuffled once regardless of how many windows contain it, and updates are never joined to bars.

A skewed symbol is split into several timelines. Each covers a date range and receives only the rows its
windows may need.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketbars.operators.joins import lookup_join
from marketbars.operators.ranking import top_n_per_group
from marketbars.operators.series import BLOCK_ROWS_CONF, MAX_BLOCKS, MIN_BLOCK_ROWS
from marketbars.operators.versions import (
    get_update_versions,
    get_history_versions,
    read_versions,
)
from marketbars.schema import WINDOW_BARS
from marketbars.storage import materialize

VIEWS = ("live", "final")

_ALWAYS, _IN_THE_END = -(2**63), 2**63 - 1
_TIMELINE_DAYS_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "timeline": pa.int32(),
        "day": pa.int32(),
        "in_window": pa.bool_(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "asked_day": pa.int32(),
        "update_id": pa.int64(),
        "view": pa.string(),
    }
    | dict.fromkeys(["vol_avg", "adj_avg"], pa.float64())
)
_RESULT_BATCH_SIZE = 10_000

# Adjacent timelines of a skewed symbol overlap by about one window, which adds 1% overhead at this size.
_TIMELINE_ROWS = 100 * WINDOW_BARS


def compute_live_and_final_means(history: DataFrame, updates: DataFrame) -> DataFrame:
    """For each distinct valid update, average volume and adjusted close over the 30 bars before its date.

    ``live_vol_avg`` and ``live_adj_avg`` use the history and the updates received strictly earlier, while
    the ``final_`` columns use all data. A mean is null unless all 30 values are present.
    """
    block_rows = (
        int(history.sparkSession.conf.get(BLOCK_ROWS_CONF, "0")) or MIN_BLOCK_ROWS
    )
    is_skewed = _is_skewed_symbol(history, updates, block_rows)
    non_skewed = _assign_single_timeline(
        history.where(~is_skewed), updates.where(~is_skewed)
    )
    skewed = _replicate_across_timelines(
        history.where(is_skewed),
        updates.where(is_skewed),
        min(block_rows, _TIMELINE_ROWS),
    )
    # Shuffle each update once, then explode it into its two queries and its bar version (null view).
    views = F.when(F.col("in_window"), F.lit([None, *VIEWS])).otherwise(F.lit([*VIEWS]))
    sort_time = F.when(F.col("view") == "final", _IN_THE_END).otherwise(F.col("time"))
    return (
        non_skewed.unionByName(skewed)
        .repartition("symbol", "timeline")
        .withColumn("view", F.explode_outer(F.when(F.col("asks"), views)))
        .drop("asks", "in_window")
        .sortWithinPartitions(
            "symbol", "timeline", sort_time, F.asc_nulls_last("view"), "version_id"
        )
        .select(
            "symbol",
            "timeline",
            "version_id",
            "view",
            "day",
            "source_file",
            "volume",
            "adj_close",
        )
        .mapInArrow(_process_timeline_batches, from_arrow_schema(_RESULT_SCHEMA))
        .groupBy(
            "update_id",
            "symbol",
            F.date_from_unix_date("asked_day").alias("trade_date"),
        )
        .agg(
            *(
                _mean_for_view(view, mean_col)
                for view in VIEWS
                for mean_col in ("vol_avg", "adj_avg")
            )
        )
    )


def _is_skewed_symbol(
    history: DataFrame, updates: DataFrame, block_rows: int
) -> Column:
    """Return a predicate for symbols with more than ``block_rows`` rows. It affects partitioning, never results."""
    sizes = (
        history.select("symbol")
        .union(updates.select("symbol"))
        .dropna()
        .groupBy("symbol")
        .count()
    )
    skewed_symbols = (
        sizes.where(F.col("count") > block_rows)
        .orderBy(F.desc("count"))
        .take(MAX_BLOCKS)
    )
    return F.isnotnull("symbol") & F.col("symbol").isin(
        [symbol for symbol, _ in skewed_symbols]
    )


def _assign_single_timeline(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Assign the versions of each non-skewed symbol to a single timeline.

    No deduplication shuffle is needed, because each duplicate overwrites the previous one.
    As in ``get_history_versions``, a bar without an id has null values. Rows with a null symbol do not
    form a series, so each of their days gets its own timeline.
    """
    values = {
        name: F.when(F.isnotnull("version_id"), F.col(name))
        for name in ("volume", "adj_close")
    }
    versions = _with_version_time(
        read_versions(history)
        .withColumns(values)
        .unionByName(get_update_versions(updates))
    )
    timeline = F.when(F.isnull("symbol"), F.col("day"))
    return versions.withColumns(
        {"timeline": timeline, "in_window": F.lit(True), "asks": _has_arrival_time()}
    )


def _replicate_across_timelines(
    history: DataFrame, updates: DataFrame, timeline_rows: int
) -> DataFrame:
    """Replicate the distinct versions of skewed symbols to every timeline that needs them.

    An update's queries run on only one of those timelines.
    """
    all_versions = get_history_versions(history).unionByName(
        get_update_versions(updates).distinct()
    )
    versions = materialize(_with_version_time(all_versions), "versions")
    timeline_days = materialize(
        _find_timeline_days(versions, timeline_rows), "days-in-reach"
    )
    return (
        lookup_join(versions, timeline_days, ["symbol", "day"], "inner", ["version_id"])
        .withColumn("asks", _has_arrival_time() & (F.col("day") >= F.col("timeline")))
        .where(F.col("asks") | F.col("in_window"))
    )


def _with_version_time(versions: DataFrame) -> DataFrame:
    timestamped = versions.withColumns(
        {"day": F.unix_date("trade_date"), "time": _arrival_micros()}
    )
    return timestamped.select(
        "symbol", "day", "source_file", "time", "version_id", "volume", "adj_close"
    )


def _has_arrival_time() -> Column:
    return F.col("time") > _ALWAYS


def _arrival_micros() -> Column:
    """Return the arrival time in epoch microseconds, independent of the session time zone."""
    since_epoch = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "received_at"
    )
    return F.coalesce(since_epoch, F.lit(_ALWAYS))


def _mean_for_view(view: str, mean_col: str) -> Column:
    return F.max(F.when(F.col("view") == view, F.col(mean_col))).alias(
        f"{view}_{mean_col}"
    )


def _find_timeline_days(versions: DataFrame, timeline_rows: int) -> DataFrame:
    """For each ``timeline``, find every ``day`` that has queries or is ``in_window`` for one of them.

    A timeline is identified by its first query day and includes later ones while it spans at most
    ``timeline_rows`` rows. A query day's lookback extends until its earliest query has a full window.

    Later queries see more bars, so they never need a longer lookback. Each symbol is aggregated to one row
    per day, with the arrival times of that day's first 30 bars, so group size is bounded by the number of days.
    """
    day_keys = ["symbol", "day"]
    bars = versions.groupBy(*day_keys, "source_file").agg(F.min("time").alias("time"))
    earliest_bars = top_n_per_group(bars, day_keys, [F.asc("time")], WINDOW_BARS)
    daily_arrivals = earliest_bars.groupBy(*day_keys).agg(
        F.sort_array(F.collect_list("time")).alias("arrivals")
    )

    def assign_days_to_timelines(symbol_days: pa.Table) -> pa.Table:
        rows = symbol_days.sort_by("day").to_pylist()
        in_window = {}
        timeline_size = math.inf
        for index, row in enumerate(rows):
            timeline_size += row["versions"]
            if row["first_question"] is None:
                continue
            if timeline_size > timeline_rows:
                timeline = (row["symbol"], row["day"])
                timeline_size = row["versions"]
            in_window[*timeline, row["day"]], bars_needed = False, WINDOW_BARS
            while bars_needed > 0 and (index := index - 1) >= 0:
                in_window[*timeline, rows[index]["day"]] = True
                bars_needed -= bisect_left(
                    rows[index]["arrivals"], row["first_question"]
                )
        records = [
            dict(zip(_TIMELINE_DAYS_SCHEMA.names, (*key, is_in_window), strict=True))
            for key, is_in_window in in_window.items()
        ]
        return pa.Table.from_pylist(records, _TIMELINE_DAYS_SCHEMA)

    first_query_time = F.min(F.when(_has_arrival_time(), F.col("time"))).alias(
        "first_question"
    )
    totals = versions.groupBy(*day_keys).agg(
        first_query_time, F.count("*").alias("versions")
    )
    return (
        daily_arrivals.join(totals, day_keys)
        .groupBy("symbol")
        .applyInArrow(
            assign_days_to_timelines, from_arrow_schema(_TIMELINE_DAYS_SCHEMA)
        )
    )


def _process_timeline_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    events = (
        event
        for batch in batches
        for event in zip(*batch.to_pydict().values(), strict=True)
    )
    results = (
        result
        for _, timeline in groupby(events, key=lambda event: event[:2])
        for result in _compute_timeline_means(timeline)
    )
    for rows in batched(results, _RESULT_BATCH_SIZE):
        yield pa.record_batch(
            [list(column) for column in zip(*rows, strict=True)], _RESULT_SCHEMA
        )


def _compute_timeline_means(timeline: Iterator[tuple]) -> Iterator[tuple]:
    """Replay a timeline and yield the window means for each query.

    Windows end on day boundaries, so only a day's last 30 bars are retained. A null source file sorts first.
    """
    bar_keys, values_by_key = [], {}
    for symbol, _, version_id, view, day, source_file, *bar_values in timeline:
        start = bisect_left(bar_keys, (day,))
        if view is None:
            bar_key = day, source_file is not None, source_file
            if bar_key not in values_by_key:
                insort(bar_keys, bar_key, lo=start)
            values_by_key[bar_key] = bar_values
            if (
                start + WINDOW_BARS < len(bar_keys)
                and bar_keys[start + WINDOW_BARS][0] == day
            ):
                del values_by_key[bar_keys.pop(start)]
        else:
            window = [
                values_by_key[bar_key]
                for bar_key in bar_keys[max(start - WINDOW_BARS, 0) : start]
            ]
            non_null_values = (
                [bar[index] for bar in window if bar[index] is not None]
                for index in (0, 1)
            )
            means = (
                math.fsum(values) / WINDOW_BARS if len(values) == WINDOW_BARS else None
                for values in non_null_values
            )
            yield symbol, day, version_id, view, *means
