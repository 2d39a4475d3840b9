"""Apply a user-defined pandas function to each symbol's ordered bars."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketbars.operators.features import build_symbol_series
from marketbars.operators.series import BLOCK_COL, OVERLAP_COL, Series
from marketbars.schema import SERIES_ORDER

# Summaries are broadcast, one per block, so each has to be small.
MAX_SUMMARY_CHARS = 2_000


@dataclass(frozen=True)
class CarryState:
    """Defines the state carried between blocks so that a calculation can resume mid-series.

    ``summarize`` reduces consecutive bars to a small JSON-serializable value. ``combine`` merges the
    summaries of two adjacent ranges, taking the earlier one first.
    """

    summarize: Callable[[pd.DataFrame], Any]
    combine: Callable[[Any, Any], Any]


def apply_to_symbols(
    bars: DataFrame,
    func: Callable[..., pd.DataFrame],
    schema: StructType | str,
    *,
    columns: Sequence[str] | None = None,
    preceding: int | None = None,
    carry: CarryState | None = None,
    order: Sequence[str] = SERIES_ORDER,
    max_whole_rows: int | None = None,
) -> DataFrame:
    """Call ``func(pdf)`` with the ``columns`` of each symbol's bars and concatenate the results.

    A skewed symbol is split into blocks and processed in parallel if one of these is given:

    * ``preceding``: ``func`` returns one row per bar, in order, and looks back at most this many
      bars. Each block is prefixed with that many overlap rows, whose results are discarded.
    * ``carry``: blocks after the first are passed as ``func(pdf, summary_of_all_earlier_bars)``.

    Otherwise each symbol runs in one task, and any symbol over ``max_whole_rows`` raises an error up front.
    """
    if preceding is not None:
        if carry or preceding < 0:
            raise ValueError("pass either a look-back of zero or more bars or a Carry")
        return _apply_with_lookback(
            build_symbol_series(bars, order),
            func,
            schema,
            columns or bars.columns,
            preceding,
        )
    if carry is None and max_whole_rows is not None:
        _require_short_symbols(bars, max_whole_rows)
    series = (
        build_symbol_series(bars, order)
        if carry
        else Series.uncut(bars, ["symbol"], order)
    )
    columns = list(columns or bars.columns)
    blocks = series.with_window(
        lambda df, window: df.withColumn("_is_first", F.row_number().over(window) == 1)
    )
    blocks = blocks.blocked.select(
        *dict.fromkeys([*columns, *series.block_key]), "_is_first"
    )
    if series.is_cut:
        prefix_summaries = _compute_prefix_summaries(
            blocks.where(series.is_long), columns, carry
        )
        blocks = blocks.join(
            F.broadcast(prefix_summaries), ["symbol", BLOCK_COL], "left"
        )
        blocks = blocks.withColumn(
            "_summary", F.when(F.col("_is_first"), F.col("_summary"))
        )

    def process_block(block: pd.DataFrame) -> pd.DataFrame:
        summary = block["_summary"].iloc[0] if "_summary" in block else None
        return (
            func(block[columns])
            if summary is None
            else func(block[columns], json.loads(summary))
        )

    return _map_blocks(blocks, process_block, schema)


def _apply_with_lookback(
    series: Series,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    columns: Sequence[str],
    preceding: int,
) -> DataFrame:
    def process_block(block: pd.DataFrame) -> pd.DataFrame:
        result = func(block[list(columns)])
        if len(result) != len(block):
            raise ValueError(
                "a calculation with a look-back must return one row per bar"
            )
        return result[~block[OVERLAP_COL].to_numpy()]

    padded, window = series.padded(preceding)
    is_first = (F.row_number().over(window) == 1).alias("_is_first")
    return _map_blocks(
        padded.select(*columns, OVERLAP_COL, is_first), process_block, schema
    )


def _require_short_symbols(bars: DataFrame, max_rows: int) -> None:
    oversized = bars.groupBy("symbol").count().where(F.col("count") > max_rows).first()
    if oversized:
        raise ValueError(
            f"symbol {oversized['symbol']!r} has {oversized['count']} bars, more than the {max_rows} "
            "that one task may hold; pass a look-back or a Carry so that it can be processed in blocks"
        )


def _compute_prefix_summaries(
    skewed_blocks: DataFrame, columns: list[str], carry: CarryState
) -> DataFrame:
    """Return the combined summary of all preceding blocks for every block except a symbol's first."""
    schema = f"symbol string, {BLOCK_COL} int, _summary string"

    def summarize(block: pd.DataFrame) -> pd.DataFrame:
        return (
            block[["symbol", BLOCK_COL]]
            .head(1)
            .assign(_summary=_serialize_summary(carry.summarize(block[columns])))
        )

    def accumulate_summaries(summaries: pd.DataFrame) -> pd.DataFrame:
        summaries = summaries.sort_values(BLOCK_COL)
        cumulative = accumulate(
            map(json.loads, summaries["_summary"].iloc[:-1]), carry.combine
        )
        return summaries.iloc[1:].assign(
            _summary=[_serialize_summary(summary) for summary in cumulative]
        )

    return (
        _map_blocks(skewed_blocks, summarize, schema)
        .groupBy("symbol")
        .applyInPandas(accumulate_summaries, schema)
    )


def _serialize_summary(summary: Any) -> str:
    serialized = json.dumps(summary)
    if len(serialized) > MAX_SUMMARY_CHARS:
        raise ValueError(
            f"a summary takes {len(serialized)} characters as JSON; the limit is {MAX_SUMMARY_CHARS}"
        )
    return serialized


def _map_blocks(
    blocks: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each block in sorted partitions, where ``_is_first`` marks a block's first row.

    Unlike ``applyInPandas``, this preserves row order and converts many small symbols in one batch.
    """

    def process_complete_blocks(pdfs: list[pd.DataFrame]) -> pd.DataFrame:
        pdf = pd.concat(pdfs, ignore_index=True)
        bounds = pairwise([*np.flatnonzero(pdf["_is_first"]), len(pdf)])
        return pd.concat(
            [func(pdf.iloc[start:end].reset_index(drop=True)) for start, end in bounds]
        )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            starts = np.flatnonzero(batch["_is_first"])
            if buffer and len(starts):
                yield process_complete_blocks([*buffer, batch.iloc[: starts[-1]]])
                buffer, batch = [], batch.iloc[starts[-1] :]
            buffer.append(batch)
        if buffer:
            yield process_complete_blocks(buffer)

    return blocks.mapInPandas(process_partition, schema)
