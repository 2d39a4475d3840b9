"""Rolling statistics over a fixed number of rows.

Spark recomputes a sliding frame for every row, so a 250-row window costs 250 operations per row.
This module builds each window from shorter segments instead: 5 rows from single rows, 30 rows from six
5-row segments, and so on. That takes about a dozen operations and, unlike subtracting running sums,
loses no precision after a very large value has left the window.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.schema import WINDOW_BARS

_SPANS = (1, 5, 30, 300, 3_000, 30_000)


@dataclass(frozen=True)
class RollingSpec:
    """A rolling statistic of ``source`` over the current row and the ``size - 1`` preceding rows.

    The result is null with fewer than ``min_present`` non-null values (default: the window size).
    """

    source: str
    size: int = WINDOW_BARS
    min_present: int | None = None
    statistic: Literal["mean", "median"] = "mean"

    def __post_init__(self):
        if self.statistic not in ("mean", "median"):
            raise ValueError(f"unknown statistic {self.statistic!r}")
        if not 1 <= self.needed <= self.size:
            raise ValueError(
                f"a window of {self.size} rows cannot require {self.needed} values"
            )

    @property
    def needed(self) -> int:
        return self.size if self.min_present is None else self.min_present

    @property
    def is_full_mean(self) -> bool:
        """Whether this is a mean requiring a full window. Nulls propagate through its sum, so no count is needed."""
        return self.statistic == "mean" and self.needed == self.size


def add_rolling(
    df: DataFrame, window: WindowSpec, specs: Mapping[str, RollingSpec]
) -> DataFrame:
    """Add the named rolling statistics over an ordered window, using a single shuffle and sort."""
    passthrough_cols = [name for name in df.columns if name not in specs]
    for span in _SPANS[1:]:
        applicable_specs = [spec for spec in specs.values() if spec.size >= span]
        if applicable_specs:
            df = df.withColumns(
                {
                    _segment_column_name(spec, span): _combine_segments(
                        spec, span, window
                    )
                    for spec in applicable_specs
                }
            )
    return df.select(
        *passthrough_cols,
        *(_rolling_statistic(spec, window).alias(name) for name, spec in specs.items()),
    )


def rolling_count(size: int, column: Column | str, window: WindowSpec) -> Column:
    """Count non-null values in the last ``size`` rows as the difference of two running counts."""
    current_frame, lagged_frame = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -size)
    )
    return F.count(column).over(current_frame) - F.count(column).over(lagged_frame)


def _segment_column_name(spec: RollingSpec, span: int) -> str:
    """Return the name of the column holding the last ``span`` values, as a sum (mean) or an array (median)."""
    kind = "full_mean" if spec.is_full_mean else spec.statistic
    return f"_{kind}_{span}_{spec.source}"


def _lag_segment(
    spec: RollingSpec, offset: int, span: int, window: WindowSpec
) -> Column:
    """Return the segment that ends ``offset`` rows before the current row.

    Nulls propagate for a full-window mean, add zero for other means, and sort last as NaN for a median.
    """
    source = F.col(spec.source if span == 1 else _segment_column_name(spec, span))
    segment = F.lag(source, offset).over(window) if offset else source
    if spec.is_full_mean:
        return segment.cast("double")
    if spec.statistic == "mean":
        return F.coalesce(segment, F.lit(0.0))
    return (
        F.array(F.coalesce(segment, F.lit(float("nan"))))
        if span == 1
        else F.coalesce(segment, F.array())
    )


def _combine_segments(spec: RollingSpec, size: int, window: WindowSpec) -> Column:
    """Combine shorter segments into one covering the last ``size`` rows."""
    first, *rest = (
        _lag_segment(spec, offset, span, window)
        for offset, span in _decompose_window(size)
    )
    return sum(rest, first) if spec.statistic == "mean" else F.concat(first, *rest)


def _decompose_window(size: int) -> Iterator[tuple[int, int]]:
    """Yield the offsets and spans of shorter segments that cover exactly ``size`` rows."""
    offset = 0
    while offset < size:
        span = max(
            span
            for span in _SPANS
            if span <= size - offset and (span < size or span == 1)
        )
        yield offset, span
        offset += span


def _rolling_statistic(spec: RollingSpec, window: WindowSpec) -> Column:
    size = spec.size
    window_agg = (
        F.col(_segment_column_name(spec, size))
        if size in _SPANS[1:]
        else _combine_segments(spec, size, window)
    )
    if spec.is_full_mean:
        return window_agg / size
    non_null_count = rolling_count(size, spec.source, window)
    if spec.statistic == "mean":
        return F.when(non_null_count >= spec.needed, window_agg / non_null_count)
    sorted_values = F.sort_array(window_agg)
    lower, upper = (
        F.get(sorted_values, (n / 2).cast("int"))
        for n in (non_null_count - 1, non_null_count)
    )
    return F.when(non_null_count >= spec.needed, (lower + upper) / 2)
