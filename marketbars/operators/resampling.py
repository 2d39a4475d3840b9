"""Resample daily bars to longer periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.schema import SERIES_ORDER


def resample(bars: DataFrame, periods: Sequence[str] = ("week", "month")) -> DataFrame:
    """Return one bar per symbol and non-empty ``period``: week (starting Monday), month, quarter or year.

    Cleaned bars are first aggregated per symbol and day, then rolled up to each period. Both steps use
    partial aggregation before the shuffle, so a skewed symbol or day does not overload a single task.
    """
    daily_bars = bars.groupBy("symbol", "trade_date").agg(
        F.count("*").alias("bars"), *_ohlcv_aggregates(F.struct(*SERIES_ORDER[1:]))
    )
    period_starts = F.create_map(
        *(
            expr
            for period in periods
            for expr in (F.lit(period), F.trunc("trade_date", period))
        )
    )
    return (
        daily_bars.select("*", F.explode(period_starts).alias("period", "period_start"))
        .groupBy("symbol", "period", "period_start")
        .agg(
            F.sum("bars").alias("bar_count"),
            F.count("*").alias("trading_days"),
            *_ohlcv_aggregates(F.col("trade_date"))
        )
    )


def _ohlcv_aggregates(sort_key: Column) -> list[Column]:
    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)

    return [
        F.min_by("open_price", sort_key).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        last_non_null("close_price"),
        last_non_null("adj_close"),
        F.sum("volume").alias("volume"),
    ]
