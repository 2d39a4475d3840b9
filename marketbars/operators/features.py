"""Rolling features of cleaned bars."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.file_names import ticker_of
from marketbars.operators.cleaning import all_present, clean_bars, normalize_bar_types
from marketbars.operators.joins import lookup_join
from marketbars.operators.ranking import last_n_per_group, top_n_per_group
from marketbars.operators.rolling import RollingSpec, add_rolling
from marketbars.operators.series import Series
from marketbars.schema import (
    FEATURE_SOURCES,
    FEATURES,
    NUMERIC_COLUMNS,
    SERIES_ORDER,
    WINDOW_BARS,
)
from marketbars.storage import materialize

MODEL_FEATURES = {name: RollingSpec(source) for name, source in FEATURE_SOURCES.items()}


def build_symbol_series(
    bars: DataFrame, order: Sequence[str] = SERIES_ORDER, sizes: DataFrame | None = None
) -> Series:
    return Series.of(bars, ["symbol"], order, sizes=sizes)


def add_rolling_features(
    series: Series, features: Mapping[str, RollingSpec] = MODEL_FEATURES
) -> Series:
    """Add rolling statistics to a series. All of them share one shuffle and one sort."""
    return series.with_window(
        lambda df, window: add_rolling(df, window, features),
        preceding=max(spec.size for spec in features.values()) - 1,
    )


def with_features(
    bars: DataFrame,
    features: Mapping[str, RollingSpec] = MODEL_FEATURES,
    order: Sequence[str] = SERIES_ORDER,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add rolling statistics per symbol: by default the two 30-bar means that the models use.

    Pass ``sizes``, a materialized table of each symbol's ``count``, to skip the skew detection scan.
    """
    return add_rolling_features(build_symbol_series(bars, order, sizes), features).rows


def filter_training_rows(features_df: DataFrame) -> DataFrame:
    """Keep bars that have all six numeric values and both features, which excludes warm-up bars."""
    return features_df.where(all_present(*NUMERIC_COLUMNS, *FEATURES))


def build_training_series(raw_df: DataFrame) -> Series:
    """Build the ``filter_training_rows`` result directly from raw rows, at less cost than the separate steps.

    Series sizes are measured before cleaning, and numeric columns that are only validated are not shuffled.
    """
    bars = clean_bars(raw_df).withColumn("has_numbers", all_present(*NUMERIC_COLUMNS))
    series = Series.of(
        bars, ["symbol"], SERIES_ORDER, sized_like=normalize_bar_types(raw_df)
    )
    return add_rolling_features(series).where(
        F.col("has_numbers") & all_present(*FEATURES)
    )


def with_prior_day_features(bars: DataFrame) -> DataFrame:
    """Add the latest features from before each bar's trade date, and their as-of ``feature_date``.

    The standard features include a bar's own volume, which is the label. These avoid that leakage,
    so errors measured on them are true forecast errors.
    """

    def add_start_of_day_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged = add_rolling(df, window, MODEL_FEATURES).withColumn(
            "known", F.lag(_dated_features()).over(window)
        )
        return lagged.withColumn(
            "known",
            F.when(F.col("known.feature_date") < F.col("trade_date"), F.col("known")),
        )

    filled = (
        build_symbol_series(bars)
        .with_window(add_start_of_day_features, preceding=WINDOW_BARS)
        .fill_forward("known")
    )
    return filled.rows.select(*bars.columns, "known.*")


def with_features_as_of(
    df: DataFrame, bars: DataFrame, row_id: Sequence[str]
) -> DataFrame:
    """As-of join each row to the features of its symbol's last bar strictly before its ``trade_date``.

    The requested dates and each day's last bar are unioned into one timeline per symbol, bounded in size by
    the number of calendar days. Features are forward-filled along it, so each row matches at most one bar.
    """

    def add_end_of_day_features(block: DataFrame, window: WindowSpec) -> DataFrame:
        return add_rolling(_flag_last_bar_of_day(block, window), window, MODEL_FEATURES)

    join_keys = ["symbol", "trade_date"]
    closing_bars = (
        build_symbol_series(bars)
        .with_window(add_end_of_day_features, preceding=WINDOW_BARS - 1)
        .rows.where("closes_day")
    )
    as_of_window = Window.partitionBy("symbol").orderBy(
        "trade_date", F.isnotnull("known"), *SERIES_ORDER[1:]
    )
    daily_features = (
        closing_bars.select("symbol", *SERIES_ORDER, _dated_features().alias("known"))
        .unionByName(df.select(*join_keys).distinct(), allowMissingColumns=True)
        .withColumn("earlier", F.last("known", ignorenulls=True).over(as_of_window))
        .where(F.isnull("known"))
        .select(*join_keys, "earlier.*")
    )
    joined = lookup_join(
        df, materialize(daily_features, "day-features"), join_keys, "left", row_id
    )
    return joined.select(*df.columns, "feature_date", *FEATURES)


def _flag_last_bar_of_day(bars: DataFrame, window: WindowSpec) -> DataFrame:
    return bars.withColumn(
        "closes_day", ~F.lead("trade_date").over(window).eqNullSafe(F.col("trade_date"))
    )


def _dated_features() -> Column:
    return F.struct(F.col("trade_date").alias("feature_date"), *FEATURES)


def with_calendar_features(bars: DataFrame, days: int = 30) -> DataFrame:
    """Add ``window_rows`` and both means over the last ``days`` calendar days of complete bars.

    The means are null until the symbol has that much history. Skewed symbols are pre-aggregated to
    daily totals, so their window size is bounded by the number of calendar days.
    """
    series = build_symbol_series(bars)
    if not series.is_cut:
        return _compute_calendar_means(bars, F.lit(1), days)
    skewed_bars = bars.where(series.is_long)
    daily_totals = skewed_bars.groupBy("symbol", "trade_date").agg(
        F.count("*").alias("bars"),
        *(F.sum(source).alias(source) for source in FEATURE_SOURCES.values())
    )
    daily_means = _compute_calendar_means(daily_totals, F.col("bars"), days).drop(
        "bars", *FEATURE_SOURCES.values()
    )
    non_skewed_bars = bars.where(~series.is_long.eqNullSafe(True))
    return _compute_calendar_means(non_skewed_bars, F.lit(1), days).unionByName(
        lookup_join(
            skewed_bars,
            materialize(daily_means, "day-means"),
            ["symbol", "trade_date"],
            "inner",
            ["bar_id"],
        )
    )


def _compute_calendar_means(
    totals: DataFrame, bar_count: Column, days: int
) -> DataFrame:
    """Compute calendar-window means over rows that each hold the sum of ``bar_count`` bars."""
    symbol_window = Window.partitionBy("symbol").orderBy("day_no")
    frame = symbol_window.rangeBetween(1 - days, 0)
    window_rows = F.sum(bar_count).over(frame)
    has_full_window = (
        F.col("day_no") - F.first("day_no").over(symbol_window) >= days - 1
    )
    means = {
        name: F.when(has_full_window, F.sum(source).over(frame) / window_rows)
        for name, source in FEATURE_SOURCES.items()
    }
    numbered = totals.withColumn("day_no", F.unix_date("trade_date"))
    return numbered.withColumns({"window_rows": window_rows, **means}).drop("day_no")


def compute_ticker_features(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute features per full ticker from the last bar of each day, with one security name per ticker.

    Share classes remain separate, and listings are deduplicated so the join cannot fan out.
    """
    series = Series.of(
        bars.withColumn("ticker", ticker_of(F.col("source_file"))),
        ["ticker"],
        ["trade_date", "bar_id"],
    )
    daily = series.with_window(_flag_last_bar_of_day, following=1).where(
        F.col("closes_day")
    )
    names = listings.groupBy(F.col("symbol").alias("ticker")).agg(
        F.min("security_name").alias("security_name")
    )
    return add_rolling_features(daily).rows.join(names, "ticker", "left")


def get_latest_windows(
    bars: DataFrame, order: Sequence[str] = SERIES_ORDER, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per symbol with its ``last_date``, current features and their input ``window``.

    ``window`` lists the last 30 bars, oldest first, with their ``order`` and ``keep`` columns.
    Earlier bars are dropped before the shuffle.
    """
    bar = F.struct(*order, *FEATURE_SOURCES.values(), *keep)
    windows = (
        last_n_per_group(bars, ["symbol"], order, WINDOW_BARS)
        .groupBy("symbol")
        .agg(
            F.max("trade_date").alias("last_date"),
            F.sort_array(F.collect_list(bar)).alias("window"),
        )
    )
    means = {
        name: _mean_of_full_window(F.col("window")[source])
        for name, source in FEATURE_SOURCES.items()
    }
    return windows.withColumns(means)


def _mean_of_full_window(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    return F.when(F.size(values) == WINDOW_BARS, total / WINDOW_BARS)


def find_top_volume_spikes(features_df: DataFrame, per_day: int = 10) -> DataFrame:
    """Return each day's bars with the highest ``ratio`` of volume to its moving average, ranked in ``place``.

    Ratios are rounded to six decimals for ranking, so floating-point noise does not affect the order.
    """
    ratios = features_df.where(F.col("vol_moving_avg") > 0).withColumn(
        "ratio", F.col("volume") / F.col("vol_moving_avg")
    )
    return top_n_per_group(
        ratios, ["trade_date"], [F.round("ratio", 6).desc(), F.asc("bar_id")], per_day
    )
