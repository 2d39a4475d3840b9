"""Data quality reports for bars: missing data, rule violations and rows dropped by cleaning."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.values import is_present, nan_to_null, parse_date
from marketbars.operators.cleaning import all_present, clean_bars, get_rejected_rows
from marketbars.operators.features import build_symbol_series
from marketbars.operators.joins import lookup_join
from marketbars.operators.rolling import rolling_count
from marketbars.operators.series import Series
from marketbars.schema import (
    FEATURE_SOURCES,
    NUMERIC_COLUMNS,
    PRICES,
    RAW_COLUMNS,
    SERIES_ORDER,
    WINDOW_BARS,
)
from marketbars.storage import materialize

FUNNEL_STAGES = ("no_open", "bad_date", "warm_up", "incomplete", "training_rows")

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def _count_listings_per_symbol(listings: DataFrame) -> DataFrame:
    return (
        listings.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("listing_count"),
            F.count("security_name").alias("named_listings"),
            F.count_distinct("security_name").alias("name_count"),
        )
    )


def count_missing(raw_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Count missing values per column as if ``raw_df`` were left-joined to ``listings``.

    Both sides are counted per symbol and the counts multiplied, so the joined raw table is never built.
    """
    is_missing = {name: F.col(name).isNull() for name in ("symbol", "trade_date")}
    is_missing |= {name: ~is_present(F.col(name)) for name in NUMERIC_COLUMNS}
    per_symbol = raw_df.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.struct(
            *(
                F.count_if(condition).alias(name)
                for name, condition in is_missing.items()
            )
        ).alias("missing"),
    )
    fanout = F.coalesce("listing_count", F.lit(1))
    counts = {name: F.col("missing")[name] * fanout for name in is_missing}
    counts["security_name"] = F.col("bars") * (fanout - F.zeroifnull("named_listings"))
    counts["row_count"] = F.col("bars") * fanout
    return (
        per_symbol.join(_count_listings_per_symbol(listings), "symbol", "left")
        .agg(
            *(F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items())
        )
        .unpivot("row_count", list(RAW_COLUMNS), "column_name", "missing_count")
        .select("column_name", "missing_count", "row_count")
    )


def reconcile_with_listings(raw_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Report the bar count, listing count, joined row count and ``status`` of each symbol in either input."""
    bar_count = F.col("bar_count")
    listing_count = F.col("listing_count")
    name_count = F.col("name_count")
    status = (
        F.when(bar_count == 0, "no_bars")
        .when(listing_count == 0, "unlisted")
        .when(listing_count > 1, "listed_twice")
        .when(name_count == 0, "no_name")
        .otherwise("ok")
    )
    return (
        raw_df.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count("*").alias("bar_count"))
        .join(
            _count_listings_per_symbol(listings).drop("named_listings"),
            "symbol",
            "full",
        )
        .fillna(0)
        .withColumns(
            {
                "joined_rows": bar_count * F.greatest(listing_count, F.lit(1)),
                "status": status,
            }
        )
    )


def with_rule_violations(raw_df: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated validation rules that a raw row violates, empty if none.

    A comparison with a missing value is not a violation. Among rows with the same source file and
    trade date, all but the last are flagged as ``repeated_day``.
    """
    has_valid_date = parse_date(F.col("trade_date")).isNotNull()
    file_day_keys = ("source_file", "trade_date")
    duplicate_days = (
        raw_df.where(has_valid_date)
        .groupBy(*file_day_keys)
        .agg(F.max("bar_id").alias("last_bar_id"), F.count("*").alias("bars"))
        .where(F.col("bars") > 1)
        .drop("bars")
    )
    numeric_cols = {name: nan_to_null(F.col(name)) for name in NUMERIC_COLUMNS}
    low = numeric_cols["low_price"]
    high = numeric_cols["high_price"]
    open_close = (numeric_cols["open_price"], numeric_cols["close_price"])
    violations = {
        "bad_date": ~has_valid_date,
        "missing_number": ~all_present(*NUMERIC_COLUMNS),
        "bad_price": F.least(*(numeric_cols[name] for name in PRICES)) <= 0,
        "bad_volume": numeric_cols["volume"] < 0,
        "bad_range": (F.least(high, *open_close) < low)
        | (F.greatest(*open_close) > high),
        "repeated_day": F.col("bar_id") < F.col("last_bar_id"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, rule) for rule, condition in violations.items())
    )
    joined = lookup_join(
        raw_df,
        materialize(duplicate_days, "repeated-days"),
        file_day_keys,
        "left",
        ["bar_id"],
    )
    return joined.select(*raw_df.columns, reasons.alias("reasons"))


def find_multi_source_symbols(bars: DataFrame) -> DataFrame:
    """Find symbols with multiple source files, and count their overlapping dates and mixed-source windows."""
    multi_source_symbols = (
        bars.groupBy("symbol")
        .agg(F.count_distinct("source_file").alias("file_count"))
        .where(F.col("file_count") > 1)
    )
    multi_source_bars = lookup_join(
        bars,
        materialize(multi_source_symbols, "merged-symbols"),
        ["symbol"],
        "inner",
        ["bar_id"],
    )

    def flag_mixed_windows(df: DataFrame, window: WindowSpec) -> DataFrame:
        source_changed = F.when(
            F.col("source_file") != F.lag("source_file").over(window), True
        )
        is_mixed = rolling_count(WINDOW_BARS - 1, "switch", window) > 0
        return df.withColumn("switch", source_changed).withColumn("is_mixed", is_mixed)

    series = Series.of(multi_source_bars, ["symbol"], SERIES_ORDER, sized_like=bars)
    flagged = series.with_window(flag_mixed_windows, preceding=WINDOW_BARS - 1).rows
    daily_stats = flagged.groupBy("symbol", "file_count", "trade_date").agg(
        F.count("*").alias("bars"),
        F.count_if("is_mixed").alias("mixed"),
        (F.min("source_file") != F.max("source_file")).alias("is_shared"),
    )
    return daily_stats.groupBy("symbol", "file_count").agg(
        F.sum("bars").alias("bar_count"),
        F.count("*").alias("date_count"),
        F.count_if("is_shared").alias("shared_dates"),
        F.sum("mixed").alias("mixed_windows"),
    )


def find_trading_day_gaps(bars: DataFrame) -> DataFrame:
    """Find each range of consecutive trading days missing between a symbol's first and last date.

    A trading day is a date on which any symbol has a bar. The number of calendar days bounds their
    count, and therefore the size of each window partition.
    """
    symbol_days = materialize(
        bars.select("symbol", "trade_date").distinct(), "symbol-days"
    )
    days = F.col("days")
    with_adjacent_days = F.transform(
        days,
        lambda day, index: F.struct(
            index, F.get(days, index - 1), day, F.get(days, index + 1)
        ),
    )
    trading_calendar = (
        symbol_days.agg(F.sort_array(F.collect_set("trade_date")).alias("days"))
        .select(F.inline(with_adjacent_days))
        .toDF("day_no", "day_before", "trade_date", "day_after")
        .withColumn("day_no", F.col("day_no").cast("bigint"))
    )
    traded_days = lookup_join(
        symbol_days,
        materialize(trading_calendar, "market-days"),
        ["trade_date"],
        "inner",
        ["symbol"],
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day_no")
    return traded_days.select(
        "symbol",
        F.lag("day_after").over(symbol_window).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("day_no") - F.lag("day_no").over(symbol_window) - 1).alias(
            "missing_days"
        ),
    ).where(F.col("missing_days") > 0)


def compute_row_funnel(raw_df: DataFrame) -> DataFrame:
    """Count the raw rows per symbol that end at each of ``FUNNEL_STAGES``. The counts sum to ``raw_rows``."""

    def assign_stage(bars: DataFrame, window: WindowSpec) -> DataFrame:
        valid_bar_count = rolling_count(
            WINDOW_BARS, F.when(all_present(*FEATURE_SOURCES.values()), True), window
        )
        stage = (
            F.when(F.row_number().over(window) < WINDOW_BARS, "warm_up")
            .when(
                (valid_bar_count == WINDOW_BARS) & F.col("is_complete"), "training_rows"
            )
            .otherwise("incomplete")
        )
        return bars.withColumn("stage", stage)

    bars = clean_bars(raw_df).withColumn("is_complete", all_present(*NUMERIC_COLUMNS))
    accepted_bars = (
        build_symbol_series(bars)
        .with_window(assign_stage, preceding=WINDOW_BARS - 1)
        .rows
    )
    row_stages = accepted_bars.select("symbol", "stage").union(
        get_rejected_rows(raw_df).select("symbol", "reason")
    )
    counts = [
        F.count_if(F.col("stage") == stage).alias(stage) for stage in FUNNEL_STAGES
    ]
    return row_stages.groupBy("symbol").agg(F.count("*").alias("raw_rows"), *counts)


def active_symbols(bars: DataFrame) -> DataFrame:
    """Count bars with positive volume and estimate their distinct symbols by month, year and overall (``all``).

    HyperLogLog sketches are built once, by month, then merged for the longer periods.
    """
    monthly_sketches = (
        bars.where(F.col("volume") > 0)
        .groupBy(F.trunc("trade_date", "month").alias("month"))
        .agg(
            F.count("*").alias("bars"),
            F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS).alias("symbols"),
        )
    )
    month = F.col("month").cast("string")
    periods = F.array(
        month.substr(1, len("YYYY-MM")), month.substr(1, len("YYYY")), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("bars").alias("bar_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("active_symbols"),
        )
    )
