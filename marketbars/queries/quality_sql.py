"""DuckDB reference SQL for the data quality queries."""

from marketbars.queries.inputs_sql import (
    BARS,
    NUMERIC_COLUMN_NAMES,
    SERIES_ORDER,
    TRAINING_BARS,
    nan_to_null_sql,
    normalize_types_sql,
)

_MISSING_NUMERIC_COUNTS = ", ".join(
    f"count(*) - count({nan_to_null_sql(name)}) AS {name}"
    for name in NUMERIC_COLUMN_NAMES
)

MISSING_VALUES = f"""
WITH counts AS (
    SELECT count(*) AS row_count, count(*) - count(symbol) AS symbol,
        count(*) - count(security_name) AS security_name, count(*) - count(trade_date) AS trade_date,
        {_MISSING_NUMERIC_COUNTS}
    FROM daily_bars LEFT JOIN symbol_meta USING (symbol)
)
SELECT column_name, missing_count, row_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE missing_count)
"""

LISTING_RECONCILIATION = """
WITH counts AS (
    SELECT symbol, count(bar_id) AS bar_count, count(*) - count(bar_id) AS listing_count,
        count(DISTINCT security_name) AS name_count
    FROM (SELECT symbol, bar_id FROM daily_bars UNION ALL BY NAME SELECT symbol, security_name FROM symbol_meta)
    WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT *, bar_count * greatest(listing_count, 1) AS joined_rows,
    CASE
        WHEN bar_count = 0 THEN 'no_bars'
        WHEN listing_count = 0 THEN 'unlisted'
        WHEN listing_count >= 2 THEN 'listed_twice'
        WHEN name_count = 0 THEN 'no_name'
        ELSE 'ok'
    END AS status
FROM counts
"""

RULE_VIOLATIONS = f"""
SELECT bar_id, symbol,
    concat_ws(
        ',',
        if(trade_date IS NULL, 'bad_date', NULL),
        if({" OR ".join(f"{name} IS NULL" for name in NUMERIC_COLUMN_NAMES)}, 'missing_number', NULL),
        if({" OR ".join(f"{name} <= 0" for name in NUMERIC_COLUMN_NAMES[:5])}, 'bad_price', NULL),
        if(volume < 0, 'bad_volume', NULL),
        if(
            low_price > high_price OR open_price < low_price OR open_price > high_price
                OR close_price < low_price OR close_price > high_price,
            'bad_range',
            NULL
        ),
        if(trade_date IS NOT NULL AND bar_id < max(bar_id) OVER same_day, 'repeated_day', NULL)
    ) AS reasons
FROM {normalize_types_sql("daily_bars")}
WINDOW same_day AS (PARTITION BY source_file, trade_date)
QUALIFY reasons <> ''
"""

MULTI_SOURCE_SYMBOLS = f"""
WITH {BARS}, marked AS (
    SELECT *, count(DISTINCT source_file) OVER w > 1 AS is_mixed,
        count(DISTINCT source_file) OVER (PARTITION BY symbol, trade_date) > 1 AS is_shared
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY {SERIES_ORDER} ROWS 29 PRECEDING)
)
SELECT symbol, count(DISTINCT source_file) AS file_count, count(*) AS bar_count,
    count(DISTINCT trade_date) AS date_count, count(DISTINCT trade_date) FILTER (is_shared) AS shared_dates,
    count(*) FILTER (is_mixed) AS mixed_windows
FROM marked GROUP BY symbol HAVING file_count >= 2
"""

TRADING_DAY_GAPS = f"""
WITH {BARS}, market AS (SELECT DISTINCT trade_date AS market_day FROM bars), steps AS (
    SELECT symbol, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_date, trade_date
    FROM bars
)
SELECT symbol, min(market_day) AS gap_start, max(market_day) AS gap_end, count(*) AS missing_days
FROM steps JOIN market ON market_day > previous_date AND market_day < trade_date
GROUP BY symbol, trade_date
"""

ROW_FUNNEL = f"""
WITH {TRAINING_BARS}, totals AS (
    SELECT symbol, count(*) AS raw_rows, count(open_price) AS with_open,
        count(open_price) FILTER (trade_date IS NOT NULL) AS kept
    FROM {normalize_types_sql("daily_bars")} GROUP BY symbol
), usable AS (SELECT symbol, count(*) AS usable_rows FROM training GROUP BY symbol)
SELECT symbol, raw_rows, raw_rows - with_open AS no_open, with_open - kept AS bad_date,
    least(kept, 29) AS warm_up, kept - warm_up - coalesce(usable_rows, 0) AS incomplete,
    coalesce(usable_rows, 0) AS training_rows
FROM totals LEFT JOIN usable USING (symbol)
"""
