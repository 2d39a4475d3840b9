"""DuckDB reference SQL for the feature queries."""

from marketbars.queries.inputs_sql import (
    BARS,
    BARS_WITH_FEATURES,
    FEATURES,
    NUMERIC_COLUMNS_SQL,
    SERIES_ORDER,
    with_features_sql,
)

FEATURE_TABLE = f"""
WITH {BARS}, named AS (
    SELECT bars.*, coalesce(security_name, 'nan') AS security_name FROM bars LEFT JOIN symbol_meta USING (symbol)
)
SELECT bar_id, symbol, security_name, trade_date, {NUMERIC_COLUMNS_SQL}, {FEATURES}
FROM {with_features_sql("named", f"{SERIES_ORDER}, security_name")}
"""

ROLLING_MEDIANS = f"""
WITH {BARS}
SELECT bar_id, symbol, trade_date,
    CASE WHEN count(adj_close) OVER w = 30 THEN median(adj_close) OVER w END AS adj_close_median,
    CASE WHEN count(volume) OVER w = 30 THEN median(volume) OVER w END AS volume_median
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY {SERIES_ORDER} ROWS 29 PRECEDING)
"""

MULTI_WINDOW_MEANS = f"""
WITH {BARS}
SELECT bar_id,
    CASE WHEN count(volume) OVER w5 >= 4 THEN avg(volume) OVER w5 END AS vol_avg_5,
    CASE WHEN count(volume) OVER w30 >= 24 THEN avg(volume) OVER w30 END AS vol_avg_30,
    CASE WHEN count(volume) OVER w250 >= 200 THEN avg(volume) OVER w250 END AS vol_avg_250,
    CASE WHEN count(adj_close) OVER w5 >= 4 THEN avg(adj_close) OVER w5 END AS adj_avg_5,
    CASE WHEN count(adj_close) OVER w30 >= 24 THEN avg(adj_close) OVER w30 END AS adj_avg_30,
    CASE WHEN count(adj_close) OVER w250 >= 200 THEN avg(adj_close) OVER w250 END AS adj_avg_250
FROM bars
WINDOW
    w5 AS (PARTITION BY symbol ORDER BY {SERIES_ORDER} ROWS 4 PRECEDING),
    w30 AS (PARTITION BY symbol ORDER BY {SERIES_ORDER} ROWS 29 PRECEDING),
    w250 AS (PARTITION BY symbol ORDER BY {SERIES_ORDER} ROWS 249 PRECEDING)
"""

CALENDAR_MEANS = f"""
WITH {BARS}, complete AS (
    SELECT *, trade_date - min(trade_date) OVER (PARTITION BY symbol) >= 29 AS warmed_up
    FROM bars WHERE high_price + low_price + close_price + adj_close + volume IS NOT NULL
)
SELECT bar_id, symbol, trade_date, count(*) OVER w AS window_rows,
    CASE WHEN warmed_up THEN avg(volume) OVER w END AS vol_moving_avg,
    CASE WHEN warmed_up THEN avg(adj_close) OVER w END AS adj_close_rolling_med
FROM complete
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 29 DAYS PRECEDING)
"""

TICKER_FEATURES = f"""
WITH {BARS}, daily AS (
    SELECT *, regexp_replace(split_part(source_file, '/', -1), '[.]csv$', '') AS ticker FROM bars
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, trade_date)
)
SELECT ticker, trade_date, bar_id,
    (SELECT min(security_name) FROM symbol_meta WHERE symbol_meta.symbol = ticker) AS security_name,
    {FEATURES}
FROM {with_features_sql("daily", "trade_date", key="ticker")}
"""

# Features of the last bar for each symbol and trade date.
END_OF_DAY_FEATURES = f"""{BARS_WITH_FEATURES}, closing AS (
    SELECT symbol, trade_date AS feature_date, {FEATURES} FROM featured
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY source_file DESC, bar_id DESC) = 1
)"""

PRIOR_DAY_FEATURES = f"""
WITH {END_OF_DAY_FEATURES}
SELECT bar_id, bars.symbol, trade_date, volume, feature_date, {FEATURES}
FROM bars ASOF LEFT JOIN closing ON bars.symbol = closing.symbol AND trade_date > feature_date
"""

SMOOTHED_VOLUME = f"""
WITH RECURSIVE {BARS}, numbered AS (
    SELECT bar_id, symbol, row_number() OVER (PARTITION BY symbol ORDER BY {SERIES_ORDER}) AS bar_no, volume
    FROM bars
), smoothed AS (
    SELECT bar_id, symbol, bar_no, volume AS volume_ewm FROM numbered WHERE bar_no = 1
    UNION ALL
    SELECT n.bar_id, n.symbol, n.bar_no, coalesce((29 * volume_ewm + 2 * volume) / 31, volume_ewm, volume)
    FROM smoothed s JOIN numbered n ON n.symbol = s.symbol AND n.bar_no = s.bar_no + 1
)
SELECT * FROM smoothed
"""

VOLUME_SPIKES = f"""
WITH {BARS_WITH_FEATURES}, rated AS (
    SELECT *, volume / vol_moving_avg AS ratio FROM featured WHERE vol_moving_avg > 0
)
SELECT trade_date,
    (row_number() OVER (PARTITION BY trade_date ORDER BY round(ratio, 6) DESC, bar_id))::INTEGER AS place,
    bar_id, symbol, ratio
FROM rated QUALIFY place <= 10
"""
