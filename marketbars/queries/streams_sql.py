"""DuckDB SQL batch queries equivalent to the final output of the streaming jobs."""

from marketbars.queries.ingestion_sql import PARSED_FILES
from marketbars.queries.inputs_sql import (
    CURRENT_BARS,
    DISTINCT_REQUESTS,
    FEATURES,
    LATEST_BARS,
    LEAVES,
    NUMERIC_COLUMNS_SQL,
    TEST_CALLS,
    clean_bars_sql,
    with_features_sql,
    with_prediction_sql,
    normalize_types_sql,
    validate_requests_sql,
)

PREDICTION_RESPONSES = f"""
WITH requests AS {validate_requests_sql("predict_requests")}, {LEAVES}
SELECT request_id, received_at, status, vol_prediction FROM {with_prediction_sql("requests")}
"""

RAW_ROWS_BY_FILE = f"WITH {PARSED_FILES} SELECT * EXCLUDE (line_no) FROM raw_rows"

LATEST_BAR_UPDATES = f"""
SELECT symbol, source_file, trade_date, update_id, received_at, {NUMERIC_COLUMNS_SQL} FROM {clean_bars_sql("bar_updates")}
QUALIFY row_number() OVER (
    PARTITION BY symbol, source_file, trade_date ORDER BY received_at DESC, update_id DESC
) = 1
"""

LATEST_FEATURES = f"""
WITH {CURRENT_BARS}, {LEAVES}, latest AS (
    SELECT symbol, trade_date AS last_date, {FEATURES} FROM {with_features_sql("current_bars", "trade_date, source_file")}
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, source_file DESC) = 1
)
SELECT * FROM {with_prediction_sql("latest")}
"""

DAILY_FORECAST_ERRORS = f"""
WITH {LATEST_BARS}, {LEAVES}
SELECT trade_date, count(*) AS scored, avg(abs(volume - vol_prediction)) AS mae,
    avg((volume - vol_prediction) ** 2) AS mse
FROM (SELECT DISTINCT * FROM {normalize_types_sql("bar_updates")}) JOIN {with_prediction_sql("latest")} USING (symbol)
WHERE volume IS NOT NULL AND vol_prediction IS NOT NULL AND trade_date > last_date
GROUP BY trade_date
"""

HOURLY_REQUESTS = f"""
WITH {DISTINCT_REQUESTS}
SELECT date_trunc('hour', received_at) AS hour_start, status, count(*) AS requests FROM requests GROUP BY ALL
"""

SLIDING_LATENCY = f"""
WITH {TEST_CALLS}, windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, sent_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM calls
)
SELECT window_start, count(*) AS calls, count(*) - count(answer) AS failed,
    avg(duration_s) AS mean_s, max(duration_s) AS max_s
FROM windowed GROUP BY window_start
"""

CALLER_SESSIONS = f"""
WITH {DISTINCT_REQUESTS}, marked AS (
    SELECT *,
        received_at > lag(received_at) OVER (PARTITION BY caller ORDER BY received_at) + INTERVAL 30 MINUTES
            AS after_break
    FROM requests WHERE caller IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY caller ORDER BY received_at) AS session_no
    FROM marked
)
SELECT caller, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS requests,
    count(*) FILTER (status <> 'ok') AS refused
FROM numbered GROUP BY caller, session_no
"""
