"""DuckDB reference SQL for the individual pipeline steps."""

from marketbars.queries.features_sql import FEATURE_TABLE
from marketbars.queries.ingestion_sql import PARSED_FILES
from marketbars.queries.inputs_sql import (
    BARS,
    BARS_WITH_FEATURES,
    FEATURES,
    IS_COMPLETE,
    NUMERIC_COLUMNS_SQL,
    TRAINING_BARS,
    validate_requests_sql,
)

LISTINGS = f"WITH {PARSED_FILES} SELECT * FROM listings"

PRICE_ROWS = f"WITH {PARSED_FILES} SELECT * EXCLUDE (line_no) FROM price_rows"

BARS_WITH_SECURITY_NAMES = f"""
SELECT bar_id, asset_class, source_file, symbol, security_name, trade_date, {NUMERIC_COLUMNS_SQL}
FROM daily_bars LEFT JOIN symbol_meta USING (symbol)
"""

RAW_TABLE_FROM_BARS = f"SELECT * EXCLUDE (bar_id, asset_class, source_file) FROM ({BARS_WITH_SECURITY_NAMES})"

CLEANED_BARS = f"WITH {BARS} SELECT * FROM bars"

VOLUME_MOVING_AVERAGES = f"WITH {BARS_WITH_FEATURES} SELECT bar_id, symbol, trade_date, vol_moving_avg FROM featured"

PRICE_MOVING_AVERAGES = f"WITH {BARS_WITH_FEATURES} SELECT bar_id, symbol, trade_date, adj_close_rolling_med FROM featured"

COMPLETE_FEATURE_ROWS = (
    f"SELECT * EXCLUDE (bar_id) FROM ({FEATURE_TABLE}) WHERE {IS_COMPLETE}"
)

TRAINING_ROWS = f"WITH {TRAINING_BARS} SELECT bar_id, symbol, trade_date, {NUMERIC_COLUMNS_SQL}, {FEATURES} FROM training"

FEATURE_VECTORS = f"WITH {TRAINING_BARS} SELECT bar_id, [{FEATURES}] AS features, volume FROM training"

PARSED_REQUESTS = f"SELECT request_id, status, {FEATURES} FROM {validate_requests_sql('predict_requests')}"

NEGATIVE_VOLUME_REQUESTS = f"""
SELECT request_id, received_at, caller, sent_volume
FROM {validate_requests_sql("(SELECT *, vol_moving_avg AS sent_volume FROM predict_requests)")}
WHERE status = 'negative'
"""
