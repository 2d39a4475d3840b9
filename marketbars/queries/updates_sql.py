"""DuckDB SQL equivalents of the update queries, each computed as a full rebuild."""

from marketbars.queries.inputs_sql import (
    BAR_VERSIONS,
    CURRENT_BARS,
    FEATURES,
    NUMERIC_COLUMNS_SQL,
    with_features_sql,
)

MERGED_BARS = f"""
WITH {CURRENT_BARS}
SELECT symbol, source_file, trade_date, {NUMERIC_COLUMNS_SQL},
    CASE WHEN received_at IS NULL THEN 'kept' WHEN was_loaded THEN 'updated' ELSE 'inserted' END AS outcome
FROM current_bars
"""

MERGED_FEATURES = f"""
WITH {CURRENT_BARS}
SELECT symbol, source_file, trade_date, {FEATURES},
    count(received_at) OVER (PARTITION BY symbol ORDER BY trade_date, source_file ROWS 29 PRECEDING) > 0
        AS refreshed
FROM {with_features_sql("current_bars", "trade_date, source_file")}
"""

REVISION_HISTORY = f"""
WITH {BAR_VERSIONS}
SELECT symbol, source_file, trade_date, (row_number() OVER bar)::INTEGER AS version_no,
    received_at AS valid_from, lead(received_at) OVER bar AS valid_to, {NUMERIC_COLUMNS_SQL}
FROM versions
WINDOW bar AS (PARTITION BY symbol, source_file, trade_date ORDER BY received_at NULLS FIRST, version_id)
"""
