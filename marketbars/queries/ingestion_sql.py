"""DuckDB reference SQL for the ingestion queries."""

from marketbars.queries.inputs_sql import (
    BARS,
    IS_COMPLETE,
    NUMERIC_COLUMN_NAMES,
    NUMERIC_COLUMNS_SQL,
    SERIES_ORDER,
    clean_bars_sql,
    parse_decimal_sql,
    with_features_sql,
    parse_date_sql,
)
from marketbars.schema import LISTING_HEADERS, PRICE_HEADERS


def _cells_by_header(headers: dict[str, str]) -> str:
    return ", ".join(
        f"nullif(cells[list_position(header, '{header}')], '') AS {name}"
        for name, header in headers.items()
    )


_RECORDS = r"""files AS (
    SELECT file_path, regexp_replace(file_text, '^\x{FEFF}', '') AS file_text,
        CASE
            WHEN regexp_full_match(file_path, '(etfs|stocks)/[^/]*\.csv') THEN 'prices'
            WHEN regexp_full_match(file_path, 'symbols[^/]*\.csv') THEN 'symbols'
            ELSE 'other'
        END AS kind
    FROM price_files
), records AS (
    SELECT *, first_value(cells) OVER (PARTITION BY file_path ORDER BY line_no) AS header
    FROM (
        SELECT file_path, kind, line_no,
            [
                if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)
            ] AS cells
        FROM (
            SELECT file_path, kind, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (
                SELECT *, regexp_extract_all(file_text, '(?:[^"\r\n]|"[^"]*")+') AS lines
                FROM files WHERE kind <> 'other'
            )
        )
    )
)"""

PARSED_FILES = f"""{_RECORDS}, price_cells AS (
    SELECT file_path, line_no, len(cells) <> len(header) AS is_ragged, {_cells_by_header(PRICE_HEADERS)}
    FROM records WHERE kind = 'prices' AND line_no > 1
), price_rows AS (
    SELECT file_path, line_no, split_part(split_part(file_path, '/', 2), '.', 1) AS symbol, trade_date,
        {", ".join(f"{parse_decimal_sql(name)} AS {name}" for name in NUMERIC_COLUMN_NAMES)}
    FROM price_cells
), listings AS (
    SELECT {_cells_by_header(LISTING_HEADERS)} FROM records WHERE kind = 'symbols' AND line_no > 1
), raw_rows AS (
    SELECT file_path, line_no, symbol, security_name, trade_date, {NUMERIC_COLUMNS_SQL}
    FROM price_rows LEFT JOIN listings USING (symbol)
)"""

_FILE_FEATURES = f"""{PARSED_FILES}, named_bars AS (
    SELECT * REPLACE (coalesce(security_name, 'nan') AS security_name) FROM {clean_bars_sql("raw_rows")}
), file_features AS {with_features_sql("named_bars", "trade_date, file_path, line_no, security_name")}"""

RAW_TABLE = f"WITH {PARSED_FILES} SELECT * EXCLUDE (file_path, line_no) FROM raw_rows"

FEATURE_TABLE_FROM_FILES = (
    f"WITH {_FILE_FEATURES} SELECT * EXCLUDE (file_path, line_no) FROM file_features"
)

_INVALID_CELL_COUNT = " + ".join(
    f"count(*) FILTER ({name} NOT IN ('null', 'nan', 'NA', 'N/A') AND ({parse_decimal_sql(name)}) IS NULL)"
    for name in NUMERIC_COLUMN_NAMES
)
_STANDARD_HEADER = str(list(PRICE_HEADERS.values()))

FILE_AUDIT = f"""
WITH {PARSED_FILES}, counts AS (
    SELECT file_path, count(*) AS row_count, count(*) FILTER (is_ragged) AS ragged_rows,
        count(*) - count({parse_date_sql("trade_date")}) AS bad_dates, {_INVALID_CELL_COUNT} AS junk_cells
    FROM price_cells GROUP BY file_path
), findings AS (
    SELECT file_path,
        CASE
            WHEN header IS NULL THEN 'none'
            WHEN header = {_STANDARD_HEADER} THEN 'standard'
            WHEN list_has_all(header, {_STANDARD_HEADER}) THEN 'rearranged'
            ELSE 'incomplete'
        END AS header_state,
        coalesce(row_count, 0) AS row_count, coalesce(ragged_rows, 0) AS ragged_rows,
        coalesce(bad_dates, 0) AS bad_dates, coalesce(junk_cells, 0) AS junk_cells
    FROM files
    LEFT JOIN (SELECT file_path, header FROM records WHERE line_no = 1) USING (file_path)
    LEFT JOIN counts USING (file_path)
    WHERE kind = 'prices'
)
SELECT * EXCLUDE (file_text) FROM files LEFT JOIN findings USING (file_path)
"""

FLOW_STAGE_COUNTS = f"""
WITH {_FILE_FEATURES}, stages (stage_no, stage, row_count) AS (
    SELECT 1, 'fetch', count(*) FROM files
    UNION ALL SELECT 2, 'combine', count(*) FROM raw_rows
    UNION ALL SELECT 3, 'clean', count(*) FROM named_bars
    UNION ALL SELECT 4, 'split', count(DISTINCT symbol) FROM named_bars
    UNION ALL SELECT 5, 'roll', count(vol_moving_avg + adj_close_rolling_med) FROM file_features
    UNION ALL SELECT 6, 'train', count(*) - (count(*) + 4) // 5 FROM file_features WHERE {IS_COMPLETE}
)
SELECT stage_no, stage, 'completed' AS status, row_count FROM stages
"""

SORTED_BARS = f"""
WITH {BARS}
SELECT bar_id, row_number() OVER (ORDER BY symbol, {SERIES_ORDER}) AS row_no, symbol, trade_date, {NUMERIC_COLUMNS_SQL}
FROM bars
"""

SYMBOL_DATASETS = f"""
WITH {BARS}
SELECT symbol, count(*) AS bar_count, min(trade_date) AS first_date, max(trade_date) AS last_date,
    sum(volume) AS total_volume
FROM bars GROUP BY symbol
"""
