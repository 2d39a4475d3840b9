"""DuckDB expressions and CTEs shared by the reference SQL modules."""

NUMERIC_COLUMN_NAMES = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
)
NUMERIC_COLUMNS_SQL = ", ".join(NUMERIC_COLUMN_NAMES)
FEATURES = "vol_moving_avg, adj_close_rolling_med"
SERIES_ORDER = "trade_date, source_file, bar_id"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in f"{NUMERIC_COLUMNS_SQL}, {FEATURES}".split(", ")
)


def parse_date_sql(expr: str) -> str:
    pattern = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"


def nan_to_null_sql(expr: str) -> str:
    """Convert NaN to null by string comparison, as DuckDB's ``isnan`` uses Parquet statistics, which omit NaN."""
    return f"CASE WHEN {expr}::VARCHAR NOT LIKE '%nan' THEN {expr} END"


def parse_decimal_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') THEN try_cast({expr} AS DOUBLE) END"


def parse_float_sql(expr: str) -> str:
    pattern = (
        f"(?i)^[[:space:]]*({DECIMAL_PATTERN}|[+-]?(inf|infinity|nan))[[:space:]]*$"
    )
    return f"try_cast(ltrim(regexp_extract({expr}, '{pattern}', 1), '+') AS DOUBLE)"


def normalize_types_sql(table: str) -> str:
    numeric_exprs = ", ".join(
        f"{nan_to_null_sql(name)} AS {name}" for name in NUMERIC_COLUMN_NAMES
    )
    return f"(SELECT * REPLACE ({parse_date_sql('trade_date')} AS trade_date, {numeric_exprs}) FROM {table})"


def clean_bars_sql(table: str) -> str:
    return f"(SELECT * FROM {normalize_types_sql(table)} WHERE open_price IS NOT NULL AND trade_date IS NOT NULL)"


def with_features_sql(
    table: str, order_by: str = SERIES_ORDER, key: str = "symbol"
) -> str:
    return f"""(
    SELECT *,
        CASE WHEN count(volume) OVER w = 30 THEN avg(volume) OVER w END AS vol_moving_avg,
        CASE WHEN count(adj_close) OVER w = 30 THEN avg(adj_close) OVER w END AS adj_close_rolling_med
    FROM {table}
    WINDOW w AS (PARTITION BY {key} ORDER BY {order_by} ROWS 29 PRECEDING)
)"""


def validate_requests_sql(table: str) -> str:
    """Add a validation ``status`` and parse the string arguments as numbers, or null for invalid requests."""
    return f"""(
    SELECT * REPLACE (
        CASE WHEN status = 'ok' THEN volume_value END AS vol_moving_avg,
        CASE WHEN status = 'ok' THEN price_value END AS adj_close_rolling_med
    )
    FROM (
        SELECT *,
            {parse_float_sql("vol_moving_avg")} AS volume_value,
            {parse_float_sql("adj_close_rolling_med")} AS price_value,
            CASE
                WHEN vol_moving_avg IS NULL THEN 'missing'
                WHEN volume_value IS NULL THEN 'not_numeric'
                WHEN adj_close_rolling_med IS NULL THEN 'missing'
                WHEN price_value IS NULL THEN 'not_numeric'
                WHEN volume_value < 0 THEN 'negative'
                WHEN NOT (isfinite(volume_value) AND isfinite(price_value)) THEN 'not_finite'
                ELSE 'ok'
            END AS status
        FROM {table}
    )
)"""


def match_leaves_sql(table: str, model_name: str = "served") -> str:
    """Join each distinct feature pair to its matching leaf in each tree. Requires the ``LEAVES`` CTE."""
    return f"""(
    SELECT * FROM (SELECT DISTINCT {FEATURES} FROM {table})
    JOIN (SELECT * FROM leaves WHERE model_name = '{model_name}') ON {IS_IN_LEAF}
)"""


def with_prediction_sql(
    table: str, model_name: str = "served", column: str = "vol_prediction"
) -> str:
    """Add a column with the model's prediction. Requires the ``LEAVES`` CTE."""
    return f"""(
    SELECT * FROM {table}
    LEFT JOIN (
        SELECT {FEATURES}, avg(node_value) AS {column} FROM {match_leaves_sql(table, model_name)} GROUP BY ALL
    ) USING ({FEATURES})
)"""


IS_IN_LEAF = """vol_moving_avg > volume_above AND vol_moving_avg <= volume_up_to
    AND adj_close_rolling_med > price_above AND adj_close_rolling_med <= price_up_to"""

# Each leaf's feature bounds, plus the feature contributions accumulated along its path from the root.
LEAVES = """leaves AS (
    WITH RECURSIVE tree_nodes AS (
        SELECT model_name, tree_id, generate_subscripts(nodes, 1) - 1 AS node_no,
            unnest(nodes, recursive := true)
        FROM forest_trees
    ), paths AS (
        SELECT *,
            '-inf'::DOUBLE AS volume_above, 'inf'::DOUBLE AS volume_up_to,
            '-inf'::DOUBLE AS price_above, 'inf'::DOUBLE AS price_up_to,
            0::DOUBLE AS volume_credit, 0::DOUBLE AS price_credit
        FROM tree_nodes WHERE node_no = 0
        UNION ALL
        SELECT c.*,
            greatest(p.volume_above, if(p.feature = 0 AND c.node_no = p.right_child, p.threshold, NULL)),
            least(p.volume_up_to, if(p.feature = 0 AND c.node_no = p.left_child, p.threshold, NULL)),
            greatest(p.price_above, if(p.feature = 1 AND c.node_no = p.right_child, p.threshold, NULL)),
            least(p.price_up_to, if(p.feature = 1 AND c.node_no = p.left_child, p.threshold, NULL)),
            p.volume_credit + if(p.feature = 0, c.node_value - p.node_value, 0),
            p.price_credit + if(p.feature = 1, c.node_value - p.node_value, 0)
        FROM paths p JOIN tree_nodes c ON c.tree_id = p.tree_id AND c.node_no IN (p.left_child, p.right_child)
    )
    SELECT * FROM paths WHERE feature IS NULL
)"""

BARS = f"bars AS {clean_bars_sql('daily_bars')}"
BARS_WITH_FEATURES = f"{BARS}, featured AS {with_features_sql('bars')}"
TRAINING_BARS = (
    f"{BARS_WITH_FEATURES}, training AS (SELECT * FROM featured WHERE {IS_COMPLETE})"
)

LATEST_BARS = f"""{BARS_WITH_FEATURES}, latest AS (
    SELECT symbol, trade_date AS last_date, {FEATURES} FROM featured
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, source_file DESC, bar_id DESC) = 1
)"""

BAR_VERSIONS = f"""{BARS}, versions AS (
    SELECT symbol, source_file, trade_date, NULL::TIMESTAMP AS received_at, bar_id AS version_id, {NUMERIC_COLUMNS_SQL}
    FROM bars
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, source_file, trade_date)
    UNION ALL
    SELECT DISTINCT symbol, source_file, trade_date, received_at, update_id, {NUMERIC_COLUMNS_SQL}
    FROM {clean_bars_sql("bar_updates")}
)"""

CURRENT_BARS = f"""{BAR_VERSIONS}, current_bars AS (
    SELECT *, bool_or(received_at IS NULL) OVER bar AS was_loaded FROM versions
    WINDOW bar AS (PARTITION BY symbol, source_file, trade_date)
    QUALIFY row_number() OVER (bar ORDER BY received_at DESC NULLS LAST, version_id DESC) = 1
)"""

DISTINCT_REQUESTS = (
    f"requests AS {validate_requests_sql('(SELECT DISTINCT * FROM predict_requests)')}"
)
ACCEPTED_REQUESTS = (
    f"{DISTINCT_REQUESTS}, accepted AS (SELECT * FROM requests WHERE status = 'ok')"
)

TEST_CALLS = f"""calls AS (
    SELECT call_id, run_id, sent_at,
        vol_moving_avg::DOUBLE AS vol_moving_avg, adj_close_rolling_med::DOUBLE AS adj_close_rolling_med,
        {parse_float_sql("vol_prediction")} AS body_value,
        CASE WHEN isfinite(body_value) THEN body_value END AS answer,
        {nan_to_null_sql("duration_s")} AS duration_s
    FROM probe_log
)"""
