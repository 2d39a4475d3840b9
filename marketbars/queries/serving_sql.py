"""DuckDB reference SQL for the serving queries."""

from marketbars.queries.features_sql import END_OF_DAY_FEATURES
from marketbars.queries.inputs_sql import (
    ACCEPTED_REQUESTS,
    BARS,
    FEATURES,
    LATEST_BARS,
    LEAVES,
    SERIES_ORDER,
    TEST_CALLS,
    match_leaves_sql,
    with_prediction_sql,
    normalize_types_sql,
    validate_requests_sql,
)

SCORED_PAIRS = f"WITH {TEST_CALLS}, {LEAVES} SELECT call_id, {FEATURES}, vol_prediction FROM {with_prediction_sql('calls')}"

SCORED_REQUESTS = f"""
WITH requests AS {validate_requests_sql("predict_requests")}, {LEAVES}
SELECT request_id, status, {FEATURES}, vol_prediction FROM {with_prediction_sql("requests")}
"""


def _url_decode_sql(expr: str) -> str:
    """URL-decode ASCII escapes only. Other escapes cannot occur in a known parameter name or a number."""
    return f"""coalesce(array_to_string([
        if(length(token) = 3, chr(try_cast('0x' || token[2:] AS INTEGER)), replace(token, '+', ' '))
        FOR token IN regexp_extract_all({expr}, '(?s)%[0-7][0-9A-Fa-f]|.')
    ], ''), '')"""


SCORED_HTTP_CALLS = f"""
WITH pieces AS (
    SELECT line_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT line_id, string_split(regexp_extract(url, '(?s)[?](.*)', 1), '&') AS parts FROM access_log)
), arguments AS (
    SELECT line_id, place, {_url_decode_sql("split_part(piece, '=', 1)")} AS name,
        {_url_decode_sql("regexp_extract(piece, '(?s)=(.*)', 1)")} AS given
    FROM pieces
), texts AS (
    SELECT line_id, arg_min(given, place) FILTER (name = 'vol_moving_avg') AS vol_moving_avg,
        arg_min(given, place) FILTER (name = 'adj_close_rolling_med') AS adj_close_rolling_med
    FROM arguments GROUP BY line_id
), requests AS {validate_requests_sql("texts")}, {LEAVES}, routed AS (
    SELECT line_id, vol_prediction,
        CASE
            WHEN split_part(url, '?', 1) <> '/predict' THEN 'not_found'
            WHEN http_method NOT IN ('GET', 'HEAD') THEN 'bad_method'
            ELSE status
        END AS status
    FROM access_log JOIN {with_prediction_sql("requests")} USING (line_id)
)
SELECT line_id, status, if(status = 'ok', vol_prediction, NULL) AS vol_prediction FROM routed
"""

PREDICTION_SPREAD = f"""
WITH {ACCEPTED_REQUESTS}, {LEAVES}, spreads AS (
    SELECT {FEATURES}, avg(node_value) AS vol_prediction, stddev_pop(node_value) AS tree_stddev,
        list(node_value ORDER BY node_value)[(5 * count(*) + 99) // 100] AS low_value,
        list(node_value ORDER BY node_value)[(95 * count(*) + 99) // 100] AS high_value
    FROM {match_leaves_sql("accepted")} GROUP BY {FEATURES}
)
SELECT request_id, vol_prediction, tree_stddev, low_value, high_value
FROM accepted JOIN spreads USING ({FEATURES})
"""

FEATURE_CONTRIBUTIONS = f"""
WITH {ACCEPTED_REQUESTS}, {LEAVES}
SELECT request_id,
    (SELECT avg(nodes[1].node_value) FROM forest_trees WHERE model_name = 'served') AS base_value,
    avg(volume_credit) AS volume_effect, avg(price_credit) AS price_effect, avg(node_value) AS vol_prediction
FROM accepted JOIN {match_leaves_sql("accepted")} USING ({FEATURES}) GROUP BY request_id
"""

LATEST_FORECASTS = (
    f"WITH {LATEST_BARS}, {LEAVES} SELECT * FROM {with_prediction_sql('latest')}"
)


def _forecast_step_sql(step_no: int) -> str:
    return f"""means_{step_no} AS (
    SELECT *, {step_no} AS step_no, list_avg(volumes) AS vol_moving_avg, list_avg(prices) AS adj_close_rolling_med
    FROM windows_{step_no}
), step_{step_no} AS {with_prediction_sql(f"means_{step_no}")}, windows_{step_no + 1} AS (
    SELECT symbol, volumes[2:] || [vol_prediction] AS volumes, prices[2:] || [prices[-1]] AS prices
    FROM step_{step_no}
)"""


FIVE_STEP_FORECASTS = f"""
WITH {BARS}, {LEAVES}, windows_1 AS (
    SELECT symbol, list(volume ORDER BY {SERIES_ORDER})[-30:] AS volumes,
        list(adj_close ORDER BY {SERIES_ORDER})[-30:] AS prices
    FROM bars GROUP BY symbol HAVING list_count(volumes) = 30 AND list_count(prices) = 30
), {", ".join(_forecast_step_sql(step_no) for step_no in range(1, 6))}
SELECT symbol, step_no, {FEATURES}, vol_prediction
FROM ({" UNION ALL ".join(f"FROM step_{step_no}" for step_no in range(1, 6))})
"""

SCORED_UPDATES = f"""
WITH {END_OF_DAY_FEATURES}, {LEAVES}, updates AS (
    SELECT DISTINCT * FROM {normalize_types_sql("bar_updates")} WHERE trade_date IS NOT NULL
), matched AS (
    SELECT update_id, updates.symbol, volume, feature_date, {FEATURES}
    FROM updates ASOF LEFT JOIN closing ON updates.symbol = closing.symbol AND trade_date > feature_date
)
SELECT * FROM {with_prediction_sql("matched")}
"""
