"""DuckDB reference SQL for the monitoring queries."""

from marketbars.queries.inputs_sql import (
    ACCEPTED_REQUESTS,
    FEATURES,
    LEAVES,
    TEST_CALLS,
    TRAINING_BARS,
    nan_to_null_sql,
    with_prediction_sql,
)

_CALL_STATISTICS = """count(*) AS calls, count(answer) AS answered, count(duration_s) AS timed,
    avg(duration_s) AS mean_s, min(duration_s) AS min_s,
    list(duration_s ORDER BY duration_s NULLS LAST)[(timed + 1) // 2] AS median_s,
    list(duration_s ORDER BY duration_s NULLS LAST)[(95 * timed + 99) // 100] AS p95_s,
    max(duration_s) AS max_s"""

CALL_SUMMARY = f"""
WITH {TEST_CALLS}
SELECT sent_at::DATE::VARCHAR AS period, {_CALL_STATISTICS} FROM calls GROUP BY period
UNION ALL
SELECT 'all', {_CALL_STATISTICS} FROM calls
"""

EXPORTED_CALLS = f"""
SELECT call_id, {FEATURES}, nullif(vol_prediction, '') AS vol_prediction,
    {nan_to_null_sql("duration_s")} AS duration_s
FROM probe_log
"""

PREDICTION_CHANGES_BY_RUN = f"""
WITH {TEST_CALLS}, {LEAVES}, changes AS (SELECT *, abs(vol_prediction - answer) AS change FROM {with_prediction_sql("calls")})
SELECT run_id, count(*) AS calls, count(answer) AS comparable,
    count(*) FILTER (change > abs(answer) / 10) AS moved, avg(change) AS mean_change, max(change) AS max_change
FROM changes GROUP BY run_id
"""

FREQUENT_PAIRS = f"""
WITH {ACCEPTED_REQUESTS}
SELECT {FEATURES}, count(*) AS estimated_count
FROM accepted GROUP BY ALL HAVING 200 * count(*) >= (SELECT count(*) FROM accepted)
"""

DAILY_DRIFT = f"""
WITH {TRAINING_BARS}, {ACCEPTED_REQUESTS}, edges AS (
    SELECT unnest([ascending[(tenth * len(ascending) + 9) // 10] FOR tenth IN range(1, 10)]) AS edge
    FROM (SELECT list(vol_moving_avg ORDER BY vol_moving_avg) AS ascending FROM training)
), trained AS (
    SELECT (SELECT count(*) FROM edges WHERE edge < vol_moving_avg) AS trained_bin FROM training
), asked AS (
    SELECT received_at::DATE AS request_date, (SELECT count(*) FROM edges WHERE edge < vol_moving_avg) AS asked_bin
    FROM accepted
), trained_shares AS (
    SELECT bin_no, greatest(avg((trained_bin = bin_no)::INTEGER), 0.0001) AS q
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM trained) GROUP BY bin_no
), asked_shares AS (
    SELECT request_date, bin_no, count(*) AS day_requests, greatest(avg((asked_bin = bin_no)::INTEGER), 0.0001) AS p
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM asked) GROUP BY request_date, bin_no
)
SELECT request_date, day_requests AS requests, sum((p - q) * ln(p / q)) AS psi
FROM asked_shares LEFT JOIN trained_shares USING (bin_no) GROUP BY ALL
"""
