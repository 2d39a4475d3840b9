"""DuckDB SQL equivalents of the deterministic training queries."""

from marketbars.queries.inputs_sql import IS_IN_LEAF, LEAVES, TRAINING_BARS

REFITTED_LEAVES = f"""
WITH {TRAINING_BARS}, {LEAVES}, served AS (SELECT * FROM leaves WHERE model_name = 'served'), reached AS (
    SELECT tree_id, node_no, count(*) AS reaching_rows, avg(volume) AS mean_volume
    FROM training JOIN served ON {IS_IN_LEAF} GROUP BY ALL
)
SELECT tree_id, node_no::INTEGER AS node_no, coalesce(reaching_rows, 0) AS row_count,
    coalesce(mean_volume, node_value) AS new_value
FROM served LEFT JOIN reached USING (tree_id, node_no)
"""

REGRESSIONS_PER_SYMBOL = f"""
WITH {TRAINING_BARS}, fitted AS (
    SELECT symbol, count(*) AS row_count, regr_slope(volume, vol_moving_avg) AS slope,
        regr_intercept(volume, vol_moving_avg) AS intercept
    FROM training GROUP BY symbol HAVING row_count >= 30 AND count(DISTINCT vol_moving_avg) > 1
)
SELECT fitted.*, avg(abs(volume - slope * vol_moving_avg - intercept)) AS mae
FROM fitted JOIN training USING (symbol) GROUP BY ALL
"""


def _build_tree_level_sql(depth: int) -> str:
    """Build the CTEs that select each node's best split at ``depth`` and assign its rows to child nodes."""
    return f"""splits_{depth} AS (
    SELECT node_no, feature_name, threshold
    FROM (
        SELECT node_no, feature_name, (feature_value + lead(feature_value) OVER ascending) / 2 AS threshold,
            sum(n) OVER ascending AS left_n, sum(n) OVER node - sum(n) OVER ascending AS right_n,
            sum(total) OVER ascending AS left_total,
            sum(total) OVER node - sum(total) OVER ascending AS right_total,
            if(right_n > 0, left_n * right_n * (left_total / left_n - right_total / right_n) ** 2, 0) AS gain
        FROM (
            SELECT node_no, feature_name, feature_value, count(*)::DOUBLE AS n, sum(volume) AS total
            FROM (
                UNPIVOT level_{depth} ON vol_moving_avg, adj_close_rolling_med
                INTO NAME feature_name VALUE feature_value
            )
            GROUP BY ALL
        )
        WINDOW node AS (PARTITION BY node_no, feature_name),
            ascending AS (PARTITION BY node_no, feature_name ORDER BY feature_value)
    )
    WHERE gain > 0
    QUALIFY gain >= max(gain) OVER (PARTITION BY node_no) * (1 - 1e-9)
), chosen_{depth} AS (
    SELECT * FROM splits_{depth}
    QUALIFY row_number() OVER (PARTITION BY node_no ORDER BY feature_name DESC, threshold) = 1
), level_{depth + 1} AS (
    SELECT
        2 * node_no
            + (if(feature_name = 'vol_moving_avg', vol_moving_avg, adj_close_rolling_med) > threshold)::INTEGER
            AS node_no,
        vol_moving_avg, adj_close_rolling_med, volume
    FROM level_{depth} JOIN chosen_{depth} USING (node_no)
)"""


EXACT_TREE = f"""
WITH {TRAINING_BARS}, level_0 AS (
    SELECT 1 AS node_no, round(vol_moving_avg, 6) AS vol_moving_avg,
        round(adj_close_rolling_med, 6) AS adj_close_rolling_med, volume
    FROM training
), {", ".join(_build_tree_level_sql(depth) for depth in range(6))}, sizes AS (
    SELECT node_no, count(*) AS row_count, avg(volume) AS mean_volume
    FROM ({" UNION ALL ".join(f"FROM level_{depth}" for depth in range(7))}) GROUP BY node_no
)
SELECT * FROM sizes
LEFT JOIN ({" UNION ALL ".join(f"FROM chosen_{depth}" for depth in range(6))}) USING (node_no)
"""
