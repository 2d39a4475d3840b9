"""DuckDB reference SQL for the model evaluation queries."""

from marketbars.queries.inputs_sql import (
    FEATURES,
    IS_IN_LEAF,
    LEAVES,
    TRAINING_BARS,
    match_leaves_sql,
    with_prediction_sql,
)

_ERROR_METRICS = "avg(abs(volume - vol_prediction)) AS mae, avg((volume - vol_prediction) ** 2) AS mse"

ERRORS_BY_PREDICTOR = f"""
WITH {TRAINING_BARS}, {LEAVES}, predictions AS (
    SELECT model_name AS predictor, bar_id, volume, avg(node_value) AS vol_prediction
    FROM training JOIN leaves ON {IS_IN_LEAF} GROUP BY ALL
    UNION ALL
    SELECT 'moving_average', bar_id, volume, vol_moving_avg FROM training
), predictors AS (SELECT model_name AS predictor FROM forest_trees UNION SELECT 'moving_average')
SELECT predictor, count(bar_id) AS row_count, {_ERROR_METRICS}
FROM predictors LEFT JOIN predictions USING (predictor) GROUP BY predictor
"""

ERRORS_BY_SEGMENT = f"""
WITH {TRAINING_BARS}, {LEAVES}, predictions AS (
    SELECT *, asset_class AS class_name, left(trade_date::VARCHAR, 4) AS year_text FROM {with_prediction_sql("training")}
)
SELECT coalesce(class_name, 'all') AS asset_class, coalesce(year_text, 'all') AS trade_year,
    count(*) AS row_count, avg(volume) AS mean_volume, avg(vol_prediction) AS mean_prediction, {_ERROR_METRICS}
FROM predictions GROUP BY CUBE (class_name, year_text) HAVING row_count > 0
"""

MODELS_BY_SYMBOL = f"""
WITH {TRAINING_BARS}, {LEAVES}, once_scored AS {with_prediction_sql("training", column="served")}
SELECT symbol, count(*) AS row_count, avg(abs(volume - served)) AS served_mae,
    avg(abs(volume - candidate)) AS candidate_mae,
    count(*) FILTER (abs(volume - candidate) < abs(volume - served)) AS candidate_wins
FROM {with_prediction_sql("once_scored", "candidate", column="candidate")} GROUP BY symbol
"""

ERRORS_BY_TREE_COUNT = f"""
WITH {TRAINING_BARS}, {LEAVES}, running AS (
    SELECT {FEATURES}, tree_id, avg(node_value) OVER (PARTITION BY {FEATURES} ORDER BY tree_id) AS vol_prediction
    FROM {match_leaves_sql("training")}
), errors AS (SELECT tree_id, {_ERROR_METRICS} FROM training JOIN running USING ({FEATURES}) GROUP BY tree_id)
SELECT (row_number() OVER (ORDER BY tree_id))::INTEGER AS tree_count, mae, mse
FROM forest_trees LEFT JOIN errors USING (tree_id) WHERE model_name = 'served'
"""

PARTIAL_DEPENDENCE_CURVES = f"""
WITH {TRAINING_BARS}, {LEAVES}, grid AS (
    SELECT 'vol_moving_avg' AS feature_name, unnest([1e3, 1e4, 1e5, 1e6, 1e7, 1e8, 1e9]) AS grid_value
    UNION ALL
    SELECT 'adj_close_rolling_med', unnest([1, 3, 10, 30, 100, 300, 1000])
), served AS (SELECT * FROM leaves WHERE model_name = 'served'), weighted AS (
    SELECT 'vol_moving_avg' AS varied, volume_above AS above, volume_up_to AS up_to, node_value, count(*) AS n
    FROM served JOIN training ON adj_close_rolling_med > price_above AND adj_close_rolling_med <= price_up_to
    GROUP BY ALL
    UNION ALL
    SELECT 'adj_close_rolling_med', price_above, price_up_to, node_value, count(*)
    FROM served JOIN training ON vol_moving_avg > volume_above AND vol_moving_avg <= volume_up_to
    GROUP BY ALL
)
SELECT feature_name, grid_value, sum(node_value * n) / sum(n) AS mean_prediction
FROM grid LEFT JOIN weighted ON varied = feature_name AND grid_value > above AND grid_value <= up_to
GROUP BY ALL
"""
