"""Rolling maximum drawdown, computed in pandas over a fixed lookback window."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marketbars.operators.per_symbol import apply_to_symbols
from marketbars.schema import WINDOW_BARS


def compute_rolling_drawdowns(
    bars: DataFrame, window_size: int = WINDOW_BARS
) -> DataFrame:
    """Compute the mean volume and maximum absolute ``adj_close`` drawdown over the trailing ``window_size`` bars.

    Each metric is null if the window is incomplete or any of its input values is missing.
    """

    def compute_metrics(pdf: pd.DataFrame) -> pd.DataFrame:
        row_count = len(pdf)
        volumes, prices = (
            np.append(np.full(window_size - 1, np.nan), pdf[name])
            for name in ("volume", "adj_close")
        )
        volume_sum = np.zeros(row_count)
        max_drawdown = np.zeros(row_count)
        peak = prices[:row_count]
        for offset in range(window_size):
            volume_sum += volumes[offset : offset + row_count]
            peak = np.maximum(peak, prices[offset : offset + row_count])
            max_drawdown = np.maximum(
                max_drawdown, peak - prices[offset : offset + row_count]
            )
        return pdf[["bar_id", "symbol"]].assign(
            vol_moving_avg=volume_sum / window_size, max_drawdown=max_drawdown
        )

    schema = "bar_id bigint, symbol string, vol_moving_avg double, max_drawdown double"
    columns = ["bar_id", "symbol", "volume", "adj_close"]
    return apply_to_symbols(
        bars, compute_metrics, schema, columns=columns, preceding=window_size - 1
    )
