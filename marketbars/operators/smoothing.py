"""Exponentially weighted mean (EWM) of volume, computed per symbol.

The mean depends on every earlier bar, so it cannot be expressed as a window frame. The recurrence is linear,
though: a block of bars maps an incoming mean ``e`` to ``end + decay * (e - first)``, where ``end`` is the
block's final mean when initialized with its ``first`` volume. Later blocks need only this summary.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marketbars.operators.per_symbol import CarryState, apply_to_symbols
from marketbars.schema import WINDOW_BARS


def compute_volume_ewm(bars: DataFrame, span: int = WINDOW_BARS) -> DataFrame:
    """Return each bar's ``bar_no`` within its symbol and the ``volume_ewm`` up to and including that bar.

    The smoothing factor is 2 / (span + 1). A missing volume leaves the mean unchanged.
    """
    alpha = 2 / (span + 1)

    def compute_ewm(volumes: pd.Series, initial_mean: float) -> np.ndarray:
        seeded_volumes = pd.Series(np.append(initial_mean, volumes))
        return (
            seeded_volumes.ewm(alpha=alpha, adjust=False, ignore_na=True)
            .mean()
            .to_numpy()[1:]
        )

    def process_block(pdf: pd.DataFrame, earlier: dict | None = None) -> pd.DataFrame:
        bar_offset, initial_mean = (
            (earlier["bars"], earlier["end"]) if earlier else (0, np.nan)
        )
        return pd.DataFrame(
            {
                "bar_id": pdf["bar_id"],
                "symbol": pdf["symbol"],
                "bar_no": bar_offset + 1 + np.arange(len(pdf)),
                "volume_ewm": compute_ewm(pdf["volume"], initial_mean),
            }
        )

    def summarize_block(pdf: pd.DataFrame) -> dict:
        volumes = pdf["volume"].dropna()
        return {
            "bars": len(pdf),
            "first": volumes.iloc[0] if len(volumes) else np.nan,
            "end": compute_ewm(pdf["volume"], np.nan)[-1],
            "decay": (1 - alpha) ** len(volumes),
        }

    return apply_to_symbols(
        bars,
        process_block,
        "bar_id bigint, symbol string, bar_no bigint, volume_ewm double",
        columns=["bar_id", "symbol", "volume"],
        carry=CarryState(summarize_block, _merge_ewm_summaries),
    )


def _merge_ewm_summaries(earlier: dict, later: dict) -> dict:
    merged_count = {"bars": earlier["bars"] + later["bars"]}
    if np.isnan(later["end"]):
        return earlier | merged_count
    if np.isnan(earlier["end"]):
        return later | merged_count
    final_mean = later["end"] + later["decay"] * (earlier["end"] - later["first"])
    return (
        earlier
        | merged_count
        | {"end": final_mean, "decay": earlier["decay"] * later["decay"]}
    )
