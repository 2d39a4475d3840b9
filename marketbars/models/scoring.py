"""Score batch and streaming DataFrames with a forest.

Scoring maps over Arrow batches without a shuffle, and only the two features are sent to Python. As a
SQL expression, a forest with thousands of splits would be too large for the JVM to compile.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.models.forest import Forest
from marketbars.operators.cleaning import all_present
from marketbars.operators.requests import validate_requests
from marketbars.schema import FEATURE_SOURCES, FEATURES, WINDOW_BARS


def as_numpy(numbers: pa.Array) -> np.ndarray:
    """Convert an Arrow double array to NumPy, mapping nulls to NaN."""
    return numbers.to_numpy(zero_copy_only=False)


def prediction(forest: Forest, feature_cols: Sequence[str] = FEATURES) -> Column:
    """Return the volume predicted from mean volume and mean price, or null if either is missing."""

    @F.arrow_udf("double")
    def predict_volume(volume_means: pa.Array, price_means: pa.Array) -> pa.Array:
        volume = as_numpy(volume_means)
        price = as_numpy(price_means)
        return pa.array(
            forest.predict(volume, price), mask=np.isnan(volume) | np.isnan(price)
        )

    return predict_volume(*(F.col(name).cast("double") for name in feature_cols))


def pair_statistics(
    stats_fn: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    field_names: Sequence[str],
) -> Column:
    """Apply ``stats_fn`` to the two features and return a struct of doubles. Neither feature may be missing."""

    @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
    def compute_statistics(volume_means: pa.Array, price_means: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            stats_fn(as_numpy(volume_means), as_numpy(price_means)), field_names
        )

    return compute_statistics(*FEATURES)


def with_prediction(df: DataFrame, forest: Forest) -> DataFrame:
    return df.withColumn("vol_prediction", prediction(forest))


def with_model_prediction(
    df: DataFrame, model: PipelineModel, output_col: str
) -> DataFrame:
    """Add the prediction of any saved MLlib model as ``output_col``, null where a feature is missing.

    MLlib rejects nulls, so missing features are filled with zero and those predictions are discarded.
    """
    input_df = df.withColumn("given", F.struct(*FEATURES)).withColumn(
        "scorable", all_present(*FEATURES)
    )
    scored_df = model.transform(input_df.fillna(0.0, subset=list(FEATURES)))
    restored_df = scored_df.withColumns(
        {feature: F.col("given")[feature] for feature in FEATURES}
    )
    return restored_df.select(
        *df.columns, F.when(F.col("scorable"), F.col("prediction")).alias(output_col)
    )


def score_requests(requests: DataFrame, forest: Forest) -> DataFrame:
    """Add a validation ``status`` to each request, and a ``vol_prediction`` where the status is ``ok``."""
    return with_prediction(validate_requests(requests), forest)


def forecast_recursively(
    windows: DataFrame, forest: Forest, horizon: int = 5
) -> DataFrame:
    """Forecast ``horizon`` steps from each symbol's latest window, returning one row per ``step_no``.

    Each step drops the oldest bar and appends one with the predicted volume and the last observed
    price. Symbols missing either feature are skipped.
    """
    fields = (*FEATURES, "vol_prediction")

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: double' for name in fields)}>>")
    def roll_forward(volume_lists: pa.Array, price_lists: pa.Array) -> pa.Array:
        volumes, prices = (
            as_numpy(lists.flatten()).reshape(-1, WINDOW_BARS)
            for lists in (volume_lists, price_lists)
        )
        results = np.empty((len(fields), len(volumes), horizon))
        for step in range(horizon):
            means = volumes.mean(axis=1), prices.mean(axis=1)
            predictions = forest.predict(*means)
            results[:, :, step] = *means, predictions
            volumes = np.column_stack([volumes[:, 1:], predictions])
            prices = np.column_stack([prices[:, 1:], prices[:, -1]])
        flat_results = pa.StructArray.from_arrays(
            [values.ravel() for values in results], fields
        )
        return pa.ListArray.from_arrays(
            np.arange(len(volumes) + 1) * horizon, flat_results
        )

    forecasts = roll_forward(
        *(F.col("window")[source] for source in FEATURE_SOURCES.values())
    )
    return (
        windows.dropna(subset=list(FEATURES))
        .select("symbol", F.posexplode(forecasts).alias("place", "step"))
        .select("symbol", (F.col("place") + 1).alias("step_no"), "step.*")
    )
