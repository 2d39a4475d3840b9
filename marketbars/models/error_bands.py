"""Prediction intervals calibrated on historical residuals, grouped by the prediction's order of magnitude."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.models.forest import Forest
from marketbars.models.scoring import prediction
from marketbars.operators.quantiles import compute_exact_quantiles
from marketbars.schema import LABEL
from marketbars.storage import materialize


def calibrate_prediction_intervals(
    train_df: DataFrame, forest: Forest, coverage: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Compute the interval offsets that achieve the target ``coverage`` for each prediction ``size_class``.

    The latest calendar year is held out, and ``covered`` counts the holdout rows inside the interval. A class
    with no calibration rows has no interval. The offsets are exact quantiles of the residuals.
    """
    predicted = F.col("predicted")
    residual = F.col("residual")
    scored_df = train_df.withColumn("predicted", prediction(forest)).select(
        _magnitude_bucket(predicted).alias("size_class"),
        (F.col(LABEL) - predicted).alias("residual"),
        F.year("trade_date").alias("year"),
    )
    residuals_df = materialize(scored_df, "residuals")
    is_test = F.col("year") == residuals_df.agg(F.max("year")).first()[0]
    probabilities = {
        "low_offset": (1 - coverage) / 2,
        "high_offset": (1 + coverage) / 2,
    }
    quantiles_df = compute_exact_quantiles(
        residuals_df.where(~is_test), "size_class", "residual", probabilities
    )
    intervals_df = (
        quantiles_df.groupBy("size_class")
        .pivot("quantile", list(probabilities))
        .max("value")
    )
    covered_count = F.count_if(is_test & residual.between(*map(F.col, probabilities)))
    # Safe to broadcast: there is at most one interval per power of ten that a double can represent.
    return (
        residuals_df.join(F.broadcast(intervals_df), "size_class", "left")
        .groupBy("size_class")
        .agg(
            F.count_if(~is_test).alias("calibration_rows"),
            F.count_if(is_test).alias("test_rows"),
            *(F.max(name).alias(name) for name in probabilities),
            F.when(F.count("low_offset") > 0, covered_count).alias("covered"),
        )
    )


def _magnitude_bucket(value: Column) -> Column:
    """Return floor(log10(value)), or 0 below 10. Corrects for log10 rounding up just below a power of ten."""
    estimate = F.floor(F.log10(F.greatest(value, F.lit(1.0))))
    return (
        estimate - ((estimate > 0) & (value < F.pow(10, estimate))).cast("int")
    ).cast("int")
