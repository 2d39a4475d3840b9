"""Generate probe requests for the prediction service and summarize the request log."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.values import is_finite, nan_to_null, parse_float
from marketbars.operators.quantiles import compute_exact_quantiles
from marketbars.schema import SEED
from marketbars.session import create_small_dataframe

# Inclusive integer range for each probe argument.
PROBE_RANGES = {
    "vol_moving_avg": (0, 2326635323),
    "adj_close_rolling_med": (-100000, 100000),
}
DURATION_QUANTILES = {"median_s": Fraction(1, 2), "p95_s": Fraction(95, 100)}
LATENCY_PERCENTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}

# The quantile sketch has a relative rank error of at most 1 / accuracy.
SKETCH_ACCURACY = 10_000


def generate_random_pairs(
    spark: SparkSession, count: int, seed: int = SEED
) -> DataFrame:
    """Generate ``count`` uniformly distributed argument pairs, each determined by its ``draw_no`` and the seed."""

    def sample_uniform(name: str, low: int, high: int) -> Column:
        row_hash = F.xxhash64(F.lit(seed), F.lit(name), "id")
        return (low + F.pmod(row_hash, F.lit(high - low + 1))).alias(name)

    arguments = [
        sample_uniform(name, low, high) for name, (low, high) in PROBE_RANGES.items()
    ]
    return spark.range(1, count + 1).select(F.col("id").alias("draw_no"), *arguments)


def parse_log(log: DataFrame) -> DataFrame:
    """Replace the response body with its parsed ``answer``, which is null unless it is a finite number."""
    parsed = log.withColumn("answer", parse_float(F.col("vol_prediction"))).drop(
        "vol_prediction"
    )
    prediction = F.col("answer")
    return parsed.withColumns(
        {
            "answer": F.when(is_finite(prediction), prediction),
            "duration_s": nan_to_null(F.col("duration_s")),
        }
    )


def summarize_log(log: DataFrame) -> DataFrame:
    """Compute request counts and exact latency statistics per day and overall (period ``all``)."""
    periods = F.array(F.col("sent_at").cast("date").cast("string"), F.lit("all"))
    calls = parse_log(log).select(
        F.explode(periods).alias("period"), "sent_at", "answer", "duration_s"
    )
    empty_log_placeholder = create_small_dataframe(
        log.sparkSession, [("all",)], "period string"
    )
    totals = (
        calls.unionByName(empty_log_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.count("sent_at").alias("calls"),
            F.count("answer").alias("answered"),
            F.count("duration_s").alias("timed"),
            F.avg("duration_s").alias("mean_s"),
            F.min("duration_s").alias("min_s"),
            F.max("duration_s").alias("max_s"),
        )
    )
    quantiles = (
        compute_exact_quantiles(calls, "period", "duration_s", DURATION_QUANTILES)
        .groupBy("period")
        .agg(
            *(
                F.max(F.when(F.col("quantile") == name, F.col("value"))).alias(name)
                for name in DURATION_QUANTILES
            )
        )
    )
    return totals.join(quantiles, "period", "left").select(
        "period",
        "calls",
        "answered",
        "timed",
        "mean_s",
        "min_s",
        *DURATION_QUANTILES,
        "max_s",
    )


def compute_hourly_latency(log: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles for each hour of the day in one pass over the log."""
    approx_percentiles = F.percentile_approx(
        "duration_s", list(LATENCY_PERCENTILES.values()), SKETCH_ACCURACY
    )
    percentile_cols = [
        F.col("percentiles")[index].alias(name)
        for index, name in enumerate(LATENCY_PERCENTILES)
    ]
    return (
        parse_log(log)
        .where(F.col("duration_s").isNotNull())
        .groupBy(F.hour("sent_at").alias("hour_of_day"))
        .agg(F.count("*").alias("timed"), approx_percentiles.alias("percentiles"))
        .select("hour_of_day", "timed", *percentile_cols)
    )
