"""Feature distributions and drift between requests and the training data."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.quantiles import compute_exact_quantiles
from marketbars.storage import materialize

# Lower bound on a bin's share of rows, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


def approx_bin_boundaries(
    df: DataFrame, columns: Sequence[str], num_bins: int = 32, accuracy: int = 5_000
) -> DataFrame:
    """Compute approximate quantile bin boundaries, with a relative rank error of at most 1 / ``accuracy``."""
    quantiles = [i / num_bins for i in range(1, num_bins)]
    percentile_cols = [
        F.percentile_approx(name, quantiles, accuracy).alias(name) for name in columns
    ]
    return (
        df.agg(F.count("*").alias("row_count"), *percentile_cols)
        .unpivot("row_count", list(columns), "column_name", "boundaries")
        .select(
            "column_name",
            "row_count",
            F.posexplode("boundaries").alias("place", "boundary"),
        )
        .select(
            "column_name", (F.col("place") + 1).alias("cut_no"), "row_count", "boundary"
        )
    )


def compute_daily_drift(
    train_df: DataFrame, valid_requests: DataFrame, feature: str, num_bins: int = 10
) -> DataFrame:
    """Compute the daily population stability index (``psi``) of a feature in requests versus the training data.

    Bin edges are exact quantiles of the training data. If it is empty, ``psi`` is null.
    """
    dated_requests = valid_requests.withColumn(
        "request_date", F.col("received_at").cast("date")
    )
    request_count = F.count("*")
    edges, train_shares = _compute_quantile_bins(train_df, feature, num_bins)
    if not edges:
        return dated_requests.groupBy("request_date").agg(
            request_count.alias("requests"), F.lit(None).cast("double").alias("psi")
        )

    def compute_bin_psi(bin_no: int) -> Column:
        actual_share = F.greatest(
            F.count_if(F.col("bin_no") == bin_no) / request_count, F.lit(MIN_BIN_SHARE)
        )
        expected_share = max(train_shares[bin_no], MIN_BIN_SHARE)
        return (actual_share - expected_share) * F.log(actual_share / expected_share)

    return (
        dated_requests.withColumn(
            "bin_no", sum((F.col(feature) > edge).cast("int") for edge in edges)
        )
        .groupBy("request_date")
        .agg(
            request_count.alias("requests"),
            sum(map(compute_bin_psi, range(num_bins))).alias("psi"),
        )
    )


def _compute_quantile_bins(
    df: DataFrame, column: str, num_bins: int
) -> tuple[list[float], list[float]]:
    """Return the interior bin edges and each bin's share of the rows. Upper edges are inclusive."""
    values_df = materialize(df.select(column), "feature-values").withColumn(
        "feature", F.lit(column)
    )
    quantiles = {f"edge_{i}": Fraction(i, num_bins) for i in range(1, num_bins)}
    edges = sorted(
        compute_exact_quantiles(values_df, "feature", column, quantiles).collect(),
        key=lambda edge: edge.value,
    )
    cumulative_shares = [
        0.0,
        *(edge.at_or_below / edge.value_count for edge in edges),
        1.0,
    ]
    return [edge.value for edge in edges], [
        upper - lower for lower, upper in pairwise(cumulative_shares)
    ]
