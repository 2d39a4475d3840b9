"""Exact quantiles for groups of any size.

A large group is never fully sorted. It is range-partitioned into blocks, the rows in each block are
counted, and only blocks that contain a target rank are shuffled.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.series import Series


def compute_exact_quantiles(
    df: DataFrame, key_col: str, value_col: str, probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Compute nearest-rank quantiles of each group's non-null values, at rank ceil(probability * n).

    Return one row per group and named ``quantile``, with its ``value``, the number of values
    ``at_or_below`` it and the group's ``value_count``. ``df`` is scanned up to four times.
    """
    series = Series.of(df.select(key_col, value_col).dropna(), [key_col], [value_col])
    block_window = Window.partitionBy(*series.block_key)
    rank_cols = {
        "at_or_below": F.zeroifnull("values_before")
        + F.sum("count").over(block_window.orderBy(value_col)),
        "value_count": F.coalesce("value_count", F.sum("count").over(block_window)),
    }
    matched_quantiles = _match_quantile_ranks(probabilities)
    return (
        _select_quantile_candidates(series, probabilities)
        .groupBy(*series.block_key, "values_before", "value_count", value_col)
        .count()
        .withColumns(rank_cols)
        .where(F.coalesce(*matched_quantiles).isNotNull())
        .withColumn("quantile", F.explode(F.array_compact(F.array(*matched_quantiles))))
        .select(key_col, "quantile", F.col(value_col).alias("value"), *rank_cols)
    )


def _select_quantile_candidates(
    series: Series, probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Select rows that may hold a quantile. For split groups, add the group size and the block's row offset."""
    if not series.is_cut:
        return series.blocked.withColumns(
            dict.fromkeys(["values_before", "value_count"], F.lit(None).cast("bigint"))
        )
    group_window = Window.partitionBy(*series.key)
    candidate_blocks = (
        series.blocked.where(series.is_long)
        .groupBy(*series.block_key)
        .count()
        .withColumn(
            "at_or_below", F.sum("count").over(group_window.orderBy(series.block_no))
        )
        .withColumn("value_count", F.sum("count").over(group_window))
        .where(F.coalesce(*_match_quantile_ranks(probabilities)).isNotNull())
        .select(
            *series.block_key,
            (F.col("at_or_below") - F.col("count")).alias("values_before"),
            "value_count"
        )
    )
    joined = series.blocked.join(
        F.broadcast(candidate_blocks), list(series.block_key), "left"
    )
    return joined.where(F.col("value_count").isNotNull() | ~series.is_long)


def _match_quantile_ranks(probabilities: Mapping[str, Fraction]) -> list[Column]:
    """Return one column per quantile: its name if its rank is in ``(at_or_below - count, at_or_below]``, else null."""
    upper_rank = F.col("at_or_below")
    lower_rank = upper_rank - F.col("count")

    def contains_quantile(probability: Fraction) -> Column:
        scaled_rank = F.col("value_count") * probability.numerator
        return (lower_rank * probability.denominator < scaled_rank) & (
            scaled_rank <= upper_rank * probability.denominator
        )

    return [
        F.when(contains_quantile(probability), name)
        for name, probability in probabilities.items()
    ]
