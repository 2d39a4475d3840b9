"""Top-N selection for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, with their 1-based rank in ``place``.

    Spark applies the ``row_number`` limit within each input partition before the shuffle, so a hot
    key sends at most ``n`` rows per partition to its task.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def last_n_per_group(
    df: DataFrame, key: Sequence[str], order: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last ``n`` rows of each group when sorted ascending by ``order``, nulls first."""
    return top_n_per_group(df, key, [F.desc(name) for name in order], n).drop("place")
