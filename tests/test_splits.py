import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketbars.operators.splits import is_test, split_by_chance, split_exactly
from marketbars.queries import steps


def collect_holdout_ids(split_df) -> set[int]:
    return {row[0] for row in split_df.where(is_test()).collect()}


@pytest.mark.parametrize(
    ("size", "held_out"), [(0, 0), (1, 1), (11, 3), (100_003, 20_001)]
)
def test_default_holdout_size_is_20_percent_rounded_up(spark, size, held_out):
    assert split_exactly(spark.range(size), ["id"]).where(is_test()).count() == held_out


@pytest.mark.parametrize("share", [Fraction(0), Fraction(1)])
def test_holdout_fraction_can_be_zero_or_one(spark, share):
    assert (
        split_exactly(spark.range(50), ["id"], share).where(is_test()).count()
        == 50 * share
    )


@pytest.mark.parametrize("split", [split_exactly, split_by_chance])
def test_split_depends_on_seed_not_partitioning_or_row_order(spark, split):
    holdout_ids = collect_holdout_ids(split(spark.range(10_000), ["id"]))
    assert (
        collect_holdout_ids(split(spark.range(9_999, -1, -1, 3), ["id"])) == holdout_ids
    )
    assert (
        len(
            collect_holdout_ids(split(spark.range(10_000), ["id"], seed=1))
            & holdout_ids
        )
        < 500
    )
    assert all(
        abs(sum(row_id // 1000 == decile for row_id in holdout_ids) - 200) < 60
        for decile in range(10)
    )


def test_duplicate_keys_require_tie_breaker(spark):
    duplicates_df = spark.range(1000).withColumn("content", F.lit("same"))
    assert (
        split_exactly(duplicates_df, ["content"], tie_breaker=["id"])
        .where(is_test())
        .count()
        == 200
    )
    with pytest.raises(ValueError, match="differ"):
        split_exactly(duplicates_df, ["content"])
