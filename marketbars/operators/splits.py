"""Deterministic train/test splits and fold assignment.

Rows are assigned by a seeded hash of their ``identity`` columns. Unlike ``randomSplit``, this gives
the same split regardless of partitioning or task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.schema import SEED

TEST_SHARE = Fraction(1, 5)
_RADIX_BITS = 12


def seeded_hash(identity: Sequence[str], seed: int = SEED) -> Column:
    """Return a 64-bit hash that depends only on the seed and the ``identity`` columns."""
    return F.xxhash64(F.lit(seed), *identity)


def is_test() -> Column:
    return F.col("subset") == "test"


def with_subset(rows: DataFrame, is_holdout: Column) -> DataFrame:
    """Add ``subset``: ``test`` where ``is_holdout`` is true and ``train`` otherwise."""
    return rows.withColumn("subset", F.when(is_holdout, "test").otherwise("train"))


def split_by_chance(
    rows: DataFrame,
    identity: Sequence[str],
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``subset``, assigning each row to ``test`` with probability ``test_fraction`` and otherwise to ``train``."""
    hash_bucket = F.pmod(seeded_hash(identity, seed), F.lit(test_fraction.denominator))
    return with_subset(rows, hash_bucket < test_fraction.numerator)


def split_exactly(
    rows: DataFrame,
    identity: Sequence[str],
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
    tie_breaker: Sequence[str] = (),
) -> DataFrame:
    """Add ``subset``, assigning exactly ceil(test_fraction * n) rows to ``test`` and the rest to ``train``.

    The test rows are those with the smallest hashes. Radix selection finds the cutoff 12 bits at a
    time from counts alone, so the rows are never sorted or shuffled. This takes two scans for a million
    rows and about four for a trillion, so ``rows`` should be materialized. ``tie_breaker`` distinguishes
    rows with the same ``identity``.
    """
    hashes = [
        seeded_hash(columns, seed) for columns in (identity, tie_breaker) if columns
    ]
    digits = [
        F.shiftrightunsigned(hash_col, shift).bitwiseAND((1 << _RADIX_BITS) - 1)
        for hash_col in hashes
        for shift in range(0, 64, _RADIX_BITS)
    ]
    is_holdout = F.lit(False)
    is_unassigned = F.lit(True)
    remaining = None
    for digit in digits:
        counts = sorted(
            rows.where(is_unassigned).groupBy(digit.alias("digit")).count().collect()
        )
        if remaining is None:
            remaining = math.ceil(test_fraction * sum(count for _, count in counts))
        cutoff_digit, remaining = _find_cutoff_digit(counts, remaining)
        is_holdout |= is_unassigned & (digit < cutoff_digit)
        if remaining == 0:
            return with_subset(rows, is_holdout)
        is_unassigned &= digit == cutoff_digit
    raise ValueError(
        f"an exact split needs rows that differ in {[*identity, *tie_breaker]}"
    )


def _find_cutoff_digit(
    counts: Sequence[tuple[int, int]], remaining: int
) -> tuple[int, int]:
    """Return the first digit whose cumulative count exceeds ``remaining``, and how many of its rows are needed."""
    for digit, count in counts:
        if count > remaining:
            return digit, remaining
        remaining -= count
    return 1 << _RADIX_BITS, remaining


def with_folds(
    rows: DataFrame, identity: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column that assigns rows to folds of roughly equal size."""
    return rows.withColumn(
        "fold", F.pmod(seeded_hash(identity, seed), F.lit(num_folds)).cast("int")
    )
