"""Splitting series into blocks affects partitioning only, never the results."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketbars.operators import series as series_module
from marketbars.operators.quantiles import compute_exact_quantiles
from marketbars.operators.series import BLOCK_ROWS_CONF, Series
from marketbars.session import create_small_dataframe
from tests.comparison import assert_same_table


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 300 + [None] * 90 + ["warm"] * 25 + list("abcdefg")
    values = [
        (key, rng.randrange(4), n, rng.choice([None] * 20 + [n]))
        for n, key in enumerate(keys)
    ]
    return create_small_dataframe(
        spark, values, "key string, day int, id int, amount int"
    ).repartition(5)


def apply_series_operations(series: Series):
    def add_lag_and_lead(df, window):
        return df.withColumns(
            {
                "back": F.lag("id", 12).over(window),
                "ahead": F.lead("id", 7).over(window),
            }
        )

    return (
        series.with_window(add_lag_and_lead, preceding=12, following=7)
        .with_running_sum("so_far", F.col("id"))
        .fill_forward("amount")
        .with_totals("whole", {"size": F.count("*"), "highest": F.max("id")})
        .rows.select("key", "id", "back", "ahead", "so_far", "amount", "whole.*")
        .toArrow()
    )


@pytest.mark.parametrize("block_rows", [1, 5, 40, 120])
def test_results_are_independent_of_block_size(rows, configure, block_rows):
    configure(BLOCK_ROWS_CONF, block_rows)
    blocked_series = Series.of(rows, ["key"], ["day", "id"])
    assert blocked_series.is_cut
    assert_same_table(
        apply_series_operations(blocked_series),
        apply_series_operations(Series.uncut(rows, ["key"], ["day", "id"])),
    )


def test_block_boundaries_from_another_dataframe_do_not_change_results(rows, configure):
    configure(BLOCK_ROWS_CONF, 10)
    subset_df = rows.where(F.col("day") == 2)
    blocked_series = Series.of(subset_df, ["key"], ["day", "id"], sized_like=rows)
    assert_same_table(
        apply_series_operations(blocked_series),
        apply_series_operations(Series.uncut(subset_df, ["key"], ["day", "id"])),
    )


def test_short_series_are_not_split(rows):
    assert not Series.of(rows, ["key"], ["day", "id"]).is_cut


def test_skewed_key_on_single_day_is_split_by_default(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(900_000).select(
        "id", key.alias("key"), F.lit(0).alias("day")
    )
    series = Series.of(skewed_df, ["key"], ["day", "id"])
    assert (
        series.blocked.groupBy(*series.block_key).count().agg(F.max("count")).first()[0]
        < 100_000
    )


def test_block_count_is_bounded(rows, configure, monkeypatch):
    configure(BLOCK_ROWS_CONF, 1)
    monkeypatch.setattr(series_module, "MAX_BLOCKS", 10)
    series = Series.of(rows, ["key"], ["day", "id"])
    assert series.blocked.select(series.block_no).distinct().count() <= 11


@pytest.mark.usefixtures("small_blocks")
def test_exact_quantiles_use_ceiling_rank(spark):
    values = [("many", float(n // 2)) for n in range(201)] + [
        ("one", 4.0),
        ("one", None),
    ]
    probabilities = {"median": Fraction(1, 2), "top": Fraction(95, 100)}
    quantiles_df = compute_exact_quantiles(
        create_small_dataframe(spark, values, "key string, amount double"),
        "key",
        "amount",
        probabilities,
    )
    assert sorted(quantiles_df.collect()) == [
        ("many", "median", 50.0, 102, 201),
        ("many", "top", 95.0, 192, 201),
        ("one", "median", 4.0, 1, 1),
        ("one", "top", 4.0, 1, 1),
    ]


def test_partition_count_exceeds_session_default_for_large_tables(
    rows, configure, monkeypatch
):
    def count_partitions() -> int:
        return (
            Series.of(rows, ["key"], ["day", "id"]).padded()[0].rdd.getNumPartitions()
        )

    configure(BLOCK_ROWS_CONF, 20)
    assert count_partitions() == 8
    monkeypatch.setattr(series_module, "MAX_BLOCK_ROWS", 20)
    assert (rows.count(), count_partitions()) == (422, 22)
