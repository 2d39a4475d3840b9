"""Trained models have no fixed expected output, so these tests check holdout accuracy and invariants."""

import logging
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketbars.models.baselines import fit_poisson
from marketbars.models.exact_trees import fit_exact_forest, fit_exact_tree
from marketbars.models.training import (
    LIGHT_FOREST,
    SERVED_FOREST,
    TrainingError,
    repartition_deterministically,
)
from marketbars.operators.series import BLOCK_ROWS_CONF
from marketbars.operators.splits import is_test, split_exactly
from marketbars.plans.training import train_forest
from marketbars.session import create_small_dataframe

EXAMPLE_SCHEMA = (
    "id bigint, vol_moving_avg double, adj_close_rolling_med double, volume double"
)


def make_examples_df(spark, rows):
    return create_small_dataframe(
        spark,
        [(row_id, *map(float, row)) for row_id, row in enumerate(rows)],
        EXAMPLE_SCHEMA,
    )


@pytest.fixture(scope="module")
def steps_to_learn(spark):
    """Return a step-function dataset with eight feature combinations, each mapped to a distinct volume."""
    return make_examples_df(
        spark,
        [(n % 4, n // 4 % 2, 100 * (n % 4) + 10 * (n // 4 % 2)) for n in range(2000)],
    )


def test_forest_fits_step_function_without_test_set_leakage(steps_to_learn, tmp_path):
    split_df = split_exactly(steps_to_learn, ["id"]).withColumn(
        "true_volume", F.col("volume")
    )
    corrupted_df = split_df.withColumn(
        "volume", F.when(is_test(), 1e9).otherwise(F.col("volume"))
    )
    predictions_df = train_forest(corrupted_df, str(tmp_path / "model")).predictions()
    assert (
        predictions_df.agg(
            F.max(F.abs(F.col("prediction") - F.col("true_volume")))
        ).first()[0]
        < 1e-9
    )


def test_training_failure_is_logged_and_raised(steps_to_learn, tmp_path, caplog):
    with pytest.raises(TrainingError):
        train_forest(
            split_exactly(steps_to_learn.limit(0), ["id"]), str(tmp_path / "model")
        )
    assert "training failed" in caplog.text


def test_repartition_is_deterministic_preserves_rows_and_distributes_duplicates(spark):
    rows = [(n, n / 7, -n) for n in range(20_000)] + [(1, 1, 1)] * 10_000
    examples_df = make_examples_df(spark, rows)
    first_result, second_result = (
        repartition_deterministically(df)
        .withColumn("task", F.spark_partition_id())
        .collect()
        for df in (examples_df, examples_df.repartition(5))
    )
    assert first_result == second_result
    assert sorted(row[:3] for row in first_result) == sorted(rows)
    assert len({row.task for row in first_result if row.volume == 1}) > 1


@pytest.mark.parametrize(
    "settings", [SERVED_FOREST, LIGHT_FOREST], ids=["served", "light"]
)
def test_forest_rank_correlation_is_robust_to_volume_outliers(
    spark, tmp_path, settings
):
    rng = np.random.default_rng(4)
    avg_volume = np.concatenate(
        [rng.lognormal(11.5, 1.5, 20_000), 10 ** rng.uniform(7, 10, 40)]
    )
    price = rng.lognormal(3, 1, len(avg_volume))
    noise = rng.lognormal(0, 0.4, len(avg_volume))
    rows = np.column_stack([avg_volume, price, avg_volume * noise])
    rows[:3, 0] = 1e300
    run = train_forest(
        split_exactly(make_examples_df(spark, rows), ["id"]),
        str(tmp_path / "model"),
        settings,
    )
    test_pdf = run.predictions().where(is_test()).toArrow().to_pandas()
    assert test_pdf.volume.rank().corr(test_pdf.prediction.rank()) > 0.5


@pytest.mark.parametrize("size", [2, 5])
def test_forest_predictions_stay_within_label_range_on_tiny_dataset(
    spark, tmp_path, size
):
    split_df = split_exactly(
        make_examples_df(spark, [(n, n, 1000 + n) for n in range(size)]), ["id"]
    )
    predictions = (
        train_forest(split_df, str(tmp_path / "model")).predictions().collect()
    )
    assert all(1000 <= row.prediction < 1000 + size for row in predictions)


def test_exact_forest_resamples_empty_bootstrap_samples(spark):
    forest = fit_exact_forest(
        make_examples_df(spark, [(1, 1, 5), (2, 2, 7)]), ["id"], max_depth=1
    )
    assert len(forest.trees) == 100
    assert all(5 <= tree.node_value[0] <= 7 for tree in forest.trees)


def test_tied_splits_prefer_volume_feature_and_lower_threshold(spark):
    tree = fit_exact_tree(
        make_examples_df(spark, [(1, 1, 0), (2, 2, 10), (3, 3, 0)]), ["id"], max_depth=1
    )
    assert (tree[1].feature, tree[1].threshold, tree[2].weight, tree[3].mean) == (
        0,
        1.5,
        1,
        5.0,
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(n, -n, 0.1) for n in range(50)],
        [(1, 1, n) for n in range(50)],
        [(a, b, a ^ b) for a in (0, 1) for b in (0, 1)],
    ],
    ids=["equal volumes", "equal features", "equal means"],
)
def test_node_without_split_gain_is_leaf(spark, rows):
    tree = fit_exact_tree(make_examples_df(spark, rows), ["id"])
    assert (list(tree), tree[1].weight) == ([1], len(rows))


def test_exact_forest_is_independent_of_block_size(spark, configure):
    rng = np.random.default_rng(2)
    skewed_rows = [
        (0 if n % 3 else rng.random(), rng.random(), rng.integers(1000))
        for n in range(600)
    ]
    examples_df = make_examples_df(spark, skewed_rows)
    baseline_forest = fit_exact_forest(examples_df, ["id"], trees=5, max_depth=3)
    configure(BLOCK_ROWS_CONF, 70)
    blocked_forest = fit_exact_forest(
        examples_df.repartition(3), ["id"], trees=5, max_depth=3
    )
    assert (
        blocked_forest.to_table(spark).collect()
        == baseline_forest.to_table(spark).collect()
    )
    assert len({tree.node_value[0] for tree in baseline_forest.trees}) == 5


def test_poisson_fit_recovers_known_coefficients(spark):
    rows = [
        (v, p, math.exp(0.5) * (1 + v) ** 0.3 * (1 + p) ** -2)
        for v in (0, 9, 10**9)
        for p in (0, 2, 70)
    ]
    fit = fit_poisson(make_examples_df(spark, [*rows, (-1, 1, 1), (1, 1, -1)]))
    assert (fit.row_count, fit.coefficients) == (9, pytest.approx((0.5, 0.3, -2)))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(v, v * v, 0) for v in range(5)],
        [(v, 3, v + 1) for v in range(5)],
        [(v, v, v + 1) for v in range(5)],
        [(v, p, 5 + p if v == 4 else 0) for v in range(5) for p in range(3)],
    ],
    ids=["no rows", "no volume", "constant price", "collinear", "separated"],
)
def test_poisson_fit_returns_no_coefficients_without_unique_mle(spark, rows):
    assert fit_poisson(make_examples_df(spark, rows)).coefficients is None
