"""Test forest training on tables too large for MLlib, which processes every row for every tree at every level."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from marketbars.models.binned_trees import Grid
from marketbars.models.exact_trees import fit_exact_forest
from marketbars.models.store import load_forest, save_model
from marketbars.models.training import (
    MLLIB_MAX_ROWS_CONF,
    ForestSettings,
    fit_forest,
    repartition_deterministically,
)
from marketbars.queries import ingestion, ingestion_sql
from marketbars.schema import FEATURES, LABEL
from tests.comparison import assert_same_table, run_sql
from tests.test_training import make_examples_df


@pytest.fixture(autouse=True)
def every_table_is_large(configure, monkeypatch):
    configure(MLLIB_MAX_ROWS_CONF, 0)
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("the rows were handed to MLlib"),
    )


@pytest.fixture
def without_numbering_copies(monkeypatch):
    monkeypatch.setattr(
        "marketbars.models.training._runs_of_copies",
        lambda _: pytest.fail("a needless shuffle"),
    )


@pytest.fixture(scope="module")
def steps(spark):
    """Return training examples with eight feature combinations, each mapped to a distinct volume."""
    return make_examples_df(
        spark,
        [(n % 4, n // 4 % 2, 100 * (n % 4) + 10 * (n // 4 % 2)) for n in range(2000)],
    )


def train_and_reload_forest(df, settings, path, key_columns):
    save_model(fit_forest(df, settings, key_columns), str(path))
    return load_forest(df.sparkSession, str(path))


@pytest.mark.parametrize(
    "identity", [[], ["id"]], ids=["numbered copies", "own identity"]
)
def test_binned_forest_matches_exact_forest_with_one_bin_per_value(
    spark, tmp_path, identity
):
    pairs = np.random.default_rng(1).integers(40, size=(3000, 2)).astype(float)
    df = make_examples_df(
        spark,
        [(a, b, a * b + n % 7) for n, (a, b) in enumerate(pairs)] + [(1, 1, 1)] * 2500,
    )
    binned_forest = train_and_reload_forest(
        df, ForestSettings(trees=4, max_depth=3), tmp_path, identity
    )
    keyed_df = (
        df.select(*FEATURES, LABEL, "id")
        if identity
        else repartition_deterministically(df).localCheckpoint()
    )
    exact_forest = fit_exact_forest(keyed_df, keyed_df.columns, trees=4, max_depth=3)
    np.testing.assert_allclose(
        binned_forest.predict(*pairs.T), exact_forest.predict(*pairs.T), rtol=1e-12
    )


def test_forest_is_independent_of_input_partitioning(spark, tmp_path):
    df = make_examples_df(spark, np.random.default_rng(2).lognormal(size=(15_000, 3)))
    settings = ForestSettings(trees=3, max_bins=16, features_per_split=1)
    first, second = (
        train_and_reload_forest(input_df, settings, tmp_path, [])
        for input_df in (df, df.repartition(5))
    )
    assert first.to_table(spark).collect() == second.to_table(spark).collect()


def test_bins_are_equal_frequency_and_frequent_value_uses_one_bin():
    uniform = np.arange(1000.0)
    skewed = np.concatenate([np.arange(0.0, 1000, 2), np.full(500, 500.0)])
    uniform_edges, skewed_edges = Grid(
        pa.table([uniform, skewed], list(FEATURES)), 10
    ).edges
    assert uniform_edges.tolist() == [n - 0.5 for n in range(100, 1000, 100)]
    assert len(set(skewed_edges)) == 9 and {499, 501} < set(skewed_edges)


def test_skewed_grid_cell_is_split_across_partitions(spark):
    df = make_examples_df(spark, [(1, 1, n) for n in range(2000)]).withColumn(
        "draw", F.xxhash64("id")
    )
    partition_sizes = (
        Grid(df.toArrow(), 32)
        .by_cell(df, 8)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_sizes) == 2000
        and max(count for _, count in partition_sizes) < 700
    )


def assert_accurate(predictions_df):
    pdf = predictions_df.toArrow().to_pandas()
    train = pdf[pdf.subset == "train"]
    test = pdf[pdf.subset == "test"]
    assert pdf.prediction.between(train.volume.min(), train.volume.max()).all()
    assert (test.volume - test.prediction).abs().mean() < (
        test.volume - train.volume.mean()
    ).abs().mean() / 2
    assert test.volume.rank().corr(test.prediction.rank()) > 0.5


def test_resumed_flow_trains_from_aggregates_of_all_rows(spark, small_dir):
    stages = ingestion.run_flow_resumable(spark, small_dir).toArrow()
    assert_same_table(stages, run_sql(small_dir, ingestion_sql.FLOW_STAGE_COUNTS))
