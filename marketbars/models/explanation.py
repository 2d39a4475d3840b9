"""Random forest explainability: per-row prediction spread and contributions, and global feature effects."""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.models.forest import Forest, Tree
from marketbars.models.scoring import as_numpy, pair_statistics, prediction
from marketbars.operators.splits import seeded_hash
from marketbars.schema import FEATURES, LABEL, SEED
from marketbars.session import create_small_dataframe

INTERVAL_QUANTILES = (Fraction(5, 100), Fraction(95, 100))
PARTIAL_DEPENDENCE_GRIDS = {
    "vol_moving_avg": (1e3, 1e4, 1e5, 1e6, 1e7, 1e8, 1e9),
    "adj_close_rolling_med": (1.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0),
}


def with_prediction_spread(
    df: DataFrame,
    forest: Forest,
    quantiles: tuple[Fraction, Fraction] = INTERVAL_QUANTILES,
) -> DataFrame:
    """Add the mean, standard deviation and nearest-rank ``quantiles`` of the per-tree predictions."""
    low_idx, high_idx = (
        max(math.ceil(quantile * len(forest.trees)), 1) - 1 for quantile in quantiles
    )

    def compute_spread(volume: np.ndarray, price: np.ndarray) -> list[np.ndarray]:
        tree_preds = np.stack(
            [tree.node_value[leaf] for tree, leaf in forest.leaves(volume, price)]
        )
        sorted_preds = np.sort(tree_preds, axis=0)
        return [
            tree_preds.mean(axis=0),
            tree_preds.std(axis=0),
            sorted_preds[low_idx],
            sorted_preds[high_idx],
        ]

    statistics = pair_statistics(
        compute_spread, ["vol_prediction", "tree_stddev", "low_value", "high_value"]
    )
    return df.withColumn("spread", statistics).select(*df.columns, "spread.*")


def with_feature_contributions(df: DataFrame, forest: Forest) -> DataFrame:
    """Decompose each prediction into ``base_value``, ``volume_effect`` and ``price_effect``.

    Along the decision path, each change in value from parent to child is attributed to the split feature.
    """
    tree_contributions = [_compute_node_contributions(tree) for tree in forest.trees]
    base_value = float(np.mean([tree.node_value[0] for tree in forest.trees]))

    def compute_contributions(
        volume: np.ndarray, price: np.ndarray
    ) -> list[np.ndarray]:
        totals = np.zeros((3, len(volume)))
        for contributions, (tree, leaf) in zip(
            tree_contributions, forest.leaves(volume, price), strict=True
        ):
            for total, node_values in zip(
                totals, (*contributions, tree.node_value), strict=True
            ):
                total += node_values[leaf]
        return list(totals / len(tree_contributions))

    effects = pair_statistics(
        compute_contributions, ["volume_effect", "price_effect", "vol_prediction"]
    )
    base_col = F.lit(base_value).alias("base_value")
    return df.withColumn("effects", effects).select(*df.columns, base_col, "effects.*")


def _compute_node_contributions(tree: Tree) -> np.ndarray:
    """Return each feature's cumulative contribution along the path from the root to each node."""
    contributions = np.zeros((len(FEATURES), len(tree.node_value)))
    for parents in tree.levels():
        for children in (tree.left_child[parents], tree.right_child[parents]):
            contributions[:, children] = contributions[:, parents]
            contributions[tree.feature[parents], children] += (
                tree.node_value[children] - tree.node_value[parents]
            )
    return contributions


def compute_partial_dependence(
    df: DataFrame,
    forest: Forest,
    grids: Mapping[str, Sequence[float]] = PARTIAL_DEPENDENCE_GRIDS,
) -> DataFrame:
    """Compute the mean prediction over ``df`` with one feature fixed at each ``grid_value`` in turn.

    Predictions are constant between adjacent split thresholds, so rows are counted per interval of the
    other feature. Each interval is then scored once per grid value, regardless of the row count.
    """
    upper_bounds = [
        np.append(forest.thresholds(feature), np.inf)
        for feature in range(len(FEATURES))
    ]

    def count_rows_per_interval(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(bounds), dtype=np.int64) for bounds in upper_bounds]
        for batch in batches:
            for count, bounds, values in zip(
                counts, upper_bounds, batch.columns, strict=True
            ):
                count += np.bincount(
                    np.searchsorted(bounds, as_numpy(values)), minlength=len(bounds)
                )
        for grid_feature, count, bounds in zip(
            reversed(FEATURES), counts, upper_bounds, strict=True
        ):
            yield pa.record_batch(
                {
                    "feature_name": [grid_feature] * len(bounds),
                    "other_value": bounds,
                    "rows": count,
                }
            )

    grid = F.coalesce(
        *(
            F.when(F.col("feature_name") == name, F.lit(list(grids[name])))
            for name in grids
        )
    )
    feature_cols = {
        name: F.when(F.col("feature_name") == name, F.col("grid_value")).otherwise(
            F.col("other_value")
        )
        for name in FEATURES
    }
    weighted_mean = F.try_divide(
        F.sum(F.col("predicted") * F.col("rows")), F.sum("rows")
    )
    return (
        df.select(*FEATURES)
        .mapInArrow(
            count_rows_per_interval,
            "feature_name string, other_value double, rows bigint",
        )
        .transform(_pad_with_all_features)
        .groupBy("feature_name", "other_value")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("grid_value", F.explode(grid.cast("array<double>")))
        .withColumns(feature_cols)
        .withColumn("predicted", prediction(forest))
        .groupBy("feature_name", "grid_value")
        .agg(weighted_mean.alias("mean_prediction"))
    )


def compute_permutation_errors(
    df: DataFrame, forest: Forest, id_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """For each feature, compute the baseline ``mae`` and the ``shuffled_mae`` after randomly permuting it.

    A single shuffle on a seeded hash makes each partition a randomly ordered sample of the whole table.
    A circular shift by one row within each partition then permutes the feature.
    """

    def pair_with_previous_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        first = last = None
        for batch in batches:
            values = np.array([as_numpy(column) for column in batch.columns])
            first, buffer = (
                (values[:, :1], values)
                if first is None
                else (first, np.hstack([last, values]))
            )
            last = values[:, -1:]
            yield buffer[:, 1:], buffer[:, :-1]
        if first is not None:
            yield first, last

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (volume, price, labels), (
            permuted_volume,
            permuted_price,
            _,
        ) in pair_with_previous_rows(batches):
            inputs = (volume, price), (permuted_volume, price), (volume, permuted_price)
            baseline_error, *permuted_errors = (
                np.abs(labels - forest.predict(*pair)).sum() for pair in inputs
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "feature_name": name,
                        "rows": len(labels),
                        "plain": baseline_error,
                        "shuffled": error,
                    }
                    for name, error in zip(FEATURES, permuted_errors, strict=True)
                ]
            )

    return (
        df.select(seeded_hash(id_cols, seed).alias("draw"), *FEATURES, LABEL)
        .repartition("draw")
        .sortWithinPartitions("draw")
        .drop("draw")
        .mapInArrow(
            sum_errors,
            "feature_name string, rows bigint, plain double, shuffled double",
        )
        .transform(_pad_with_all_features)
        .groupBy("feature_name")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            (F.sum("plain") / F.sum("rows")).alias("mae"),
            (F.sum("shuffled") / F.sum("rows")).alias("shuffled_mae"),
        )
    )


def _pad_with_all_features(partial_sums: DataFrame) -> DataFrame:
    """Add a row of nulls per feature so that both features are reported even for empty input."""
    names_df = create_small_dataframe(
        partial_sums.sparkSession, [(name,) for name in FEATURES], "feature_name string"
    )
    return partial_sums.unionByName(names_df, allowMissingColumns=True)
