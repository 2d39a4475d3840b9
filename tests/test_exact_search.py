"""Check that the exact split search prunes row ranges without ever discarding the best split."""

import math

import numpy as np
import pyarrow as pa
import pytest

from marketbars.models import exact_trees
from marketbars.models.bootstrap import bootstrap_weights
from marketbars.operators.series import BLOCK_ROWS_CONF
from marketbars.operators.splits import seeded_hash
from marketbars.schema import FEATURES, LABEL, SEED
from tests.test_training import make_examples_df


def generate_heavy_tailed_rows(count: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    avg_volume = rng.lognormal(5, 1, count)
    price = rng.lognormal(2, 0.7, count).round(1)
    return np.column_stack(
        [avg_volume, price, avg_volume * price * rng.lognormal(0, 0.5, count) - 500]
    )


def reference_best_split(rows: np.ndarray) -> tuple[int, float] | None:
    splits = []
    for feature in (0, 1):
        values, volumes = rows[np.argsort(rows[:, feature])][:, [feature, 2]].T
        residual_cumsum = (volumes - volumes.mean()).cumsum()
        for left_count in np.flatnonzero(np.diff(values)) + 1:
            gain = residual_cumsum[left_count - 1] ** 2 / (
                left_count * (len(rows) - left_count)
            )
            splits.append(
                (gain, feature, (values[left_count - 1] + values[left_count]) / 2)
            )
    best_gain = max(splits, default=[0])[0]
    return min(
        (
            split[1:]
            for split in splits
            if split[0] >= best_gain * (1 - exact_trees.TIE_TOLERANCE)
        ),
        default=None,
    )


def test_splits_match_brute_force_search(spark, configure):
    configure(BLOCK_ROWS_CONF, 6000)
    rows = generate_heavy_tailed_rows(20_000)
    examples_df = make_examples_df(spark, rows)
    row_hashes = (
        examples_df.orderBy("id").select(seeded_hash(["id"])).toArrow()[0].to_numpy()
    )
    for tree_id, tree in enumerate(
        exact_trees.fit_bootstrapped_trees(examples_df, ["id"], 3, 4, SEED)
    ):
        rows_by_node = {
            1: np.repeat(rows, bootstrap_weights(row_hashes, tree_id), axis=0)
        }
        for node_id, node in sorted(tree.items()):
            node_rows = rows_by_node[node_id]
            assert (node.weight, node.mean) == (
                len(node_rows),
                pytest.approx(node_rows[:, 2].mean()),
            )
            if node_id < 16 and (split := reference_best_split(node_rows)):
                assert (node.feature, node.threshold) == split
                left_mask = node_rows[:, node.feature] <= node.threshold
                rows_by_node |= {
                    2 * node_id: node_rows[left_mask],
                    2 * node_id + 1: node_rows[~left_mask],
                }


def test_pruning_skips_most_rows_and_keeps_best_split():
    rows = generate_heavy_tailed_rows(200_000)
    ids = np.arange(len(rows))
    block = pa.table([ids * 0, ids, *rows.T], ["feature", "draw", *FEATURES, LABEL])
    root = {
        "tree": 0,
        "node": 1,
        "node_weight": float(len(rows)),
        "node_total": rows[:, 2].sum(),
    }
    empty_prefix = {"weight_before": 0.0, "total_before": 0.0, "value_before": math.inf}
    level = exact_trees._LevelState(
        0, exact_trees.to_forest([{1: exact_trees.Node()}]), [np.array([1])], None
    )
    ((_, values, *_),) = exact_trees._iter_candidate_rows(
        level, block, pa.Table.from_pylist([root | empty_prefix])
    )
    assert len(values) < len(rows) / 10
    assert (
        rows[rows[:, 0] > reference_best_split(rows[:, [0, 0, 2]])[1], 0].min()
        in values
    )
