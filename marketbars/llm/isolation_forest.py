"""Isolation forests (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate than inliers."""

import math
from dataclasses import dataclass

import numpy as np


def expected_path_length(num_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``num_rows`` inliers."""
    if num_rows <= 2:
        return float(num_rows == 2)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per row of each array. The root is node 1, and node n has children 2n and 2n + 1.

    A sample goes right if its ``feature`` exceeds the ``threshold``. Branches that terminate early are padded
    with infinite thresholds down to the last level, which stores every ``path_length``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray
    rows_per_tree: int

    @classmethod
    def grow(
        cls, rows: np.ndarray, num_trees: int, rows_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample of the rows, limited to the depth of a balanced tree."""
        rng = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(rows))
        shape = num_trees, 1 << max(rows_per_tree - 1, 0).bit_length()
        forest = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
            rows_per_tree,
        )
        for tree_idx in range(num_trees):
            forest._split(
                tree_idx,
                1,
                rows[rng.choice(len(rows), rows_per_tree, replace=False)],
                rng,
            )
        return forest

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length() - 1

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, higher for outliers. All are 0.5 if the trees have fewer than two rows."""
        if self.rows_per_tree < 2:
            return np.full(len(rows), 0.5)
        row_indices = np.arange(len(rows))
        total_path_length = np.zeros(len(rows))
        for feature, threshold, path_length in zip(
            self.feature, self.threshold, self.path_length, strict=True
        ):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rows[row_indices, feature[node]] > threshold[node])
            total_path_length += path_length[node - len(path_length)]
        return 2 ** (
            -total_path_length
            / len(self.feature)
            / expected_path_length(self.rows_per_tree)
        )

    def _split(
        self, tree_idx: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        level = node.bit_length() - 1
        splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if level == self.depth or not len(splittable_features):
            leaf = (node << (self.depth - level)) - (1 << self.depth)
            self.path_length[tree_idx, leaf] = level + expected_path_length(len(rows))
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = rows[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self.feature[tree_idx, node], self.threshold[tree_idx, node] = (
            feature,
            threshold,
        )
        self._split(tree_idx, 2 * node, rows[values <= threshold], rng)
        self._split(tree_idx, 2 * node + 1, rows[values > threshold], rng)
