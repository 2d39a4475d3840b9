"""Regression forests in a portable format: a table with one row per tree and a ``nodes`` array.

The root is at index 0 and children are referenced by array index. An internal node routes a sample left
if its ``feature`` (0 for mean volume, 1 for mean price) is at most its ``threshold``. A leaf has only a
``node_value``. The prediction is the mean value of the leaves that a sample reaches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.sources.tables import NODES_TYPE

# A forest is serialized to every task, so its size is capped. Hyperparameters bound that size, not the data.
MAX_TREES = 512
MAX_TREE_NODES = 2**13 - 1

LEAF = -1
_MAX_LOOKUP_CELLS = 8_000_000

# Precomputing predictions for the whole threshold grid pays off unless the batch is much smaller than the grid.
_GRID_CELLS_PER_PAIR = 8


@dataclass(frozen=True, eq=False)
class Tree:
    """A tree stored as parallel arrays of node fields. Leaves use ``LEAF`` for their feature and children."""

    feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    node_value: np.ndarray

    @classmethod
    def from_arrow(cls, nodes: pa.StructArray) -> "Tree":
        return cls(
            **{
                field.name: nodes.field(field.name).fill_null(LEAF).to_numpy()
                for field in nodes.type
            }
        )

    def to_arrow(self) -> pa.StructArray:
        split_types = {
            "feature": "int32",
            "threshold": "double",
            "left_child": "int32",
            "right_child": "int32",
        }
        fields = [
            pa.array(getattr(self, name), dtype, mask=self.is_leaf)
            for name, dtype in split_types.items()
        ]
        return pa.StructArray.from_arrays(
            [*fields, pa.array(self.node_value)], [*split_types, "node_value"]
        )

    @property
    def is_leaf(self) -> np.ndarray:
        return self.feature == LEAF

    def thresholds(self, feature: int) -> np.ndarray:
        return np.unique(self.threshold[self.feature == feature])

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the indices of the internal nodes at each depth, starting at the root."""
        nodes = np.array([0])
        while len(nodes := nodes[~self.is_leaf[nodes]]):
            yield nodes
            nodes = np.concatenate([self.left_child[nodes], self.right_child[nodes]])

    def cut_to_depth(self, max_depth: int) -> "Tree":
        """Return the tree pruned to ``max_depth``, as if training had stopped at that depth."""
        feature = self.feature.copy()
        for nodes in list(self.levels())[max_depth:]:
            feature[nodes] = LEAF
        return replace(self, feature=feature)

    def walk(self, volume: np.ndarray, price: np.ndarray) -> np.ndarray:
        """Traverse the tree level by level and return each sample's leaf index."""
        node = np.zeros(len(volume), dtype=np.intp)
        for _ in self.levels():
            feature = self.feature[node]
            goes_left = np.where(feature == 0, volume, price) <= self.threshold[node]
            child = np.where(goes_left, self.left_child[node], self.right_child[node])
            node = np.where(feature == LEAF, node, child)
        return node


@dataclass(frozen=True, eq=False)
class Forest:
    """The trees of one model, ordered by tree ID."""

    tree_ids: Sequence[int]
    trees: Sequence[Tree]

    @classmethod
    def from_table(cls, trees: DataFrame) -> "Forest":
        """Load a forest from one model's (``tree_id``, ``nodes``) rows."""
        size_error = F.raise_error(f"a tree has more than {MAX_TREE_NODES} nodes")
        nodes = F.when(F.size("nodes") <= MAX_TREE_NODES, F.col("nodes")).otherwise(
            size_error
        )
        table = (
            trees.select("tree_id", nodes.alias("nodes"))
            .orderBy("tree_id")
            .limit(MAX_TREES + 1)
            .toArrow()
        )
        if not 1 <= table.num_rows <= MAX_TREES:
            raise ValueError(f"a forest must have between 1 and {MAX_TREES} trees")
        return cls(
            table["tree_id"].to_pylist(),
            [Tree.from_arrow(row.values) for row in table["nodes"]],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        nodes = [tree.to_arrow() for tree in self.trees]
        offsets = np.cumsum([0, *map(len, nodes)])
        columns = {
            "tree_id": self.tree_ids,
            "nodes": pa.ListArray.from_arrays(offsets, pa.concat_arrays(nodes)),
        }
        return spark.createDataFrame(
            pa.table(columns), f"tree_id bigint, nodes {NODES_TYPE}"
        ).coalesce(1)

    def cut_to_depth(self, max_depth: int) -> "Forest":
        return Forest(
            self.tree_ids, [tree.cut_to_depth(max_depth) for tree in self.trees]
        )

    def thresholds(self, feature: int) -> np.ndarray:
        """Return a feature's distinct split thresholds across all trees, in ascending order."""
        return np.unique(
            np.concatenate([tree.thresholds(feature) for tree in self.trees])
        )

    def leaves(
        self, volume: np.ndarray, price: np.ndarray
    ) -> Iterator[tuple[Tree, np.ndarray]]:
        """Yield each tree together with the leaf index of every sample in that tree."""
        if self._lookup is None:
            return ((tree, tree.walk(volume, price)) for tree in self.trees)
        return zip(self.trees, self._lookup.leaves(volume, price), strict=True)

    def predict(self, volume: np.ndarray, price: np.ndarray) -> np.ndarray:
        volumes, prices = self._grid_edges
        if len(volumes) * len(prices) > _GRID_CELLS_PER_PAIR * len(volume):
            return self._mean_of_leaves(volume, price)
        return self._grid_predictions[
            np.searchsorted(volumes[:-1], volume), np.searchsorted(prices[:-1], price)
        ]

    def _mean_of_leaves(self, volume: np.ndarray, price: np.ndarray) -> np.ndarray:
        return sum(
            tree.node_value[leaf] for tree, leaf in self.leaves(volume, price)
        ) / len(self.trees)

    @cached_property
    def _grid_edges(self) -> list[np.ndarray]:
        """Each feature's thresholds, plus a NaN sentinel for values that go right at every split."""
        return [np.append(self.thresholds(feature), np.nan) for feature in (0, 1)]

    @cached_property
    def _grid_predictions(self) -> np.ndarray:
        volumes, prices = np.meshgrid(*self._grid_edges, indexing="ij")
        return self._mean_of_leaves(volumes.ravel(), prices.ravel()).reshape(
            volumes.shape
        )

    @cached_property
    def _lookup(self) -> "_LeafLookup | None":
        split_counts = np.array(
            [np.count_nonzero(~tree.is_leaf) for tree in self.trees]
        )
        max_cells = (
            split_counts.sum() * len(self.trees) + ((split_counts // 2 + 2) ** 2).sum()
        )
        return _LeafLookup(self) if max_cells <= _MAX_LOOKUP_CELLS else None


class _LeafLookup:
    """Lookup tables that map each cell of a tree's threshold grid to a leaf, avoiding tree traversal.

    Each sample is located once by binary search over all the forest's thresholds. Each tree then costs
    three array reads, regardless of its depth.
    """

    def __init__(self, forest: Forest):
        self._edges = [
            np.append(forest.thresholds(feature), np.inf) for feature in (0, 1)
        ]
        self._grids = []
        for tree in forest.trees:
            volumes, prices = (
                np.append(tree.thresholds(feature), np.inf) for feature in (0, 1)
            )
            row_offsets = np.searchsorted(volumes, self._edges[0]) * len(prices)
            col_indices = np.searchsorted(prices, self._edges[1])
            cell_to_leaf = tree.walk(
                np.repeat(volumes, len(prices)), np.tile(prices, len(volumes))
            )
            self._grids.append((row_offsets, col_indices, cell_to_leaf))

    def leaves(self, volume: np.ndarray, price: np.ndarray) -> Iterator[np.ndarray]:
        volume_bin = np.searchsorted(self._edges[0][:-1], volume)
        price_bin = np.searchsorted(self._edges[1][:-1], price)
        for row_offsets, col_indices, cell_to_leaf in self._grids:
            yield cell_to_leaf[row_offsets[volume_bin] + col_indices[price_bin]]
