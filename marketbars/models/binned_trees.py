"""Histogram-based random forest training that avoids scanning the rows once per tree level.

The bins of the two features form a grid, and no split can separate rows in the same cell. A tree
therefore only needs its bootstrap sample count and volume sum for each cell:

1. Repartition the rows by cell, salting skewed cells across several tasks.
2. Compute each row's bootstrap weight independently for each tree, and aggregate by tree and cell.
3. Repartition the histograms by tree and fit each tree locally. The grid bounds the histogram size.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketbars.models.bootstrap import bootstrap_weights
from marketbars.models.forest import LEAF
from marketbars.schema import FEATURES, LABEL

MAX_GRID_BINS = 1024
_CELL_BITS = (MAX_GRID_BINS**2).bit_length()

# Relative tolerance: a left sum this close to its weight times the node mean is rounding error, not gain.
_EPSILON = 1e-13

# ``cells`` packs four doubles per cell: cell ID, sample count, sum of volumes and sum of squared volumes.
_HISTOGRAM_SCHEMA = pa.schema(
    {"tree": pa.int32(), "task": pa.int32(), "cells": pa.binary()}
)
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(["tree", "node", "feature", "left_child", "right_child"], pa.int32())
    | dict.fromkeys(["threshold", "gain", "weight", "total", "squares"], pa.float64())
)


class Grid:
    """Equal-frequency bins for both features, with edges estimated from a ``sample`` of the rows."""

    def __init__(self, sample: pa.Table, bins: int):
        columns = [sample[name].to_numpy() for name in FEATURES]
        self.edges = [_compute_bin_edges(values, bins) for values in columns]
        volume_bins, price_bins = map(np.searchsorted, self.edges, columns)
        self._cells, counts = np.unique(
            volume_bins * MAX_GRID_BINS + price_bins, return_counts=True
        )
        self._shares = counts / sample.num_rows

    def by_cell(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Add a ``cell`` column, then repartition and sort deterministically by ``cell`` and ``draw``."""
        cell = F.col("cell")
        # A single packed key sorts faster than two columns.
        sort_key = F.shiftleft(cell, 64 - _CELL_BITS).bitwiseOR(
            F.shiftrightunsigned("draw", _CELL_BITS)
        )
        salted_df = self._with_cell(df).repartition(
            num_partitions, cell, F.pmod("draw", self._parts(num_partitions))
        )
        return salted_df.sortWithinPartitions(sort_key)

    def _with_cell(self, df: DataFrame) -> DataFrame:
        # Bucketizer includes the lower edge, while our bins include the upper. It also requires at least two buckets.
        inner_edges = [
            np.nextafter(edges, math.inf).tolist() or [0.0] for edges in self.edges
        ]
        bin_cols = ["volume_bin", "price_bin"]
        splits = [[-math.inf, *edges, math.inf] for edges in inner_edges]
        binned_df = Bucketizer(
            splitsArray=splits, inputCols=list(FEATURES), outputCols=bin_cols
        ).transform(df)
        volume_bin, price_bin = (
            F.least(F.col(name).cast("bigint"), F.lit(len(edges)))
            for name, edges in zip(bin_cols, self.edges, strict=True)
        )
        return binned_df.select(
            *df.columns, (volume_bin * MAX_GRID_BINS + price_bin).alias("cell")
        )

    def _parts(self, num_partitions: int) -> Column:
        """Return the number of salt buckets a row's cell needs so that none exceeds a quarter of a partition."""
        salt_counts = np.ceil(4 * num_partitions * self._shares).astype(int)
        cell = F.col("cell").cast("int")
        skewed_cells = self._cells[salt_counts > 1].tolist()
        if not skewed_cells:
            return F.lit(1)
        salt_count_by_cell = F.map_from_arrays(
            F.lit(skewed_cells), F.lit(salt_counts[salt_counts > 1].tolist())
        )
        return F.when(cell.isin(skewed_cells), salt_count_by_cell[cell]).otherwise(1)


def _compute_bin_edges(sample: np.ndarray, bins: int) -> np.ndarray:
    """Return at most ``bins - 1`` ascending edges, each the midpoint of two adjacent distinct values."""
    values, counts = np.unique(sample, return_counts=True)
    upper_indices = np.arange(1, len(values))
    if len(values) > bins:
        steps = np.arange(1, bins)
        quantile_indices = np.searchsorted(
            counts.cumsum() - counts / 2, steps * len(sample) / bins, side="right"
        )
        # Shift duplicate edges caused by a frequent value onto the following values.
        upper_indices = (
            np.maximum.accumulate(np.maximum(quantile_indices - steps, 0)) + steps
        )
        upper_indices = upper_indices[upper_indices < len(values)]
    lower = values[upper_indices - 1]
    upper = values[upper_indices]
    return np.clip(lower / 2 + upper / 2, lower, np.nextafter(upper, -math.inf))


def grow_binned_trees(
    df: DataFrame,
    edges: Sequence[np.ndarray],
    num_trees: int,
    max_depth: int,
    features_per_split: int,
    seed: int,
) -> DataFrame:
    """Fit a forest on the output of ``Grid.by_cell`` and return one row per node.

    Each input row needs its own random hash in ``draw``. Nodes are numbered from 0 in preorder. ``weight``,
    ``total`` and ``squares`` hold each node's bootstrap sample count, sum of volumes and sum of squared volumes.
    """

    def fit_tree(histograms: pa.Table) -> pa.Table:
        return _grow_tree(histograms, edges, max_depth, features_per_split, seed)

    return (
        df.select(
            F.spark_partition_id().alias("task"),
            "cell",
            "draw",
            F.col(LABEL).cast("double"),
        )
        .mapInArrow(
            lambda batches: _build_histograms(batches, num_trees),
            from_arrow_schema(_HISTOGRAM_SCHEMA),
        )
        .repartitionById(
            min(num_trees, 2 * df.sparkSession.sparkContext.defaultParallelism), "tree"
        )
        .groupBy("tree")
        .applyInArrow(fit_tree, from_arrow_schema(_NODE_SCHEMA))
    )


def _build_histograms(
    batches: Iterator[pa.RecordBatch], num_trees: int
) -> Iterator[pa.RecordBatch]:
    """Yield one histogram row per tree for a partition. A cell that spans batches has one entry per batch."""
    batch_histograms = []
    for batch in batches:
        partition_ids, cell_ids, row_hashes, volumes = (
            column.to_numpy() for column in batch.columns
        )
        cell_starts = np.flatnonzero(np.diff(cell_ids, prepend=-1))
        histograms = np.empty((num_trees, len(cell_starts), 4))
        histograms[:, :, 0] = cell_ids[cell_starts]
        for tree_id in range(num_trees):
            weighted_values = bootstrap_weights(row_hashes, tree_id).astype(np.float64)
            histograms[tree_id, :, 1] = np.add.reduceat(weighted_values, cell_starts)
            for stat_index in (2, 3):
                weighted_values *= volumes
                histograms[tree_id, :, stat_index] = np.add.reduceat(
                    weighted_values, cell_starts
                )
        batch_histograms.append(histograms)
    for tree_id in range(num_trees if batch_histograms else 0):
        packed = b"".join(
            histograms[tree_id].tobytes() for histograms in batch_histograms
        )
        yield pa.record_batch(
            [[tree_id], partition_ids[:1], [packed]], schema=_HISTOGRAM_SCHEMA
        )


def _grow_tree(
    histograms: pa.Table,
    edges: Sequence[np.ndarray],
    max_depth: int,
    features_per_split: int,
    seed: int,
) -> pa.Table:
    tree_id, nodes = histograms["tree"][0].as_py(), []
    cell_stats = (
        np.frombuffer(b"".join(histograms.sort_by("task")["cells"].to_pylist()))
        .reshape(-1, 4)
        .T.copy()
    )
    rng = np.random.default_rng([seed % 2**64, tree_id])

    def add_node(bins: np.ndarray, sums: np.ndarray, depth: int) -> int:
        node = {
            "tree": tree_id,
            "node": len(nodes),
            "feature": LEAF,
            "left_child": LEAF,
            "right_child": LEAF,
        }
        node.update(zip(("weight", "total", "squares"), sums.sum(axis=1), strict=True))
        nodes.append(node)
        if depth < max_depth:
            sampled_features = sorted(
                rng.permutation(len(FEATURES))[:features_per_split].tolist()
            )
            candidates = [
                (*_find_best_split(bins[feature], *sums[:2]), feature)
                for feature in sampled_features
            ]
            gain, edge_index, feature = max(candidates, key=lambda split: split[0])
            if gain > 0:
                node.update(
                    feature=feature, threshold=edges[feature][edge_index], gain=gain
                )
                left_mask = bins[feature] <= edge_index
                for child, mask in (
                    ("left_child", left_mask),
                    ("right_child", ~left_mask),
                ):
                    node[child] = add_node(
                        bins.compress(mask, axis=1),
                        sums.compress(mask, axis=1),
                        depth + 1,
                    )
        return node["node"]

    add_node(
        np.stack(np.divmod(cell_stats[0].astype(np.intp), MAX_GRID_BINS)),
        cell_stats[1:],
        0,
    )
    return pa.Table.from_pylist(nodes, _NODE_SCHEMA)


def _find_best_split(
    bins: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> tuple[float, int]:
    """Return the largest variance reduction for one feature and the index of the first edge that achieves it."""
    left_weight, left_total = (
        np.bincount(bins, sums).cumsum() for sums in (weights, totals)
    )
    weight, total = left_weight[-1], left_total[-1]
    deviation = left_total - left_weight * (total / weight)
    weight_product = left_weight * (weight - left_weight)
    is_valid_split = (weight_product > 0) & (np.abs(deviation) > _EPSILON * abs(total))
    gain = np.divide(
        deviation * deviation,
        weight_product,
        np.zeros(len(weight_product)),
        where=is_valid_split,
    )
    return gain.max(), gain.argmax()
