"""Regression trees with exact split finding. MLlib, by contrast, only evaluates a few bin edges.

Rows are replicated once per feature and range-partitioned into blocks by feature value. All trees are
then trained together, one level per Spark query:

1. Aggregate each block's rows by tree and node.
2. Use a window over those aggregates to compute each block's prefix sums and the node totals.
3. Evaluate the thresholds within each block from cumulative sums. Nodes and row slices are pruned
   only when an upper bound on their gain proves that they cannot contain the best split.
4. Select the best split for each node. Only these splits are collected to the driver.

Rows keep their partitioning across levels; only aggregates and split candidates are shuffled. A run of
equal values can span blocks, so no value or node has to be processed by a single task.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketbars.models.bootstrap import bootstrap_weights
from marketbars.models.forest import LEAF, MAX_TREE_NODES, MAX_TREES, Forest, Tree
from marketbars.models.training import TrainingError
from marketbars.operators.series import Series
from marketbars.operators.splits import seeded_hash
from marketbars.schema import FEATURES, LABEL, SEED
from marketbars.session import create_small_dataframe, get_partition_count
from marketbars.storage import cached

# Gains within this relative tolerance of the best are tied. Prefer the volume feature, then the lower threshold.
TIE_TOLERANCE = 1e-9

# Relative tolerance: a left sum this close to its weight times the node mean is rounding error, not gain.
_NOISE_TOLERANCE = 1e-13

_MIN_SLICE_ROWS = 256
_SLICE_ROWS_PER_NODE = 32

# Prune rows only if their gain bound is this fraction below the best gain, well beyond ties or rounding error.
_PRUNING_MARGIN = 1e-6

_NODE_KEY_FIELDS = {"tree": pa.int32(), "node": pa.int32(), "feature": pa.int32()}
_BLOCK_TOTALS_SCHEMA = pa.schema(
    _NODE_KEY_FIELDS
    | {"block": pa.int32()}
    | dict.fromkeys(["weight", "total", "deficit", "bottom", "top"], pa.float64())
)
_SPLIT_CANDIDATES_SCHEMA = pa.schema(
    _NODE_KEY_FIELDS
    | dict.fromkeys(
        ["threshold", "gain", "left_weight", "left_total", "node_weight", "node_total"],
        pa.float64(),
    )
)


@dataclass
class Node:
    """A tree node with its weighted row count, volume sum and, for internal nodes, its split."""

    weight: float = 0.0
    total: float = 0.0
    feature: int = LEAF
    threshold: float = math.nan

    @property
    def mean(self) -> float:
        return self.total / self.weight if self.weight else math.nan

    @property
    def split(self) -> tuple[str | None, float | None]:
        return (
            (None, None)
            if self.feature == LEAF
            else (FEATURES[self.feature], self.threshold)
        )


# A tree's nodes keyed by ID: the root is 1, and the children of k are 2k and 2k + 1.
FittedTree = dict[int, Node]


@dataclass(frozen=True)
class _LevelState:
    """Training state sent to tasks for one level: the partial trees, their node IDs and optional bootstrap IDs."""

    depth: int
    forest: Forest
    node_numbers: Sequence[np.ndarray]
    bootstrap_numbers: Sequence[int] | None

    def copies(self, row_hashes: np.ndarray, tree_id: int) -> np.ndarray:
        if self.bootstrap_numbers is None:
            return np.ones(len(row_hashes), np.uint8)
        return bootstrap_weights(row_hashes, self.bootstrap_numbers[tree_id])

    @property
    def width(self) -> int:
        """The maximum number of nodes at this level, which is also the ID of its first node."""
        return 2**self.depth

    def places(self, features: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield, per tree, each feature pair's node offset in the level, or ``width`` if it ends in an earlier leaf."""
        for (_, leaf_indices), node_ids in zip(
            self.forest.leaves(*features), self.node_numbers, strict=True
        ):
            yield np.where(
                node_ids >= self.width, node_ids - self.width, self.width
            ).astype(np.intp)[leaf_indices]

    def cells(self, block: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        """Group rows that no existing threshold separates. Return each row's cell ID and one feature pair per cell."""
        features = [block[name].to_numpy() for name in FEATURES]
        volume_rank, price_rank = (
            np.searchsorted(self.forest.thresholds(n), features[n]) for n in (0, 1)
        )
        _, first_indices, cell_ids = np.unique(
            volume_rank << 32 | price_rank, return_index=True, return_inverse=True
        )
        return cell_ids, [values[first_indices] for values in features]


def fit_exact_tree(
    df: DataFrame, key_cols: Sequence[str], max_depth: int = 6
) -> FittedTree:
    """Fit a single tree on all rows. ``df`` is scanned three times, so it should be materialized."""
    return _fit_trees(df, key_cols, 1, max_depth, bootstrap=False, seed=SEED)[0]


def fit_exact_forest(
    df: DataFrame,
    key_cols: Sequence[str],
    trees: int = 100,
    max_depth: int = 6,
    seed: int = SEED,
) -> Forest:
    return to_forest(fit_bootstrapped_trees(df, key_cols, trees, max_depth, seed))


def fit_bootstrapped_trees(
    df: DataFrame, key_cols: Sequence[str], trees: int, max_depth: int, seed: int
) -> list[FittedTree]:
    """Fit a random forest using Poisson(1) bootstrap weights derived from a hash of ``key_cols``.

    Empty bootstrap samples, which can occur on very small inputs, are resampled.
    """
    if df.isEmpty():
        raise TrainingError("training needs at least one row")
    return _fit_trees(df, key_cols, trees, max_depth, bootstrap=True, seed=seed)


def describe_trees(spark: SparkSession, trees: Sequence[FittedTree]) -> DataFrame:
    """Return one row per node with its split, bootstrap sample count (``draws``) and mean volume."""
    node_rows = [
        (
            tree_id,
            node_id,
            *node.split,
            int(node.weight),
            node.mean if node.weight else None,
        )
        for tree_id, tree in enumerate(trees)
        for node_id, node in sorted(tree.items())
    ]
    schema = "tree_no int, node_no int, feature_name string, threshold double, draws bigint, node_value double"
    return create_small_dataframe(spark, node_rows, schema)


def describe_tree(spark: SparkSession, tree: FittedTree) -> DataFrame:
    nodes_df = describe_trees(spark, [tree]).withColumnsRenamed(
        {"draws": "row_count", "node_value": "mean_volume"}
    )
    return nodes_df.select(
        "node_no", "row_count", "mean_volume", "feature_name", "threshold"
    )


def _fit_trees(
    df: DataFrame,
    key_cols: Sequence[str],
    num_trees: int,
    max_depth: int,
    *,
    bootstrap: bool,
    seed: int,
) -> list[FittedTree]:
    if num_trees > MAX_TREES or 2 ** (max_depth + 1) - 1 > MAX_TREE_NODES:
        raise ValueError(
            f"a forest is limited to {MAX_TREES} trees of {MAX_TREE_NODES} nodes"
        )
    trees = [{1: Node()} for _ in range(num_trees)]
    bootstrap_ids = list(range(num_trees)) if bootstrap else None
    with cached(_bucket_by_feature_value(df, key_cols, seed)) as blocks_df:
        for depth in range(max_depth):
            level = _LevelState(
                depth,
                to_forest(trees),
                [np.array(sorted(tree), np.int16) for tree in trees],
                bootstrap_ids,
            )
            splits = _find_best_splits(blocks_df, level)
            while bootstrap and depth == 0 and len(splits) < num_trees:
                for tree_id in set(range(num_trees)) - {split.tree for split in splits}:
                    bootstrap_ids[tree_id] += num_trees
                splits = _find_best_splits(blocks_df, level)
            for split in splits:
                _apply_split(trees[split.tree], split)
            if not any(split.gain > 0 for split in splits):
                break
    return trees


def _bucket_by_feature_value(
    df: DataFrame, key_cols: Sequence[str], seed: int
) -> DataFrame:
    """Explode each row by ``feature`` and assign a ``block`` ID that increases with that feature's value."""
    exploded_features = F.posexplode(F.array(*FEATURES)).alias("feature", "value")
    exploded_df = df.select(
        seeded_hash(key_cols, seed).alias("draw"), *FEATURES, LABEL, exploded_features
    )
    series = Series.of(exploded_df, ["feature"], ["value", "draw"])
    block_id = (series.block_no + F.col("feature")).alias("block")
    return _repartition_by_block(
        series.blocked.select(block_id, "feature", "draw", *FEATURES, LABEL)
    )


def _repartition_by_block(df: DataFrame) -> DataFrame:
    """Assign blocks to partitions round-robin. DataFrames partitioned this way can be cogrouped without a shuffle."""
    return df.repartitionById(
        get_partition_count(df.sparkSession), "block"
    ).sortWithinPartitions("block")


def _find_best_splits(blocks_df: DataFrame, level: _LevelState) -> list[Row]:
    """Return the best split for each node in the level. The gain is 0 if no split reduces the error."""
    totals_df = blocks_df.groupBy("block").applyInArrow(
        lambda block: _aggregate_block(level, block),
        from_arrow_schema(_BLOCK_TOTALS_SCHEMA),
    )
    feature_window = Window.partitionBy(*_NODE_KEY_FIELDS).orderBy("block")
    preceding_window = feature_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = feature_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_stats_df = totals_df.repartition("tree", "node").select(
        "*",
        F.zeroifnull(F.sum("weight").over(preceding_window)).alias("weight_before"),
        F.zeroifnull(F.sum("total").over(preceding_window)).alias("total_before"),
        F.coalesce(F.lag("top").over(feature_window), F.lit(math.inf)).alias(
            "value_before"
        ),
        F.sum("weight").over(unbounded_window).alias("node_weight"),
        F.sum("total").over(unbounded_window).alias("node_total"),
    )
    candidates_df = (
        blocks_df.groupBy("block")
        .cogroup(
            _repartition_by_block(_select_candidate_blocks(block_stats_df)).groupBy(
                "block"
            )
        )
        .applyInArrow(
            lambda block, stats: _evaluate_block_splits(level, block, stats),
            from_arrow_schema(_SPLIT_CANDIDATES_SCHEMA),
        )
    )
    node_window = Window.partitionBy("tree", "node")
    return (
        candidates_df.withColumn("best_gain", F.max("gain").over(node_window))
        .where(F.col("gain") >= F.col("best_gain") * (1 - TIE_TOLERANCE))
        .withColumn(
            "place", F.row_number().over(node_window.orderBy("feature", "threshold"))
        )
        .where(F.col("place") == 1)
        .collect()
    )


def _select_candidate_blocks(block_stats_df: DataFrame) -> DataFrame:
    """Keep each node's blocks whose gain upper bound could match the best split at a block boundary.

    Gain increases with the deviation of the left sum from its weight times the node mean. A run of rows can
    reduce that deviation by at most its own weight times the mean plus its ``deficit`` (the magnitude of its
    negative volumes), which bounds the deviation anywhere between the run's endpoints.
    """
    weight = F.col("node_weight")
    total = F.col("node_total")
    weight_before = F.col("weight_before")
    mean = total / weight
    weight_after = weight_before + F.col("weight")
    deviation_before = F.abs(F.col("total_before") - weight_before * mean)
    deviation_after = F.abs(
        F.col("total_before") + F.col("total") - weight_after * mean
    )
    slack = (
        F.col("weight") * F.greatest(mean, F.lit(0.0))
        + F.col("deficit")
        + _NOISE_TOLERANCE * F.abs(total)
    )
    max_deviation = F.greatest(deviation_before, deviation_after) + slack

    def compute_gain(deviation: Column, left_weight: Column) -> Column:
        return (
            deviation
            * deviation
            * weight
            / F.greatest(left_weight * (weight - left_weight), F.lit(1.0))
        )

    is_valid_split = (F.col("value_before") < F.col("bottom")) & (
        deviation_before > 2 * _NOISE_TOLERANCE * F.abs(total)
    )
    boundary_gain = F.when(
        is_valid_split, compute_gain(deviation_before, weight_before)
    ).otherwise(0.0)
    upper_bound = F.greatest(
        compute_gain(max_deviation, weight_before),
        compute_gain(max_deviation, weight_after),
    )
    scored_df = block_stats_df.withColumn(
        "best", F.max(boundary_gain).over(Window.partitionBy("tree", "node"))
    )
    return scored_df.where(upper_bound >= F.col("best") * (1 - _PRUNING_MARGIN))


def _apply_split(tree: FittedTree, split: Row) -> None:
    node = tree[split.node] = Node(split.node_weight, split.node_total)
    if split.gain > 0:
        node.feature, node.threshold = split.feature, split.threshold
        tree[2 * split.node] = Node(split.left_weight, split.left_total)
        tree[2 * split.node + 1] = Node(
            node.weight - split.left_weight, node.total - split.left_total
        )


def to_forest(trees: Sequence[FittedTree]) -> Forest:
    return Forest(list(range(len(trees))), [_to_portable_tree(tree) for tree in trees])


def _to_portable_tree(tree: FittedTree) -> Tree:
    node_ids = sorted(tree)
    index_by_id = {node_id: i for i, node_id in enumerate(node_ids)}
    return Tree(
        feature=np.array([tree[node_id].feature for node_id in node_ids], np.int32),
        threshold=np.array([tree[node_id].threshold for node_id in node_ids]),
        left_child=np.array(
            [index_by_id.get(2 * node_id, LEAF) for node_id in node_ids], np.int32
        ),
        right_child=np.array(
            [index_by_id.get(2 * node_id + 1, LEAF) for node_id in node_ids], np.int32
        ),
        node_value=np.array([tree[node_id].mean for node_id in node_ids]),
    )


def _aggregate_block(level: _LevelState, block: pa.Table) -> pa.Table:
    """Compute a block's weight, volume sum and maximum feature value (``top``) per tree and node in the level.

    ``deficit`` is the absolute weighted sum of the negative volumes. ``bottom`` is the block's minimum feature value.
    """
    block, values = _sort_by_feature_value(block)
    block_fields = {name: block[name][0].as_py() for name in ("block", "feature")} | {
        "bottom": values[0]
    }
    cell_ids, cell_features = level.cells(block)
    cell_order = np.argsort(cell_ids, kind="stable")
    cell_starts = np.flatnonzero(np.diff(cell_ids[cell_order], prepend=-1))
    row_hashes, volumes = (
        block[name].to_numpy()[cell_order] for name in ("draw", LABEL)
    )
    negatives = np.flatnonzero(volumes < 0)
    row_indices = cell_order.astype(np.int32)
    records = []
    for tree_id, node_offsets in enumerate(level.places(cell_features)):
        counts = level.copies(row_hashes, tree_id)
        weights = counts.astype(np.float64)
        weight = np.bincount(node_offsets, np.add.reduceat(weights, cell_starts))
        total = np.bincount(
            node_offsets,
            np.add.reduceat(np.multiply(weights, volumes, out=weights), cell_starts),
        )
        deficit = np.bincount(
            node_offsets[cell_ids[cell_order[negatives]]],
            counts[negatives] * -volumes[negatives],
            len(weight),
        )
        last_indices = np.zeros(len(weight), np.int32)
        np.maximum.at(
            last_indices,
            node_offsets,
            np.maximum.reduceat(row_indices * (counts > 0), cell_starts),
        )
        for offset in np.flatnonzero(weight[: level.width]).tolist():
            sums = {
                "weight": weight[offset],
                "total": total[offset],
                "deficit": float(deficit[offset]),
            }
            records.append(
                block_fields
                | {
                    "tree": tree_id,
                    "node": level.width + offset,
                    "top": values[last_indices[offset]],
                }
                | sums
            )
    return pa.Table.from_pylist(records, _BLOCK_TOTALS_SCHEMA)


def _evaluate_block_splits(
    level: _LevelState, block: pa.Table, block_stats: pa.Table
) -> pa.Table:
    """Return a block's best split candidates for each node. Thresholds lie between adjacent distinct values."""
    candidates = []
    for node_stats, values, left_weight, left_total in _iter_candidate_rows(
        level, block, block_stats
    ):
        previous = np.concatenate([[node_stats["value_before"]], values[:-1]])
        gain = _compute_split_gain(
            left_weight,
            left_total,
            node_stats["node_weight"],
            node_stats["node_total"],
            previous < values,
        )
        for i in _find_best_gain_indices(gain):
            lower, upper = previous[i], values[i]
            threshold = min((lower + upper) / 2, np.nextafter(upper, -math.inf))
            left_stats = {"left_weight": left_weight[i], "left_total": left_total[i]}
            candidates.append(
                node_stats | left_stats | {"threshold": threshold, "gain": gain[i]}
            )
    return pa.Table.from_pylist(candidates, _SPLIT_CANDIDATES_SCHEMA)


def _compute_split_gain(
    left_weight: np.ndarray,
    left_total: np.ndarray,
    node_weight: np.ndarray | float,
    node_total: np.ndarray | float,
    can_split: np.ndarray,
    tolerance: float = _NOISE_TOLERANCE,
) -> np.ndarray:
    """Return the reduction in the node's squared error for each split."""
    deviation = left_total - left_weight * (node_total / node_weight)
    is_valid_split = can_split & (np.abs(deviation) > tolerance * abs(node_total))
    weight_product = left_weight * (node_weight - left_weight)
    return np.divide(
        deviation * deviation * node_weight,
        weight_product,
        np.zeros(deviation.shape),
        where=is_valid_split,
    )


def _find_best_gain_indices(gain: np.ndarray) -> np.ndarray:
    """Return the indices of the maximum gain and any earlier ties. Later ties lose the tie-break on threshold."""
    best_index = gain.argmax()
    return np.flatnonzero(
        gain[: best_index + 1] >= gain[best_index] * (1 - TIE_TOLERANCE)
    )


def _iter_candidate_rows(
    level: _LevelState, block: pa.Table, block_stats: pa.Table
) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per tree and node, its statistics, sorted unpruned feature values, and weight and volume prefix sums."""
    stats_by_node = {(row["tree"], row["node"]): row for row in block_stats.to_pylist()}
    if not stats_by_node:
        return
    is_active = np.zeros((len(level.node_numbers), level.width + 1), bool)
    is_active[
        block_stats["tree"].to_numpy(), block_stats["node"].to_numpy() - level.width
    ] = True
    cell_ids, cell_features = level.cells(block)
    active_counts = sum(
        is_active[tree_id, node_offsets]
        for tree_id, node_offsets in enumerate(level.places(cell_features))
    )
    block, values = _sort_by_feature_value(
        block.append_column("cell", pa.array(cell_ids)).filter(
            active_counts[cell_ids] > 0
        )
    )
    row_hashes, volumes, cell_ids = (
        block[name].to_numpy() for name in ("draw", LABEL, "cell")
    )
    # Start each slice at a new distinct value so that slice boundaries are valid split points.
    slice_starts = np.unique(
        np.searchsorted(
            values, values[:: max(_MIN_SLICE_ROWS, _SLICE_ROWS_PER_NODE * level.width)]
        )
    )
    shape = (len(slice_starts), level.width + 1)
    negatives = np.flatnonzero(volumes < 0)
    slice_offsets = np.repeat(
        np.arange(len(slice_starts)) * shape[1],
        np.diff(slice_starts, append=len(values)),
    )

    def sum_by_slice(group_ids: np.ndarray, measure: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, measure, math.prod(shape)).reshape(shape).T

    for tree_id, node_offsets in enumerate(level.places(cell_features)):
        if not (active_offsets := np.flatnonzero(is_active[tree_id]).tolist()):
            continue
        nodes = [
            stats_by_node[tree_id, level.width + offset] for offset in active_offsets
        ]
        group_ids = node_offsets.take(cell_ids)
        group_ids += slice_offsets
        counts = level.copies(row_hashes, tree_id)
        weights = counts.astype(np.float64)
        measures = weights, weights * volumes
        slice_sums = np.stack(
            [sum_by_slice(group_ids, measure)[active_offsets] for measure in measures]
        )
        deficit = sum_by_slice(group_ids[negatives], -measures[1][negatives])[
            active_offsets
        ]
        sums_before = np.concatenate(
            [
                _extract_node_fields(nodes, "weight_before", "total_before"),
                slice_sums[:, :, :-1],
            ],
            2,
        ).cumsum(2)
        is_candidate = np.zeros(shape, bool)
        is_candidate[:, active_offsets] = _candidate_slice_mask(
            slice_sums,
            sums_before,
            _extract_node_fields(nodes, "node_weight", "node_total"),
            deficit,
        ).T

        candidate_rows = np.flatnonzero(is_candidate.take(group_ids) & (counts > 0))
        candidate_offsets = (
            group_ids[candidate_rows] - slice_offsets[candidate_rows]
        ).astype(np.int16)
        node_ends = np.bincount(candidate_offsets).cumsum()[active_offsets[:-1]]
        for node_index, row_indices in enumerate(
            np.split(
                candidate_rows[np.argsort(candidate_offsets, kind="stable")], node_ends
            )
        ):
            slice_ids = slice_offsets[row_indices] // shape[1]
            prefix_sums = np.stack(
                [
                    np.concatenate([[0.0], measure[row_indices[:-1]]])
                    for measure in measures
                ]
            ).cumsum(1)
            sums_within_slice = (
                prefix_sums - prefix_sums[:, np.searchsorted(slice_ids, slice_ids)]
            )
            yield nodes[node_index], values[row_indices], *(
                sums_before[:, node_index, slice_ids] + sums_within_slice
            )


def _candidate_slice_mask(
    slice_sums: np.ndarray,
    sums_before: np.ndarray,
    node_sums: np.ndarray,
    deficit: np.ndarray,
) -> np.ndarray:
    """Return a (node, slice) mask of slices whose gain upper bound could match the best split at a slice boundary.

    ``slice_sums``, ``sums_before`` and ``node_sums`` hold (weight, total) for each slice, all rows preceding it,
    and the whole node. Gains within a slice are bounded as in ``_select_candidate_blocks``.
    """
    (weight, total), sums_after, is_nonempty = (
        node_sums,
        sums_before + slice_sums,
        slice_sums[0] > 0,
    )
    is_inner = is_nonempty & (sums_before[0] > sums_before[0, :, :1])
    best_gain = _compute_split_gain(
        *sums_before, weight, total, is_inner, 2 * _NOISE_TOLERANCE
    ).max(axis=1, keepdims=True)

    mean = total / weight
    max_deviation = np.maximum(
        *(
            np.abs(left_total - left_weight * mean)
            for left_weight, left_total in (sums_before, sums_after)
        )
    )
    max_deviation += (
        slice_sums[0] * np.maximum(mean, 0) + deficit + _NOISE_TOLERANCE * abs(total)
    )
    min_weight_product = np.minimum(
        *(
            left_weight * (weight - left_weight)
            for left_weight in (sums_before[0], sums_after[0])
        )
    )
    is_candidate = is_nonempty & ~(
        max_deviation * max_deviation * weight / np.maximum(min_weight_product, 1)
        < best_gain * (1 - _PRUNING_MARGIN)
    )

    # Also keep the node's preceding non-empty slice: a slice's first threshold depends on its last value.
    flat_mask = is_candidate[is_nonempty]
    is_candidate[is_nonempty] = flat_mask | np.append(flat_mask[1:], False)
    return is_candidate


def _extract_node_fields(nodes: Sequence[dict], *field_names: str) -> np.ndarray:
    """Return each named field as a column vector with one row per node."""
    return np.array([[[node[name]] for node in nodes] for name in field_names])


def _sort_by_feature_value(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the block sorted by its feature, along with the sorted feature values."""
    feature = FEATURES[block["feature"][0].as_py()]
    block = block.take(np.argsort(block[feature].to_numpy()))
    return block, block[feature].to_numpy()
