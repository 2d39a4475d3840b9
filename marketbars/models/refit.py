"""Refit a forest cheaply by re-estimating its leaf values while keeping the splits fixed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.models.forest import Forest
from marketbars.models.scoring import as_numpy
from marketbars.schema import FEATURES, LABEL


def estimate_leaf_values(df: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute the row count and mean volume (``new_value``) for each leaf of one model's ``trees``.

    Leaves with no rows keep their current value. Each task emits at most one row per leaf.
    """
    forest = Forest.from_table(trees)

    def sum_per_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_nodes = max(len(tree.node_value) for tree in forest.trees)
        counts = np.zeros((len(forest.trees), max_nodes), np.int64)
        totals = np.zeros((len(forest.trees), max_nodes))
        for batch in batches:
            volume, price, labels = map(as_numpy, batch.columns)
            for tree_idx, (_, leaf) in enumerate(forest.leaves(volume, price)):
                counts[tree_idx] += np.bincount(leaf, minlength=max_nodes)
                totals[tree_idx] += np.bincount(
                    leaf, weights=labels, minlength=max_nodes
                )
        tree_idx, node_idx = np.nonzero(counts)
        leaf_keys = {
            "tree_id": np.array(forest.tree_ids)[tree_idx],
            "node_no": node_idx.astype(np.int32),
        }
        yield pa.record_batch(
            leaf_keys
            | {"rows": counts[tree_idx, node_idx], "total": totals[tree_idx, node_idx]}
        )

    partial_sums = df.select(*FEATURES, LABEL).mapInArrow(
        sum_per_leaf, "tree_id bigint, node_no int, rows bigint, total double"
    )
    current_leaves = (
        trees.select("tree_id", F.posexplode("nodes").alias("node_no", "node"))
        .where(F.col("node.feature").isNull())
        .select("tree_id", "node_no", "node.node_value")
    )
    return (
        current_leaves.unionByName(partial_sums, allowMissingColumns=True)
        .groupBy("tree_id", "node_no")
        .agg(
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.coalesce(F.sum("total") / F.sum("rows"), F.max("node_value")).alias(
                "new_value"
            ),
        )
    )


def update_leaf_values(trees: DataFrame, leaf_estimates: DataFrame) -> DataFrame:
    """Replace the leaf values in ``trees`` with the output of ``estimate_leaf_values``."""
    new_values = leaf_estimates.groupBy("tree_id").agg(
        F.map_from_entries(F.collect_list(F.struct("node_no", "new_value"))).alias(
            "new_values"
        )
    )

    def update_node(node: Column, node_idx: Column) -> Column:
        return node.withField(
            "node_value",
            F.coalesce(F.try_element_at("new_values", node_idx), node.node_value),
        )

    return (
        trees.join(new_values, "tree_id")
        .withColumn("nodes", F.transform("nodes", update_node))
        .drop("new_values")
    )
