"""Connected components using union-find within a task and star contraction across tasks."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.storage import materialize

LINK_SCHEMA = "node bigint, root bigint"


def compute_spanning_links(
    nodes: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> dict[str, np.ndarray]:
    """Reduce ``pairs`` to a forest linking each non-root ``node`` to its ``root``, the minimum of its component."""
    nodes = np.unique(nodes)
    parents = np.arange(len(nodes))

    def find_roots(indices: np.ndarray) -> np.ndarray:
        while (parents[indices] != parents[parents[indices]]).any():
            parents[indices] = parents[parents[indices]]
        return parents[indices]

    for pair in pairs:
        left, right = (find_roots(nodes.searchsorted(endpoints)) for endpoints in pair)
        while (is_disjoint := left != right).any():
            larger = np.maximum(left, right)[is_disjoint]
            smaller = np.minimum(left, right)[is_disjoint]
            np.minimum.at(parents, larger, smaller)
            left = find_roots(larger)
            right = find_roots(smaller)
    roots = nodes[find_roots(np.arange(len(nodes)))]
    return {"node": nodes[roots != nodes], "root": roots[roots != nodes]}


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Link each node to the minimum of its component, given edges from a ``node`` to a smaller ``root``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until the graph is a star forest.
    The iteration count is logarithmic in the longest path length, and the edge count never grows. No step
    collects a node's adjacency list. Each iteration is materialized, so an executor failure recomputes only
    that iteration.
    """
    edges_df = materialize(edges_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "links")
    return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its minimum neighbour.

    The join key ``root`` can be heavily skewed. AQE only splits skewed partitions if both sides are plain scans.
    """
    min_neighbours_df = materialize(
        _find_min_neighbours(edges_df), "neighbours"
    ).withColumnRenamed("node", "root")
    joined_df = edges_df.join(min_neighbours_df.hint("merge"), "root", "left")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    is_smallest = F.col("root") == F.col("smallest")
    node = F.when(is_smallest, F.col("node")).otherwise(F.col("root"))
    joined_df = edges_df.join(_find_min_neighbours(edges_df).hint("merge"), "node")
    return joined_df.select(
        node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return (
        degrees_df.where((F.col("has_root") == 1) & (F.col("links") > 1)).count() == 0
    )
