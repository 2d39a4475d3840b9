"""Batched BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node's children are keyed by their Hamming distance to it, and every fingerprint in a child's subtree
is at that same distance. A query at distance d from a node can therefore only have neighbours within
radius r in the subtrees with keys d - r to d + r.

The trees in a batch are stored contiguously in flat arrays, each with its root first.
"""

from collections.abc import Iterator

import numpy as np

from marketbars.llm.text_arrays import lengths_to_offsets, positions_in_runs

_BITS = 64
_SEARCH_BATCH_SIZE = 1 << 16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(node: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return node * (_BITS + 1) + distance.clip(0, _BITS)


def build_bk_trees(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each fingerprint's parent index within its tree (0 for roots), matching sequential insertion.

    All fingerprints descend one level per iteration. The first to reach an edge becomes its child node.
    """
    roots = lengths_to_offsets(sizes)[:-1].repeat(sizes)
    parents = roots.copy()
    pending = np.flatnonzero(positions_in_runs(sizes))
    while len(pending):
        parent_indices = parents[pending]
        edges = _edge_key(
            parent_indices,
            hamming_distance(fingerprints[pending], fingerprints[parent_indices]),
        )
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices][edge_indices]
        is_pending = pending != children
        pending = pending[is_pending]
        parents[pending] = children[is_pending]
    return (parents - roots).astype(np.int32)


class BKForest:
    """Search index over a batch of prebuilt BK-trees."""

    def __init__(
        self, fingerprints: np.ndarray, parents: np.ndarray, sizes: np.ndarray
    ):
        self._fingerprints = fingerprints
        self._roots = lengths_to_offsets(sizes)[:-1]
        children = np.flatnonzero(positions_in_runs(sizes))
        parent_indices = (parents + self._roots.repeat(sizes))[children]
        edges = _edge_key(
            parent_indices,
            hamming_distance(fingerprints[children], fingerprints[parent_indices]),
        )
        order = edges.argsort()
        self._edges = edges[order]
        self._children = children[order]

    def search(
        self, queries: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree and yield (query, fingerprint) pairs within ``radius`` in bounded batches."""
        stack = [(queries, self._roots[tree_indices])]
        while stack:
            queries, nodes = stack.pop()
            if len(queries) > _SEARCH_BATCH_SIZE:
                stack.append((queries[_SEARCH_BATCH_SIZE:], nodes[_SEARCH_BATCH_SIZE:]))
                queries = queries[:_SEARCH_BATCH_SIZE]
                nodes = nodes[:_SEARCH_BATCH_SIZE]
            candidates = self._fingerprints[nodes]
            distance = hamming_distance(queries, candidates)
            yield queries[distance <= radius], candidates[distance <= radius]
            edge_starts = self._edges.searchsorted(_edge_key(nodes, distance - radius))
            edge_counts = (
                self._edges.searchsorted(
                    _edge_key(nodes, distance + radius), side="right"
                )
                - edge_starts
            )
            if edge_counts.any():
                children = self._children[
                    edge_starts.repeat(edge_counts) + positions_in_runs(edge_counts)
                ]
                stack.append((queries.repeat(edge_counts), children))
