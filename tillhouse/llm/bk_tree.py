"""Array-backed Burkhard-Keller trees for Hamming distance search over 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Distances range from 0 to 64, so an edge's key is parent * EDGES_PER_NODE + distance.
EDGES_PER_NODE = 65


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BkForest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, and a bucket's first node is its root.

    A node has at most one child per distance, and that child's whole subtree is at the same
    distance from the node. `edges` holds the sorted edge keys and `children` their target nodes.
    """

    buckets: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, values: np.ndarray) -> BkForest:
        """Insert each value into its bucket's tree, processing all values one level at a time."""
        order = np.lexsort((values, buckets))
        buckets, values = buckets[order], values[order]
        nodes = np.arange(len(values))
        parents = buckets.searchsorted(buckets)
        edges, children = [nodes[:0]], [nodes[:0]]
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            edge_keys = parents * EDGES_PER_NODE + _hamming_distances(
                values[nodes], values[parents]
            )
            new_edges, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(nodes[first_indices])
            parents = children[-1][inverse]
        order = np.concatenate(edges).argsort()
        return cls(
            buckets,
            values,
            np.concatenate(edges)[order],
            np.concatenate(children)[order],
        )

    def search(
        self, buckets: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (queries, matches) arrays per tree level, for same-bucket values within `radius`.

        By the triangle inequality, a query at distance d from a node can only match in subtrees
        whose edge distance is between d - radius and d + radius. All other subtrees are pruned.
        """
        nodes = self.buckets.searchsorted(buckets)
        has_tree = nodes < self.buckets.searchsorted(buckets, side="right")
        queries, nodes = queries[has_tree], nodes[has_tree]
        while len(nodes):
            distances = _hamming_distances(queries, self.values[nodes])
            is_match = distances <= radius
            yield queries[is_match], self.values[nodes[is_match]]
            start, stop = (
                self.edges.searchsorted(
                    nodes * EDGES_PER_NODE + bound.clip(0, EDGES_PER_NODE)
                )
                for bound in (distances - radius, distances + radius + 1)
            )
            counts = stop - start
            edge_indices = np.arange(counts.sum()) + (stop - counts.cumsum()).repeat(
                counts
            )
            queries, nodes = queries.repeat(counts), self.children[edge_indices]
