"""Vectorized BK-trees (Burkhard and Keller, 1973) over 64-bit values, building and searching many trees at once.

A node's children are keyed by their Hamming distance to it. If a query is at distance d from a node, the triangle
inequality limits matches within `radius` to the subtrees under edges d - radius through d + radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tracelake.llm.words import expand_ranges

# Edges are encoded as `parent * _EDGE_STRIDE + distance`. The stride keeps different parents' search ranges disjoint.
_EDGE_STRIDE = 256
_FRONTIER_SIZE = 2**16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """One BK-tree per bucket. `nodes` holds the roots of the sorted `buckets`, then the targets of the sorted `edges`."""

    buckets: np.ndarray
    nodes: np.ndarray
    edges: np.ndarray


def build_forest(buckets: np.ndarray, values: np.ndarray) -> BKForest:
    """Insert each value into its bucket's tree, building all trees together one level at a time."""
    keys, nodes = [], []
    order = np.argsort(values, kind="stable")
    pending_keys = buckets[order]
    pending_values = values[order]
    while len(pending_values):
        level_keys, first_indices, inverse = np.unique(
            pending_keys, return_index=True, return_inverse=True
        )
        parents = sum(map(len, nodes)) + inverse
        keys.append(level_keys)
        nodes.append(pending_values[first_indices])
        distances = hamming_distance(pending_values, nodes[-1][inverse])
        pending_keys = (parents * _EDGE_STRIDE + distances)[distances > 0]
        pending_values = pending_values[distances > 0]
    root_buckets, *edges_by_level = keys or [buckets]
    return BKForest(
        root_buckets,
        np.concatenate([values[:0], *nodes]),
        np.concatenate([values[:0], *edges_by_level]),
    )


def search(
    forest: BKForest, buckets: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, value) matches within `radius`. Each query searches its own bucket, which must exist."""
    stack = [(queries, np.searchsorted(forest.buckets, buckets))]
    while stack:
        query_batch, node_indices = stack.pop()
        if len(query_batch) > _FRONTIER_SIZE:
            stack += zip(
                np.array_split(query_batch, 2), np.array_split(node_indices, 2)
            )
        elif len(query_batch):
            distances = hamming_distance(query_batch, forest.nodes[node_indices])
            yield query_batch[distances <= radius], forest.nodes[
                node_indices[distances <= radius]
            ]
            centre_keys = node_indices * _EDGE_STRIDE + distances
            starts = np.searchsorted(forest.edges, centre_keys - radius)
            query_indices, edge_indices = expand_ranges(
                starts,
                np.searchsorted(forest.edges, centre_keys + radius, "right") - starts,
            )
            stack.append(
                (query_batch[query_indices], len(forest.buckets) + edge_indices)
            )
