"""BK-trees over 64-bit fingerprints, with construction and search vectorised per tree level."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from loanmill.llm.arrays import mix64, concat_ranges

_NUM_DISTANCES = 65
_ROOT = -1
_MAX_VISITS = 1 << 16


@dataclass(frozen=True)
class BKForest:
    """One BK-tree per bucket. Each node has at most one child per Hamming distance.

    ``edges`` encodes each node's parent edge as ``parent * 65 + distance``, or -1 for a root.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Insert the fingerprints in hash order, so the trees do not depend on input order."""
        order = np.lexsort((mix64(fingerprints), buckets))
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        edges = np.full(len(buckets), _ROOT)
        nodes = np.arange(len(buckets))
        parents = np.searchsorted(buckets, buckets)
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            keys = parents * _NUM_DISTANCES + distances(
                fingerprints[nodes], fingerprints[parents]
            )
            unique_keys, indices, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            edges[nodes[indices]] = unique_keys
            parents = nodes[indices][inverse]
        return cls(buckets, fingerprints, edges)

    @classmethod
    def from_bytes(cls, data: bytes) -> BKForest:
        return cls(*np.frombuffer(data, "<i8").reshape(3, -1))

    def to_bytes(self) -> bytes:
        return np.array([self.buckets, self.fingerprints, self.edges], "<i8").tobytes()

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) index pairs that share a bucket and are within ``radius``.

        By the triangle inequality, a child can only lead to a match if its edge distance is within
        ``radius`` of the distance between the query and its parent.
        """
        edge_order = np.argsort(self.edges)
        sorted_edges = self.edges[edge_order]
        queries = np.flatnonzero(np.isin(buckets, self.buckets))
        stack = [(queries, np.searchsorted(self.buckets, buckets[queries]))]
        while stack:
            queries, nodes = stack.pop()
            dists = distances(fingerprints[queries], self.fingerprints[nodes])
            yield queries[dists <= radius], nodes[dists <= radius]

            lower_bounds = nodes * _NUM_DISTANCES + np.maximum(dists - radius, 0)
            upper_bounds = nodes * _NUM_DISTANCES + np.minimum(
                dists + radius + 1, _NUM_DISTANCES
            )
            starts = np.searchsorted(sorted_edges, lower_bounds)
            counts = np.searchsorted(sorted_edges, upper_bounds) - starts
            queries = np.repeat(queries, counts)
            nodes = edge_order[concat_ranges(starts, counts)]
            for i in range(0, len(queries), _MAX_VISITS):
                stack.append((queries[i : i + _MAX_VISITS], nodes[i : i + _MAX_VISITS]))


def distances(fingerprints: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances of two arrays of signed 64-bit fingerprints."""
    return np.bitwise_count((fingerprints ^ others).view(np.uint64)).astype(np.int64)
