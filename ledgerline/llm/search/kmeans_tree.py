"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_STEPS = 10
SEED = 17
# Branch priority assumes the best leaf scores this many standard deviations above the centroid.
OPTIMISM = 2.0


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree in breadth-first order. Node ``n`` has children ``children[n]:children[n + 1]``.

    ``leaf_numbers`` numbers the leaves from left to right and is -1 for internal nodes.
    ``spreads`` is the per-dimension RMS deviation of a node's leaf centroids from its own centroid.
    """

    centres: np.ndarray
    children: np.ndarray
    leaf_numbers: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Split the sample until each leaf has at most ``leaf_size`` vectors or only duplicates."""
        node_rows, centroids, child_offsets = (
            [np.arange(len(sample))],
            [sample.mean(axis=0)],
            [1],
        )
        rng = np.random.default_rng(SEED)
        for rows in node_rows:
            k = min(branching, -(-len(rows) // leaf_size))
            child_centroids, labels = (
                _kmeans(sample[rows], k, rng) if k > 1 else ([], None)
            )
            if len(child_centroids) > 1:
                node_rows.extend(
                    rows[labels == cluster] for cluster in range(len(child_centroids))
                )
                centroids.extend(child_centroids)
            child_offsets.append(len(node_rows))

        centroids, subtree_leaves = np.array(centroids), {}
        for node in reversed(range(len(centroids))):
            children = range(child_offsets[node], child_offsets[node + 1])
            subtree_leaves[node] = [
                leaf for child in children for leaf in subtree_leaves[child]
            ] or [node]
        leaf_numbers = np.full(len(centroids), -1)
        leaf_numbers[subtree_leaves[0]] = np.arange(len(subtree_leaves[0]))
        variances = [
            np.mean((centroids[subtree_leaves[n]] - centroids[n]) ** 2)
            for n in range(len(centroids))
        ]
        return cls(centroids, np.array(child_offsets), leaf_numbers, np.sqrt(variances))

    @property
    def leaves(self) -> int:
        """The number of leaves."""
        return int(self.leaf_numbers.max()) + 1

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest centroid."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.children[node : node + 2]
            if start == end:
                leaves[rows] = self.leaf_numbers[node]
                continue
            labels = _nearest_centroids(vectors[rows], self.centres[start:end])
            stack.extend(
                (start + child, rows[labels == child]) for child in np.unique(labels)
            )
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, ranking branches by estimated inner product with ``query``."""
        scores = self.centres @ query + OPTIMISM * np.linalg.norm(query) * self.spreads
        entries = list(
            zip((-scores).tolist(), range(len(scores)), self.leaf_numbers.tolist())
        )
        heap = entries[:1]
        while heap:
            _, node, leaf = heapq.heappop(heap)
            if leaf >= 0:
                yield leaf
                continue
            for entry in entries[self.children[node] : self.children[node + 1]]:
                heapq.heappush(heap, entry)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - np.sum(centroids**2, axis=1) / 2, axis=1)


def _kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of up to ``k`` non-empty clusters and each vector's cluster label."""
    centroids = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(LLOYD_STEPS):
        labels = _nearest_centroids(vectors, centroids)
        membership = (np.unique(labels)[:, None] == labels).astype(vectors.dtype)
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    non_empty, labels = np.unique(
        _nearest_centroids(vectors, centroids), return_inverse=True
    )
    return centroids[non_empty], labels
