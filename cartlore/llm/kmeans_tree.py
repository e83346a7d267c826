"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances. Fast, but rounding error scales with the squared norms."""
    distances = points @ (-2 * other_points.T)
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    distances += np.einsum("ij,ij->i", other_points, other_points)
    return distances


@dataclass(frozen=True)
class KMeansTree:
    """Array-backed tree rooted at node 0. The children of ``n`` are ``range(first_child[n], first_child[n + 1])``."""

    centres: np.ndarray
    first_child: list[int]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> KMeansTree:
        """Recursively split the sample with k-means until each cluster fits ``leaf_size`` or cannot be split."""
        rng = np.random.default_rng(seed)
        centres = [sample.mean(axis=0)]
        first_child = []
        queue = deque([sample])
        while queue:
            points = queue.popleft()
            first_child.append(len(centres))
            n_clusters = min(branching, -(-len(points) // leaf_size))
            clusters = _run_kmeans(points, n_clusters, rng) if n_clusters > 1 else []
            if len(clusters) > 1:
                centres += [cluster.mean(axis=0) for cluster in clusters]
                queue += clusters
        return cls(np.stack(centres), [*first_child, len(centres)])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            start, end = self.first_child[node : node + 2]
            if start < end:
                leaves[indices] = start + squared_distances(
                    vectors[indices], self.centres[start:end]
                ).argmin(axis=1)
                stack += [
                    (child, indices[leaves[indices] == child])
                    for child in np.unique(leaves[indices])
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unvisited branches keyed by distance."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start, end = self.first_child[node : node + 2]
            if start == end:
                yield node
                continue
            diffs = self.centres[start:end] - query
            for branch in zip(
                np.einsum("ij,ij->i", diffs, diffs).tolist(), range(start, end)
            ):
                heapq.heappush(queue, branch)


def _run_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm with random initialization and return the non-empty clusters."""
    centres = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = squared_distances(points, centres).argmin(axis=1)
        membership = labels == np.unique(labels)[:, None]
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return [points[mask] for mask in membership]
