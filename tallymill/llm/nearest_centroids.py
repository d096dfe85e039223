"""Exact nearest-centroid assignment for integer vectors, pruned with distance bounds.

Each vector has an upper bound on the distance to its centroid and a lower bound on the distance to
any other (Hamerly, 2010). While the upper bound is below the lower, its cluster can't have changed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallymill.llm.drift_bounds import SLACK, CentroidDrift

# Number of distances that a task holds in memory at once.
BLOCK_DISTANCES = 2**20


class DistanceBounds(NamedTuple):
    cluster: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, n_vectors: int) -> DistanceBounds:
        return cls(
            np.zeros(n_vectors, np.int32),
            np.full(n_vectors, np.inf),
            np.zeros(n_vectors),
        )


def reassign_clusters(
    vectors: np.ndarray,
    prev_bounds: DistanceBounds,
    centroids: np.ndarray,
    drift: CentroidDrift,
) -> tuple[DistanceBounds, np.ndarray]:
    """Return the bounds updated for `drift`, and the indices of rows compared with every centroid.

    Ties go to the lowest cluster id. The arrays' dtype must represent every squared distance exactly.
    """
    cluster = prev_bounds.cluster.copy()
    upper = prev_bounds.upper + drift.own[cluster]
    lower = drift.loosen(*prev_bounds)
    prune_threshold = np.maximum(lower, drift.clearance[cluster])
    candidates = np.flatnonzero(upper >= prune_threshold)
    upper[candidates] = _sqrt_with_slack(
        squared_distances(vectors[candidates], centroids[cluster[candidates]]), SLACK
    )
    unpruned_rows = candidates[upper[candidates] >= prune_threshold[candidates]]

    chunk_size = max(1, BLOCK_DISTANCES // len(centroids))
    sq_norms = squared_distances(centroids, 0)
    for start in range(0, len(unpruned_rows), chunk_size):
        rows = unpruned_rows[start : start + chunk_size]
        chunk = vectors[rows]
        sq_distances = (
            squared_distances(chunk, 0)[:, None] - 2 * chunk @ centroids.T + sq_norms
        )
        cluster[rows] = sq_distances.argmin(axis=1)
        nearest = np.arange(len(rows)), cluster[rows]
        upper[rows] = _sqrt_with_slack(sq_distances[nearest], SLACK)
        sq_distances[nearest] = np.inf
        lower[rows] = _sqrt_with_slack(sq_distances.min(axis=1), -SLACK)
    return DistanceBounds(cluster, upper, lower), unpruned_rows


def squared_distances(vectors: np.ndarray, others: np.ndarray | int) -> np.ndarray:
    return ((vectors - others) ** 2).sum(axis=1)


def _sqrt_with_slack(sq_distances: np.ndarray, slack: float) -> np.ndarray:
    return np.sqrt(sq_distances.astype(float)) * (1 + slack)
