"""Bound how much closer a moved centroid can get to a cluster (after Ryšavý and Hamerly, 2016).

The triangle inequality bounds the distance decrease by the centroid's drift, but that is only tight
for a vector directly along the displacement. A cluster's vectors lie in a bounding sphere, and the
worst case lies in the plane through the sphere's centre and the centroid's old and new positions.
Angles in that plane give a tighter bound: less than the drift when the centroid moves past the
cluster, and negative when it moves away.

In high dimensions the sphere often contains the moved centroid, so the angular bound does not help.
However, a vector's distance to that centroid is also at least its lower bound. By the law of cosines,
the squared distance decreases by twice the drift times the vector's offset along the displacement,
measured from its midpoint, and the sphere bounds that offset. The decrease is therefore less than
the drift whenever the sphere's extent along the displacement is below the lower bound.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Relative tolerance that widens every bound, well above any floating-point rounding error.
SLACK = 1e-6


class CentroidDrift(NamedTuple):
    """Per-cluster adjustments to the distance bounds after one update of all centroids.

    `own` is the drift of the cluster's centroid, `approach` is the maximum decrease in distance
    from any of its vectors to another centroid, and `clearance` is half the distance to the nearest
    other centroid. The squared distance to any other centroid decreases by at most `inner_loss` at
    the centre of the cluster's bounding sphere, and by at most `outer_loss` on its surface.
    """

    own: np.ndarray
    approach: np.ndarray
    clearance: np.ndarray
    radii: np.ndarray
    inner_loss: np.ndarray
    outer_loss: np.ndarray

    @classmethod
    def between(
        cls, old: np.ndarray, new: np.ndarray, radii: np.ndarray
    ) -> CentroidDrift:
        """Compute drift bounds. Each cluster must lie within its radius of its `old` centroid."""
        max_decrease = np.full(len(old), -np.inf)
        half_separation = np.full(len(old), np.inf)
        max_sq_decrease = np.zeros((2, len(old)))
        for i in range(len(old)):
            is_other = np.arange(len(old)) != i
            centres, shift = old - old[i], new[i] - old[i]
            np.maximum(
                max_decrease,
                max_distance_decrease(centres, radii, shift),
                out=max_decrease,
                where=is_other,
            )
            sq_decrease = max_squared_distance_decrease(
                centres, np.outer([0, 1], radii), shift
            )
            np.maximum(
                max_sq_decrease, sq_decrease, out=max_sq_decrease, where=is_other
            )
            np.minimum(
                half_separation,
                _l2_norms(new - new[i]) / 2,
                out=half_separation,
                where=is_other,
            )
        drift = _l2_norms(new - old) * (1 + SLACK)
        return cls(
            drift, max_decrease, half_separation * (1 - SLACK), radii, *max_sq_decrease
        )

    def loosen(
        self, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray
    ) -> np.ndarray:
        """Return the vectors' new lower bounds, given their bounds before the centroid update."""
        radii = self.radii[cluster]
        # Each vector lies in a sphere of radius `upper`. The maximum squared distance decrease over
        # all centroids is convex in the radius, so linear interpolation bounds it from above.
        weight = np.divide(upper, radii, out=np.ones(len(upper)), where=upper < radii)
        sq_decrease = (1 - weight) * self.inner_loss[
            cluster
        ] + weight * self.outer_loss[cluster]
        sq_lower = np.maximum(lower, 0) ** 2 * (1 - SLACK) - sq_decrease
        return np.maximum(
            lower - self.approach[cluster], np.sqrt(np.maximum(sq_lower, 0))
        )


def max_squared_distance_decrease(
    centres: np.ndarray, radii: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Return an upper bound on |x| ** 2 - |x - shift| ** 2 over the points x in each sphere."""
    centres = centres.astype(float)
    shift = shift.astype(float)
    drift = _l2_norms(shift)
    radii = radii + SLACK * (radii + _l2_norms(centres) + drift)
    return 2 * (centres @ shift + radii * drift) - drift**2


def max_distance_decrease(
    centres: np.ndarray, radii: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Return an upper bound on |x| - |x - shift| over the points x in each sphere."""
    centres = centres.astype(float)
    shift = shift.astype(float)
    drift = _l2_norms(shift)
    if not drift:
        return np.zeros(len(centres))
    parallel = centres @ shift / drift
    orthogonal = _l2_norms(centres - np.outer(parallel, shift / drift))
    radii = radii + SLACK * (_l2_norms(centres) + drift)
    # The distance to x is convex along the shift, so it decreases fastest at the start.
    start_bound = drift * _max_cosine(parallel, orthogonal, radii)
    # The two distances differ by 2 * drift * (x's parallel offset from the midpoint) / their sum.
    # That sum is at least twice x's distance from the midpoint, and at least the drift.
    offset = parallel - drift / 2
    midpoint_bound = np.minimum(
        drift * _max_cosine(offset, orthogonal, radii), 2 * (offset + radii)
    )
    return np.minimum(start_bound, np.maximum(midpoint_bound, 0)) + SLACK * drift


def _max_cosine(
    parallel: np.ndarray, orthogonal: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return the maximum cosine similarity between the shift and any point in each circle."""
    distances = np.hypot(parallel, orthogonal)
    angular_radii = np.arcsin(radii / np.maximum(distances, radii))
    angles = np.maximum(np.arctan2(orthogonal, parallel) - angular_radii, 0)
    return np.where(distances > radii, np.cos(angles), 1)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=-1)
