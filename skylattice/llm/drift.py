"""Exact distances between integer vectors, and bounds on their decrease under centroid drift.

When a centroid drifts a distance ``d`` from ``c`` to ``c'``, its distance to a point ``x`` drops by

    |x - c| - |x - c'| = 2 d y / (|x - c| + |x - c'|),

where ``y`` is the offset of ``x`` from the midpoint of the move, along the drift direction. The
triangle inequality bounds this by ``d``, which is tight only for points directly ahead of the move.
The denominator is at least ``d`` and at least twice the distance from ``x`` to the midpoint, so the
decrease is at most ``2 y`` and at most ``d`` times the cosine of the angle at the midpoint between
``x`` and the drift direction. Over a ball, both bounds are largest in the plane through its centre,
``c`` and ``c'``. This follows Rysavy and Hamerly, "Geometric methods to accelerate k-means
algorithms" (2016).
"""

from __future__ import annotations

import numpy as np

# Number of distances held in memory at a time.
TILE_DISTANCES = 2**20

_MAX_EXACT_FLOAT_INT = 2**53
# The rounding error in a bound is far smaller than this fraction of the drift.
_MARGIN = 1e-6


def cast_to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast integer matrices to the fastest dtype that holds all their squared distances exactly."""
    max_abs = max(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    fits_float64 = 4 * matrices[0].shape[1] * max_abs**2 < _MAX_EXACT_FLOAT_INT
    return [
        matrix.astype(np.float64 if fits_float64 else object) for matrix in matrices
    ]


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, with one row per point and one column per target."""
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * (points @ targets.T)
        + (targets**2).sum(axis=1)
    )


def compute_drift_bounds(
    old_centroids: np.ndarray, new_centroids: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Bound, per cluster, the decrease in distance from any of its vectors to any other centroid.

    Each cluster's vectors lie within ``radii`` of ``old_centroids``. The bound is negative if all
    other centroids moved away from every point in that ball.
    """
    old_centroids, new_centroids = cast_to_exact_dtype(old_centroids, new_centroids)
    drifts = np.sqrt(((new_centroids - old_centroids) ** 2).sum(axis=1).astype(float))
    has_moved = drifts > 0
    tile_size = max(1, TILE_DISTANCES // len(old_centroids))
    bounds = []
    for start in range(0, len(old_centroids), tile_size):
        centres, tile_radii = (
            old_centroids[start : start + tile_size],
            radii[start : start + tile_size, None],
        )
        old_dist_sq, new_dist_sq = (
            squared_distances(centres, centroids[has_moved])
            for centroids in (old_centroids, new_centroids)
        )
        decreases = np.zeros((len(centres), len(old_centroids)))
        decreases[:, has_moved] = _max_distance_decrease(
            old_dist_sq, new_dist_sq, drifts[has_moved], tile_radii
        )
        np.fill_diagonal(decreases[:, start:], -np.inf)
        bounds.append(decreases.max(axis=1))
    return np.concatenate(bounds)


def _max_distance_decrease(
    old_dist_sq: np.ndarray,
    new_dist_sq: np.ndarray,
    drift: np.ndarray,
    radius: np.ndarray,
) -> np.ndarray:
    """Bound the decrease in distance from any point in a ball to a moving centroid.

    ``old_dist_sq`` and ``new_dist_sq`` are the squared distances from the ball's centre to the
    centroid before and after the move.
    """
    axial_offset = (old_dist_sq - new_dist_sq).astype(float) / (2 * drift)
    old_dist_sq = old_dist_sq.astype(float)
    new_dist_sq = new_dist_sq.astype(float)
    midpoint_dist_sq = (old_dist_sq + new_dist_sq) / 2 - drift**2 / 4
    lateral_offset = np.sqrt(np.maximum(midpoint_dist_sq - axial_offset**2, 0))
    tangent = np.sqrt(np.maximum(midpoint_dist_sq - radius**2, 0))

    intersects_ray = (tangent == 0) | ((axial_offset > 0) & (lateral_offset <= radius))
    cosine = np.ones_like(axial_offset)
    np.divide(
        axial_offset * tangent + lateral_offset * radius,
        midpoint_dist_sq,
        out=cosine,
        where=~intersects_ray,
    )
    max_axial_offset = axial_offset + radius
    approaching_bound = np.minimum(drift * cosine, 2 * max_axial_offset)
    receding_bound = (
        2
        * drift
        * max_axial_offset
        / (np.sqrt(old_dist_sq) + np.sqrt(new_dist_sq) + 2 * radius)
    )
    return (
        np.where(max_axial_offset > 0, approaching_bound, receding_bound)
        + _MARGIN * drift
    )
