"""Nearest-centroid assignment for integer vectors, using bounds to prune distance computations.

Implements the Shallot algorithm (Borgelt, "Even faster exact k-means clustering", 2020) on blocks
of vectors. Each vector has an upper bound on the distance to its centroid and a lower bound on the
distance to all others, and is skipped while these prove that its assignment is unchanged.
Otherwise it is compared with its previous nearest and second-nearest centroids. The closer one is
the centre of a ball that must contain the two nearest centroids. The centre's neighbours are
checked in order of distance, and the radius shrinks whenever a closer second-nearest is found.

Bounds are floating-point and are used only for pruning, with a safety margin. Remaining candidates
are compared by exact squared distance, with ties broken by centroid id, so the result matches an
exhaustive search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablewright.llm.vectors import row_dot_products

BOUNDS = np.dtype(
    [("nearest", "<i4"), ("second", "<i4"), ("upper", "<f8"), ("lower", "<f8")]
)

# Well above the rounding error of any distance whose square fits in 64 bits.
_MARGIN = 1e-4


@dataclass(frozen=True)
class Centroids:
    """The centroids of one iteration, and how far each has ``moved`` since the previous one.

    Row ``c`` of ``neighbours`` lists the other centroids by increasing distance from ``c``. The
    same row of ``gaps`` holds those distances.
    """

    points: np.ndarray
    moved: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def at(cls, points: np.ndarray, previous_points: np.ndarray) -> Centroids:
        distances = np.sqrt([squared_distances(points, point) for point in points])
        np.fill_diagonal(distances, np.inf)
        neighbours = np.argsort(distances, axis=1)[:, :-1].astype(np.int32)
        drift = np.sqrt(squared_distances(points, previous_points)) + _MARGIN
        return cls(
            points, drift, neighbours, np.take_along_axis(distances, neighbours, axis=1)
        )


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the exact squared Euclidean distance from each vector to its corresponding point."""
    differences = np.subtract(vectors, points, dtype=np.int64)
    return row_dot_products(differences, differences)


def init_bounds(n_vectors: int, n_centroids: int) -> np.ndarray:
    """Return trivial bounds for vectors that have not been assigned yet."""
    return np.full(n_vectors, np.array((0, min(1, n_centroids - 1), np.inf, 0), BOUNDS))


def reassign(vectors: np.ndarray, bounds: np.ndarray, centroids: Centroids) -> int:
    """Update ``bounds`` in place for the new centroids; return the number of distances computed."""
    nearest = bounds["nearest"]
    upper = bounds["upper"]
    lower = bounds["lower"]
    drift = centroids.moved
    if len(drift) == 1:
        return 0
    second_max_drift, max_drift = np.sort(drift)[-2:]
    upper += drift[nearest]
    lower -= np.where(drift == max_drift, second_max_drift, max_drift)[nearest]
    prune_threshold = np.maximum(lower, centroids.gaps[nearest, 0] / 2) - _MARGIN

    unpruned = np.flatnonzero(upper >= prune_threshold)
    sq_dists = squared_distances(vectors[unpruned], centroids.points[nearest[unpruned]])
    upper[unpruned] = np.sqrt(sq_dists)
    needs_search = upper[unpruned] >= prune_threshold[unpruned]
    rows = unpruned[needs_search]
    bounds[rows], n_distances = _search_nearest_centroids(
        vectors[rows], bounds[rows], sq_dists[needs_search], centroids
    )
    return len(unpruned) + n_distances


def _search_nearest_centroids(
    vectors: np.ndarray,
    bounds: np.ndarray,
    nearest_sq: np.ndarray,
    centroids: Centroids,
) -> tuple[np.ndarray, int]:
    """Find the two nearest centroids; return exact bounds and the number of distances computed.

    ``nearest_sq`` holds each vector's squared distance to its previously assigned centroid.
    """
    nearest = bounds["nearest"]
    second = bounds["second"]
    second_sq = squared_distances(vectors, centroids.points[second])

    def swap_if_closer(rows: np.ndarray) -> None:
        rows = rows[
            _is_closer(second_sq[rows], second[rows], nearest_sq[rows], nearest[rows])
        ]
        nearest[rows], second[rows] = second[rows], nearest[rows]
        nearest_sq[rows], second_sq[rows] = second_sq[rows], nearest_sq[rows]

    active = np.arange(len(vectors))
    n_distances = len(vectors)
    swap_if_closer(active)
    centre = nearest.copy()
    initial_second = second.copy()
    centre_dists = np.sqrt(nearest_sq)
    for neighbours, neighbour_dists in zip(centroids.neighbours.T, centroids.gaps.T):
        radius = centre_dists[active] + np.sqrt(second_sq[active]) + _MARGIN
        active = active[neighbour_dists[centre[active]] <= radius]
        if not len(active):
            break
        rows = active[neighbours[centre[active]] != initial_second[active]]
        candidates = neighbours[centre[rows]]
        sq_dists = squared_distances(vectors[rows], centroids.points[candidates])
        closer = _is_closer(sq_dists, candidates, second_sq[rows], second[rows])
        second[rows[closer]], second_sq[rows[closer]] = (
            candidates[closer],
            sq_dists[closer],
        )
        swap_if_closer(rows[closer])
        n_distances += len(rows)
    bounds["upper"], bounds["lower"] = np.sqrt(nearest_sq), np.sqrt(second_sq)
    return bounds, n_distances


def _is_closer(
    sq_dists: np.ndarray,
    ids: np.ndarray,
    other_sq_dists: np.ndarray,
    other_ids: np.ndarray,
) -> np.ndarray:
    return (sq_dists < other_sq_dists) | (
        (sq_dists == other_sq_dists) & (ids < other_ids)
    )
