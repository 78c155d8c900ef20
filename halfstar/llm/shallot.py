"""Exact k-means assignment step for a block of points, using Shallot search (Borgelt, 2020).

Each point stores an upper bound on the distance to its assigned centroid, a lower bound on the
distance to all others, and the index of the second-nearest centroid. The point is skipped while
the bounds do not overlap. Otherwise the search starts from the closer of its two cached centroids
and visits that centroid's neighbours in order of increasing distance. It stops at a search radius
guaranteed to contain the two nearest centroids, and the radius shrinks as closer ones are found.

Bounds are conservative floats used only for pruning. The remaining centroids are compared by
integer squared distance, so ties are exact.
"""

from typing import NamedTuple

import numpy as np

# Safety factors that widen the bounds by far more than any rounding error.
ABOVE, BELOW = 1 + 1e-9, 1 - 1e-9
BOUNDS = np.dtype(
    [("nearest", "i4"), ("second", "i4"), ("upper", "f8"), ("lower", "f8")]
)
MAX_SAFE_INTEGER = 2.0**62


class Centroids(NamedTuple):
    """Centroid ``points``, how far each ``moved``, and ``neighbours`` by distance (``gaps``)."""

    points: np.ndarray
    moved: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray


def prepare_centroids(points: np.ndarray, previous_points: np.ndarray) -> Centroids:
    """Prepare centroids for the search, given their positions at the last bounds update."""
    distances = np.array([_root(squared_distances(points, point)) for point in points])
    # Make each centroid its own last neighbour, outside every search radius.
    np.fill_diagonal(distances, np.inf)
    shifts = _root(squared_distances(points, previous_points)) * ABOVE
    return Centroids(
        points, shifts, np.argsort(distances, kind="stable"), np.sort(distances) * BELOW
    )


def init_bounds(n_points: int, n_centroids: int) -> np.ndarray:
    """Return trivial initial bounds: an infinite upper bound and a zero lower bound."""
    return np.full(n_points, np.array((0, 1 % n_centroids, np.inf, 0), BOUNDS))


def reassign(points: np.ndarray, bounds: np.ndarray, centroids: Centroids) -> int:
    """Assign each point to its nearest centroid and return the number of distances computed.

    Updates ``bounds`` in place. Ties go to the centroid with the lower index.
    """
    if len(centroids.points) == 1:
        return 0
    nearest = bounds["nearest"]
    upper = bounds["upper"]
    lower = bounds["lower"]
    second_most_moved, most_moved = np.argsort(centroids.moved)[-2:]
    upper += centroids.moved[nearest]
    lower -= centroids.moved[
        np.where(nearest == most_moved, second_most_moved, most_moved)
    ]

    thresholds = np.maximum(lower, centroids.gaps[nearest, 0] / 2)
    candidate_rows = np.flatnonzero(upper >= thresholds)
    sq_distances = squared_distances(
        points[candidate_rows], centroids.points[nearest[candidate_rows]]
    )
    upper[candidate_rows] = _root(sq_distances) * ABOVE
    needs_search = upper[candidate_rows] >= thresholds[candidate_rows]
    rows = candidate_rows[needs_search]
    sq_distances = sq_distances[needs_search]
    bounds[rows], n_compared = _search_nearest_centroids(
        points[rows], bounds[rows], sq_distances, centroids
    )
    return len(candidate_rows) + n_compared


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return exact row-wise squared distances as int64, or Python ints if int64 could overflow."""
    upper_bound = left.shape[-1] * (_max_abs(left) + _max_abs(right)) ** 2
    differences = (
        left.astype(np.int64 if upper_bound < MAX_SAFE_INTEGER else object) - right
    )
    return (differences * differences).sum(axis=-1)


def cluster_sums(points: np.ndarray, labels: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return each cluster's exact coordinate sums, with its point count in the last column."""
    dtype = np.int64 if len(points) * _max_abs(points) < MAX_SAFE_INTEGER else object
    sums = np.zeros((n_clusters, points.shape[1] + 1), dtype)
    order = np.argsort(labels)
    cluster_ids, starts, counts = np.unique(
        labels[order], return_index=True, return_counts=True
    )
    sums[cluster_ids, :-1] = np.add.reduceat(points[order].astype(dtype), starts)
    sums[cluster_ids, -1] = counts
    return sums


def _search_nearest_centroids(
    points: np.ndarray,
    bounds: np.ndarray,
    assigned_sq_distances: np.ndarray,
    centroids: Centroids,
) -> tuple[np.ndarray, int]:
    """Find each point's two nearest centroids; return tight bounds and the comparison count."""
    best = _TwoNearest(bounds["nearest"], assigned_sq_distances)
    rows = np.arange(len(points))
    previous_second = bounds["second"]
    best.offer(
        rows,
        previous_second,
        squared_distances(points, centroids.points[previous_second]),
    )
    centre = best.numbers[0].copy()
    centre_distances = _root(best.distances[0])

    n_compared = len(points)
    for neighbours, neighbour_distances in zip(
        centroids.neighbours.T, centroids.gaps.T
    ):
        radius = (centre_distances[rows] + _root(best.distances[1, rows])) * ABOVE
        rows = rows[neighbour_distances[centre[rows]] <= radius]
        if not len(rows):
            break
        candidates = neighbours[centre[rows]]
        is_new = (candidates != bounds["nearest"][rows]) & (
            candidates != previous_second[rows]
        )
        rows_to_check = rows[is_new]
        candidates = candidates[is_new]
        distances = squared_distances(
            points[rows_to_check], centroids.points[candidates]
        )
        best.offer(rows_to_check, candidates, distances)
        n_compared += len(rows_to_check)

    upper, lower = _root(best.distances)
    return (
        np.rec.fromarrays([*best.numbers, upper * ABOVE, lower * BELOW], BOUNDS),
        n_compared,
    )


class _TwoNearest:
    """Each point's two nearest centroids so far: indices (``numbers``), squared ``distances``."""

    def __init__(self, centroid_ids: np.ndarray, distances: np.ndarray):
        self.numbers = np.stack([centroid_ids, np.full_like(centroid_ids, -1)])
        self.distances = np.stack([distances, distances])

    def offer(self, rows: np.ndarray, ids: np.ndarray, dists: np.ndarray) -> None:
        """Insert one candidate centroid per given row, moving displaced entries down one rank."""
        common_dtype = np.result_type(self.distances, dists)
        self.distances = self.distances.astype(common_dtype, copy=False)
        for rank in (0, 1):
            old_ids = self.numbers[rank, rows]
            old_dists = self.distances[rank, rows]
            is_better = (
                (old_ids < 0)
                | (dists < old_dists)
                | ((dists == old_dists) & (ids < old_ids))
            )
            self.numbers[rank, rows[is_better]] = ids[is_better]
            self.distances[rank, rows[is_better]] = dists[is_better]
            ids = np.where(is_better, old_ids, ids)
            dists = np.where(is_better, old_dists, dists)


def _root(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64))


def _max_abs(values: np.ndarray) -> float:
    return max(float(values.max(initial=0)), -float(values.min(initial=0)))
