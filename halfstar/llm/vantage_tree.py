"""A vantage-point tree (Yianilos, 1993) for batched maximum inner product search.

The inner product is not a metric, but angular distance is. The tree therefore partitions directions
around vantage points, and the triangle inequality gives a lower bound on the angle between a query
and a node. Combined with the norms of the node's vectors, this bounds their projections onto the
query, which rank in the same order as their inner products. Vectors with very different norms are
first split into bands, so a large norm only loosens the bounds of its own band.
"""

import math
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128
# Maximum ratio between the largest and smallest norm in a band.
BAND_RATIO = 2
# Tolerances so that rounding error never prunes a true or tied neighbour.
COSINE_TOLERANCE = 1e-12
ANGLE_TOLERANCE = 1e-6


class Polar(NamedTuple):
    """Vectors as unit ``directions`` and ``lengths``."""

    directions: np.ndarray
    lengths: np.ndarray


def to_polar(vectors: np.ndarray) -> Polar:
    """Decompose non-zero, finite vectors into direction and norm, rescaling to avoid overflow."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(scaled := vectors / scales, axis=1, keepdims=True)
    with np.errstate(over="ignore"):
        return Polar(scaled / norms, np.nan_to_num(scales * norms)[:, 0])


def angles(directions: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the angles between each direction and one or more other directions."""
    return np.arccos(np.clip(directions @ others.T, -1, 1))


def should_visit(
    min_angle: np.ndarray,
    min_norm: np.ndarray,
    max_norm: np.ndarray,
    bars: np.ndarray,
    relaxation: float,
) -> np.ndarray:
    """Return whether to search vectors in a norm range that are ``min_angle`` or more from a query.

    They are pruned if they would miss the top k at ``relaxation`` times that angle. When all
    neighbours are roughly equidistant, that test alone would prune almost everything, so they must
    also be guaranteed to miss the top ``n_head``. ``bars`` holds the thresholds of ``Neighbours``.
    """

    def max_projection(angle: np.ndarray) -> np.ndarray:
        cosine = np.cos(np.clip(angle - ANGLE_TOLERANCE, 0, np.pi)) + COSINE_TOLERANCE
        return cosine * np.where(cosine > 0, max_norm, min_norm)

    top_k_threshold, head_threshold = bars
    return (max_projection(min_angle * relaxation) >= top_k_threshold) | (
        max_projection(min_angle) >= head_threshold
    )


class _Node(NamedTuple):
    """A node with its norm range (``lengths``) and leaf ``members`` or two children (``sides``).

    The children lie inside and outside ``radius`` of the ``vantage`` point. If there is no vantage
    point, they hold the high-norm and low-norm vectors respectively.
    """

    lengths: tuple[float, float]
    members: np.ndarray | None = None
    sides: tuple["_Node", ...] = ()
    vantage: np.ndarray | None = None
    radius: float = 0.0


class VantageTree:
    """An index over non-zero, finite vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        order = np.argsort(ids, kind="stable")
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._directions, self._lengths = to_polar(self._vectors)
        self._leaf_size = leaf_size
        self._root = self._build(np.arange(len(ids)))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
        bars: np.ndarray | float = -np.inf,
    ) -> "Neighbours":
        """Return each query's top ``k`` ids, excluding its own. An id is scored by its best vector.

        The distance to a split boundary is a lower bound for everything on the far side, which is
        pruned unless ``should_visit`` accepts it. The top ``k / relaxation`` are always found, so
        a factor of 1 gives exact search. Pass the thresholds from a search of other vectors as
        ``bars`` to prune this search too.
        """
        directions = to_polar(queries).directions
        has_duplicate_ids = (self._ids[1:] == self._ids[:-1]).any()
        top_k = Neighbours(
            len(queries), k, math.ceil(k / relaxation), bars, has_duplicate_ids
        )
        # Track the queries scanned per leaf, as rounding may put one on either side of a boundary.
        scanned_queries: dict[int, np.ndarray] = {}

        def scan_leaf(leaf: np.ndarray, active: np.ndarray) -> None:
            cosines = directions[active] @ self._directions[leaf].T
            norms = self._lengths[leaf]
            is_candidate = (cosines + COSINE_TOLERANCE) * norms >= top_k.bars[
                0, active, None
            ]
            row, column = np.nonzero(
                is_candidate & (query_ids[active, None] != self._ids[leaf])
            )
            scores = _inner_products(queries[active], self._vectors[leaf], row, column)
            projections = (cosines[row, column] - COSINE_TOLERANCE) * norms[column]
            top_k.offer(active[row], self._ids[leaf[column]], scores, projections)
            top_k.n_compared += cosines.size

        def visit(
            node: _Node, active: np.ndarray, min_angle: np.ndarray, first_pass: bool
        ) -> None:
            """Search a subtree. The bound ``min_angle`` is negative along a query's own path."""
            needs_visit = should_visit(
                min_angle, *node.lengths, top_k.bars[:, active], relaxation
            )
            needs_visit &= min_angle < 0 if first_pass else True
            active = active[needs_visit]
            min_angle = min_angle[needs_visit]
            if not len(active):
                return
            if node.members is not None:
                scan_leaf(
                    node.members,
                    np.setdiff1d(active, scanned_queries.get(id(node), ())),
                )
                scanned_queries[id(node)] = active
                return
            child_angles = min_angle, min_angle
            if node.vantage is not None:
                margin = angles(directions[active], node.vantage) - node.radius
                far_angle = np.maximum(min_angle, np.abs(margin))
                child_angles = np.where(
                    margin <= 0, [min_angle, far_angle], [far_angle, min_angle]
                )
            for child, child_angle in zip(node.sides, child_angles):
                visit(child, active, child_angle, first_pass)

        # Scan each query's own leaves first, so that the full traversal starts with tight bounds.
        for first_pass in (True, False):
            visit(
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), -1.0),
                first_pass,
            )
        return top_k

    def _build(self, members: np.ndarray) -> _Node:
        """Split by norm, or around the last member (farthest from the parent's vantage point)."""
        norms = self._lengths[members]
        min_norm, max_norm = norm_range = norms.min(), norms.max()
        if len(members) <= self._leaf_size:
            return _Node(norm_range, members)
        if max_norm / BAND_RATIO > min_norm:
            is_high_norm = norms > np.sqrt(min_norm) * np.sqrt(max_norm)
            bands = self._build(members[is_high_norm]), self._build(
                members[~is_high_norm]
            )
            return _Node(norm_range, sides=bands)
        vantage = self._directions[members[-1]]
        distances = angles(self._directions[members], vantage)
        order = np.argsort(distances, kind="stable")
        mid = len(members) // 2
        children = self._build(members[order[:mid]]), self._build(members[order[mid:]])
        return _Node(norm_range, None, children, vantage, distances[order[mid - 1]])


class Neighbours:
    """Each query's running top-k ``ids`` and ``scores``, best first; ties go to the smaller id.

    The two rows of ``bars`` hold each query's pruning thresholds: the minimum projection a vector
    needs to enter the top ``k``, and the minimum it needs to enter the top ``n_head``.
    """

    def __init__(
        self,
        n_queries: int,
        k: int,
        n_head: int,
        bars: np.ndarray | float,
        ids_repeat: bool,
    ):
        self.bars = np.full((2, n_queries), bars)
        self.ids = np.zeros((n_queries, k), np.int64)
        self.scores = np.full((n_queries, k), np.nan)
        self.n_compared = 0
        self._projections = np.full((n_queries, k), -np.inf)
        self._bar_places = [k - 1, n_head - 1]
        self._ids_repeat = ids_repeat

    def offer(
        self,
        query_rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        projections: np.ndarray,
    ) -> None:
        """Merge candidates into the top k. Empty slots have a NaN score, so they sort last."""
        affected = np.unique(query_rows)
        k = self.ids.shape[1]
        query_rows = np.append(np.repeat(affected, k), query_rows)
        ids = np.append(self.ids[affected], ids)
        scores = np.append(self.scores[affected], scores)
        projections = np.append(self._projections[affected], projections)
        if self._ids_repeat:
            by_id = np.lexsort((-scores, ids, query_rows))
            duplicates = by_id[1:][
                (np.diff(query_rows[by_id]) == 0) & (np.diff(ids[by_id]) == 0)
            ]
            scores[duplicates], projections[duplicates] = np.nan, -np.inf
        order = np.lexsort((ids, -scores, query_rows))
        top_indices = order[
            np.searchsorted(query_rows[order], affected)[:, None] + np.arange(k)
        ]
        self.ids[affected], self.scores[affected] = (
            ids[top_indices],
            scores[top_indices],
        )
        self._projections[affected] = projections[top_indices]
        thresholds = projections[top_indices[:, self._bar_places]].T
        self.bars[:, affected] = np.maximum(self.bars[:, affected], thresholds)


def _inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute selected inner products, summing in component order so equal vectors tie exactly."""
    sums = np.zeros(len(rows))
    for left_component, right_component in zip(left.T, right.T):
        sums += left_component[rows] * right_component[columns]
    return sums
