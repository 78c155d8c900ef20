"""Shard vectors by similarity and use distance bounds to route queries to shards.

A vector's cell is its nearest sampled vantage point, and its region is the combination of that cell
and its norm band. Regions are ordered so that similar cells are adjacent, then range-partitioned
into equal-sized shards. A shard can therefore hold many small regions or part of a large one.
"""

import numpy as np
import pyarrow as pa

from halfstar.llm.vantage_tree import BAND_RATIO, angles, should_visit, to_polar

# Number of bands on each side of the median norm. The outermost bands are unbounded.
OUTER_BAND = 8
# Batch size, in pairs, for comparing vectors with vantage points or regions.
PAIRS_PER_BATCH = 1 << 20


class Regions:
    """A partitioning into regions, derived from a sample of vectors of the same dimension."""

    def __init__(self, sample: np.ndarray):
        directions, norms = to_polar(sample)
        self.vantages = _order_by_nearest_neighbour(np.unique(directions, axis=0))
        self._usual_scale = np.median(np.log(norms))

    def locate(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each vector's ``region``, ``angle`` to its vantage point, and ``length``."""
        directions, norms = to_polar(vectors)
        batches = _batch_slices(len(vectors), len(self.vantages))
        cells = np.concatenate(
            [(directions[batch] @ self.vantages.T).argmax(1) for batch in batches]
        )
        cosines = np.einsum("ij,ij->i", directions, self.vantages[cells])
        bands = np.rint((np.log(norms) - self._usual_scale) / np.log(BAND_RATIO))
        bands = OUTER_BAND + bands.clip(-OUTER_BAND, OUTER_BAND).astype(np.int64)
        regions = bands * len(self.vantages) + cells
        return {
            "region": regions,
            "angle": np.arccos(cosines.clip(-1, 1)),
            "length": norms,
        }


class ShardMap:
    """A mapping of non-empty regions to ``n_shards`` shards of at most ``shard_rows`` vectors.

    ``stats`` lists each ``region`` with its ``count``, ``radius``, ``shortest`` and ``longest``.
    """

    def __init__(self, regions: Regions, stats: pa.Table, shard_rows: int):
        names = ("region", "count", "radius", "shortest", "longest")
        columns = (
            column.to_numpy() for column in stats.sort_by("region").select(names)
        )
        self._numbers, self._counts, self._radii, self._shortest, self._longest = (
            columns
        )
        self._vantages = regions.vantages
        bands, self._cells = np.divmod(self._numbers, len(self._vantages))
        self._starts, n_vectors = np.cumsum(self._counts) - self._counts, int(
            self._counts.sum()
        )
        self.n_shards = -(-n_vectors // shard_rows)
        self._shard_rows = -(-n_vectors // self.n_shards)
        # High-norm vectors make the best neighbours, but a few outliers would not fill the top k.
        high_norm_idx = (
            self._starts.searchsorted(n_vectors - self._shard_rows / 2, "right") - 1
        )
        self._homes = np.flatnonzero(bands == bands[high_norm_idx])

    def shards_of(self, regions: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return each vector's shard, using random ``salts`` to spread vectors within a region."""
        indices = self._numbers.searchsorted(regions)
        return (
            self._starts[indices] + salts % self._counts[indices]
        ) // self._shard_rows

    def homes_of(self, queries: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return, for each query, a shard that is likely to hold high-scoring neighbours."""
        directions = to_polar(queries).directions
        vantages = self._vantages[self._cells[self._homes]]
        batches = _batch_slices(len(queries), len(vantages))
        nearest = np.concatenate(
            [(directions[batch] @ vantages.T).argmax(1) for batch in batches]
        )
        return self.shards_of(self._numbers[self._homes[nearest]], salts)

    def routes(
        self, queries: np.ndarray, thresholds: np.ndarray, relaxation: float
    ) -> pa.ListArray:
        """Return each query's candidate shards as inclusive ranges from ``first`` to ``last``."""
        directions = to_polar(queries).directions
        norm_range = (self._shortest, self._longest)
        parts = []
        for batch in _batch_slices(
            len(queries), len(self._numbers) + len(self._vantages)
        ):
            min_angles = self._gaps(directions[batch])
            parts.append(
                self._runs(
                    should_visit(
                        min_angles, *norm_range, thresholds[:, batch, None], relaxation
                    )
                )
            )
        return pa.concat_arrays(parts)

    def _gaps(self, directions: np.ndarray) -> np.ndarray:
        """Lower-bound the angle from each direction to each region using the triangle inequality.

        A region's vectors lie within its radius of its vantage point and no closer to any other.
        """
        vantage_angles = angles(directions, self._vantages)
        region_angles = vantage_angles[:, self._cells]
        excess_angles = region_angles - vantage_angles.min(axis=1, keepdims=True)
        return np.maximum(region_angles - self._radii, excess_angles / 2)

    def _runs(self, is_selected: np.ndarray) -> pa.ListArray:
        """Return shard ranges for each row's selected regions, merging any that touch or overlap."""
        rows, region_indices = np.nonzero(is_selected)
        first = self._starts[region_indices] // self._shard_rows
        last = (self._starts + self._counts - 1)[region_indices] // self._shard_rows
        is_start = (np.diff(rows, prepend=-1) > 0) | (first > np.roll(last, 1) + 1)
        ranges = pa.record_batch(
            {"first": first[is_start], "last": last[np.roll(is_start, -1)]}
        )
        offsets = (
            rows[is_start]
            .searchsorted(np.arange(len(is_selected) + 1))
            .astype(np.int32)
        )
        return pa.ListArray.from_arrays(offsets, ranges.to_struct_array())


def _order_by_nearest_neighbour(directions: np.ndarray) -> np.ndarray:
    """Order the directions greedily, always moving to the nearest unvisited one."""
    order = [0]
    is_unvisited = np.ones(len(directions), bool)
    while len(order) < len(directions):
        is_unvisited[order[-1]] = False
        order.append(
            np.where(is_unvisited, directions @ directions[order[-1]], -np.inf).argmax()
        )
    return directions[order]


def _batch_slices(n_rows: int, pairs_per_row: int) -> list[slice]:
    batch_size = max(PAIRS_PER_BATCH // pairs_per_row, 1)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]
