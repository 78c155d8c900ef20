"""Exact Hamming-distance join using the generalised pigeonhole principle (Qin et al., 2018).

The 64 bits are split into m partitions. For any thresholds of at least -1 that sum to
``max_distance - m + 1``, two fingerprints within ``max_distance`` are within the threshold in at
least one partition. Thresholds are chosen per fingerprint to minimize the estimated candidates:
partitions where its key is hot are skipped (-1), and the others get a larger search radius.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from halfstar.llm.batches import concat_ranges, steps
from halfstar.llm.components import EDGE_SCHEMA, contract_edges
from halfstar.operators.joins import lookup
from halfstar.sources.workspace import Scratch

BITS = 64
# Candidate counts are exact within chunks of this many bits. Chunks are assumed independent.
HISTOGRAM_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100
TILE_SIZE = 1024
ROWS_PER_BATCH = 1 << 20


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    scratch: Scratch,
    n_partitions: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    Pairs of distinct fingerprints are verified and contracted inside tasks, never materialized as
    rows. ``n_partitions`` defaults to a value based on the fingerprint count. It and ``tile_size``
    affect performance, not the resulting components.
    """
    counts = _sum_count_vectors(
        fingerprints_df, _count_bit_cooccurrences, (BITS + 1) ** 2
    ).reshape(BITS + 1, -1)
    n_fingerprints = int(counts[BITS, BITS])
    n_partitions = n_partitions or choose_partition_count(n_fingerprints, max_distance)
    if not 2 <= n_partitions <= BITS:
        raise ValueError(f"There must be 2 to {BITS} partitions")
    partitions = group_correlated_bits(_compute_correlations(counts), n_partitions)
    estimator = CandidateEstimator.fit(
        fingerprints_df, partitions, n_fingerprints, max_distance
    )

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(estimator.costs(values))
            yield from _generate_signatures(values, partitions, thresholds)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _verify_tiles(batch["probes"], batch["entries"], max_distance)

    signatures_df = fingerprints_df.mapInArrow(
        emit_signatures, "bucket BIGINT, fingerprint BIGINT, is_probe BOOLEAN"
    )
    # A retried task may emit different spanning edges, so materialize to avoid mixing attempts.
    return scratch.keep(
        _build_tiles(signatures_df, tile_size, scratch).mapInArrow(
            verify_candidates, EDGE_SCHEMA
        )
    )


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes, but keep buckets small as the corpus grows.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        levels = map(len, np.array_split(range(max_distance + 1), n_partitions))
        n_probes = sum(
            math.comb(width, n_flips) for level in levels for n_flips in range(level)
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(2, max(max_distance + 2, 3)), key=estimate_cost)


def group_correlated_bits(
    correlations: np.ndarray, n_partitions: int
) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of nearly equal width.

    This concentrates skew in a few partitions, which threshold allocation can then skip.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        bits = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by ``[partition, fingerprint]``.

    ``costs[partition, t + 1, fingerprint]`` is the cost of threshold t, up to the maximum distance.
    The levels t + 1 must sum to that distance plus one. Solved by dynamic programming.
    """
    _, n_levels, n_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: total + 1] + min_costs[total::-1]
            for total in range(n_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    remaining = np.full(n_fingerprints, n_levels - 1)
    levels = []
    for choice in reversed(choices):
        levels.append(choice[remaining, np.arange(n_fingerprints)])
        remaining = remaining - levels[-1]
    return np.array([remaining, *reversed(levels)]) - 1


class CandidateEstimator:
    """Estimates, per partition, how many fingerprints are within each distance of a given one."""

    def __init__(
        self, tables: list[list[tuple[Sequence[int], np.ndarray]]], n_fingerprints: int
    ):
        self._tables = tables
        self._n_prints = n_fingerprints

    @classmethod
    def fit(
        cls,
        fingerprints_df: DataFrame,
        partitions: list[list[int]],
        n_fingerprints: int,
        max_distance: int,
    ) -> "CandidateEstimator":
        """Build histograms over all fingerprints. Their size is independent of the row count."""
        partition_chunks = [
            list(itertools.batched(bits, HISTOGRAM_BITS)) for bits in partitions
        ]
        all_chunks = list(itertools.chain(*partition_chunks))
        end_offsets = np.cumsum([1 << len(chunk) for chunk in all_chunks])

        def compute_histograms(values: np.ndarray) -> np.ndarray:
            histograms = [
                np.bincount(_extract_bits(values, chunk), None, 1 << len(chunk))
                for chunk in all_chunks
            ]
            return np.concatenate(histograms)

        freqs = _sum_count_vectors(
            fingerprints_df, compute_histograms, end_offsets[-1]
        ) / max(n_fingerprints, 1)
        freqs_by_chunk = dict(zip(all_chunks, np.split(freqs, end_offsets)))
        tables = [
            [
                (
                    chunk,
                    _compute_distance_histogram(freqs_by_chunk[chunk], max_distance),
                )
                for chunk in chunks
            ]
            for chunks in partition_chunks
        ]
        return cls(tables, n_fingerprints)

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Return the probe cost plus estimated candidates, shaped for ``allocate_thresholds``."""
        costs = []
        for tables in self._tables:
            distance_pmf, *other_pmfs = (
                table[:, _extract_bits(values, chunk)] for chunk, table in tables
            )
            distances = range(len(distance_pmf))
            for pmf in other_pmfs:
                distance_pmf = [
                    (distance_pmf[: d + 1] * pmf[d::-1]).sum(axis=0) for d in distances
                ]
            width = sum(len(chunk) for chunk, _ in tables)
            probe_costs = np.array(
                [[PROBE_COST * math.comb(width, d)] for d in distances]
            )
            cumulative_costs = np.cumsum(
                probe_costs + self._n_prints * np.array(distance_pmf), axis=0
            )
            costs.append(np.pad(cumulative_costs, ((1, 0), (0, 0))))
        return np.array(costs)


def _sum_count_vectors(
    fingerprints_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum count vectors over all fingerprints, pre-aggregating per task and then by cell."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy())
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    by_cell = fingerprints_df.mapInArrow(
        count_batches, "cell BIGINT, n BIGINT"
    ).groupBy("cell")
    totals = by_cell.agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), size)


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set. An extra always-set bit gives the marginals."""
    bits = np.column_stack(
        [values[:, None] >> np.arange(BITS) & 1, np.ones(len(values))]
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _compute_correlations(counts: np.ndarray) -> np.ndarray:
    freqs = counts[:BITS, :BITS] / max(counts[BITS, BITS], 1)
    covariance = freqs - np.outer(freqs.diagonal(), freqs.diagonal())
    std_product = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    return np.divide(
        covariance, std_product, out=np.zeros_like(std_product), where=std_product > 0
    )


def _extract_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _compute_distance_histogram(freqs: np.ndarray, max_distance: int) -> np.ndarray:
    """For every key, sum the relative frequencies of the keys at each exact Hamming distance."""
    keys = np.arange(len(freqs))
    table = np.zeros((max_distance + 1, len(freqs)), np.float32)
    table[0] = freqs
    for bit in range(len(freqs).bit_length() - 1):
        table[1:] += table[:-1, keys ^ 1 << bit]
    return table


def _generate_signatures(
    values: np.ndarray, partitions: list[list[int]], thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield an index entry per fingerprint and partition, plus probes within its threshold."""

    def build_batch(
        partition_id: int, keys: np.ndarray, fingerprints: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        columns = [
            keys * len(partitions) + partition_id,
            fingerprints,
            np.full(len(keys), is_probe),
        ]
        return pa.record_batch(columns, names=["bucket", "fingerprint", "is_probe"])

    for partition_id, (bits, partition_thresholds) in enumerate(
        zip(partitions, thresholds)
    ):
        keys = _extract_bits(values, bits)
        yield build_batch(partition_id, keys, values, False)
        for n_flips in range(partition_thresholds.max(initial=-1) + 1):
            flips = itertools.combinations(1 << np.arange(len(bits)), n_flips)
            masks = np.array([sum(flipped) for flipped in flips], np.int64)
            probe_rows = np.flatnonzero(partition_thresholds >= n_flips)
            for batch in steps(np.full(len(probe_rows), len(masks)), ROWS_PER_BATCH):
                probe_keys = (keys[probe_rows[batch], None] ^ masks).ravel()
                yield build_batch(
                    partition_id,
                    probe_keys,
                    values[probe_rows[batch]].repeat(len(masks)),
                    True,
                )


def _build_tiles(
    signatures_df: DataFrame, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Collect each bucket's ``probes`` and ``entries``, salting skewed buckets into a tile grid."""
    sides = {"probes": col("is_probe"), "entries": ~col("is_probe")}
    slice_counts = [
        ceil(count_if(predicate) / tile_size).alias(side)
        for side, predicate in sides.items()
    ]
    skewed_df = scratch.keep(
        signatures_df.groupBy("bucket").agg(*slice_counts).filter(greatest(*sides) > 1)
    )

    def assign_slices(side: str) -> Column:
        n_slices = greatest(side, lit(1))
        salt = array(pmod(xxhash64("fingerprint"), n_slices))
        return explode(
            when(sides[side], salt).otherwise(sequence(lit(0), n_slices - 1))
        )

    salted_df = lookup(signatures_df, skewed_df, "bucket", salt_by=signatures_df)
    for side in sides:
        salted_df = salted_df.withColumn(f"{side}_slice", assign_slices(side))
    agg_exprs = [
        collect_list(when(predicate, col("fingerprint"))).alias(side)
        for side, predicate in sides.items()
    ]
    tiles_df = salted_df.groupBy("bucket", "probes_slice", "entries_slice").agg(
        *agg_exprs
    )
    return tiles_df.filter(array_min("probes") < array_max("entries")).select(*sides)


def _verify_tiles(
    probes: pa.ListArray, entries: pa.ListArray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield contracted edges for the candidate pairs within ``max_distance``.

    Every pair is found in both directions, so only those with ``probe < entry`` are kept.
    """
    n_probes, n_entries = (
        side.value_lengths().to_numpy() for side in (probes, entries)
    )
    flat_probes = probes.flatten().to_numpy()
    flat_entries = entries.flatten().to_numpy()
    n_candidates = np.repeat(n_entries, n_probes)
    entry_offsets = np.repeat(np.cumsum(n_entries) - n_entries, n_probes)
    for batch in steps(n_candidates, ROWS_PER_BATCH):
        probe = np.repeat(flat_probes[batch], n_candidates[batch])
        entry = flat_entries[concat_ranges(entry_offsets[batch], n_candidates[batch])]
        distance = np.bitwise_count((probe ^ entry).view(np.uint64))
        is_edge = (distance <= max_distance) & (probe < entry)
        yield contract_edges(probe[is_edge], entry[is_edge])
