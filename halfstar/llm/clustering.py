"""Exact k-means on fixed-point integer embeddings, so results do not depend on partitioning.

Vectors are packed once into blocks, each holding the Shallot bounds of its points. Each iteration
reads the blocks, updates their bounds and writes them to shared storage to survive executor loss.
Only the blocks' partial sums are shuffled, and only the centroids are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    nvl2,
    posexplode,
    sha2,
    transform,
    when,
)

from halfstar.llm.shallot import (
    BOUNDS,
    Centroids,
    prepare_centroids,
    cluster_sums,
    init_bounds,
    reassign,
    squared_distances,
)
from halfstar.operators.joins import lookup
from halfstar.sources.tables import create_literal_df
from halfstar.sources.workspace import Scratch, materialize

N_CLUSTERS = 8
N_ITERATIONS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3
# Every task receives the centroids and their pairwise distance matrix, so cap the size of both.
MAX_CLUSTERS = 2048
MAX_CENTROID_COMPONENTS = 1 << 21
# Spark reads thousands of rows per batch, so limit each block to tens of kilobytes.
BLOCK_COMPONENTS = 1 << 13
BLOCKS_PER_BATCH = 256

EXACT_SUM_TYPE = "DECIMAL(38, 0)"
BLOCK_SCHEMA = "ids ARRAY<BIGINT>, points BINARY, bounds BINARY"
SUMMED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, sums ARRAY<{EXACT_SUM_TYPE}>"
MEMBER_SCHEMA = "vec_id BIGINT, cluster INT, distance BIGINT"


class ClusteringResult(NamedTuple):
    """Cluster assignments and per-cluster statistics from k-means.

    ``members`` has ``vec_id``, ``cluster`` and squared ``distance``. ``clusters`` has one row per
    ``cluster`` with its ``centroid``, ``n_vectors`` and ``inertia`` (sum of squared distances).
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int = N_CLUSTERS,
    n_iterations: int = N_ITERATIONS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
) -> ClusteringResult:
    """Cluster ``embedding`` vectors of length ``dimensions``, quantized as floor(scale * x).

    The initial centroids are the vectors with the lowest SHA-256 of ``seed:vec_id``. Each iteration
    assigns every vector to its nearest centroid, breaking ties by lowest cluster id, then sets each
    centroid to the floored mean of its vectors. Empty clusters keep their centroid. A final
    assignment produces the result.

    Vectors are skipped if they are null, have the wrong length or contain a null or non-finite
    component. Duplicate rows are all counted and returned, null ids are picked last as initial
    centroids, and extra columns are ignored. The cluster count is capped at the vector count, so
    empty input returns no rows. Components that overflow 64 bits are clamped; distances and sums
    that overflow are null.
    """
    max_clusters = min(MAX_CLUSTERS, MAX_CENTROID_COMPONENTS // dimensions)
    if not 1 <= n_clusters <= max_clusters:
        raise ValueError(
            f"Vectors of {dimensions} components can form 1 to {max_clusters} clusters"
        )
    spark = vectors.sparkSession
    points = _to_fixed_point(vectors, dimensions, scale)
    members, centroids = _run_kmeans(
        points, _init_centroids(points, n_clusters, seed), n_iterations
    )

    centroid_rows = enumerate(centroids.tolist())
    centroids_df = create_literal_df(
        spark, centroid_rows, "cluster INT, centroid ARRAY<BIGINT>"
    )
    cluster_stats = members.groupBy("cluster").agg(
        count("*").alias("n_vectors"), exact_sum("distance").alias("inertia")
    )
    zero_if_empty = {
        name: nvl2("n_vectors", name, lit(0)) for name in ("n_vectors", "inertia")
    }
    clusters = lookup(centroids_df, cluster_stats, "cluster").withColumns(zero_if_empty)
    return ClusteringResult(members, materialize(clusters))


def exact_sum(col_name: str) -> Column:
    """Sum a bigint column, returning null if any value is null or the sum overflows."""
    total = F.sum(col(col_name).cast(EXACT_SUM_TYPE)).try_cast("bigint")
    return when(count(col_name) == count("*"), total)


def _to_fixed_point(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    point = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    valid_vectors = vectors.filter((F.size("embedding") == dimensions) & is_finite)
    return valid_vectors.select(col("vec_id").cast("bigint"), point.alias("point"))


def _init_centroids(points: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    seeded_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    ordered = points.withColumn("draw", seeded_hash).orderBy(
        asc_nulls_last("draw"), "point"
    )
    return np.array([row["point"] for row in ordered.take(n_clusters)], np.int64)


def _run_kmeans(
    points: DataFrame, centroids: np.ndarray, n_iterations: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the final members and centroids, storing at most two iterations' blocks at a time."""
    spark = points.sparkSession
    prev_centroids = centroids
    if not len(centroids):
        return create_literal_df(spark, [], MEMBER_SCHEMA), centroids
    blocks = points.mapInArrow(
        partial(_pack_blocks, n_clusters=len(centroids)), BLOCK_SCHEMA
    )
    with ExitStack() as stack:
        scratch = stack.enter_context(Scratch(spark))
        for _ in range(n_iterations):
            prev_scratch, scratch = scratch, stack.enter_context(Scratch(spark))
            assign_fn = partial(
                _assign_clusters, centroids=prepare_centroids(centroids, prev_centroids)
            )
            blocks = scratch.keep(
                _map_block_batches(blocks, assign_fn, SUMMED_BLOCK_SCHEMA)
            )
            prev_scratch.close()
            prev_centroids, centroids = centroids, _update_centroids(blocks, centroids)
            if np.array_equal(prev_centroids, centroids):
                break
        distance_fn = partial(
            _compute_distances, centroids=prepare_centroids(centroids, prev_centroids)
        )
        return (
            materialize(_map_block_batches(blocks, distance_fn, MEMBER_SCHEMA)),
            centroids,
        )


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Compute new centroids from the blocks' partial ``sums``."""
    totals_df = (
        blocks.select(posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
    )
    totals = map(int, totals_df.toArrow().sort_by("pos")["total"].to_pylist())
    sums = np.array(list(totals), object).reshape(len(centroids), -1)
    counts = sums[:, -1:]
    return np.where(
        counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids
    ).astype(np.int64)


def _map_block_batches(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCKS_PER_BATCH):
                yield func(batch.slice(start, BLOCKS_PER_BATCH))

    return blocks.drop("sums").mapInArrow(apply_in_chunks, schema)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], n_clusters: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks, storing points in the smallest integer type that fits."""
    for batch in filter(len, batches):
        points = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
        starts = range(0, len(points), max(BLOCK_COMPONENTS // points.shape[1], 1))
        chunks = np.split(points, starts[1:])
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays(
                    [*starts, len(points)], batch["vec_id"]
                ),
                "points": [_downcast_to_bytes(chunk) for chunk in chunks],
                "bounds": [
                    init_bounds(len(chunk), n_clusters).tobytes() for chunk in chunks
                ],
            }
        )


def _downcast_to_bytes(points: np.ndarray) -> bytes:
    return points.astype(np.min_scalar_type(min(points.min(), ~points.max()))).tobytes()


def _update_bounds(
    blocks: pa.RecordBatch, centroids: Centroids
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the blocks and return their points and bounds after a nearest-centroid search."""
    dimensions = centroids.points.shape[1]
    sizes = blocks["ids"].value_lengths().to_numpy() * dimensions
    buffers = zip(blocks["points"].to_pylist(), sizes)
    points = np.concatenate(
        [np.frombuffer(buf, f"i{len(buf) // size}") for buf, size in buffers]
    )
    points = points.reshape(-1, dimensions)
    bounds = np.frombuffer(bytearray().join(blocks["bounds"].to_pylist()), BOUNDS)
    reassign(points, bounds, centroids)
    return points, bounds


def _assign_clusters(blocks: pa.RecordBatch, centroids: Centroids) -> pa.RecordBatch:
    """Return the blocks with updated bounds. The first block holds the whole batch's ``sums``."""
    points, bounds = _update_bounds(blocks, centroids)
    sums = (
        cluster_sums(points, bounds["nearest"], len(centroids.points)).ravel().tolist()
    )
    ends = np.cumsum(blocks["ids"].value_lengths())
    return pa.record_batch(
        {
            "ids": blocks["ids"],
            "points": blocks["points"],
            "bounds": [chunk.tobytes() for chunk in np.split(bounds, ends[:-1])],
            "sums": pa.array(
                [sums, *[None] * (len(blocks) - 1)], pa.list_(pa.decimal128(38))
            ),
        }
    )


def _compute_distances(blocks: pa.RecordBatch, centroids: Centroids) -> pa.RecordBatch:
    points, bounds = _update_bounds(blocks, centroids)
    distances = squared_distances(points, centroids.points[bounds["nearest"]])
    overflows = distances > np.iinfo(np.int64).max
    return pa.record_batch(
        {
            "vec_id": blocks["ids"].flatten(),
            "cluster": bounds["nearest"].copy(),
            "distance": pa.array(
                np.where(overflows, 0, distances).astype(np.int64), mask=overflows
            ),
        }
    )
