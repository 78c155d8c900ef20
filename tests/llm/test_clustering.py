import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from halfstar.llm.clustering import cluster_vectors
from halfstar.llm.shallot import prepare_centroids, init_bounds, reassign
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_embeddings_df, with_clashing_columns


def pairwise_squared_distances(points, centroids):
    return ((points[:, None].astype(object) - centroids) ** 2).sum(axis=2)


def means(points, labels, centroids):
    groups = (points[labels == i].astype(object) for i in range(len(centroids)))
    updated = [
        sum(group) // len(group) if len(group) else old
        for group, old in zip(groups, centroids)
    ]
    return np.array(updated, np.int64)


def reference_k_means(rows, n_clusters, n_iter):
    """Run brute-force k-means and return the assignments and cluster summaries."""

    def sampling_key(i):
        return (
            ids[i] is None,
            sha256(f"3:{ids[i]}".encode()).hexdigest(),
            points[i].tolist(),
        )

    def try_cast_long(value):
        return value if value < 2**63 else None

    ids = [id_ for id_, _ in rows]
    scaled = [[math.floor(1024 * x) for x in vector] for _, vector in rows]
    points = np.clip(np.array(scaled, object), -(2**63), 2**63 - 1).astype(np.int64)
    centroids = points[sorted(range(len(rows)), key=sampling_key)[:n_clusters]]
    for _ in range(n_iter):
        centroids = means(
            points,
            pairwise_squared_distances(points, centroids).argmin(axis=1),
            centroids,
        )
    distances = pairwise_squared_distances(points, centroids)
    labels = distances.argmin(axis=1)
    min_distances = distances.min(axis=1)
    clusters = [
        (
            i,
            centroid,
            int((labels == i).sum()),
            try_cast_long(min_distances[labels == i].sum()),
        )
        for i, centroid in enumerate(centroids.tolist())
    ]
    return list(zip(ids, labels.tolist(), map(try_cast_long, min_distances))), clusters


def assert_matches_reference(df, valid_rows, n_clusters, n_iter):
    results = cluster_vectors(df, n_clusters, n_iter, dimensions=len(valid_rows[0][1]))
    for actual, expected in zip(
        results, reference_k_means(valid_rows, n_clusters, n_iter)
    ):
        assert_same_rows(actual, expected)


@settings(max_examples=200, deadline=None)
@given(st.data(), st.integers(1, 9), st.sampled_from([2, 40, 2**40, 2**63 - 1]))
def test_bounds_and_tie_breaking_hold_after_centroid_updates(
    data, n_centroids, max_abs
):
    def draw_points(*shape):
        return data.draw(
            arrays(np.int64, shape, elements=st.integers(-max_abs, max_abs))
        )

    points = draw_points(20, 2)
    centroids = draw_points(n_centroids, 2)
    bounds = init_bounds(len(points), n_centroids)
    prev_centroids = centroids
    for reinit in (False, False, True, False):
        reassign(points, bounds, prepare_centroids(centroids, prev_centroids))
        distances = pairwise_squared_distances(points, centroids)
        assert bounds["nearest"].tolist() == distances.argmin(axis=1).tolist()
        sorted_distances = np.sqrt(np.sort(distances).astype(float))
        assert (bounds["upper"] >= sorted_distances[:, 0]).all()
        assert (bounds["lower"][:, None] <= sorted_distances[:, 1:]).all()
        updated = (
            draw_points(n_centroids, 2)
            if reinit
            else means(points, bounds["nearest"], centroids)
        )
        prev_centroids, centroids = centroids, updated


def test_reassign_finds_second_nearest_and_prunes_distance_computations():
    rng = np.random.default_rng(0)
    centres = rng.integers(-5000, 5000, (40, 6))
    points = centres[rng.integers(40, size=2000)] + rng.integers(-300, 300, (2000, 6))
    prev_centroids = centroids = points[:40]
    bounds, fractions = init_bounds(2000, 40), []
    for iteration in range(10):
        fractions.append(
            reassign(points, bounds, prepare_centroids(centroids, prev_centroids))
            / (2000 * 40)
        )
        if iteration == 0:
            searched = bounds["lower"] > 0
            ranked = np.argsort(
                pairwise_squared_distances(points[searched], centroids), kind="stable"
            )
            assert (
                searched.mean() > 0.9
                and (bounds["second"][searched] == ranked[:, 1]).all()
            )
        prev_centroids = centroids
        centroids = means(points, bounds["nearest"], centroids)
    assert fractions[0] < 1 and fractions[1] < 0.3 and fractions[-1] < 0.03


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_matches_reference_k_means_regardless_of_partitioning(spark, n_partitions):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    vectors[::3] = vectors[0]
    vectors[1000:] *= 100
    rows = list(enumerate(vectors.tolist(), -700))
    assert_matches_reference(
        make_embeddings_df(spark, rows).repartition(n_partitions), rows, 8, 4
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0.0, -0.0]),
        (2, [-1e-9, 0.5]),
        (2, [3.0, 0.5]),
        (None, [1.0, 1.0]),
    ] * 2
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = with_clashing_columns(
        make_embeddings_df(spark, [*valid_rows, *enumerate(invalid_vectors, 10)])
    )
    for n_clusters, n_iter in [(1, 3), (3, 0), (3, 10), (20, 10)]:
        assert_matches_reference(df, valid_rows, n_clusters, n_iter)


@pytest.mark.parametrize("size", [1e6, 1e12, 1e30])
def test_large_components_are_exact_and_long_overflow_returns_null(spark, size):
    rows = list(
        enumerate((np.random.default_rng(2).uniform(-1, 1, (12, 3)) * size).tolist())
    )
    assert_matches_reference(make_embeddings_df(spark, rows), rows, 4, 3)


def test_handles_empty_input_and_rejects_too_many_clusters(spark):
    assert [df.collect() for df in cluster_vectors(make_embeddings_df(spark, []))] == [
        [],
        [],
    ]
    with pytest.raises(ValueError):
        cluster_vectors(make_embeddings_df(spark, []), n_clusters=10**6)
