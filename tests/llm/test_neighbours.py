import math

import numpy as np
import pyarrow as pa
import pytest
from halfstar.llm.neighbours import RELAXATION, VectorIndex, find_nearest_neighbours
from halfstar.llm.vantage_tree import VantageTree, to_polar
from halfstar.llm.vector_shards import Regions, ShardMap
from halfstar.sources.workspace import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_embeddings_df,
    read_stored_rows,
    with_clashing_columns,
)

CLUSTERED_DISTRIBUTIONS = ["clusters", "uneven clusters", "tiny clusters"]
DISTRIBUTIONS = [*CLUSTERED_DISTRIBUTIONS, "few dimensions", "noise", "uneven lengths"]


def brute_force_knn(rows, queries, k):
    for query_id, query in queries:
        candidates = (row for row in rows if row[0] != query_id)
        scored = [
            (-np.cumsum(np.multiply(query, vector))[-1], id_)
            for id_, vector in candidates
        ]
        for rank, (negated_score, id_) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, id_, float(-negated_score)


def generate_unit_vectors(distribution, n=6000):
    rng = np.random.default_rng(0)
    if distribution == "clusters":
        return rng.normal(size=(30, 64))[rng.integers(30, size=n)] + rng.normal(
            0, 0.2, (n, 64)
        )
    if distribution == "uneven clusters":
        centroids = rng.normal(size=(30, 64)) * rng.uniform(1, 10, (30, 1))
        return centroids[rng.integers(30, size=n)] + rng.normal(0, 0.2, (n, 64))
    if distribution == "tiny clusters":
        return rng.normal(size=(n // 5, 8)).repeat(5, axis=0) + rng.normal(
            0, 0.01, (n, 8)
        )
    if distribution == "uneven lengths":
        return rng.normal(size=(n, 16)) * rng.lognormal(size=(n, 1))
    vectors = rng.normal(size=(n, {"few dimensions": 4, "noise": 64}[distribution]))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(vectors, neighbour_ids):
    """Return mean recall@20, using every twentieth vector as a query."""
    ids = np.arange(len(vectors))
    scores = np.where(ids[::20, None] == ids, -np.inf, vectors[::20] @ vectors.T)
    ground_truth = np.argsort(-scores, axis=1)[:, :20]
    return np.mean(
        [np.isin(*pair) for pair in zip(ground_truth, neighbour_ids, strict=True)]
    )


def search(vectors, relaxation):
    """Search a single tree and return its recall and the fraction of pairs compared."""
    ids = np.arange(len(vectors))
    result = VantageTree(ids, vectors).search(ids[::20], vectors[::20], 20, relaxation)
    return compute_recall(vectors, result.ids), result.n_compared / len(
        result.ids
    ) / len(ids)


def make_vector_and_query_dfs(spark, vectors):
    arrow_table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    vectors_df = materialize(spark.createDataFrame(arrow_table))
    return vectors_df, vectors_df.filter("vec_id % 20 = 0")


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_relaxation_one_is_exact_and_default_has_high_recall(shape):
    assert search(generate_unit_vectors(shape), 1)[0] == 1
    assert search(generate_unit_vectors(shape), RELAXATION)[0] >= 0.9


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_top_neighbours_are_exact_for_near_and_distant_queries(shape):
    vectors = generate_unit_vectors(shape)
    ids = np.arange(len(vectors))
    queries = np.append(vectors[::40], -vectors[::40], axis=0)
    result = VantageTree(ids, vectors).search(
        np.full(len(queries), -1), queries, 20, relaxation=4
    )
    assert (
        result.ids[:, :5].tolist() == np.argsort(-queries @ vectors.T)[:, :5].tolist()
    )


@pytest.mark.parametrize("shape", ["clusters", "few dimensions"])
def test_higher_relaxation_reduces_comparisons(shape):
    exact, default, relaxed = (
        search(generate_unit_vectors(shape), factor)[1]
        for factor in (1, RELAXATION, 20)
    )
    assert 1 > exact > default > relaxed


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
@pytest.mark.parametrize("stretch", [1e-9, 1.9, 3, 10, 100])
def test_recall_is_robust_to_single_norm_outlier(shape, stretch):
    vectors = generate_unit_vectors(shape)
    vectors[1] *= stretch
    assert search(vectors, 1)[0] == 1 and search(vectors, RELAXATION)[0] >= 0.9


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_routes_queries_to_all_shards_containing_neighbours(shape):
    vectors = generate_unit_vectors(shape)
    regions = Regions(vectors[::32])
    queries = np.append(vectors[::20], -vectors[::20], axis=0)
    assignments = pa.table(regions.locate(vectors))
    aggregations = [
        ("region", "count"),
        ("angle", "max"),
        ("length", "min"),
        ("length", "max"),
    ]
    region_stats = assignments.group_by("region").aggregate(aggregations)
    column_names = ["region", "count", "radius", "shortest", "longest"]
    shard_map = ShardMap(
        regions, region_stats.rename_columns(column_names), shard_rows=50
    )
    shards = shard_map.shards_of(
        assignments["region"].to_numpy(), np.arange(len(vectors))
    )

    projections = to_polar(queries).directions @ vectors.T
    thresholds = np.sort(projections)[:, -20]
    routes = shard_map.routes(queries, np.stack([thresholds, thresholds]), relaxation=1)
    for scores, threshold, route in zip(projections, thresholds, routes.to_pylist()):
        visited = [
            shard for span in route for shard in range(span["first"], span["last"] + 1)
        ]
        assert len(visited) == len(set(visited)) and set(
            shards[scores >= threshold]
        ) <= set(visited)


@pytest.mark.parametrize(
    ("shape", "relaxation", "least_recall"),
    [
        *((shape, RELAXATION, 0.9) for shape in (*CLUSTERED_DISTRIBUTIONS, "noise")),
        ("uneven lengths", 1, 1),
    ],
)
def test_sharded_search_maintains_recall_with_norm_outliers(
    spark, shape, relaxation, least_recall
):
    vectors = generate_unit_vectors(shape)
    vectors[1:4] *= [[3], [10], [100]]
    result_df = find_nearest_neighbours(
        *make_vector_and_query_dfs(spark, vectors), 20, relaxation, shard_rows=250
    )
    neighbour_ids = (
        result_df.toArrow().sort_by("query_id")["vec_id"].to_numpy().reshape(-1, 20)
    )
    assert compute_recall(vectors, neighbour_ids) >= least_recall


def test_queries_on_clustered_data_prune_most_shards(spark):
    vectors_df, queries_df = make_vector_and_query_dfs(
        spark, generate_unit_vectors("clusters")
    )
    index = VectorIndex(vectors_df, 20, shard_rows=150)
    assert index.n_shards == 40
    assert (
        index.search_shards(queries_df).count() / queries_df.count()
        < index.n_shards / 8
    )


def test_merged_shard_and_block_results_match_brute_force_with_ties(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 5))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -450))
    vectors_df = make_embeddings_df(spark, rows)
    queries_df = make_embeddings_df(spark, rows[::20])
    result_df = find_nearest_neighbours(
        vectors_df, queries_df, 7, relaxation=1, shard_rows=400, block_rows=20
    )
    assert_same_rows(result_df, brute_force_knn(rows, rows[::20], 7), tolerance=0)


@pytest.mark.parametrize("shard_rows", [200, 1000])
def test_skewed_id_appears_at_most_once_per_query(spark, shard_rows):
    rng = np.random.default_rng(2)
    unique_rows = list(enumerate(rng.normal(size=(600, 5)).tolist(), 1))
    skewed_rows = [(0, vector) for vector in rng.normal(0, 3, (300, 5)).tolist()]
    vectors_df = make_embeddings_df(spark, unique_rows + skewed_rows)
    queries = unique_rows[::40]
    result_df = find_nearest_neighbours(
        vectors_df, make_embeddings_df(spark, queries), 7, 1, shard_rows
    )
    expected = []
    for query in queries:
        best_match = max(skewed_rows, key=lambda row: np.dot(row[1], query[1]))
        expected += brute_force_knn([best_match, *unique_rows], [query], 7)
    assert_same_rows(result_df, expected, tolerance=0)


def test_handles_edge_cases_and_empty_input(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-3.0, 1.0]),
        (3, [1e-30, 1e30]),
        (4, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (30, [1.0, 1.0, 1.0]),
    ]
    vectors_df = with_clashing_columns(make_embeddings_df(spark, rows))
    empty_df = make_embeddings_df(spark, [])
    assert_same_rows(
        find_nearest_neighbours(vectors_df, vectors_df, 20),
        brute_force_knn(valid_rows, valid_rows, 20),
    )
    assert find_nearest_neighbours(vectors_df, empty_df, 20).collect() == []
    assert find_nearest_neighbours(empty_df, vectors_df, 20).collect() == []
