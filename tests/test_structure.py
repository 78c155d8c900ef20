import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from halfstar.models.converged import TOLERANCE, fit_jointly
from halfstar.operators import pair_blocks
from halfstar.operators.graph import connected_components, find_k_core
from halfstar.plans import structure
from tests.helpers import assert_same_rows, make_ratings_df, read_valid_rows, write_site


def build_adjacency(ratings):
    neighbours = defaultdict(set)
    for user, movie, *_ in ratings:
        neighbours["user", user].add(("movie", movie))
        neighbours["movie", movie].add(("user", user))
    return neighbours


def expected_k_core(ratings, min_degree):
    neighbours = build_adjacency(ratings)
    core = set(neighbours)
    while low_degree_nodes := {
        node for node in core if len(neighbours[node] & core) < min_degree
    }:
        core -= low_degree_nodes
    return [
        (*node, len(neighbours[node]), len(neighbours[node] & core)) for node in core
    ]


def expected_components(ratings):
    neighbours, rows = build_adjacency(ratings), []
    unvisited = set(neighbours)
    while unvisited:
        members, frontier = set(), {unvisited.pop()}
        while frontier:
            members |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - members
        unvisited -= members
        component_id = min(
            node_id for node_type, node_id in members if node_type == "user"
        )
        node_counts = Counter(node_type for node_type, _ in members)
        rows += [
            (*node, component_id, node_counts["user"], node_counts["movie"])
            for node in members
        ]
    return rows


def expected_joint_fit(ratings, reg_param):
    node_index = {node: i for i, node in enumerate(build_adjacency(ratings))}
    mean = np.mean([row[2] for row in ratings])
    gram_matrix = np.zeros((len(node_index), len(node_index)))
    rhs = np.zeros(len(node_index))
    for user, movie, rating, _ in ratings:
        endpoints = [node_index["user", user], node_index["movie", movie]]
        gram_matrix[np.ix_(endpoints, endpoints)] += 1
        rhs[endpoints] += rating - mean
    effects = np.linalg.solve(gram_matrix + reg_param * np.eye(len(node_index)), rhs)
    return [
        (*node, int(gram_matrix[i, i]), float(mean + effects[i]))
        for node, i in node_index.items()
    ]


def as_ratings(pairs):
    return [(user, movie, 3.0, 0) for user, movie in pairs]


def test_k_core_matches_reference(spark, medium_dir):
    core_df = structure.dense_rating_core(spark, medium_dir)
    assert_same_rows(core_df, expected_k_core(read_valid_rows(medium_dir), 10))


@pytest.mark.parametrize("min_partners", [2, 3])
def test_k_core_iteratively_prunes_dangling_chain(spark, min_partners):
    cycle = [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2)]
    chain = [
        pair
        for step in range(2, 5)
        for pair in ((step, step + 1), (step + 1, step + 1))
    ]
    ratings = as_ratings(cycle + chain + chain)
    core_df = find_k_core(make_ratings_df(spark, ratings), min_partners)
    assert_same_rows(core_df, expected_k_core(ratings, min_partners))


def test_components_match_reference(spark, medium_dir):
    components_df = structure.rating_graph_components(spark, medium_dir)
    assert_same_rows(components_df, expected_components(read_valid_rows(medium_dir)))


def test_components_handle_long_chain_and_overlapping_user_and_movie_ids(spark):
    ids = random.Random(0).sample(range(10, 10_000), 300)
    chain = [pair for a, b in zip(ids, ids[1:]) for pair in ((a, a), (a, b))]
    ratings = as_ratings([*chain, (1, 2), (2, 1), (2, 1), (-(2**63), 2**63 - 1)])
    components_df = connected_components(make_ratings_df(spark, ratings))
    assert_same_rows(components_df, expected_components(ratings))


def test_joint_fit_matches_direct_solution(spark, small_dir):
    fitted_df = structure.converged_effects_model(spark, small_dir)
    assert_same_rows(
        fitted_df, expected_joint_fit(read_valid_rows(small_dir), 4.5), TOLERANCE
    )


def test_joint_fit_converges_on_skewed_data(spark, tmp_path):
    rng = random.Random(0)
    base_ratings = [
        (rng.randrange(9), rng.randrange(7), rng.randint(1, 6) / 2, 0)
        for _ in range(900)
    ]
    ratings = (
        base_ratings + [(50, 50, 5.0, 0)] * 2000 + [(50, 1, 1.0, 0), (2, 50, 2.0, 0)]
    )
    fitted_df = structure.converged_effects_model(
        spark, write_site(tmp_path, ratings=ratings), 0.5
    )
    assert_same_rows(fitted_df, expected_joint_fit(ratings, 0.5), TOLERANCE)


def test_joint_fit_matches_direct_solution_across_blocks_and_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pair_blocks, "PAIRS_PER_COHORT", 20)
    monkeypatch.setattr(pair_blocks, "MOVIES_PER_SHARD", 3)
    rng = random.Random(0)
    ids = [-(2**63), 2**63 - 1, *range(28)]
    ratings = [(*rng.choices(ids, k=2), rng.randint(1, 10) / 2, 0) for _ in range(150)]
    ratings += [(1, 2, 5.0, 0)] * 300 + [(99, 99, 1.0, 0)]
    fitted_df = structure.converged_effects_model(
        spark, write_site(tmp_path, ratings=ratings)
    )
    assert_same_rows(fitted_df, expected_joint_fit(ratings, 4.5), TOLERANCE)


def test_joint_fit_requires_positive_reg_param(spark):
    with pytest.raises(ValueError, match="above 0"):
        fit_jointly(make_ratings_df(spark, as_ratings([(1, 1)])), reg_param=0)


@pytest.mark.parametrize(
    "job",
    [
        structure.dense_rating_core,
        structure.rating_graph_components,
        structure.converged_effects_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
