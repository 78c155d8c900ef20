import itertools
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest
from halfstar.llm.components import EDGE_SCHEMA, find_connected_components
from halfstar.llm.pigeonhole import (
    PROBE_COST,
    CandidateEstimator,
    allocate_thresholds,
    choose_partition_count,
    group_correlated_bits,
    find_hamming_edges,
)
from halfstar.llm.simhash import drop_near_duplicates, near_duplicate_groups
from halfstar.session import scoped_settings
from halfstar.sources.tables import create_literal_df
from halfstar.sources.workspace import Scratch
from tests.helpers import NO_BROADCAST_SETTINGS, assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups |= dict.fromkeys(merged, merged)
    return groups


def brute_force_hamming_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def expected_duplicate_groups(rows):
    fingerprints = [(id_, fingerprint(text)) for id_, text in rows]
    distinct = {value for _, value in fingerprints}
    groups = components(distinct, brute_force_hamming_pairs(distinct, 3))
    for id_, value in fingerprints:
        ids = (
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        )
        yield id_, value, min(ids, default=None)


def generate_skewed_fingerprints():
    """Return chains of near-duplicate fingerprints; half the chains share their upper 40 bits."""
    rng, fingerprints = random.Random(0), set()
    for chain in range(120):
        width = 24 if chain % 2 else 64
        value = rng.getrandbits(width)
        for _ in range(6):
            value ^= sum(
                1 << bit for bit in rng.sample(range(width), rng.randint(1, 5))
            )
            fingerprints.add(value - 2**63)
    return sorted(fingerprints)


def make_fingerprints_df(spark, fingerprints):
    return create_literal_df(spark, zip(fingerprints), "fingerprint BIGINT")


def test_threshold_allocation_minimizes_cost():
    costs = np.cumsum(np.random.default_rng(0).exponential(size=(3, 5, 50)), axis=1)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    valid_allocations = [
        levels for levels in itertools.product(range(5), repeat=3) if sum(levels) == 4
    ]
    for query_costs, allocation in zip(costs.transpose(2, 0, 1), thresholds.T):
        assert tuple(allocation + 1) == min(
            valid_allocations, key=lambda levels: query_costs[range(3), levels].sum()
        )


def test_correlated_bits_share_a_partition():
    bit_groups = np.arange(64) % 4
    partitions = group_correlated_bits(
        np.where(bit_groups[:, None] == bit_groups, -0.8, 0.1), 4
    )
    assert sorted(map(sorted, partitions)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_bit_partition_count_decreases_with_corpus_size():
    assert [choose_partition_count(n, 3) for n in (10**5, 10**8, 10**11)] == [4, 3, 2]


def test_estimates_are_exact_for_narrow_partitions_and_avoid_skewed_ones(spark):
    fingerprints = np.array(generate_skewed_fingerprints())
    partitions = [list(range(start, start + 16)) for start in range(0, 64, 16)]
    estimator = CandidateEstimator.fit(
        make_fingerprints_df(spark, fingerprints), partitions, len(fingerprints), 3
    )
    costs = estimator.costs(fingerprints)
    n_within_one_bit = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints) & 0xFFFF) <= 1
    ).sum(axis=1)
    assert costs[0, 2] == pytest.approx(17 * PROBE_COST + n_within_one_bit)

    skewed = np.random.default_rng(0).integers(2**48, size=5000)
    estimator = CandidateEstimator.fit(
        make_fingerprints_df(spark, skewed), partitions, len(skewed), 3
    )
    assert (allocate_thresholds(estimator.costs(skewed))[3] == -1).all()


@pytest.mark.parametrize(
    ("max_distance", "n_partitions", "tile_size"),
    [(3, None, 1024), (3, 2, 40), (3, 3, 40), (5, 7, 40), (0, None, 40)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, n_partitions, tile_size
):
    fingerprints = generate_skewed_fingerprints()
    with Scratch(spark) as scratch, scoped_settings(spark, NO_BROADCAST_SETTINGS):
        fingerprints_df = make_fingerprints_df(spark, fingerprints)
        edges = find_hamming_edges(
            fingerprints_df, max_distance, scratch, n_partitions, tile_size
        ).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, brute_force_hamming_pairs(fingerprints, max_distance)
    )


def test_finds_components_of_chain_and_star_graphs_across_tasks(spark):
    star_edges = [(1000, leaf) for leaf in range(1001, 1500)]
    edges = [*itertools.pairwise(range(300)), *star_edges, (-5, -6)]
    with Scratch(spark) as scratch, scoped_settings(spark, NO_BROADCAST_SETTINGS):
        roots = find_connected_components(
            create_literal_df(spark, edges, EDGE_SCHEMA), scratch
        ).collect()
    groups = components(itertools.chain(*edges), edges)
    assert sorted(roots) == sorted((node, min(group)) for node, group in groups.items())


def test_handles_edge_cases_and_empty_input(spark):
    groups = near_duplicate_groups(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert_same_rows(
        [(id_, value % 2**64, group_id) for id_, value, group_id in groups],
        expected_duplicate_groups(EDGE_CASE_ROWS),
    )
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = generate_text(3000, seed=0)
    duplicates = [(id_, f"{text} {id_ % 2}") for id_ in range(100, 140)] + [
        (None, text)
    ]
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {*EDGE_CASE_ROWS, duplicates[0]} - {
        (2, ""),
        EDGE_CASE_ROWS[2],
        (None, None),
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_deduplication_shuffles_text_once(spark):
    # Only a duplicated row both passes the filter and is retained; without one Spark eliminates the join.
    docs_df = documents(spark, [(1, "a"), (1, "a"), (2, "b")])
    with scoped_settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_executed_plan(drop_near_duplicates(docs_df))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "key",
        "key",
        "root",
    ]


def make_numbered_documents_df(spark):
    """Create four partitions of 250 documents, where every tenth text duplicates the previous one."""
    return spark.range(0, 1000, numPartitions=4).selectExpr(
        "id AS doc_id", "sha2(string(if(id % 10 = 9, id - 1, id)), 256) AS text"
    )


def test_retained_rows_are_rarely_shuffled(spark):
    deduplicated_df = drop_near_duplicates(make_numbered_documents_df(spark))
    partition_ids = deduplicated_df.selectExpr(
        "doc_id DIV 250", "spark_partition_id()"
    ).collect()
    assert len(partition_ids) == 900
    assert sum(before != after for before, after in partition_ids) < 18


@pytest.mark.parametrize("filter_words", [2, 8, 1024])
def test_result_is_independent_of_filter_size(spark, filter_words):
    docs_df = make_numbered_documents_df(spark)
    deduplicated_df = drop_near_duplicates(
        docs_df.union(docs_df.filter("doc_id < 50")), filter_words=filter_words
    )
    assert_same_rows(deduplicated_df, docs_df.filter("doc_id % 10 < 9"))
