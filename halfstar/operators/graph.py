"""Algorithms on the bipartite user-movie graph, where each rating is an edge."""

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from halfstar.operators.joins import bounded_tasks, having, lookup, union_all
from halfstar.operators.summaries import ENTITY_KEYS
from halfstar.sources.workspace import Scratch, materialize

MIN_DEGREE = 10


def find_k_core(ratings: DataFrame, min_degree: int = MIN_DEGREE) -> DataFrame:
    """Return the nodes of the largest subgraph in which every degree is at least ``min_degree``.

    Nodes below the minimum degree are pruned iteratively until convergence. Edges are materialized
    once. Each iteration selects only the edges of the pruned nodes and decrements their neighbours'
    degrees, so once few nodes are being pruned, the edges are scanned without a shuffle.
    """
    with Scratch(ratings.sparkSession) as scratch, bounded_tasks(ratings):
        edges = scratch.keep(ratings.select("user_id", "movie_id").distinct())
        nodes = scratch.keep(
            _compute_degrees(dict.fromkeys(ENTITY_KEYS, edges), "n_partners")
        )
        nodes = nodes.withColumn("n_core_partners", col("n_partners"))
        is_low_degree = col("n_core_partners") < min_degree
        while not nodes.filter(is_low_degree).isEmpty():
            pruned_edges = {}
            for kind, neighbour_kind in itertools.permutations(ENTITY_KEYS):
                key = ENTITY_KEYS[kind]
                pruned_nodes = nodes.filter(is_low_degree & (col("kind") == kind))
                pruned_ids = scratch.keep(
                    pruned_nodes.select(col("entity_id").alias(key))
                )
                pruned_edges[neighbour_kind] = having(
                    edges, pruned_ids, key, salt_by=edges
                )
            decrements = _compute_degrees(pruned_edges, "n_lost")
            remaining = lookup(
                nodes.filter(~is_low_degree), decrements, "kind", "entity_id"
            )
            new_degree = expr("n_core_partners - coalesce(n_lost, 0)")
            nodes = scratch.keep(
                remaining.withColumn("n_core_partners", new_degree).drop("n_lost")
            )
        return materialize(nodes)


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return every user and movie with its ``component`` and that component's size.

    A component is identified by its smallest user ID. Each user is first merged into one of their
    movies, which leaves a much smaller movie graph. That graph is contracted until no edges remain.
    """
    with Scratch(ratings.sparkSession) as scratch, bounded_tasks(ratings):
        anchor = min_by("movie_id", xxhash64("movie_id")).alias("node")
        anchors = scratch.keep(ratings.groupBy("user_id").agg(anchor))
        edges = lookup(ratings, anchors, "user_id", salt_by=ratings)
        roots = _contract_graph(
            edges.select("node", col("movie_id").alias("other")), scratch
        )

        users = anchors.select(lit("user"), "user_id", "node")
        movies = ratings.select(lit("movie"), "movie_id", col("movie_id").alias("node"))
        entities = users.union(movies.distinct()).toDF("kind", "entity_id", "node")
        assignments = materialize(
            lookup(entities, roots, "node", salt_by=anchors).select(
                "kind", "entity_id", coalesce("root", "node").alias("root")
            )
        )
    is_user = col("kind") == "user"
    components = assignments.groupBy("root").agg(
        F.min(when(is_user, col("entity_id"))).alias("component"),
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_movies"),
    )
    return lookup(assignments, components, "root", salt_by=assignments).drop("root")


def _compute_degrees(
    edges_by_kind: Mapping[str, DataFrame], degree_col: str
) -> DataFrame:
    """Count edges per ``entity_id``, using the edges supplied for each node ``kind``."""
    return union_all(
        edges.groupBy(col(ENTITY_KEYS[kind]).alias("entity_id"))
        .agg(count("*").alias(degree_col))
        .select(lit(kind).alias("kind"), "*")
        for kind, edges in edges_by_kind.items()
    )


def _contract_graph(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-isolated node in the (``node``, ``other``) edges to its component's ``root``.

    Each iteration rehashes the nodes and merges each one into the lowest-hash node among itself
    and its neighbours. This removes a constant fraction of the nodes on average, so the iteration
    count is logarithmic in component size, regardless of diameter (randomized contraction;
    Bögeholz, Brand and Todor, 2020).
    """
    merge_history = []
    for iteration in itertools.count():
        undirected = edges.select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        edges = scratch.keep(undirected.filter(col("node") != col("other")).distinct())
        if edges.isEmpty():
            break
        node_is_min = xxhash64("node", lit(iteration)) <= xxhash64(
            "other", lit(iteration)
        )
        candidates = edges.select(
            explode(array("node", "other")).alias("node"),
            when(node_is_min, col("node")).otherwise(col("other")).alias("offer"),
        )
        leader = min_by("offer", xxhash64("offer", lit(iteration))).alias("leader")
        leaders = scratch.keep(candidates.groupBy("node").agg(leader))
        merge_history.append(leaders)
        joined = edges
        for endpoint in ("node", "other"):
            joined = lookup(
                joined,
                leaders.toDF(endpoint, f"{endpoint}_leader"),
                endpoint,
                salt_by=edges,
            )
        edges = joined.select("node_leader", "other_leader").toDF("node", "other")

    roots = edges.toDF("node", "root")
    for leaders in reversed(merge_history):
        resolved = lookup(
            leaders, roots.toDF("leader", "root"), "leader", salt_by=leaders
        )
        roots = resolved.select("node", coalesce("root", "leader").alias("root"))
    return roots
