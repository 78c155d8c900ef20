"""Connected components of a large edge list, using partition-local edge contraction."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    size,
    xxhash64,
)

from halfstar.operators.joins import lookup
from halfstar.sources.workspace import Scratch

BATCHES_PER_MERGE = 100
EDGE_SCHEMA = "node BIGINT, other BIGINT"


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every edge endpoint (``node`` or ``other``) to the ``root`` of its component.

    Each iteration rehashes the endpoints, partitions edges by the lower hash and contracts them
    within each task. A node seen by several tasks connects their local components in the next
    iteration. This shrinks even a chain by a constant fraction, and Spark splits partitions skewed
    by high-degree nodes. Edges are merged in a total order, so task retries are deterministic.
    """
    root_mappings = []
    for iteration in itertools.count():
        partition_key = least(
            *(xxhash64(name, lit(iteration)) for name in ("node", "other"))
        )
        rebalanced = edges.withColumn("draw", partition_key).hint("rebalance", "draw")
        ordered = rebalanced.sortWithinPartitions("draw", "node", "other")
        merged = ordered.mapInArrow(_merge_batches, EDGE_SCHEMA)
        local_roots = scratch.keep(
            merged.groupBy("node").agg(collect_set("other").alias("groups"))
        )
        root_mappings.append(
            local_roots.select("node", array_min("groups").alias("root"))
        )
        boundary_nodes = local_roots.filter(size("groups") > 1)
        if boundary_nodes.isEmpty():
            break
        root_edges = boundary_nodes.select(array_min("groups"), explode("groups")).toDF(
            "node", "other"
        )
        edges = root_edges.filter(col("node") != col("other"))

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = lookup(mapping, roots.toDF("root", "later"), "root", salt_by=mapping)
        roots = joined.select("node", coalesce("later", "root").alias("root"))
    return roots


def contract_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each node to the smallest node in its connected component."""
    node_ids, indices = np.unique(np.append(src, dst), return_inverse=True)
    edges = indices.reshape(2, -1)
    root = np.arange(len(node_ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    return pa.record_batch({"node": node_ids, "other": node_ids[root]})


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in itertools.batched(batches, BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(batch_group)
        yield contract_edges(edges["node"].to_numpy(), edges["other"].to_numpy())
