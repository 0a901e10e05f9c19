"""Find connected components of integer nodes by running union-find in tasks of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.session import materialize, materialize_with_metric, release_materialized

EDGES_PER_TASK = 500_000
FOREST_SCHEMA = "node long, root long"


def find_roots(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Each task reduces its partition of the edges to star graphs. A node that appears in several partitions can
    then have several roots, and a root can itself have a parent. Rounds of pointer jumping and union-find
    partitioned by node resolve both cases. By then a node has at most one edge per task, so a large component
    is never shuffled to a single task.
    """
    edges, num_edges = materialize_with_metric(edges.toDF("node", "root"), F.count("*"))
    num_partitions = -(-num_edges // edges_per_task)
    forest = (
        _find_roots_per_partition(edges, F.xxhash64("node", "root"), num_partitions)
        if num_edges
        else edges
    )
    while num_partitions > 1:
        parents = forest.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("other")
        )
        parents, num_conflicts = materialize_with_metric(
            parents, F.count_if(F.col("root") != F.col("other"))
        )
        grandparents = parents.select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        jumps, num_jumps = materialize_with_metric(
            forest.join(grandparents, "root", "left"),
            F.count("above"),
            replacing=forest,
        )
        if not num_conflicts and not num_jumps:
            release_materialized(jumps)
            return parents.select("node", "root")
        compressed = jumps.select("node", F.coalesce("above", "root").alias("root"))
        forest = _find_roots_per_partition(
            compressed, F.xxhash64("node"), num_partitions
        )
        release_materialized(parents, jumps)
    return forest


def find_roots_local(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Compute :func:`find_roots` in memory: attach each root to its smallest adjacent root, then compress paths."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = parent != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "root": nodes[parent[has_parent]]})


def _find_roots_per_partition(
    edges: DataFrame, partition_hash: Column, num_partitions: int
) -> DataFrame:
    def find_partition_roots(partition: pa.Table) -> pa.Table:
        return find_roots_local(
            partition["node"].to_numpy(), partition["root"].to_numpy()
        )

    partitions = edges.withColumn(
        "share", F.pmod(partition_hash, F.lit(num_partitions))
    ).groupBy("share")
    return materialize(partitions.applyInArrow(find_partition_roots, FOREST_SCHEMA))
