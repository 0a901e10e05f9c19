"""Reachability on directed graphs, represented as DataFrames of distinct ``source``, ``target`` edges.

Algorithms that return one row per node also limit intermediate state to one row per node or edge: chains are
contracted by pointer jumping, then labels propagate one junction per iteration. Each iteration is checkpointed to
shared storage, which truncates its lineage and survives executor loss, and replaces the previous checkpoint.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.session import materialize, materialize_with_metric

PAIRS_PER_TASK = 500_000

_SKETCH_ITEMS = 10_000


class _ContractedGraph(NamedTuple):
    """A graph with its *chain* nodes (in-degree 1) contracted. The remaining nodes are *junctions*.

    ``places``: each ``node`` with its upstream junction (``anchor``) and their ``distance``. A junction is its own
    anchor. A node whose chain starts in a cycle of chain nodes is not ``anchored``, and its anchor is on that cycle.
    ``links``: junction-to-junction paths, each with its ``length`` and the ``last`` node before the target.
    ``jumps``: pointer-jumping snapshots of ``places``, pointing 1, 2, 4, ... hops upstream.
    """

    places: DataFrame
    links: DataFrame
    jumps: list[DataFrame]


def shortest_paths(edges: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Return the minimum ``hops`` from each node to every other node it reaches, using path doubling."""
    candidates = edges.withColumn("hops", F.lit(1))
    paths = None
    max_hops = 1
    while True:
        # Any longer path has a prefix of exactly max_hops, so only paths of that length are extended.
        is_prefix = F.col("hops") == max_hops
        max_pairs = _max_frequency_bound(
            F.when(is_prefix, F.col("target"))
        ) * _max_frequency_bound(F.col("source"))
        paths, max_pairs = materialize_with_metric(
            candidates, max_pairs, replacing=paths
        )
        if not max_pairs:
            return paths.where(F.col("source") != F.col("target"))
        extended = join_paths(paths.where(is_prefix), paths, pairs_per_task, max_pairs)
        candidates = (
            paths.unionByName(extended)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2


def join_paths(
    left: DataFrame,
    right: DataFrame,
    pairs_per_task: int = PAIRS_PER_TASK,
    max_pairs: float = math.inf,
) -> DataFrame:
    """Concatenate each ``left`` path with every ``right`` path that starts at its target.

    A hub has few input rows but many output pairs, which Spark's skew handling cannot detect. The join is therefore
    salted: a node's left paths are split into buckets according to its pair count, and its right paths are replicated
    to each. Pair counting is skipped if ``max_pairs``, the upper bound for any node, fits in one task.
    """
    left = left.select(
        "source", F.col("target").alias("middle"), F.col("hops").alias("before")
    )
    right = right.select(F.col("source").alias("middle"), "target", "hops")
    endpoints = left.select("middle", F.lit(True).alias("arrives")).union(
        right.select("middle", F.lit(False))
    )
    num_buckets = F.ceil(
        F.count_if("arrives") * F.count_if(~F.col("arrives")) / pairs_per_task
    )
    hubs = (
        endpoints.groupBy("middle").agg(num_buckets.alias("pieces")).where("pieces > 1")
    )
    key = ["middle"]
    if max_pairs > pairs_per_task and (tasks := hubs.agg(F.sum("pieces")).first()[0]):
        hubs, key = materialize(hubs), ["middle", "piece"]
        tasks += int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left, right = (
            side.join(hubs, "middle", "left").fillna({"pieces": 1})
            for side in (left, right)
        )
        left = left.withColumn(
            "piece", F.pmod(F.xxhash64("source"), "pieces")
        ).repartition(tasks, *key)
        right = right.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        ).repartition(tasks, *key)
    return left.join(right, key).select(
        "source", "target", (F.col("before") + F.col("hops")).alias("hops")
    )


def propagate_min_labels(
    seeds: DataFrame, edges: DataFrame, message_expr: Column
) -> DataFrame:
    """Return the minimum ``label`` that reaches each ``node`` from ``seeds``, which has the same two columns.

    ``message_expr`` computes the label at an edge's target from the ``label`` at its source and the edge's own
    columns. Each iteration propagates only from nodes whose label just improved, until convergence.
    """
    labels = seeds.select("node", "label", F.lit(True).alias("improved"))
    improved = True
    while improved:
        frontier = labels.where("improved").select(
            F.col("node").alias("source"), "label"
        )
        messages = frontier.join(_force_shuffle_join(edges), "source").select(
            F.col("target").alias("node"),
            message_expr.alias("label"),
            F.lit(True).alias("improved"),
        )
        # False sorts first, so a message equal to the current label does not count as an improvement.
        min_labels = (
            labels.withColumn("improved", F.lit(False))
            .unionByName(messages)
            .groupBy("node")
            .agg(F.min(F.struct("label", "improved")).alias("best"))
            .select("node", "best.*")
        )
        labels, improved = materialize_with_metric(
            min_labels, F.count_if("improved"), replacing=labels
        )
    return labels.drop("improved")


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and ``hops``. Ties go to the smallest origin."""

    def add_hops(distance_column: str) -> Column:
        return F.col("label").withField(
            "hops", F.col("label.hops") + F.col(distance_column)
        )

    graph = _contract_chains(
        edges, origins.select("node", F.lit(True).alias("junction"))
    )
    seeds = origins.select(
        "node",
        F.struct(F.lit(0).alias("hops"), F.col("node").alias("origin")).alias("label"),
    )
    anchor_labels = propagate_min_labels(seeds, graph.links, add_hops("length")).toDF(
        "anchor", "label"
    )
    reachable = anchor_labels.join(_force_shuffle_join(graph.places), "anchor")
    return reachable.select("node", add_hops("distance").alias("label")).select(
        "node", "label.*"
    )


def compute_topological_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``cyclic`` flag and its ``depth``, the length of the longest path ending at it.

    The depth is null for nodes on or downstream of a cycle, where path length is unbounded.
    """
    graph = _contract_chains(
        edges, nodes.select("node", F.lit(False).alias("junction"))
    )
    sort_state = _topological_sort(_with_reversed_graph(graph.links)).select(
        "node.*", "depth", "waiting"
    )
    # Nodes that cannot be topologically sorted in either direction lie on or between cycles.
    unsorted = (
        sort_state.groupBy("name")
        .agg(F.min("waiting").alias("waiting"))
        .where("waiting > 0")
        .select("name")
    )
    outgoing_edges = graph.links.join(
        _force_shuffle_join(unsorted.toDF("source")), "source"
    )
    subgraph = outgoing_edges.join(
        _force_shuffle_join(unsorted.toDF("target")), "target"
    )
    cycle_anchors = graph.places.where(~F.col("anchored")).select("anchor")
    cyclic_nodes = (
        _with_ancestors(_find_cycle_edges(subgraph).select("last"), graph)
        .union(cycle_anchors)
        .distinct()
    )

    depths = sort_state.where("forward").select(
        F.col("name").alias("anchor"), "depth", "waiting"
    )
    has_finite_depth = F.col("anchored") & (F.zeroifnull("waiting") == 0)
    return (
        graph.places.join(_force_shuffle_join(depths), "anchor", "left")
        .join(
            _force_shuffle_join(cyclic_nodes.withColumn("cyclic", F.lit(True))),
            "node",
            "left",
        )
        .select(
            "node",
            F.isnotnull("cyclic").alias("cyclic"),
            F.when(has_finite_depth, F.zeroifnull("depth") + F.col("distance")).alias(
                "depth"
            ),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with its ``component``, identified by the smallest member.

    Direction is ignored. Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which never add edges, until only stars are left.
    """
    high = F.greatest("source", "target")
    low = F.least("source", "target")
    pairs = edges.where(high != low).select(high.alias("node"), low.alias("other"))
    changed = True
    while changed:
        symmetric_pairs = pairs.select("node", "other").union(
            pairs.select("other", "node")
        )
        large_star = (
            _with_min_neighbour(symmetric_pairs)
            .where(F.col("other") > F.col("node"))
            .select(
                F.col("other").alias("node"),
                F.col("smallest").alias("other"),
                (F.col("smallest") != F.col("node")).alias("moved"),
            )
        )
        is_min_neighbour = F.col("other") == F.col("smallest")
        small_star = _with_min_neighbour(large_star).select(
            F.when(is_min_neighbour, F.col("node"))
            .otherwise(F.col("other"))
            .alias("node"),
            F.col("smallest").alias("other"),
            (F.col("moved") | ~is_min_neighbour).alias("moved"),
        )
        deduplicated = small_star.groupBy("node", "other").agg(
            F.max("moved").alias("moved")
        )
        pairs, changed = materialize_with_metric(
            deduplicated, F.count_if("moved"), replacing=pairs
        )
    members = pairs.select(
        F.explode(F.array("node", "other")).alias("node"),
        F.col("other").alias("component"),
    )
    return members.distinct()


def _force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that both sides are shuffled regardless of their estimated size.

    A broadcast goes through the driver on every iteration, and compression makes Spark underestimate large graphs.
    """
    return rows.hint("merge")


def _max_frequency_bound(column: Column) -> Column:
    """Aggregate an upper bound on any value's frequency: a sketch's top count plus its maximum error."""
    # The sketch counts null as a value, so request the top two items.
    top_items = F.call_function("approx_top_k", column, F.lit(2), F.lit(_SKETCH_ITEMS))
    most_frequent = F.get(
        F.filter(top_items, lambda entry: entry["item"].isNotNull()), 0
    )
    return (
        F.coalesce(most_frequent["count"], F.lit(0))
        + 4 * F.count(column) / _SKETCH_ITEMS
    )


def _with_min_neighbour(pairs: DataFrame) -> DataFrame:
    min_neighbours = pairs.groupBy("node").agg(
        F.least("node", F.min("other")).alias("smallest")
    )
    return pairs.join(min_neighbours, "node")


def _contract_chains(edges: DataFrame, nodes: DataFrame) -> _ContractedGraph:
    """Contract chains by pointer jumping.

    ``nodes`` adds isolated nodes, and its ``junction`` flag makes a node a junction regardless of in-degree.
    """
    edges = materialize(edges)
    node_parents = (
        edges.select(F.col("target").alias("node"), F.col("source").alias("parent"))
        .unionByName(
            edges.select(F.col("source").alias("node")), allowMissingColumns=True
        )
        .unionByName(nodes, allowMissingColumns=True)
    )
    is_junction = (F.count("parent") != 1) | (F.count_if("junction") > 0)
    initial = node_parents.groupBy("node").agg(
        F.when(is_junction, F.col("node")).otherwise(F.min("parent")).alias("anchor"),
        (~is_junction).cast("int").alias("distance"),
        is_junction.alias("anchored"),
    )
    metric = F.count_if(~F.col("anchored"))
    (anchors, pending), prev_pending, jumps = (
        materialize_with_metric(initial, metric),
        None,
        [],
    )
    # Once no more nodes get anchored, the rest trace back to cycles. Keep jumping until all point into a cycle.
    while pending and (pending != prev_pending or 2 ** len(jumps) < pending):
        jumps.append(anchors)
        parents = _force_shuffle_join(
            anchors.toDF("anchor", "further", "more", "found")
        )
        jumped = anchors.join(parents, "anchor").select(
            "node", "further", F.col("distance") + F.col("more"), "found"
        )
        prev_pending, (anchors, pending) = pending, materialize_with_metric(
            jumped.toDF(*anchors.columns), metric
        )

    junctions = anchors.where("distance = 0").select(F.col("node").alias("target"))
    junction_in_edges = edges.join(
        _force_shuffle_join(junctions), "target"
    ).withColumnRenamed("source", "node")
    links = junction_in_edges.join(_force_shuffle_join(anchors), "node").select(
        F.col("anchor").alias("source"),
        "target",
        (F.col("distance") + 1).alias("length"),
        F.col("node").alias("last"),
    )
    # Represent a cycle of chain nodes as a self-loop on each of its nodes.
    self_loops = (
        anchors.where(~F.col("anchored"))
        .select("anchor", "anchor", F.lit(1), "anchor")
        .toDF(*links.columns)
    )
    return _ContractedGraph(
        anchors, materialize(links.union(self_loops.distinct())), jumps
    )


def _with_ancestors(nodes: DataFrame, graph: _ContractedGraph) -> DataFrame:
    """Return ``nodes`` and all ancestors in their chains, up to the junctions."""
    nodes = nodes.toDF("node")
    for jump_table in graph.jumps:
        joined = nodes.join(_force_shuffle_join(jump_table), "node")
        nodes = joined.select(
            F.explode(F.array("node", "anchor")).alias("node")
        ).distinct()
    return nodes


def _with_reversed_graph(edges: DataFrame) -> DataFrame:
    """Union a graph with its reverse to process both in one pass. Nodes become (``forward``, ``name``) structs."""

    def orient_edges(forward: bool, *endpoints: str) -> DataFrame:
        node_structs = [
            F.struct(F.lit(forward).alias("forward"), F.col(column).alias("name"))
            for column in endpoints
        ]
        return edges.select(*node_structs, "length").toDF("source", "target", "length")

    return orient_edges(True, "source", "target").union(
        orient_edges(False, "target", "source")
    )


def _topological_sort(edges: DataFrame) -> DataFrame:
    """Run Kahn's algorithm, returning each node's ``depth`` and remaining in-degree (``waiting``)."""
    nodes = edges.select(
        F.posexplode(F.array("source", "target")).alias("incoming", "node")
    )
    degree = F.sum("incoming")
    state = nodes.groupBy("node").agg(
        F.lit(0).alias("depth"), degree.alias("waiting"), (degree == 0).alias("fresh")
    )
    state, frontier_size = materialize_with_metric(state, F.count_if("fresh"))
    while frontier_size:
        out_edges = (
            state.where("fresh")
            .withColumnRenamed("node", "source")
            .join(_force_shuffle_join(edges), "source")
        )
        messages = out_edges.select(
            "target", F.col("depth") + F.col("length"), F.lit(-1)
        )
        next_state = (
            state.drop("fresh")
            .union(messages)
            .groupBy("node")
            .agg(
                F.max("depth").alias("depth"),
                F.sum("waiting").alias("waiting"),
                ((F.sum("waiting") == 0) & (F.min("waiting") < 0)).alias("fresh"),
            )
        )
        state, frontier_size = materialize_with_metric(
            next_state, F.count_if("fresh"), replacing=state
        )
    return state


def _find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the edges within strongly connected components.

    Minimum labels propagate forward and backward. A node that receives the same label in both directions is in the
    same component as that label's seed. Edges whose endpoints have different labels are not on any cycle, and
    dropping them separates the remaining components for the next iteration.
    """
    edges, num_remaining = materialize_with_metric(edges, F.count("*"))
    cycle_edges = edges.limit(0)
    while num_remaining:
        combined_edges = _with_reversed_graph(edges)
        nodes = combined_edges.select(
            F.explode(F.array("source", "target")).alias("node")
        ).distinct()
        # Rank nodes by hash so that names sorted along a chain do not converge one at a time.
        seeds = nodes.withColumn(
            "label", F.struct(F.xxhash64("node.name").alias("rank"), "node.name")
        )
        labels = (
            propagate_min_labels(seeds, combined_edges, F.col("label"))
            .groupBy("node.name")
            .agg(
                F.max_by("label", "node.forward").alias("ahead"),
                F.min_by("label", "node.forward").alias("behind"),
            )
        )
        candidates = edges.join(
            _force_shuffle_join(labels.withColumnRenamed("name", "source")), "source"
        ).join(
            _force_shuffle_join(labels.withColumnRenamed("name", "target")),
            ["target", "ahead", "behind"],
        )
        is_resolved = F.col("ahead") == F.col("behind")
        candidates, num_remaining = materialize_with_metric(
            candidates, F.count_if(~is_resolved)
        )
        cycle_edges = cycle_edges.union(
            candidates.where(is_resolved).select(cycle_edges.columns)
        )
        edges = candidates.where(~is_resolved).select(cycle_edges.columns)
    return cycle_edges
