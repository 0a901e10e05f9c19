import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from assayer import session
from assayer.operators import graph
from tests.helpers import (
    NO_BROADCAST_CONF,
    make_df,
    collect_sorted_rows,
    list_scratch_tables,
    settings,
)


def generate_cyclic_graph(seed):
    """Return the edges of a chain with skip edges, a few cycles and a self-loop, using shuffled node names."""
    rng = random.Random(seed)
    names = rng.sample([f"n{i}" for i in range(40)], 40)
    edges = {(i, i + rng.choice([1, 1, 2, 5])) for i in range(35) for _ in range(2)}
    edges |= {(i, i - rng.randint(1, 5)) for i in rng.sample(range(20, 34), 3)} | {
        (36, 36)
    }
    return sorted((names[source], names[target]) for source, target in edges)


def make_cycles_and_chains():
    """Build cycles with and without inbound edges, chains after and between them, and chains that branch and merge."""
    walks = [
        "abcda",
        "cefgh",
        "ih",
        "hjklj",
        "lmnop",
        "pqrp",
        "rs",
        "01234567",
        "28",
        "395",
        "tuvt",
        "vw",
        "xx",
    ]
    return sorted({edge for walk in walks for edge in zip(walk, walk[1:])})


def compute_bfs_distances(edges):
    """Return hop counts from a breadth-first search of every node. A node on a cycle is reachable from itself."""
    distances = {}
    for origin in {source for source, _ in edges}:
        frontier, hops = {origin}, 0
        while frontier:
            hops += 1
            frontier = {
                target
                for source, target in edges
                if source in frontier and (origin, target) not in distances
            }
            distances |= {(origin, target): hops for target in frontier}
    return distances


def make_edges_df(spark, edges):
    return make_df(spark, edges, "source string, target string")


def make_nodes_df(spark, nodes):
    return make_df(spark, [(node,) for node in nodes], "node string")


@pytest.mark.parametrize("pairs_per_task", [25, graph.PAIRS_PER_TASK])
def test_shortest_paths_match_bfs(spark, pairs_per_task):
    edges = generate_cyclic_graph(0)
    expected = sorted(
        (*pair, hops)
        for pair, hops in compute_bfs_distances(edges).items()
        if pair[0] != pair[1]
    )
    assert (
        collect_sorted_rows(
            graph.shortest_paths(make_edges_df(spark, edges), pairs_per_task)
        )
        == expected
    )


@pytest.mark.parametrize(
    "edges",
    [
        generate_cyclic_graph(1),
        generate_cyclic_graph(2),
        generate_cyclic_graph(5),
        make_cycles_and_chains(),
        [],
    ],
    ids=range(5),
)
def test_topological_levels_match_reference_implementation(spark, edges):
    nodes = sorted({"alone", *sum(edges, ())})
    distances = compute_bfs_distances(edges)

    @cache
    def compute_depth(node):
        if any(
            (other, other) in distances and (other, node) in distances
            for other in nodes
        ):
            return None
        return max(
            (compute_depth(source) + 1 for source, target in edges if target == node),
            default=0,
        )

    result_df = graph.compute_topological_levels(
        make_nodes_df(spark, nodes), make_edges_df(spark, edges)
    )
    assert collect_sorted_rows(result_df) == [
        (node, (node, node) in distances, compute_depth(node)) for node in nodes
    ]


@pytest.mark.parametrize(
    ("edges", "origins"),
    [
        (generate_cyclic_graph(3), ["n1", "n17", "n30"]),
        (make_cycles_and_chains(), list("bn1")),
    ],
)
def test_nearest_origins_match_bfs(spark, edges, origins):
    distances = compute_bfs_distances(edges) | {
        (origin, origin): 0 for origin in origins
    }
    candidates = sorted(
        (
            (hops, source, node)
            for (source, node), hops in distances.items()
            if source in origins
        ),
        reverse=True,
    )
    expected = {node: (node, hops, source) for hops, source, node in candidates}
    result_df = graph.find_nearest_origins(
        make_nodes_df(spark, origins), make_edges_df(spark, edges)
    )
    assert collect_sorted_rows(result_df) == sorted(expected.values())


def test_long_chain_and_hub_materialize_at_most_one_row_per_node(spark, monkeypatch):
    row_counts, materialize = [], session.materialize

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (session, graph):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    chain_edges = [(f"c{i}", f"c{i + 1}") for i in range(2_000)]
    hub_edges = [
        edge for i in range(500) for edge in ((f"in{i}", "hub"), ("hub", f"out{i}"))
    ]
    edges_df = make_edges_df(spark, chain_edges + hub_edges)
    origins_df = make_nodes_df(spark, ["c0"])
    assert {("c2000", False, 2_000), ("out7", False, 2)} <= set(
        collect_sorted_rows(graph.compute_topological_levels(origins_df, edges_df))
    )
    assert ("c2000", 2_000, "c0") in collect_sorted_rows(
        graph.find_nearest_origins(origins_df, edges_df)
    )
    assert max(row_counts) <= 3_002 and len(row_counts) < 45


def test_graph_iterations_do_not_broadcast_nodes_or_edges(spark, monkeypatch, capsys):
    materialize = session.materialize

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    for module in (session, graph):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    edges_df = make_edges_df(spark, list(zip("abcd", "bcdc")))
    origins_df = make_nodes_df(spark, "a")
    with settings(spark, dict.fromkeys(NO_BROADCAST_CONF, str(2**63 - 1))):
        levels = collect_sorted_rows(
            explain_and_materialize(
                graph.compute_topological_levels(origins_df, edges_df)
            )
        )
        nearest_origins = collect_sorted_rows(
            explain_and_materialize(graph.find_nearest_origins(origins_df, edges_df))
        )
    assert levels == [
        ("a", False, 0),
        ("b", False, 1),
        ("c", True, None),
        ("d", True, None),
    ]
    assert nearest_origins == [(node, hops, "a") for hops, node in enumerate("abcd")]
    plans = capsys.readouterr().out
    assert "Join" in plans and plans.count("BroadcastExchange") == 0


def test_join_paths_distributes_skewed_key_across_partitions(spark):
    inbound_df = make_edges_df(
        spark, [(f"n{i}", "hub") for i in range(400)]
    ).withColumn("hops", F.lit(1))
    outbound_df = inbound_df.toDF("target", "source", "hops")
    with settings(spark, NO_BROADCAST_CONF):
        pairs_df = graph.join_paths(inbound_df, outbound_df, pairs_per_task=10_000)
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                pairs_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert (
        sum(partition_sizes) == 400 * 400
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_connected_components_of_chains_and_star(spark):
    rng = random.Random(4)
    chains = [
        rng.sample([f"{prefix}{i}" for i in range(size)], size)
        for prefix, size in (("a", 60), ("b", 2))
    ]
    star = [f"s{i}" for i in range(30)]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        ("s7", leaf) for leaf in star
    ]
    expected = sorted(
        (node, min(component)) for component in [*chains, star] for node in component
    )
    assert (
        collect_sorted_rows(graph.connected_components(make_edges_df(spark, edges)))
        == expected
    )


@pytest.mark.parametrize(
    ("search", "rows"), [(graph.shortest_paths, 45), (graph.connected_components, 10)]
)
def test_iterative_search_retains_only_final_scratch_table(spark, search, rows):
    edges_df = session.materialize(
        make_edges_df(spark, [(f"c{i}", f"c{i + 1}") for i in range(9)])
    )
    tables_before = list_scratch_tables(spark)
    assert (
        search(edges_df).count() == rows
        and len(list_scratch_tables(spark) - tables_before) == 1
        and edges_df.count() == 9
    )
