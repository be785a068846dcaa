"""Compare graph algorithms with brute-force results on adversarial graphs."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.compare import assert_rows
from tests.samples import make_df
from tests.site_model import build_adjacency, components, shortest_distances
from tillhouse.operators import graph
from tillhouse.scratch import ScratchTable


def path(*nodes) -> list[tuple[str, str]]:
    return list(pairwise(map(str, nodes)))


def make_complex_graph() -> set[tuple[str, str]]:
    """Build a graph with a hub, reciprocal edges, self-loops and cycles (one with a tail).

    It also has paths of different lengths between the same two nodes.
    """
    rng = random.Random(2)
    edges = {(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(110)}
    edges |= {(f"r{n}", "hub") for n in range(0, 60, 2)}
    edges |= {(dst, src) for src, dst in sorted(edges)[::4]}
    edges |= {("hub", "hub"), ("alone", "alone")}
    edges.update(
        path("start", *range(40), "far"), path("start", "hub"), path("r2", "x", "far")
    )
    edges.update(path("far", *range(100, 109), "far"), path(*range(200, 213), 200))
    edges.update(
        path(*range(300, 303), 300), path("second", *range(400, 407), "second")
    )
    return edges


GRAPHS = {
    "tangle": make_complex_graph(),
    "long chain": set(path("start", *range(3000))),
}


@pytest.fixture(params=GRAPHS)
def edges(request) -> set[tuple[str, str]]:
    return GRAPHS[request.param]


def make_edges_df(spark, edges):
    return make_df(spark, sorted(edges), "src string, dst string")


def test_hop_distances(spark, edges):
    expected = shortest_distances(build_adjacency(edges), ["start"]).items()
    assert_rows(
        graph.compute_hop_distances(make_edges_df(spark, edges), ["start"]), expected
    )


@pytest.mark.parametrize("depth", [0, 2, 3])
def test_multi_source_hop_distances_respect_max_depth(spark, depth):
    sources = ["start", "second"]
    expected = [
        pair
        for pair in shortest_distances(
            build_adjacency(make_complex_graph()), sources
        ).items()
        if pair[1] <= depth
    ]
    assert_rows(
        graph.compute_hop_distances(
            make_edges_df(spark, make_complex_graph()), sources, depth
        ),
        expected,
    )


def test_hop_distances_on_caterpillar_graph_need_few_iterations(spark, monkeypatch):
    edges = {*path("start", *range(500)), *[(str(n), f"leaf {n}") for n in range(500)]}
    original_add, writes = ScratchTable.add, []

    def spy_add(table, df):
        writes.append(df)
        return original_add(table, df)

    monkeypatch.setattr(ScratchTable, "add", spy_add)
    expected = shortest_distances(build_adjacency(edges), ["start"]).items()
    assert_rows(
        graph.compute_hop_distances(make_edges_df(spark, edges), ["start"]), expected
    )
    assert len(writes) < 25


def test_cyclic_edges(spark):
    edges = make_complex_graph()
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    expected = [
        (src, dst) for src, dst in edges if src in shortest_distances(successors, [dst])
    ]
    assert_rows(graph.find_cyclic_edges(make_edges_df(spark, edges)), expected)


def test_neighbourhood_includes_edges_between_neighbours(spark):
    neighbourhood = build_adjacency(make_complex_graph())["hub"]
    expected = [edge for edge in make_complex_graph() if set(edge) <= neighbourhood]
    assert_rows(
        graph.get_neighbourhood_edges(
            make_edges_df(spark, make_complex_graph()), ["hub"]
        ),
        expected,
    )
    assert_rows(
        graph.get_neighbourhood_edges(
            make_edges_df(spark, make_complex_graph()), ["hub"], depth=-1
        ),
        make_complex_graph(),
    )


def test_connected_components(spark, edges):
    nodes = sorted({"isolated", *build_adjacency(edges)})
    nodes_df = make_df(spark, [(node,) for node in nodes], "node string")
    components_df = graph.connected_components(nodes_df, make_edges_df(spark, edges))
    assert_rows(components_df, components(nodes, edges))


def test_local_edge_counts(spark):
    edges = make_complex_graph()
    edges_df = make_edges_df(spark, make_complex_graph())
    expected = [
        (node, sum(set(edge) <= {node, *neighbours} for edge in edges))
        for node, neighbours in build_adjacency(edges).items()
    ]
    assert_rows(graph.local_edge_counts(edges_df, graph.neighbours(edges_df)), expected)
