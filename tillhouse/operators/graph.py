"""Graph algorithms over distinct directed edges ``(src, dst)`` and a table of ``node`` values.

High-degree nodes are never collected into one row or task, and long chains take a logarithmic
number of iterations. Each iteration is materialized to shared storage, which truncates the query
plan and tolerates executor loss.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.columns import compute_once, union_by_name
from tillhouse.scratch import ScratchTable, materialize, materialize_with_cleanup

# Up to this depth, a plain breadth-first search takes fewer iterations than contracting chains.
_SHALLOW_DEPTH = 2


def degrees(edges: DataFrame) -> DataFrame:
    """Return the in-degree, out-degree and total degree of each node that has an edge.

    A self-loop counts once towards the total degree.
    """
    outgoing = F.struct(F.col("src").alias("node"), F.lit(True).alias("leaves"))
    incoming = F.struct(F.col("dst").alias("node"), F.lit(False).alias("leaves"))
    is_outgoing = F.col("leaves")
    endpoints = edges.select(
        _is_self_loop().alias("loop"), F.inline(F.array(outgoing, incoming))
    )
    return endpoints.groupBy("node").agg(
        F.count_if(is_outgoing).alias("out_degree"),
        F.count_if(~is_outgoing).alias("in_degree"),
        F.count_if(is_outgoing | ~F.col("loop")).alias("degree"),
    )


def neighbours(edges: DataFrame) -> DataFrame:
    """Return each pair of adjacent nodes in both directions, excluding self-loops.

    ``links`` is 2 if the pair has an edge in each direction, and 1 otherwise.
    """
    pairs = (
        edges.filter(~_is_self_loop())
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(F.count("*").alias("links"))
    )
    reversed_pair = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return pairs.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_pair)), "links"
    )


def compute_hop_distances(
    edges: DataFrame, start_nodes: Sequence[str], depth: int | None = None
) -> DataFrame:
    """Return the nodes within ``depth`` undirected hops of a start node, with their ``hops``.

    Leaves are pruned first, and chains of degree-2 nodes are contracted into weighted shortcuts.
    The search runs on the remaining junctions. Chain nodes then derive their distance from the
    nearer end of the chain, and leaves from their only neighbour.
    """
    single_row_df = edges.sparkSession.range(1, numPartitions=1)
    start_df = single_row_df.select(
        F.explode(F.lit(sorted(set(start_nodes)))).alias("node")
    )

    def compute_distances() -> DataFrame:
        arcs = materialize(
            neighbours(edges).select("src", "dst", F.lit(1).alias("length"))
        )
        if depth is not None and depth <= _SHALLOW_DEPTH:
            return _shortest_paths(arcs, start_df, depth)
        leaf_arcs = materialize(
            arcs.groupBy("src", "length")
            .agg(F.min("dst").alias("dst"), F.count("*").alias("size"))
            .filter((F.col("size") == 1) & ~F.col("src").isin(*start_nodes))
        )
        pruned = arcs.join(leaf_arcs.select("src"), "src", "left_anti").drop("length")
        pruned = pruned.join(
            leaf_arcs.select(F.col("src").alias("dst")), "dst", "left_anti"
        )
        shortcuts = _contract_chains(materialize(pruned), start_nodes)
        in_chain = F.col("inside")
        junction_hops = _shortest_paths(shortcuts.filter(~in_chain), start_df, depth)
        return _expand_one_hop(
            materialize(_expand_one_hop(junction_hops, shortcuts.filter(in_chain))),
            leaf_arcs,
        )

    return materialize_with_cleanup(
        edges.sparkSession, lambda: _filter_by_depth(compute_distances(), depth)
    )


def get_neighbourhood_edges(
    edges: DataFrame, start_nodes: Sequence[str], depth: int | None = 1
) -> DataFrame:
    """Return the edges between nodes within ``depth`` hops of a start node.

    A negative ``depth`` returns all edges.
    """
    if depth is not None and depth < 0:
        return edges
    reachable_nodes = materialize(
        compute_hop_distances(edges, start_nodes, depth).select("node")
    )
    outgoing_edges = edges.join(reachable_nodes.toDF("src"), "src", "left_semi")
    return outgoing_edges.join(reachable_nodes.toDF("dst"), "dst", "left_semi").select(
        "src", "dst"
    )


def _contract_chains(arcs: DataFrame, junctions: Sequence[str]) -> DataFrame:
    """Extend each arc to the first junction it reaches, using pointer doubling.

    The result has that junction as ``dst``, the path ``length``, and whether ``src`` lies
    ``inside`` a chain. Arcs on a cycle with no junction never terminate and are dropped.
    """
    chain_nodes = materialize(
        arcs.groupBy(F.col("src").alias("node"))
        .agg(
            F.count("*").alias("size"),
            F.min("dst").alias("low"),
            F.max("dst").alias("high"),
        )
        .filter((F.col("size") == 2) & ~F.col("node").isin(*junctions))
    )
    next_node = F.when(F.col("low") == F.col("src"), F.col("high")).otherwise(
        F.col("low")
    )
    paths = materialize(
        arcs.join(chain_nodes.withColumnRenamed("node", "dst"), "dst", "left")
        .join(chain_nodes.select(F.col("node").alias("src"), "node"), "src", "left")
        .select(
            "src",
            F.col("node").isNotNull().alias("inside"),
            F.col("dst").alias("via"),
            "dst",
            F.lit(1).alias("length"),
            next_node.alias("onward"),
        )
    )
    completed_paths, previous_active_count = [], None
    while True:
        completed_paths.append(
            paths.filter("onward IS NULL").select("src", "inside", "dst", "length")
        )
        active_paths = paths.filter("onward IS NOT NULL")
        active_count = active_paths.count()
        if active_count in (0, previous_active_count):
            return materialize(union_by_name(completed_paths).distinct())
        previous_active_count = active_count
        continuations = paths.filter("inside").select(
            F.col("src").alias("dst"),
            F.col("via").alias("onward"),
            F.struct("dst", "length", "onward").alias("rest"),
        )
        extended_paths = active_paths.join(continuations, ["dst", "onward"]).select(
            "src",
            "inside",
            "via",
            "rest.dst",
            (F.col("length") + F.col("rest.length")).alias("length"),
            "rest.onward",
        )
        paths = materialize(
            extended_paths.unionByName(paths.filter("inside AND onward IS NULL"))
        )


def _shortest_paths(
    arcs: DataFrame, start_df: DataFrame, depth: int | None
) -> DataFrame:
    """Compute shortest distances by relaxing the frontier's weighted arcs until convergence.

    The frontier holds the nodes whose distance just improved. Each iteration writes only those.
    """
    hops = F.col("hops")
    distances = ScratchTable(arcs.sparkSession)
    frontier = distances.add(start_df.withColumn("hops", F.lit(0)))
    while not frontier.isEmpty():
        candidates = (
            arcs.join(frontier.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min(hops + F.col("length")).alias("hops"))
        )
        visited = distances.read().toDF("known", "known_hops")
        not_improved = (F.col("node") == F.col("known")) & (F.col("known_hops") <= hops)
        frontier = distances.add(
            _filter_by_depth(candidates, depth).join(visited, not_improved, "left_anti")
        )
    return distances.read().groupBy("node").agg(F.min(hops).alias("hops"))


def _expand_one_hop(distances: DataFrame, arcs: DataFrame) -> DataFrame:
    """Extend ``distances`` with the ``src`` of each weighted arc whose ``dst`` it contains."""
    new_distances = (
        arcs.join(distances.withColumnRenamed("node", "dst"), "dst")
        .groupBy(F.col("src").alias("node"))
        .agg(F.min(F.col("hops") + F.col("length")).alias("hops"))
    )
    return distances.unionByName(new_distances)


def _filter_by_depth(distances: DataFrame, depth: int | None) -> DataFrame:
    return distances if depth is None else distances.filter(F.col("hops") <= depth)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``component``, identified by its smallest node, and ``component_size``.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash, which shrinks any graph by a constant factor per iteration.
    """
    mappings = []
    arcs = materialize(neighbours(edges).select("src", "dst"))
    for seed in count():
        if arcs.isEmpty():
            break
        mappings.append(_choose_leaders(arcs, seed))
        contracted = _relabel(
            _relabel(arcs.filter("src < dst"), "src", mappings[-1]), "dst", mappings[-1]
        )
        arcs = materialize(neighbours(contracted).select("src", "dst"))

    # Later mappings are smaller, so composing them in reverse keeps the total work linear.
    labelled = None
    for mapping in reversed(
        [nodes.select("node", F.col("node").alias("leader")), *mappings]
    ):
        labelled = (
            mapping if labelled is None else _relabel(mapping, "leader", labelled)
        )
    labelled = materialize(labelled)
    components = labelled.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return labelled.join(materialize(components), "leader").drop("leader")


def _choose_leaders(arcs: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours.

    One pointer-jumping step then replaces each leader with that leader's own leader.
    """
    min_hash_node = F.min(
        F.least(_random_rank("src", seed), _random_rank("dst", seed))
    )["node"]
    leaders = arcs.groupBy(F.col("src").alias("node")).agg(
        min_hash_node.alias("leader")
    )
    return materialize(_relabel(leaders, "leader", leaders))


def _random_rank(column: str, seed: int) -> Column:
    """Return a ``(hash, node)`` struct that sorts nodes in a seeded pseudorandom order."""
    return F.struct(
        F.xxhash64(column, F.lit(seed)).alias("rank"), F.col(column).alias("node")
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = df.join(
        leaders.select("node", "leader").toDF(column, "_leader"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def find_cyclic_edges(edges: DataFrame) -> DataFrame:
    """Return the directed edges on a cycle, that is, within a strongly connected component.

    Each node is labelled with its minimum descendant and minimum ancestor under a random ordering.
    An edge whose endpoints differ in either label is not on a cycle. If both labels are the same
    node, that node identifies the component. Unresolved edges are retried with a new ordering.
    """

    def detect_cycles() -> DataFrame:
        cyclic_edges = ScratchTable(edges.sparkSession)
        cyclic_edges.add(edges.filter(_is_self_loop()))
        unresolved = edges.filter(~_is_self_loop())
        for seed in count():
            unresolved = materialize(_trim_dead_ends(unresolved))
            if unresolved.isEmpty():
                return cyclic_edges.read()
            labels = _propagate_min_labels(unresolved, seed)
            same_label_edges = materialize(
                unresolved.join(labels.toDF("src", "ahead", "behind"), "src")
                .join(
                    labels.toDF("dst", "ahead", "behind"),
                    ["dst", "ahead", "behind"],
                    "left_semi",
                )
                .select(
                    "src", "dst", (F.col("ahead") == F.col("behind")).alias("cyclic")
                )
            )
            cyclic_edges.add(same_label_edges.filter("cyclic").drop("cyclic"))
            unresolved = same_label_edges.filter("NOT cyclic").drop("cyclic")

    return materialize_with_cleanup(edges.sparkSession, detect_cycles)


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    """Keep the edges whose ``src`` has an incoming edge and whose ``dst`` has an outgoing edge."""
    with_predecessor = edges.join(
        edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi"
    )
    non_sink_nodes = edges.select(F.col("src").alias("dst")).distinct()
    return with_predecessor.join(non_sink_nodes, "dst", "left_semi").select(
        "src", "dst"
    )


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's lowest-ranked descendant (``ahead``) and ancestor (``behind``).

    Both include the node itself. A node receives labels from its neighbours and from its current
    minimum (pointer jumping), so labels propagate more than one edge per iteration.
    """
    arcs = edges.select(F.lit(True), "src", "dst").union(
        edges.select(F.lit(False), "dst", "src")
    )
    arcs = arcs.toDF("forward", "node", "next")
    keys = ["forward", "node"]
    nodes = arcs.select(
        "forward", F.explode(F.array("node", "next")).alias("node")
    ).distinct()
    labels = nodes.withColumn("lowest", _random_rank("node", seed))
    while True:
        sources = arcs.union(labels.select(*keys, "lowest.node"))
        messages = sources.join(
            labels.toDF("forward", "next", "lowest"), ["forward", "next"]
        )
        updated_labels = materialize(
            union_by_name([messages, labels.withColumn("before", F.col("lowest"))])
            .groupBy(keys)
            .agg(F.min("lowest").alias("lowest"), F.min("before").alias("before"))
        )
        labels = updated_labels.drop("before")
        if updated_labels.filter("lowest != before").isEmpty():
            break
    min_descendant, min_ancestor = (
        agg_fn("lowest.node", "forward") for agg_fn in (F.max_by, F.min_by)
    )
    return materialize(
        labels.groupBy("node").agg(
            min_descendant.alias("ahead"), min_ancestor.alias("behind")
        )
    )


def local_edge_counts(edges: DataFrame, arcs: DataFrame) -> DataFrame:
    """Count the ``edges`` in each node's ego network (the node and its neighbours).

    ``arcs`` is the materialized result of ``neighbours(edges)``.
    """
    self_loops = edges.filter(_is_self_loop()).select("dst")
    one = F.lit(1).cast("bigint")
    partial_counts = [
        self_loops.select("dst", one),
        arcs.select("src", "links"),
        arcs.join(self_loops, "dst", "left_semi").select("src", one),
        _count_edges_between_neighbours(arcs),
    ]
    counts = union_by_name(df.toDF("node", "edges") for df in partial_counts)
    return counts.groupBy("node").agg(F.sum("edges").alias("edges"))


def _count_edges_between_neighbours(arcs: DataFrame) -> DataFrame:
    """Enumerate each triangle once and count, for each node, the edges between the other two.

    Each pair is stored only in the adjacency list of its lower-degree endpoint. This bounds every
    list by sqrt(2 * pairs) regardless of degree skew. Triangles are found by intersecting two
    lists rather than by enumerating pairs of neighbours.
    """
    ranks = materialize(
        arcs.groupBy("src")
        .count()
        .select(
            "src",
            F.struct("count", F.monotonically_increasing_id().alias("id")).alias(
                "rank"
            ),
        )
    )
    is_mutual = F.col("links") == 2
    oriented_edges = materialize(
        arcs.filter("src < dst")
        .join(ranks.toDF("src", "a"), "src")
        .join(ranks.toDF("dst", "b"), "dst")
        .select(F.least("a", "b")["id"], F.greatest("a", "b")["id"], "links")
        .toDF("low", "high", "links")
    )
    adjacency = materialize(
        oriented_edges.groupBy("low").agg(
            F.collect_list("high").alias("above"),
            F.collect_list(F.when(is_mutual, F.col("high"))).alias("mutual"),
        )
    )
    with_adjacency = oriented_edges.join(
        adjacency.toDF("high", "high_above", "high_mutual"), "high"
    ).join(adjacency.toDF("low", "low_above", "low_mutual"), "low")
    apexes = F.col("apexes")
    triangles = compute_once(
        with_adjacency, apexes=F.array_intersect("low_above", "high_above")
    )

    def build_contribution(node: Column, edge_count: Column) -> Column:
        return F.struct(node.alias("id"), edge_count.cast("bigint").alias("edges"))

    def count_edges_to_apexes(endpoint: str) -> Column:
        return F.size(apexes) + F.size(F.array_intersect(apexes, f"{endpoint}_mutual"))

    contributions = F.concat(
        F.array(
            build_contribution(F.col("low"), count_edges_to_apexes("high")),
            build_contribution(F.col("high"), count_edges_to_apexes("low")),
        ),
        F.transform(apexes, lambda apex: build_contribution(apex, F.col("links"))),
    )
    return (
        triangles.filter(F.size(apexes) > 0)
        .select(F.inline(contributions))
        .groupBy("id")
        .agg(zero_if_null(F.sum("edges")).alias("edges"))
        .join(ranks.select("src", "rank.id"), "id")
        .select("src", "edges")
    )


def _is_self_loop() -> Column:
    return F.col("src") == F.col("dst")
