"""Graph algorithms implemented with iterative joins.

Each pass is materialized to shared storage, which truncates the query plan and limits recomputation
after executor loss to one pass. All algorithms run to convergence, with no depth limit.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.operators.skew import HotKeys, broadcast_if_small
from careroll.sources.scratch import materialize_and_count, materialize_with_metrics

JUMPS_PER_PASS = 3
HOPS_PER_PASS = 6

# A single task can handle this many open paths, even if they all have the same target node.
FEW_PATHS = 250_000


def _extend_paths(
    open_paths: DataFrame, paths: DataFrame, hot_targets: HotKeys
) -> DataFrame:
    """Extend each open path with the known path from its target, or mark it ended if none exists."""
    next_paths = paths.select(
        F.col("node").alias("target"),
        F.struct("target", "hops", "ended").alias("onward"),
    )
    return hot_targets.join(open_paths, next_paths, ["target"], "left").select(
        "node",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("hops") + F.zeroifnull("onward.hops")).alias("hops"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )


def follow_links(links: DataFrame) -> DataFrame:
    """Resolve ``node`` to ``target`` links, at most one per node, to their terminal nodes.

    Returns ``node``, ``end`` and ``hops``; the last two are null if the path enters a cycle. Pointer
    jumping at least doubles the known path length each pass, so the pass count is logarithmic.
    A pass makes one salted jump above ``FEW_PATHS`` open paths, and several unsalted ones otherwise.
    """
    ended, hops = F.col("ended"), F.col("hops")
    metric_exprs = {
        "open": F.count_if(~ended),
        "longest": F.zeroifnull(F.max(F.when(ended, hops))),
    }
    initial_paths = links.selectExpr("node", "target", "1L AS hops", "false AS ended")
    paths, metrics = materialize_with_metrics(initial_paths, **metric_exprs)
    # All paths shorter than search_depth have ended. A longer path has a suffix of every length, so
    # if no ended path has search_depth - 1 hops, the remaining open paths must lead into cycles.
    search_depth = 1
    while metrics["open"] and metrics["longest"] == search_depth - 1:
        frontier = paths.filter(~ended)
        jumps = JUMPS_PER_PASS
        hot_targets = HotKeys({})
        if metrics["open"] > FEW_PATHS:
            jumps = 1
            hot_targets = HotKeys.of(frontier, ["target"])
        for _ in range(jumps):
            frontier = _extend_paths(frontier, paths, hot_targets)
        paths, metrics = materialize_with_metrics(
            paths.filter(ended).unionByName(frontier), **metric_exprs
        )
        search_depth *= jumps + 1
    return paths.select(
        "node",
        F.when(ended, F.col("target")).alias("end"),
        F.when(ended, hops).alias("hops"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def make_directed_edge(src: str, dst: str) -> Column:
        return F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))

    return edges.select(
        F.inline(F.array(make_directed_edge("a", "b"), make_directed_edge("b", "a")))
    )


def _choose_leaders(edges: DataFrame, hot_nodes: HotKeys, seed: int) -> DataFrame:
    """Assign each node a leader: the node within two hops with the lowest seeded hash."""

    def select_min_leader(candidates: DataFrame) -> DataFrame:
        rank = F.xxhash64(F.lit(seed), "leader")
        return candidates.groupBy("node").agg(F.min_by("leader", rank).alias("leader"))

    one_hop = select_min_leader(
        edges.select("node", F.explode(F.array("node", "neighbour")).alias("leader"))
    )
    return select_min_leader(
        hot_nodes.join(
            edges, one_hop.withColumnRenamed("node", "neighbour"), ["neighbour"]
        )
    )


def _materialize_simple_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_and_count(canonical_edges.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge (``a``, ``b``) to another node.

    Each component is identified by one of its nodes. Each pass contracts nodes into randomly ranked
    leaders and keeps only edges between different leaders, so the graph shrinks by a steady factor
    regardless of topology. High-degree nodes are handled with partial aggregation and salted joins;
    no node's adjacency list is ever collected in one place.
    """
    edges, edge_count = _materialize_simple_graph(edges)
    contractions: list[tuple[DataFrame, int]] = []
    while edge_count or not contractions:
        directed_edges = _symmetrize_edges(edges)
        hot_nodes = HotKeys.of(directed_edges, ["node"], at_most=edge_count)
        leaders, node_count = materialize_and_count(
            _choose_leaders(directed_edges, hot_nodes, seed=len(contractions))
        )
        contractions.append((leaders, node_count))
        for endpoint in ("a", "b"):
            joined = hot_nodes.join(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.withColumnRenamed("leader", f"leader_{endpoint}")
        edges, edge_count = _materialize_simple_graph(
            edges.select("leader_a", "leader_b").toDF("a", "b")
        )

    components = contractions.pop()[0].toDF("node", "component")
    for leaders, node_count in reversed(contractions):
        hot_leaders = HotKeys.of(leaders, ["leader"], at_most=node_count)
        merged = hot_leaders.join(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = merged.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def shortest_hop_counts(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum number of hops to each node from a source of each kind.

    ``sources`` has ``kind`` and ``node``, and ``edges`` are directed from ``node`` to ``neighbour``.
    Returns ``kind``, ``node`` and ``hops``, omitting nodes that no source of that kind can reach.
    """
    hops = F.col("hops")
    nodes = edges.select(
        F.explode(F.array("node", "neighbour")).alias("node")
    ).distinct()
    weighted_edges, edge_count = materialize_and_count(
        edges.select("node", "neighbour", F.lit(1).alias("cost")).unionByName(
            nodes.select(
                "node", F.col("node").alias("neighbour"), F.lit(0).alias("cost")
            )
        )
    )
    distances = sources.select("kind", "node", F.lit(0).alias("hops"))
    for depth in count(HOPS_PER_PASS, HOPS_PER_PASS):
        # If the edge table is small enough to broadcast, this is the only shuffle in the pass.
        distances = distances.repartition("kind")
        for _ in range(HOPS_PER_PASS):
            distances = (
                distances.join(
                    broadcast_if_small(weighted_edges, edge_count), "node", "left"
                )
                .groupBy("kind", F.coalesce("neighbour", "node").alias("node"))
                .agg(F.min(hops + F.zeroifnull("cost")).alias("hops"))
            )
        distances, metrics = materialize_with_metrics(distances, farthest=F.max(hops))
        if metrics["farthest"] != depth:
            return distances
