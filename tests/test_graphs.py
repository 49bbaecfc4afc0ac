"""Test graph operators against pure Python implementations on long chains, cycles and hubs."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from careroll.operators import graphs
from careroll.operators.graphs import (
    connected_components,
    follow_links,
    shortest_hop_counts,
)
from careroll.operators.skew import ROWS_PER_PARTITION_KEY
from careroll.sources.tables import create_local_dataframe
from tests.support import assert_rows


def compute_shortest_distances(edges, sources):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.mark.parametrize("few_paths", [graphs.FEW_PATHS, 0])
def test_follow_links_finds_terminal_nodes_and_cycles(
    spark, set_conf, monkeypatch, few_paths
):
    monkeypatch.setattr(graphs, "FEW_PATHS", few_paths)
    set_conf(ROWS_PER_PARTITION_KEY, "30")
    rng = random.Random(0)
    links = dict(pairwise(range(300)))
    links |= dict(pairwise([*range(1000, 1070), 1000]))
    for node in range(2000, 2300):
        links[node] = rng.choice([7, 1003, rng.randrange(2000, 2400)])

    def traverse(node):
        path = [node]
        while path[-1] in links and len(path) <= len(links):
            path.append(links[path[-1]])
        return (
            (node, None, None) if path[-1] in links else (node, path[-1], len(path) - 1)
        )

    terminals_df = follow_links(
        create_local_dataframe(spark, links.items(), "node long, target long")
    )
    assert_rows(terminals_df, list(map(traverse, links)))


def test_connected_components_on_chain_star_and_random_graphs(spark, set_conf):
    set_conf(ROWS_PER_PARTITION_KEY, "100")
    rng = random.Random(0)
    edges = [*pairwise(range(400)), *[(1000, leaf) for leaf in range(1001, 1400)]]
    edges += [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)]
    ignored_edges = [(5000, 5000), (5001, None), edges[0][::-1]]
    nodes_by_component = defaultdict(set)
    components_df = connected_components(
        create_local_dataframe(spark, edges + ignored_edges, "a long, b long")
    )
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    assert sum(map(len, nodes_by_component.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert all(
        nodes == compute_shortest_distances(edges, [root]).keys()
        for root, nodes in nodes_by_component.items()
    )


def test_shortest_hop_counts_match_bfs_at_any_depth(spark):
    edges = [*pairwise(range(30)), (3, 20), (40, 41)]
    sources = {"one": [0], "two": [12, 29], "alone": [99]}
    edges_df = create_local_dataframe(
        spark, edges + [edge[::-1] for edge in edges], "node long, neighbour long"
    )
    source_rows = [(kind, node) for kind, nodes in sources.items() for node in nodes]
    expected = [
        (kind, *node_distance)
        for kind, nodes in sources.items()
        for node_distance in compute_shortest_distances(edges, nodes).items()
    ]
    assert_rows(
        shortest_hop_counts(
            create_local_dataframe(spark, source_rows, "kind string, node long"),
            edges_df,
        ),
        expected,
    )
