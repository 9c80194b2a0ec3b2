"""Cut vertices found by all tasks together, against the search of one task and by hand."""

from __future__ import annotations

import random

from floorgraph.operators import measures
from floorgraph.operators.components import with_components


def labelled(spark, graphs):
    """Nodes and edges of invented graphs, given as lists of node pairs."""
    nodes = sorted({(g, v) for g, pairs in graphs.items() for pair in pairs for v in pair})
    edges = [(g, min(p), max(p)) for g, pairs in graphs.items() for p in pairs]
    e = spark.createDataFrame(edges, "graph_id long, src long, dst long")
    return with_components(spark.createDataFrame(nodes, "graph_id long, node_id long"), e), e


def test_large_components_equal_small_ones(spark):
    rng = random.Random(5)
    graphs = {0: [(i, i + 1) for i in range(1, 20)], 1: [(i, i % 15 + 1) for i in range(1, 16)], 2: [(1, 2)],
              3: [(1, i) for i in range(2, 20)] + [(2, 3), (4, 5), (5, 6)], 4: [(1, 1), (2, 2)]}
    for g in range(5, 14):
        n = rng.randint(5, 25)
        graphs[g] = [(a, b) for a, b in ((rng.randint(1, n), rng.randint(1, n)) for _ in range(int(n * rng.uniform(0.7, 1.6))))]
    nodes, edges = labelled(spark, graphs)
    want = {tuple(r) for r in measures.cut_vertices(nodes, edges).collect()}
    got = [tuple(r) for r in measures.cut_vertices(nodes, edges, max_component_arcs=0).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {r for r in want if r[0] < 4} == {(0, i, 2) for i in range(2, 20)} | {(3, 1, 15)}
