"""Components above the bound of a task, and the 1-median of those below it."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from floorgraph.operators import paths, siting
from floorgraph.operators.components import with_components


def test_route_shares(spark):
    rng = random.Random(8)
    links = {(1, i, i + 1): 2 for i in range(1, 6)} | {(2, 1, 2): 1, (2, 1, 3): 1, (2, 2, 3): 0, (2, 3, 4): 0, (2, 4, 5): 3, (2, 5, 5): 1}
    for g in range(3, 6):
        n = rng.randint(5, 10)
        for _ in range(2 * n):
            a, b = sorted(rng.sample(range(1, n + 1), 2))
            links[g, a, b] = rng.choice([0, 1, 1, 2, 3] if g > 3 else [1, 1, 2])
    edges = spark.createDataFrame([(*k, w) for k, w in links.items()], "graph_id long, src long, dst long, length long")
    nodes = edges.select("graph_id", F.explode(F.array("src", "dst")).alias("node_id")).distinct()
    nodes = with_components(nodes, edges).select("*", F.lit(True).alias("is_source"), F.lit(True).alias("is_target"), F.lit(1).alias("weight"))

    def shares(**limit):
        found = paths.run_from_sources(nodes, edges, "between", **limit).collect()
        return {(r.graph_id, r.node, k): r[k] for r in found for k in ("value", "squares") if r.value > 1e-9}

    # Long arcs beside short ones, so that pairs are settled over many buckets.
    far = edges.withColumn("length", F.col("length") * F.when(F.col("dst") % 4 == 0, 40).otherwise(1))
    for directed in (False, True):
        one, all_ = (sorted(map(tuple, paths.run_from_sources(nodes, far, "pairs", directed=directed, **limit).collect())) for limit in ({}, {"max_task_arcs": 0}))
        assert one == all_ and len(one) > 100
    want = shares()
    assert len(want) > 20 and shares(max_task_arcs=0) == pytest.approx(want)


@pytest.mark.parametrize("variant", siting.VARIANTS)
def test_few_searches_find_the_best_node(spark, variant):
    """A grid of 24 by 24 nodes of which a third are rooms, an island, and a node without links."""
    rng, side = random.Random(2), 24
    links = [(1, x * side + y, u * side + v, rng.randint(50, 90)) for x in range(side) for y in range(side) for u, v in ((x + 1, y), (x, y + 1)) if max(u, v) < side]
    links += [(1, 900, 901, 3), (1, 901, 902, 400), (2, 1, 2, 0)]
    edges = spark.createDataFrame(links, "graph_id long, src long, dst long, length long")
    ids = sorted({(g, v) for g, a, b, _ in links for v in (a, b)} | {(1, 999)})
    nodes = spark.createDataFrame([(g, v, float(v), 0.0, v % 3 == 0) for g, v in ids], "graph_id long, node_id long, x double, y double, is_room boolean")
    nodes = with_components(nodes, edges)
    totals = siting.node_totals(nodes, edges, "rooms" if variant == "room_to_room" else "all", targets_rooms=variant != "all_to_all")
    best: dict = {}
    for r in siting.candidates(totals, variant).collect():
        key, value = (r.graph_id, r.component), (r.total_length, r.node_id, r.reached)
        best[key] = min(best.get(key, value), value)
    found = siting.quickest_nodes(nodes, edges, variant).collect()
    assert {(r.graph_id, r.component): (r.total_length, r.node_id, r.reached) for r in found} == best
    assert max(r.searches for r in found) < side * side / 8
    spread = siting.quickest_nodes(nodes, edges, variant, max_task_arcs=2).collect()
    assert min((r.total_length, r.node_id) for r in spread if r.graph_id == 1) == min(v[:2] for (g, _), v in best.items() if g == 1)
