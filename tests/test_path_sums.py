"""Sums over all shortest paths, taken block by block."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorgraph.functions import blocks
from floorgraph.functions.shortest import adjacency, dijkstra, level_routes, route_shares
from floorgraph.operators import paths
from floorgraph.operators.components import with_components


def _floor(rng: random.Random, n: int) -> np.ndarray:
    """Links of a tree of nodes with some loops; some have no length, some nodes no link."""
    links = {(rng.randrange(max(0, v - 4), v), v) for v in range(1, n) if rng.random() < 0.9}
    links |= {tuple(sorted(rng.sample(range(n), 2))) for _ in range(n // 5)}
    return np.array([(a, b, rng.choice([0, 1, 1, 2, 3])) for a, b in sorted(links)])


@pytest.mark.parametrize("tasks", [1, 3])
def test_blocks_add_up_to_a_search_from_every_node(tasks):
    rng = random.Random(tasks)
    for n in [2, 3] + [rng.randint(4, 30) for _ in range(60)]:
        links = _floor(rng, n)
        if not len(links):
            continue
        adj, ids = adjacency(n, *links.T), np.arange(n)
        weights, sources = (np.array([rng.randrange(k) for _ in ids]) for k in (4, 2))
        parts = [blocks.Blocks(adj, ids % tasks == i, i == 0, 50) for i in range(tasks)]
        total, share, level = np.zeros(n, np.int64), np.zeros(n), level_routes(adj)
        for s in range(n):
            for v, length in dijkstra(adj, s).items():
                total[v] += weights[s] * length
            for v, more in route_shares(adj, s, level).items():
                share[v] += sources[s] * more
        assert sum(p.total_lengths(weights) for p in parts).tolist() == total.tolist()
        assert sum(p.route_shares(sources) for p in parts) == pytest.approx(share)


def test_rooms_along_a_corridor_need_no_search(monkeypatch):
    monkeypatch.setattr(blocks, "Distances", None)
    n = 20_000
    corridor, rooms = [(i, i + 1, 2) for i in range(n - 1)], [(i, n + i, 3) for i in range(n)]
    part = blocks.Blocks(adjacency(2 * n, *np.array(corridor + rooms).T), np.ones(2 * n, bool), True, 1000)
    total, share = part.total_lengths(np.ones(2 * n, np.int64)), part.route_shares(np.ones(2 * n, np.int64))
    assert total[0] == 2 * n * (n - 1) + 3 * n and share[n] == 0 and share[0] == 2 * (2 * n - 2)


def test_tasks_share_components(spark):
    rng = random.Random(4)
    links = [(g, int(a), int(b), int(w)) for g in range(1, 6) for a, b, w in _floor(rng, 14)]
    edges = spark.createDataFrame(links, "graph_id long, src long, dst long, length long")
    nodes = spark.range(1, 6).select(F.col("id").alias("graph_id"), F.explode(F.sequence(F.lit(0), F.lit(14)).cast("array<long>")).alias("node_id"))
    nodes = with_components(nodes, edges).select("*", (F.col("node_id") % 3 > 0).alias("is_source"), F.lit(True).alias("is_target"), F.lit(2).alias("weight"))
    for mode in ("sums", "routes"):
        found = [{r[:2]: r[2:] for r in paths.run_from_sources(nodes, edges, mode, **limit).collect() if r[2] > 1e-9}
                 for limit in ({}, {"pairs_per_task": 30}, {"max_task_arcs": 3})]
        assert len(found[0]) > 30
        for other in found[1:]:
            assert other.keys() == found[0].keys()
            assert all(other[k] == pytest.approx(v) for k, v in found[0].items())
