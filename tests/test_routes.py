"""Shares of shortest routes against listing every route, and distances with and without one task per component."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorgraph.functions.shortest import UNREACHED, Distances, RouteShares, dijkstra, level_routes, route_shares
from floorgraph.operators import paths
from floorgraph.plans import stored_graphs as sg
from tests.brute import make_graphs, write_tables


def random_links(seed):
    rng = random.Random(seed)
    n = rng.randint(2, 7)
    adj = [[] for _ in range(n)]
    for u in range(n):
        for v in range(u):
            if rng.random() < 0.6:
                length = rng.choice([0, 0, 1, 1, 2, 3])
                adj[u].append((v, length))
                adj[v].append((u, length))
    return adj


def listed_shares(adj, source):
    """By definition: all routes without repeated nodes, and the shortest ones of each end."""
    routes, queue = {}, [((source,), 0)]
    for route, total in queue:
        routes.setdefault(route[-1], []).append((total, route))
        queue += [((*route, v), total + w) for v, w in adj[route[-1]] if v not in route]
    share = {v: 0.0 for v in routes if v != source}
    for end, found in routes.items():
        least = min(total for total, _ in found)
        shortest = [route for total, route in found if total == least]
        for route in shortest if end != source else ():
            for v in route[1:-1]:
                share[v] += 1 / len(shortest)
    return share


@pytest.mark.parametrize("seed", range(40))
def test_shares_with_zero_length_links(seed):
    adj = random_links(seed)
    for source in range(len(adj)):
        assert route_shares(adj, source, level_routes(adj)) == pytest.approx(listed_shares(adj, source))


@pytest.mark.parametrize("seed", range(40))
def test_all_sources_at_once(seed):
    adj = random_links(seed)
    every = np.arange(len(adj))
    for sources in (0, 100):  # without and with nodes taken out
        away = Distances(adj, sources)(every)
        assert [{v: d for v, d in enumerate(row) if d < UNREACHED} for row in away.T.tolist()] == [dijkstra(adj, s) for s in every.tolist()]
    for source, shares in enumerate(RouteShares(adj)(every, away).tolist()):
        assert {v: s for v, s in enumerate(shares) if s > 1e-9} == pytest.approx({v: s for v, s in listed_shares(adj, source).items() if s})


def test_two_nodes_at_one_place_share_alike():
    adj = [[(1, 1), (2, 1)], [(0, 1), (2, 0)], [(0, 1), (1, 0)]]
    assert route_shares(adj, 0, level_routes(adj)) == {1: 0.5, 2: 0.5}


def test_fewest_zero_length_links(spark, tmp_path):
    def link(i, a, b, length):
        return {"graph_id": 1, "source_file": "", "id": i, "st_length": length, "geom": [dict(zip("xy", p, strict=True)) for p in (a, b)]}

    s, a, b = (0.0, 0.0), (1.0, 0.0), (1.0, 0.1)
    folder = write_tables(tmp_path / "three", [], [link(1, s, a, 1), link(2, s, b, 1), link(3, a, b, 0)])
    assert [r.value for r in sg.zero_weight_betweenness(spark, folder).collect()] == [0, 0, 0]


@pytest.mark.parametrize("mode", ["pairs", "sums", "within"])
def test_distances_spread_over_the_cluster(spark, tmp_path, mode):
    """Components that are too large for one task give the same rows."""
    g = sg.StoredGraphs(spark, write_tables(tmp_path / "graphs", *make_graphs(5, graphs=2, max_nodes=9)))
    nodes = g.labelled.withColumn("is_source", F.lit(True)).withColumn("is_target", F.col("is_room")).withColumn(
        "weight", F.lit(2).cast("long"))
    found = [sorted(map(tuple, paths.run_from_sources(
        nodes, g.numbered, mode, targets_all=False, cutoff=0.05, max_task_arcs=most).collect())) for most in (0, 5_000_000)]
    assert found[0] == found[1] and found[0]


def test_dijkstra_takes_the_shorter_way_round():
    links = [[(1, 5), (2, 1)], [(0, 5), (2, 1)], [(0, 1), (1, 1)]]
    assert dijkstra(links, 0) == {0: 0, 1: 2, 2: 1}
    assert dijkstra(links, 0, limit=1) == {0: 0, 2: 1}


def test_pairs_get_their_coordinates_without_a_join(spark, tmp_path):
    folder = write_tables(tmp_path / "graphs", *make_graphs(5, graphs=2, max_nodes=9))
    for job in (sg.shortest_path_distances, sg.directed_shortest_paths):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan.split("FlatMapCoGroupsInArrow")[0]
