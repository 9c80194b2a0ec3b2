"""Building, pace and coverage jobs against plain searches of small invented graphs."""

from __future__ import annotations

import math
import random

import pytest

from floorgraph.plans import buildings
from floorgraph.plans import stored_graphs as sg
from tests.brute import INF, by_graph, make_graphs, write_tables

RATE = 51 / 5594
STOPS = "stop_id long, shaft_id long, graph_id long, kind string, run long, geom struct<x: double, y: double>"
PACES = "pace_id long, graph_id long, a struct<x: double, y: double>, b struct<x: double, y: double>, pace_pct int"


@pytest.fixture(scope="module", params=[4, 9])
def case(request, spark, tmp_path_factory):
    rng = random.Random(request.param)
    rooms, links = make_graphs(request.param, graphs=5)
    folder = write_tables(tmp_path_factory.mktemp(f"buildings{request.param}"), rooms, links)
    stops = [(i, rng.randint(1, 4), rng.randint(1, 6), rng.choice(["stairs", "lift"]), rng.choice([None, *range(0, 50, 10)]),
              rng.choice([None, (math.nan, 0.0), *[(rng.uniform(0, 5), rng.uniform(0, 5))] * 6])) for i in range(20)]
    spark.createDataFrame(stops, STOPS).write.parquet(f"{folder}/shaft_stops.parquet")
    paces = []
    for i in range(40):
        link = rng.choice(links)
        a, b = ((p["x"], p["y"]) for p in (link["geom"][0], link["geom"][-1]))
        paces.append((i, link["graph_id"], *rng.choice([(a, b), (b, a)]), rng.choice([None, 0, 50, 150, 300])))
    spark.createDataFrame(paces, PACES).write.parquet(f"{folder}/link_paces.parquet")
    return folder, by_graph(rooms, links), stops, paces


def all_distances(n, edges):
    d = [[0 if i == j else INF for j in range(n)] for i in range(n)]
    for i, j, w in edges:
        d[i][j] = d[j][i] = min(d[i][j], w)
    for k in range(n):
        for i in range(n):
            for j in range(n):
                d[i][j] = min(d[i][j], d[i][k] + d[k][j])
    return d


def attached(graphs, stops):
    kept = {}
    for stop, shaft, graph, kind, run, at in sorted(stops, key=lambda s: s[0]):
        halls = [p for i, p in enumerate(graphs[graph].nodes) if not graphs[graph].is_room(i)] if graph in graphs else []
        if run is not None and at and not math.isnan(at[0]) and halls:
            kept.setdefault((shaft, graph), (run, graph, shaft, kind, min(halls, key=lambda p: ((p[0] - at[0]) ** 2 + (p[1] - at[1]) ** 2, p))))
    return sorted(kept.values(), key=lambda s: (s[2], s[0], s[1]))


def connectors(graphs, stops):
    kept = attached(graphs, stops)
    return [(a[2], a[1], a[4], b[1], b[4], b[0] - a[0]) for a, b in zip(kept, kept[1:], strict=False) if a[2] == b[2]]


def building_of(graphs, links):
    part = {g: g for g in graphs}
    for _ in graphs:
        for _, g1, _, g2, _, _ in links:
            part[g1] = part[g2] = min(part[g1], part[g2])
    return part


def test_storey_connectors(spark, case):
    folder, graphs, stops, _ = case
    links = connectors(graphs, stops)
    part = building_of(graphs, links)
    want = sorted((part[g1], s, g1, *p1, g2, *p2, length) for s, g1, p1, g2, p2, length in links)
    assert sorted(map(tuple, buildings.storey_connectors(spark, folder).collect())) == want and want


def test_building_site(spark, case):
    folder, graphs, stops, _ = case
    links = connectors(graphs, stops)
    part = building_of(graphs, links)
    want = {}
    for b in set(part.values()):
        nodes = sorted((g, *p) for g in graphs if part[g] == b for p in graphs[g].nodes)
        number = {v: i for i, v in enumerate(nodes)}
        edges = [(number[g, *p], number[g, *q], w) for g in graphs if part[g] == b for (p, q), w in graphs[g].edges.items()]
        edges += [(number[g1, *p1], number[g2, *p2], w) for _, g1, p1, g2, p2, w in links if part[g1] == b]
        d = all_distances(len(nodes), edges)
        main = max(([j for j in range(len(nodes)) if d[i][j] < INF] for i in range(len(nodes))), key=lambda c: (len(c), -c[0]))
        rooms = [i for i in main if nodes[i][1:] in graphs[nodes[i][0]].room_set]
        totals = [(t, i) for i in rooms if (t := sum(d[j][i] for j in rooms))]
        if totals:
            total, i = min(totals)
            want[b] = (*nodes[i], round(total * RATE, 9), len(rooms), len({nodes[j][0] for j in rooms}))
    got = {r.building_id: (r.graph_id, r.x, r.y, round(r.total, 9), r.rooms, r.storeys) for r in buildings.building_site(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("cutoff", [0.05, 60.0])
def test_nearest_stairs(spark, case, cutoff):
    folder, graphs, stops, _ = case
    want = set()
    for g, graph in graphs.items():
        stairs = [(graph.index[at], shaft) for _, graph_id, shaft, kind, at in attached(graphs, stops) if graph_id == g and kind == "stairs"]
        for p in graph.room_set:
            length, shaft = min(((graph.dist[graph.index[p]][i], s) for i, s in stairs), default=(INF, None))
            near = length < INF and 51 * length <= 5594 * cutoff
            want.add((g, *p, shaft if near else None, round(length * RATE, 9) if near else None))
    got = {(r.graph_id, r.x, r.y, r.shaft_id, r.time if r.time is None else round(r.time, 9)) for r in buildings.nearest_stairs(spark, folder, cutoff).collect()}
    assert got == want


def test_site_with_link_paces(spark, case):
    folder, graphs, _, paces = case
    want = {}
    for g, graph in graphs.items():
        pace = {(min(a, b), max(a, b)): p for _, graph_id, a, b, p in paces if graph_id == g and p}
        rooms = sorted(graph.index[p] for p in graph.room_set)
        d = all_distances(len(graph.nodes), [(graph.index[a], graph.index[b], w * pace.get((a, b), 100)) for (a, b), w in graph.edges.items()])
        total, usual = ({i: t for i in rooms if (t := sum(m[j][i] for j in rooms if m[j][i] < INF))} for m in (d, graph.dist))
        if total:
            best = min(total, key=lambda i: (total[i], i))
            plain = min(usual, key=lambda i: (usual[i], i))
            want[g] = (*graph.nodes[best], round(total[best] * RATE / 100, 9), round(total[plain] * RATE / 100, 9))
    got = {r.graph_id: (r.x, r.y, round(r.total, 9), round(r.length_only_total, 9)) for r in sg.site_with_link_paces(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("cutoff", [0.05, 60.0])
def test_device_coverage_plan(spark, case, cutoff):
    folder, graphs, _, _ = case
    want = set()
    for g, graph in graphs.items():
        main = min(graph.components(), key=lambda c: (-len(c), min(c)))
        rooms = {i for i in main if graph.is_room(i)}
        covers = {i: {j for j in rooms if 51 * graph.dist[i][j] <= 5594 * cutoff} for i in rooms}
        left, rank = set(rooms), 0
        while left:
            rank += 1
            i = min(rooms, key=lambda i: (-len(covers[i] & left), i))
            want.add((g, rank, *graph.nodes[i], len(covers[i] & left)))
            left -= covers[i]
    assert set(map(tuple, sg.device_coverage_plan(spark, folder, cutoff).collect())) == want
