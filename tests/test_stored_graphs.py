"""Stored-graph jobs against brute force on small invented graphs."""

from __future__ import annotations

import math

import pytest

from floorgraph.config import Pace
from floorgraph.plans import stored_graphs as sg

from tests.brute import INF, by_graph, make_graphs, write_tables

SEEDS = (3, 11)


def seconds(length) -> float:
    return length * 51 / 5594


@pytest.fixture(scope="module", params=SEEDS)
def case(request, tmp_path_factory):
    rooms, links = make_graphs(request.param)
    folder = write_tables(tmp_path_factory.mktemp(f"graphs{request.param}"), rooms, links)
    return folder, by_graph(rooms, links)


def rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_shortest_path_distances(spark, case):
    folder, graphs = case
    got = rows(sg.shortest_path_distances(spark, folder), "graph_id", "sx", "sy", "tx", "ty", "length")
    want = set()
    for g, gr in graphs.items():
        for i, s in enumerate(gr.nodes):
            for j, t in enumerate(gr.nodes):
                if gr.dist[i][j] < INF:
                    want.add((g, s[0], s[1], t[0], t[1], gr.dist[i][j]))
    assert got == want


def test_connected_components(spark, case):
    folder, graphs = case
    got = {(r.graph_id, r.x, r.y): (r.component, r.size) for r in sg.connected_components(spark, folder).collect()}
    want = {}
    for g, gr in graphs.items():
        for comp in gr.components():
            for v in comp:
                want[(g, *gr.nodes[v])] = (min(comp) + 1, len(comp))
    assert got == want


@pytest.mark.parametrize("variant", ["room_to_room", "all_to_room", "all_to_all"])
def test_sites(spark, case, variant):
    folder, graphs = case
    job = {"room_to_room": sg.site_room_to_room, "all_to_room": sg.site_all_to_room,
           "all_to_all": sg.site_all_to_all}[variant]
    got = {r.graph_id: (r.x, r.y, round(r.total, 9), r.reached) for r in job(spark, folder).collect()}
    want = {}
    for g, gr in graphs.items():
        n = len(gr.nodes)
        sources = [v for v in range(n) if gr.is_room(v)] if variant == "room_to_room" else range(n)
        totals = gr.totals(sources)
        if variant == "all_to_all":
            cands = [v for v in range(n) if totals[v][0] * 51 > 5594]
        else:
            cands = [v for v in range(n) if gr.is_room(v) and totals[v][0] != 0]
        if cands:
            best = min(cands, key=lambda v: (totals[v][0], gr.nodes[v]))
            want[g] = (*gr.nodes[best], round(seconds(totals[best][0]), 9), totals[best][1])
    assert got == want


def test_cleaned_site_uses_main_component(spark, case):
    folder, graphs = case
    got = {r.graph_id: (r.x, r.y, r.reached) for r in sg.cleaned_site_room_to_room(spark, folder).collect()}
    want = {}
    for g, gr in graphs.items():
        comps = gr.components()
        main = min(comps, key=lambda c: (-len(c), min(c)))
        rooms = [v for v in main if gr.is_room(v)]
        totals = gr.totals(rooms)
        cands = [v for v in rooms if totals[v][0] != 0]
        if cands:
            best = min(cands, key=lambda v: (totals[v][0], gr.nodes[v]))
            want[g] = (*gr.nodes[best], len(rooms))
    assert got == want


def test_cut_vertices_and_biconnectivity(spark, case):
    folder, graphs = case
    got = rows(sg.cut_vertices(spark, folder), "graph_id", "x", "y", "split")
    want = set()
    bic = {}
    for g, gr in graphs.items():
        base = gr.components()
        for v in range(len(gr.nodes)):
            after = gr.components(removed=v)
            if len(after) > len(base):
                own = next(c for c in base if v in c)
                parts = [c for c in after if c <= own]
                want.add((g, *gr.nodes[v], len(parts)))
        bic[g] = len(base) == 1 and len(gr.nodes) >= 2 and not any(w[0] == g for w in want)
    assert got == want
    assert {r.graph_id: r.biconnected for r in sg.biconnectivity(spark, folder).collect()} == bic


def test_betweenness(spark, case):
    folder, graphs = case
    got = {(r.graph_id, r.x, r.y): r.value for r in sg.betweenness_centrality(spark, folder).collect()}
    for g, gr in graphs.items():
        for v, b in enumerate(gr.betweenness()):
            assert got[(g, *gr.nodes[v])] == pytest.approx(b, abs=1e-9)
    approx = {(r.graph_id, r.x, r.y): r.value for r in sg.approx_betweenness(spark, folder).collect()}
    assert approx.keys() == got.keys()
    for k, v in got.items():
        assert approx[k] == pytest.approx(v, rel=0.05, abs=1e-3)


def test_average_path_length(spark, case):
    folder, graphs = case
    got = {r.graph_id: (r.components, r.average_path_length)
           for r in sg.average_path_length(spark, folder).collect()}
    for g, gr in graphs.items():
        n = len(gr.nodes)
        comps = len(gr.components())
        if comps == 1 and n > 1:
            total = sum(gr.dist[i][j] for i in range(n) for j in range(n) if i != j)
            assert got[g][0] == 1
            assert got[g][1] == pytest.approx(seconds(total) / (n * (n - 1)), rel=1e-12)
        else:
            assert got[g] == (comps, None)


def test_average_clustering(spark, case):
    folder, graphs = case
    got = {r.graph_id: r.average_clustering for r in sg.average_clustering(spark, folder).collect()}
    for g, gr in graphs.items():
        n = len(gr.nodes)
        w = {(i, j): seconds(x) for i in range(n) for j, x in gr.adj[i].items()}
        wmax = max(w.values(), default=0)
        total = 0.0
        for u in range(n):
            k = len(gr.adj[u])
            if k < 2 or wmax == 0:
                continue
            s = sum(math.pow(w[(u, v)] * w[(u, z)] * w[(v, z)], 1 / 3)
                    for v in gr.adj[u] for z in gr.adj[u] if v < z and z in gr.adj[v])
            total += 2 * s / (wmax * k * (k - 1))
        assert got[g] == pytest.approx(total / n, abs=1e-9)


def test_degree_connectivity(spark, case):
    folder, graphs = case
    got = {(r.graph_id, r.degree): r.value for r in sg.degree_connectivity(spark, folder).collect()}
    want = {}
    for g, gr in graphs.items():
        loops = {a for (a, b) in gr.edges if a == b}
        deg = {v: len(gr.adj[v]) + 2 * (gr.nodes[v] in loops) for v in range(len(gr.nodes))}
        num, den = {}, {}
        for u in range(len(gr.nodes)):
            k = deg[u]
            num.setdefault(k, 0.0)
            den.setdefault(k, 0.0)
            for v, x in gr.adj[u].items():
                num[k] += seconds(x) * deg[v]
                den[k] += seconds(x)
            if gr.nodes[u] in loops:
                x = gr.edges[(gr.nodes[u], gr.nodes[u])]
                num[k] += seconds(x) * k
                den[k] += 2 * seconds(x)
        for k in num:
            want[(g, k)] = num[k] / den[k] if den[k] else 0.0
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_reach_within_cutoff_grows(spark, case):
    folder, graphs = case
    small = {(r.graph_id, r.x, r.y): r.rooms_within for r in sg.reach_within_cutoff(spark, folder, 0.05).collect()}
    large = {(r.graph_id, r.x, r.y): r.rooms_within for r in sg.reach_within_cutoff(spark, folder, 0.1).collect()}
    for g, gr in graphs.items():
        rooms = [r for r in range(len(gr.nodes)) if gr.is_room(r)]
        for v in range(len(gr.nodes)):
            want = sum(1 for r in rooms if seconds(gr.dist[v][r]) <= 0.05)
            assert small[(g, *gr.nodes[v])] == want
            assert large[(g, *gr.nodes[v])] >= want


def test_half_the_speed_doubles_times_and_moves_no_site(spark, case):
    folder, _ = case
    slow = Pace(seconds=102)
    for job in (sg.site_room_to_room, sg.site_all_to_room, sg.cleaned_site_room_to_room):
        usual, slower = ({r.graph_id: r for r in job(spark, folder, **own).collect()} for own in ({}, {"pace": slow}))
        assert {g: (r.x, r.y, 2 * r.total) for g, r in usual.items()} == {g: (r.x, r.y, r.total) for g, r in slower.items()}
    near = {(r.graph_id, r.x, r.y): r.rooms_within for r in sg.reach_within_cutoff(spark, folder, 0.1, slow).collect()}
    assert near == {(r.graph_id, r.x, r.y): r.rooms_within for r in sg.reach_within_cutoff(spark, folder, 0.05).collect()}
