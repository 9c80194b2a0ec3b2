"""Estimates of path length and betweenness against the exact values."""

from __future__ import annotations

import pytest

from floorgraph.operators import paths
from floorgraph.plans import stored_graphs as sg
from tests.brute import write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """A chain, a grid with links of several lengths, two islands, and a single pair, made up for this test."""
    pairs = [(1, (i, 0), (i + 1, 0), 5) for i in range(250)]
    pairs += [(2, (x, y), (x + dx, y + dy), 3 + (x * y) % 4) for x in range(15) for y in range(15) for dx, dy in ((1, 0), (0, 1))]
    pairs += [(3, (0, 0), (1, 0), 1), (3, (5, 5), (6, 5), 1), (4, (0, 0), (1, 1), 2)]
    links = [{"graph_id": g, "source_file": "", "id": i, "st_length": w, "geom": [{"x": float(x), "y": float(y)} for x, y in (a, b)]}
             for i, (g, a, b, w) in enumerate(pairs)]
    rooms = [{"graph_id": 4, "source_file": "", "stanza_id": 1, "id": 1, "geom": {"x": 0.0, "y": 0.0}}]
    return write_tables(tmp_path_factory.mktemp("estimates") / "tables", rooms, links)


def sources(monkeypatch):
    """How many nodes each search starts from."""
    seen, search = [], paths.run_from_sources

    def counted(nodes, *args, **kwargs):
        seen.append(nodes.where("is_source").count())
        return search(nodes, *args, **kwargs)

    monkeypatch.setattr(paths, "run_from_sources", counted)
    return seen


def test_bounds_hold_when_batches_are_small(spark, folder, monkeypatch):
    exact = {(r.graph_id, r.x, r.y): r.value for r in sg.betweenness_centrality(spark, folder).collect()}
    seen = sources(monkeypatch)
    got = {(r.graph_id, r.x, r.y): r.value for r in sg.approx_betweenness(spark, folder, first=80).collect()}
    assert len(seen) > 2 and got == pytest.approx(exact, rel=0.05, abs=0.001)
    exact = {r.graph_id: r.average_path_length for r in sg.average_path_length(spark, folder).collect()}
    got = {r.graph_id: r.average_path_length for r in sg.approx_average_path_length(spark, folder, first=80).collect()}
    assert got.keys() == exact.keys() and got[3] is exact[3] is None
    assert all(got[g] == pytest.approx(exact[g], rel=0.02) for g in (1, 2, 4))


def test_loose_bounds_need_fewer_searches(spark, folder, monkeypatch):
    exact = {(r.graph_id, r.x, r.y): r.value for r in sg.betweenness_centrality(spark, folder).collect()}
    seen = sources(monkeypatch)
    got = {(r.graph_id, r.x, r.y): r.value for r in sg.approx_betweenness(spark, folder, least=0.9, first=120).collect()}
    assert sum(seen) < len(exact) * 0.8 and got != exact and got == pytest.approx(exact, abs=0.9)
