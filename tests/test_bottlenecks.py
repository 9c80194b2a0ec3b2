"""Links that people must pass on their way to the stairs, against taking each link away."""

from __future__ import annotations

import datetime as dt
import random

from floorgraph.functions.bottlenecks import people_by_link
from floorgraph.plans import buildings
from tests.brute import write_tables


def distances(n, links, exits):
    away = [0 if v in exits else float("inf") for v in range(n)]
    for _ in range(n):
        for a, b, w in links:
            away[a], away[b] = min(away[a], away[b] + w), min(away[b], away[a] + w)
    return away


def test_equals_taking_links_away():
    rng = random.Random(6)
    for _ in range(300):
        n = rng.randint(1, 12)
        links = [(rng.randrange(n), rng.randrange(n), rng.choice([0, 1, 1, 2, 3])) for _ in range(rng.randint(0, 2 * n))]
        exits, people = rng.sample(range(n), rng.randint(0, min(n, 2))), {v: rng.randint(0, 9) for v in range(0, n, 2)}
        usual = distances(n, links, exits)
        want = [sum(p for v, p in people.items() if usual[v] < distances(n, links[:i] + links[i + 1:], exits)[v]) for i in range(len(links))]
        assert people_by_link(n, links, exits, people) == (want, sum(p for v, p in people.items() if usual[v] < float("inf")))


def test_one_storey(spark, tmp_path):
    """Two wings whose rooms share a corridor from x = 2 to the stairs at x = 6, and a cut-off room."""
    at = {"a": (0, 1), "b": (0, -1), "da": (1, 1), "db": (1, -1), "c2": (2, 0), "c3": (3, 0), "c4": (4, 0), "u4": (4, 1), "c6": (6, 0), "far": (9, 9)}
    pairs = [("a", "da", 1), ("b", "db", 1), ("da", "c2", 1), ("db", "c2", 1), ("c2", "c3", 1), ("c3", "c4", 2), ("c3", "u4", 2), ("c4", "c6", 1), ("u4", "c6", 1)]
    point = {k: {"x": float(x), "y": float(y)} for k, (x, y) in at.items()}
    rooms = [{"graph_id": 1, "source_file": "", "stanza_id": i, "id": i, "geom": point[k]} for i, k in enumerate(("a", "b", "far"))]
    folder = write_tables(tmp_path / "storey", rooms, [{"graph_id": 1, "source_file": "", "id": 1, "st_length": w, "geom": [point[p], point[q]]} for p, q, w in pairs])
    spark.createDataFrame([(1, 1, 1, "stairs", 0, (6.2, 0.0)), (2, 2, 1, "lift", 0, (2.0, 0.0))],
                          "stop_id long, shaft_id long, graph_id long, kind string, run long, geom struct<x: double, y: double>").write.parquet(f"{folder}/shaft_stops.parquet")
    spark.createDataFrame([(i, 1, i, n, dt.datetime(2024, 1, 1)) for i, n in enumerate((4, 7, 9))],
                          "survey_id long, graph_id long, stanza_id long, occupants int, surveyed_at timestamp").write.parquet(f"{folder}/room_occupancy.parquet")
    assert [tuple(r) for r in buildings.evacuation_bottlenecks(spark, folder).collect()] == [(1, 1, 2.0, 0.0, 3.0, 0.0, 11, 11)]
