"""One invented floor and one invented graph whose results were worked out by hand."""

from __future__ import annotations

import pytest

from floorgraph.plans import drawings, stored_graphs, walk_graphs
from tests.brute import write_tables

LINES = "upload_id long, gid long, layer string, subclasses string, extendeden string, linetype string, entityhand string, text string, geom array<array<struct<x: double, y: double>>>"
POINTS = LINES.replace("array<array<struct<x: double, y: double>>>", "struct<x: double, y: double>")
BOXES = [(0, 0, 6, 2), (6, 0, 12, 2), (0, 2.25, 4, 6.25), (4.25, 2.25, 8.25, 6.25), (8.5, 2.25, 12, 6.25), (0, -4.25, 4, -0.25), (4.25, -4.25, 8.25, -0.25)]
DOORS = {7: (2, 2.25, 2, 3.25), 8: (6.25, 2.25, 6.25, 3.25), 9: (10.25, 2.25, 10.25, 3.25), 10: (4.25, 4.25, 5.25, 4.25),
         11: (6.25, -0.25, 6.25, -1.25), 12: (2, -1.25, 2, -0.25), 13: (3, -0.25, 3, -0.75), 14: (2, 2.25, 2, 3.25)}


@pytest.fixture(scope="module")
def floor(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("floor"))

    def path(*xy):
        return [[(float(x), float(y)) for x, y in zip(xy[::2], xy[1::2], strict=True)]]

    rows = [(1, i, "P1 superfici attuali perimetro", "AcDbEntity:AcDbPolyline", None, None, "1", None, path(a, b, c, b, c, d, a, d, a, b))
            for i, (a, b, c, d) in enumerate(BOXES)]
    rows += [(1, i, "P1 porte", "AcDbEntity:AcDbLine", None, None, "1", None, path(*xy)) for i, xy in DOORS.items()]
    labels = [("Corridoio A", 3, 1), ("CORRIDOIO", 9, 1), (" Sala  d'attesa", 2, 4)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{folder}/cad_lines.parquet")
    spark.createDataFrame([(1, i, "P1 testi", "AcDbEntity:AcDbText", None, None, "1", t, (float(x), float(y))) for i, (t, x, y) in enumerate(labels)],
                          POINTS).write.parquet(f"{folder}/cad_points.parquet")
    return folder


def values(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_spaces_and_doors(spark, floor):
    assert values(drawings.room_centroids(spark, floor), "gid", "x", "y") == [
        (2, 2, 4.25), (3, 6.25, 4.25), (4, 10.25, 4.25), (5, 2, -2.25), (6, 6.25, -2.25)]
    assert values(drawings.corridor_polygons(spark, floor), "gid", "labels") == [(0, 1), (1, 1)]
    assert values(drawings.room_labels(spark, floor), "gid", "labels") == [(2, 1), (3, 0), (4, 0), (5, 0), (6, 0)]
    assert "Sala d'attesa" in {r.name for r in drawings.room_labels(spark, floor).collect()}
    assert values(drawings.space_adjacency(spark, floor), "space1", "space2", "cx", "cy") == [
        (1, 2, 2, 2.75), (1, 3, 6.25, 2.75), (1, 4, 10.25, 2.75), (1, 6, 6.25, -0.75), (2, 3, 4.75, 4.25)]
    assert values(drawings.isolated_rooms(spark, floor), "gid") == [(5,)]
    assert values(drawings.door_link_audit(spark, floor), "gid", "status") == [
        (7, "ok"), (8, "ok"), (9, "ok"), (10, "ok"), (11, "ok"), (12, "dead_end")]
    assert values(drawings.storey_space_summary(spark, floor), "rooms", "corridor_pieces", "adjacencies", "isolated") == [(5, 2, 5, 1)]
    assert sorted(r.length for r in drawings.room_door_links(spark, floor).collect()) == [1.5] * 5 + [2.75]


def test_corridor_and_links(spark, floor):
    assert values(walk_graphs.merged_corridors(spark, floor), "space_id", "area") == [(1, 24)]
    assert values(walk_graphs.floor_spaces(spark, floor), "space_id", "kind") == [
        (1, "corridor"), *[(i, "room") for i in range(2, 7)]]
    assert values(walk_graphs.centreline_segments(spark, floor), "ax", "ay", "bx", "by") == [(1, 1, 11, 1)]
    assert values(walk_graphs.door_corridor_links(spark, floor), "footx", "footy", "length") == [
        (2, 1, 1.75), (6.25, 1, 1.75), (6.25, 1, 1.75), (10.25, 1, 1.75)]
    assert values(walk_graphs.corridor_stations(spark, floor), "x", "owner") == [
        (1, 1), (2, -1), (6.25, -3), (6.25, -2), (10.25, -4), (11, 1)]
    links = [(r.kind, r.length) for r in walk_graphs.exported_links(spark, floor).collect()]
    assert len(links) == 14 and sum(length for _, length in links) == 27.25
    assert sorted(length for kind, length in links if kind == "corridor") == [0.75, 1, 4, 4.25]
    loops = walk_graphs.exported_links(spark, floor, keep_loops=True).where("ax = bx and ay = by")
    assert values(loops, "ax", "ay") == [(1, 1), (6.25, 1)]
    assert [(r.x, r.y) for r in walk_graphs.drawing_site_room_to_room(spark, floor).collect()] == [(6.25, 4.25)]
    assert walk_graphs.write_walk_links(spark, floor).count() == 14


def test_report_of_a_small_graph(spark, tmp_path):
    edges = [(1, 2, 2), (2, 3, 2), (1, 3, 4), (3, 4, 1), (4, 5, 3), (5, 6, 1), (5, 7, 2), (6, 8, 2), (7, 8, 1), (8, 9, 3), (5, 10, 2), (9, 11, 1)]
    rooms = [{"graph_id": 1, "source_file": "", "stanza_id": i, "id": i, "geom": {"x": float(i), "y": 0.0}} for i in (1, 2, 3, 10)]
    links = [{"graph_id": 1, "source_file": "", "id": i, "st_length": w, "geom": [{"x": float(a), "y": 0.0}, {"x": float(b), "y": 0.0}]}
             for i, (a, b, w) in enumerate(edges)]
    folder = write_tables(tmp_path / "graph", rooms, links)
    second = 51 / 5594
    for report in (stored_graphs.walk_graph_report, stored_graphs.cleaned_graph_report):
        r = report(spark, folder).first()
        assert (r.components, r.nodes, r.edges, r.biconnected) == (1, 11, 12, False)
        assert (r.average_degree, r.density) == pytest.approx((24 / 11, 24 / 110))
        assert r.average_clustering == pytest.approx(0.133628, abs=1e-6)
        assert r.average_path_length == pytest.approx(664 / 110 * second)
    assert stored_graphs.approx_average_path_length(spark, folder).first().average_path_length == pytest.approx(664 / 110 * second)
    between = {r.x: r.value * 90 for r in stored_graphs.betweenness_centrality(spark, folder).collect()}
    assert [between[i] for i in range(1, 12)] == pytest.approx([0, 9, 32, 42, 59, 18, 18, 33, 18, 0, 0])
    one_way = {(r.sx, r.tx): r.length for r in stored_graphs.directed_shortest_paths(spark, folder).collect()}
    assert one_way[1, 11] == 4 + 1 + 3 + 3 + 3 + 1 and (11, 1) not in one_way and (2, 1) not in one_way
