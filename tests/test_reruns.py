"""Jobs that keep tables give the same result when they run again.  All uploads here are made up."""

from __future__ import annotations

import datetime as dt
import itertools
from pathlib import Path

from floorgraph.operators import drawing as dr
from floorgraph.plans import drawings, logs, walk_graphs
from floorgraph.sources.staging import GROUPS, stage

LINES = "upload_id long, gid long, layer string, subclasses string, extendeden string, linetype string, entityhand string, text string, geom array<array<struct<x: double, y: double>>>"
POINTS = LINES.replace("array<array<struct<x: double, y: double>>>", "struct<x: double, y: double>")
LAYER = "P1 superfici attuali perimetro"
SQUARE = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]


def line(upload, gid, geom, layer=LAYER, kind="AcDbEntity:AcDbPolyline"):
    return (upload, gid, layer, kind, None, None, "1F", None, geom)


def test_logs_may_be_merged_again(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    for job in (logs.current_drawing_revisions, logs.current_room_occupancy):
        once = sorted(map(tuple, job(spark, folder).collect()))
        state = str(tmp_path / job.__name__)
        assert sorted(map(tuple, job(spark, folder, state).collect())) == once
        assert sorted(map(tuple, job(spark, folder, state).collect())) == once


def test_a_repaired_feature_leaves_quarantine(spark, tmp_path):
    out = str(tmp_path / "staged")
    points = spark.createDataFrame([], POINTS)
    stage(spark.createDataFrame([line(1, 1, None), line(1, 2, [SQUARE]), line(2, 1, None)], LINES), points, out)
    stage(spark.createDataFrame([line(1, 1, [SQUARE]), line(1, 2, [SQUARE])], LINES), points, out)

    def keys(name):
        return {(r.upload_id, r.gid) for r in spark.read.parquet(f"{out}/{name}").where("gid is not null").collect()}

    assert keys("quarantine") == {(2, 1)} and keys("lines") == {(1, 1), (1, 2)} and keys("points") == set()


def test_many_uploads_share_folders(spark, tmp_path):
    out = str(tmp_path / "staged")
    points = spark.createDataFrame([], POINTS)
    stage(spark.createDataFrame([line(u, 1, [SQUARE]) for u in range(3 * GROUPS)], LINES), points, out)
    stage(spark.createDataFrame([line(5, 2, [SQUARE])], LINES), points, out)
    kept = {(r.upload_id, r.gid) for r in spark.read.parquet(f"{out}/lines").collect()}
    assert kept == {(u, 2 if u == 5 else 1) for u in range(3 * GROUPS)}
    assert len(list(Path(out, "lines").glob("*=*"))) <= GROUPS


def test_drawings_with_very_many_storeys(spark, tmp_path):
    lines = [line(u, i, [SQUARE], f"P{i} superfici attuali perimetro") for u, n in ((1, 1030), (2, 10)) for i in range(n)]
    spark.createDataFrame(lines, LINES).write.parquet(f"{tmp_path}/cad_lines.parquet")
    spark.createDataFrame([], POINTS).write.parquet(f"{tmp_path}/cad_points.parquet")
    graph = walk_graphs.drawing_to_walk_graph(spark, str(tmp_path)).select("graph_id", "upload_id", "layer").collect()
    assert len({r.graph_id for r in graph}) == len(graph) == 1040
    assert walk_graphs.drawing_site_room_to_room(spark, str(tmp_path)).collect() == []


def test_storeys_and_plans_that_lost_their_rooms(spark, tmp_path):
    def folder(name, lines, action):
        path = tmp_path / name
        spark.createDataFrame(lines, LINES).write.parquet(f"{path}/cad_lines.parquet")
        spark.createDataFrame([], POINTS).write.parquet(f"{path}/cad_points.parquet")
        day = dt.datetime(2024, 1, 1)
        spark.createDataFrame([(1, 7, 1, day, "load"), (2, 8, 1, day, "load"), (3, 8, 2, dt.datetime(2024, 1, 2), action)],
                              "upload_id long, plan_id long, revision int, uploaded_at timestamp, action string").write.parquet(
            f"{path}/drawings.parquet")
        return str(path)

    before = folder("before", [line(1, 1, [SQUARE]), line(2, 1, [SQUARE]), line(3, 1, [SQUARE])], "load")
    after = folder("after", [line(1, 1, [SQUARE])], "withdraw")
    for job in (drawings.write_room_nodes, drawings.current_plan_rooms):
        out = str(tmp_path / job.__name__)
        assert {r.upload_id for r in job(spark, before, out).collect()} >= {1, 3}
        assert [r.upload_id for r in job(spark, after, out).collect()] == [1]


def test_odd_outlines_and_leaves(spark):
    a, b, c, d, _ = SQUARE
    rows = [
        line(1, 1, [[c, d], [b, a], [d, a], [c, b]]),  # sides out of order, some reversed
        line(1, 2, [[], [a, b, c], [], [c, d, a]]),
        line(1, 3, [[a, b], [c, d]]), line(1, 4, []), line(1, 5, [[]]), line(1, 6, None), line(1, 7, [[a, b, a]]),
        line(1, 8, [[a, b, (2.0, 0.0), a]]),  # closed but flat
    ]
    polygons = dr.space_polygons(spark.createDataFrame(rows, LINES))
    got = {r.gid: (r.status, r.area) for r in polygons.collect()}
    assert got == {1: ("ok", 16), 2: ("ok", 16), 3: ("not_closed", None), 4: ("not_closed", None), 5: ("not_closed", None),
                   6: ("no_geometry", None), 7: ("too_few_points", None), 8: ("ok", 0)}
    # Two loops that share a corner: whichever side comes first, all sides form one closed line.
    e, f = (-4.0, 0.0), (-4.0, -4.0)
    sides = [[a, b, c], [c, d, a], [a, e], [e, f], [f, a]]
    orders = [line(2, i, [sides[k] for k in order]) for i, order in enumerate(itertools.permutations(range(5)))]
    assert {(r.status, r.area, r.vertices) for r in dr.space_polygons(spark.createDataFrame(orders, LINES)).collect()} <= {
        ("ok", 16 + 8, 8), ("ok", 16 - 8, 8)}
    centres = {r.gid: (r.x, r.y) for r in dr.room_centroids(polygons.where("status = 'ok'")).collect()}
    assert centres == {1: (2, 2), 2: (2, 2), 8: (2, 0)}

    door = "P1 porte", "AcDbEntity:AcDbLine"
    leaves = dr.door_leaves(spark.createDataFrame(
        [line(1, 1, [[a, b, a]], *door), line(1, 2, [[], [a, b]], *door), line(1, 3, [[]], *door), line(1, 4, [], *door)], LINES))
    probes = {r.gid: (r.a.x, r.tip.x) for r in dr.door_probes(dr.door_centres(leaves)).collect()}
    assert probes == {1: (0, 0), 2: (0, -0.3)}
