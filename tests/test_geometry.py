"""Planar geometry expressions and the multi-level grid join on hand-made shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorgraph.functions import geometry as geo
from floorgraph.operators.drawing import points_in_polygons, room_centroids

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)

L_SHAPE = [(0, 0), (4, 0), (4, 1), (1, 1), (1, 3), (0, 3), (0, 0)]


def ring(coords):
    return [(float(x), float(y)) for x, y in coords]


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_area_and_centroid_of_concave_ring(spark):
    schema = T.StructType([T.StructField("ring", RING)])
    variants = [ring(L_SHAPE), ring(list(reversed(L_SHAPE))),
                ring(L_SHAPE[2:-1] + L_SHAPE[:3]),
                ring(L_SHAPE[:2] + [L_SHAPE[1]] + L_SHAPE[2:])]
    areas = one(spark, geo.ring_area(F.col("ring")), [(v,) for v in variants], schema)
    cents = one(spark, geo.ring_centroid(F.col("ring")), [(v,) for v in variants], schema)
    assert areas == pytest.approx([6.0] * 4)
    # L of a 4x1 bar and a 1x2 post: centroid (4*(2,0.5) + 2*(0.5,2)) / 6
    for c in cents:
        assert (c.x, c.y) == pytest.approx((1.5, 1.0))


def test_centroid_far_from_origin(spark):
    schema = T.StructType([T.StructField("ring", RING)])
    far = ring([(x + 3_000_000, y + 5_000_000) for x, y in L_SHAPE])
    c = one(spark, geo.ring_centroid(F.col("ring")), [(far,)], schema)[0]
    assert (c.x, c.y) == pytest.approx((3_000_001.5, 5_000_001.0), abs=1e-6)


def test_centroid_sums_an_outline_once(spark):
    rooms = spark.createDataFrame([(1, "P0", 1, ring(L_SHAPE))], "upload_id long, layer string, gid long, ring array<struct<x: double, y: double>>")
    found = room_centroids(rooms)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") == 1
    assert found.first()[3:] == pytest.approx((1.5, 1.0))


def test_inside_excludes_boundary(spark):
    schema = T.StructType([T.StructField("p", POINT), T.StructField("ring", RING)])
    sq = ring([(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)])
    rows = [((1.0, 1.0), sq), ((2.0, 1.0), sq), ((0.0, 0.0), sq), ((3.0, 1.0), sq), ((0.5, 2.5), ring(L_SHAPE)),
            ((2.0, 2.0), ring(L_SHAPE))]
    got = one(spark, geo.strictly_inside(F.col("p"), F.col("ring")), rows, schema)
    assert got == [True, False, False, False, True, False]


def test_segments_meet_when_touching(spark):
    schema = T.StructType([T.StructField(n, POINT) for n in "abcd"])
    rows = [((0.0, 0.0), (1.0, 0.0), (1.0, 0.0), (1.0, 5.0)),
            ((0.0, 0.0), (2.0, 2.0), (0.0, 2.0), (2.0, 0.0)),
            ((0.0, 0.0), (1.0, 0.0), (2.0, 0.0), (3.0, 0.0)),
            ((0.0, 0.0), (0.9, 0.0), (1.0, -1.0), (1.0, 1.0))]
    got = one(spark, geo.segments_meet(F.col("a"), F.col("b"), F.col("c"), F.col("d")), rows, schema)
    assert got == [True, True, False, False]


def test_grid_join_bounds_cells_of_huge_polygons(spark):
    polys = spark.createDataFrame(
        [(1, 10, ring([(0, 0), (1e6, 0), (1e6, 1e6), (0, 1e6), (0, 0)])),
         (1, 11, ring([(10, 10), (12, 10), (12, 12), (10, 12), (10, 10)])),
         (2, 10, ring([(0, 0), (3, 0), (3, 3), (0, 3), (0, 0)]))],
        T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("gid", T.LongType()),
                      T.StructField("ring", RING)]))
    pts = spark.createDataFrame(
        [(1, 1, (11.0, 11.0)), (1, 2, (500000.0, 7.5)), (1, 3, (2e6, 5.0)), (2, 4, (1.0, 1.0)),
         (2, 5, (3.0, 1.0))],
        T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("pgid", T.LongType()),
                      T.StructField("p", POINT)]))
    got = sorted((r.upload_id, r.gid, r.pgid) for r in points_in_polygons(polys, pts).collect())
    assert got == [(1, 10, 1), (1, 10, 2), (1, 11, 1), (2, 10, 4)]
    xmin, ymin, xmax, ymax = geo.bbox(F.col("ring"))
    level = geo.grid_level(xmin, ymin, xmax, ymax, 4.0)
    sizes = [r[0] for r in polys.select(F.size(geo.level_cells(xmin, ymin, xmax, ymax, 4.0, level))).collect()]
    assert max(sizes) <= 4
