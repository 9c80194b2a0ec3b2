"""Planar geometry as Spark column expressions.

Points are ``STRUCT<x DOUBLE, y DOUBLE>`` and lines or rings are arrays of
points.  Everything here is built from Spark's higher-order array functions,
so it runs inside whole-stage generated code on the JVM, never in Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def point(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def path_length(path: Column) -> Column:
    """Summed Euclidean length of the consecutive segments of a point array."""
    steps = F.sequence(F.lit(1), F.greatest(F.size(path) - 1, F.lit(1)))
    seg = lambda i: F.hypot(path[i]["x"] - path[i - 1]["x"], path[i]["y"] - path[i - 1]["y"])
    return F.when(F.size(path) < 2, F.lit(0.0)).otherwise(
        F.aggregate(F.transform(steps, seg), F.lit(0.0), lambda acc, v: acc + v))


def multi_length(parts: Column) -> Column:
    """Summed length of all parts of a multi-line."""
    return F.aggregate(F.transform(parts, path_length), F.lit(0.0), lambda acc, v: acc + v)


def _cross_terms(ring: Column) -> Column:
    """Shoelace terms relative to the first vertex, for numeric stability far from the origin."""
    x0, y0 = ring[0]["x"], ring[0]["y"]
    idx = F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1)))

    def term(i):
        ax, ay = ring[i - 1]["x"] - x0, ring[i - 1]["y"] - y0
        bx, by = ring[i]["x"] - x0, ring[i]["y"] - y0
        return once(ax * by - bx * ay, lambda c: F.struct(c.alias("c"), ((ax + bx) * c).alias("cx"), ((ay + by) * c).alias("cy")))

    return F.transform(idx, term)


def signed_area(ring: Column) -> Column:
    """Planar area of a closed ring, negative if it runs clockwise."""
    return F.aggregate(_cross_terms(ring), F.lit(0.0), lambda acc, t: acc + t["c"]) / 2.0


def ring_area(ring: Column) -> Column:
    """Absolute planar area of a closed ring."""
    return F.abs(signed_area(ring))


def ring_centroid(ring: Column) -> Column:
    """Area centroid of a closed ring; independent of start vertex, direction and repeated vertices.

    A ring without area has the middle of its extent.
    """
    terms = _cross_terms(ring)
    zero = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    s = F.aggregate(terms, zero, lambda acc, t: F.struct((acc["c"] + t["c"]).alias("c"),
                                                          (acc["cx"] + t["cx"]).alias("cx"),
                                                          (acc["cy"] + t["cy"]).alias("cy")))
    xmin, ymin, xmax, ymax = bbox(ring)

    def middle(s):
        a3 = s["c"] * 3.0
        return point(F.when(a3 == 0, (xmin + xmax) / 2.0).otherwise(ring[0]["x"] + F.try_divide(s["cx"], a3)),
                     F.when(a3 == 0, (ymin + ymax) / 2.0).otherwise(ring[0]["y"] + F.try_divide(s["cy"], a3)))

    return once(s, middle)


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _sign(v: Column) -> Column:
    return F.signum(v)


def segments_meet(a: Column, b: Column, c: Column, d: Column) -> Column:
    """True when closed segments ab and cd share at least one point (touching counts)."""
    o1 = _sign(_orient(a["x"], a["y"], b["x"], b["y"], c["x"], c["y"]))
    o2 = _sign(_orient(a["x"], a["y"], b["x"], b["y"], d["x"], d["y"]))
    o3 = _sign(_orient(c["x"], c["y"], d["x"], d["y"], a["x"], a["y"]))
    o4 = _sign(_orient(c["x"], c["y"], d["x"], d["y"], b["x"], b["y"]))
    collinear = (o1 == 0) & (o2 == 0)
    overlap = ((F.greatest(a["x"], b["x"]) >= F.least(c["x"], d["x"]))
               & (F.greatest(c["x"], d["x"]) >= F.least(a["x"], b["x"]))
               & (F.greatest(a["y"], b["y"]) >= F.least(c["y"], d["y"]))
               & (F.greatest(c["y"], d["y"]) >= F.least(a["y"], b["y"])))
    return F.when(collinear, overlap).otherwise((o1 * o2 <= 0) & (o3 * o4 <= 0))


def _edge_index(ring: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1)))


def on_boundary(p: Column, ring: Column) -> Column:
    """True when point ``p`` lies on an edge of ``ring``."""
    def on_edge(i):
        a, b = ring[i - 1], ring[i]
        return ((_orient(a["x"], a["y"], b["x"], b["y"], p["x"], p["y"]) == 0)
                & (p["x"] >= F.least(a["x"], b["x"])) & (p["x"] <= F.greatest(a["x"], b["x"]))
                & (p["y"] >= F.least(a["y"], b["y"])) & (p["y"] <= F.greatest(a["y"], b["y"])))
    return F.exists(_edge_index(ring), on_edge)


def crossings_odd(p: Column, ring: Column) -> Column:
    """Ray-crossing parity of point ``p`` against ``ring`` (even-odd rule)."""
    def crosses(i):
        a, b = ring[i - 1], ring[i]
        straddles = (a["y"] > p["y"]) != (b["y"] > p["y"])
        x_at = a["x"] + (p["y"] - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
        return F.when(straddles & (p["x"] < x_at), F.lit(1)).otherwise(F.lit(0))
    n = F.aggregate(F.transform(_edge_index(ring), crosses), F.lit(0), lambda acc, v: acc + v)
    return (n % 2) == 1


def strictly_inside(p: Column, ring: Column) -> Column:
    """True when ``p`` is in the interior of the polygon bounded by ``ring``."""
    return crossings_odd(p, ring) & ~on_boundary(p, ring)


def segment_meets_polygon(a: Column, b: Column, ring: Column) -> Column:
    """True when closed segment ab and the closed polygon of ``ring`` intersect."""
    hits_edge = F.exists(_edge_index(ring), lambda i: segments_meet(a, b, ring[i - 1], ring[i]))
    return hits_edge | crossings_odd(a, ring)


def cells(xmin: Column, ymin: Column, xmax: Column, ymax: Column, size: float) -> Column:
    """Array of grid cells ``struct(cx, cy)`` covering a bounding box."""
    gx = F.sequence(F.floor(xmin / size), F.floor(xmax / size))
    gy = F.sequence(F.floor(ymin / size), F.floor(ymax / size))
    return F.flatten(F.transform(gx, lambda i: F.transform(gy, lambda j: F.struct(i.alias("cx"), j.alias("cy")))))


# Coarsest level of the multi-level grid: cells of side size * 2**MAX_LEVEL.
MAX_LEVEL = 48


def grid_level(xmin: Column, ymin: Column, xmax: Column, ymax: Column, size: float) -> Column:
    """Level at which a bounding box is no wider than one cell (side ``size * 2**level``).

    At its own level a box covers at most 2 x 2 cells, however large it is,
    so exploding it into cells stays bounded.
    """
    extent = F.greatest(xmax - xmin, ymax - ymin)
    level = F.when(extent <= F.lit(size), F.lit(0)).otherwise(F.ceil(F.log2(extent / F.lit(size))))
    return F.least(level, F.lit(MAX_LEVEL)).cast("int")


def level_cells(xmin: Column, ymin: Column, xmax: Column, ymax: Column, size: float, level: Column) -> Column:
    """Cells ``struct(level, cx, cy)`` covering a bounding box at grid ``level``."""
    side = F.lit(size) * F.pow(F.lit(2.0), level)
    gx = F.sequence(F.floor(xmin / side), F.floor(xmax / side))
    gy = F.sequence(F.floor(ymin / side), F.floor(ymax / side))
    return F.flatten(F.transform(gx, lambda i: F.transform(
        gy, lambda j: F.struct(level.alias("level"), i.alias("cx"), j.alias("cy")))))


def bbox(path: Column) -> tuple:
    xs = F.transform(path, lambda p: p["x"])
    ys = F.transform(path, lambda p: p["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def point_cell(p: Column, size: float) -> Column:
    return F.struct(F.floor(p["x"] / size).alias("cx"), F.floor(p["y"] / size).alias("cy"))
