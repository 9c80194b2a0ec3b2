"""From CAD features to storeys, spaces, doors and door adjacency.

Inputs are the CAD line and point feature tables of many uploads
(``upload_id, gid, layer, subclasses, ..., text, geom``).  Every step is
keyed by ``upload_id`` (and storey ``layer``); location joins go through a
grid of square cells, so no step compares all features of an upload
pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorgraph import config
from floorgraph.functions import geometry as geo


def distinct_features(df: DataFrame) -> DataFrame:
    """One row per (upload_id, gid): repeated deliveries of a feature are copies."""
    return df.dropDuplicates(["upload_id", "gid"])


def is_storey_layer(layer: F.Column, pattern: str = config.OUTLINE_LAYER_PATTERN,
                    excluded: tuple = config.EXCLUDED_OUTLINE_LAYERS) -> F.Column:
    return layer.like(pattern) & ~layer.isin(*excluded)


def is_door_leaf_class(layer: F.Column, subclasses: F.Column) -> F.Column:
    return layer.like(config.DOOR_LAYER_PATTERN) & (subclasses == F.lit(config.DOOR_SUBCLASS))


def is_corridor_text(text: F.Column) -> F.Column:
    return F.coalesce(text.ilike(f"%{config.CORRIDOR_WORD}%"), F.lit(False))


def floor_layers(lines: DataFrame) -> DataFrame:
    """Storeys of every upload: ``upload_id, layer, floor_no, features``."""
    per_layer = lines.where(is_storey_layer(F.col("layer"))).groupBy("upload_id", "layer").agg(F.count_distinct("gid").alias("features"))
    w = Window.partitionBy("upload_id").orderBy("layer")
    return per_layer.select("upload_id", "layer", F.row_number().over(w).cast("bigint").alias("floor_no"),
                            F.col("features").cast("bigint"))


def feature_numbering(lines: DataFrame) -> DataFrame:
    """Stable 1-based ids of the outline features of every storey."""
    storey = distinct_features(lines.where(is_storey_layer(F.col("layer")) & F.col("geom").isNotNull()).select(
        "upload_id", "gid", "layer"))
    floors = floor_layers(lines).select("upload_id", "layer", "floor_no")
    w = Window.partitionBy("upload_id", "layer").orderBy("gid")
    return (storey.join(floors, ["upload_id", "layer"])
            .select("upload_id", "gid", "layer", "floor_no",
                    F.row_number().over(w).cast("bigint").alias("space_no")))


def _join_parts(parts: F.Column) -> F.Column:
    """Join the parts of a multi-line end to end, in any order and reversed as needed.

    No part is empty.  Returns ``struct(pts, rest, joints)``; ``rest`` holds the
    parts that don't fit the line ``pts``.  If the parts form one closed line
    in any order, they are all used whatever their order.
    """
    def touches(line, part):
        head, tail = line[0], F.element_at(line, -1)
        return part[0].isin(head, tail) | F.element_at(part, -1).isin(head, tail)

    def attach(line, part):
        head, tail = line[0], F.element_at(line, -1)
        back = F.reverse(part)
        inner = F.size(part) - 1
        return (F.when(part[0] == tail, F.concat(line, F.slice(part, F.lit(2), inner)))
                .when(back[0] == tail, F.concat(line, F.slice(back, F.lit(2), inner)))
                .when(back[0] == head, F.concat(F.slice(part, F.lit(1), inner), line))
                .otherwise(F.concat(F.slice(back, F.lit(1), inner), line)))

    def meets(part, points):
        return F.array_contains(points, part[0]) | F.array_contains(points, F.element_at(part, -1))

    def from_joint(line, part, joints):
        """The closed ``line``, begun anew where ``part`` meets it."""
        joint = F.when(F.array_contains(joints, part[0]), part[0]).otherwise(F.element_at(part, -1))
        at = F.array_position(line, joint).cast("int")
        return F.concat(F.slice(line, at, F.size(line)), F.slice(line, F.lit(2), at - 1))

    def step(state, _):
        line, rest, joints = state["pts"], state["rest"], state["joints"]
        closed = line[0] == F.element_at(line, -1)
        near = F.array_position(F.transform(rest, lambda part: touches(line, part)), F.lit(True)).cast("int")
        # A ring that closed before all parts were used goes on from a joint that another part shares.
        far = F.when(closed, F.array_position(F.transform(rest, lambda part: meets(part, joints)), F.lit(True)).cast("int")).otherwise(0)
        place = F.when(near > 0, near).otherwise(far)
        part = F.get(rest, place - 1)
        begun = F.when(near > 0, line).otherwise(from_joint(line, part, joints))
        others = F.filter(rest, lambda part, i: i != place - 1)
        ends = F.concat(joints, F.array(part[0], F.element_at(part, -1)))
        return F.when(place > 0, F.struct(attach(begun, part).alias("pts"), others.alias("rest"), ends.alias("joints"))).otherwise(state)

    start = F.struct(parts[0].alias("pts"), F.slice(parts, F.lit(2), F.size(parts)).alias("rest"),
                     F.array(parts[0][0], F.element_at(parts[0], -1)).alias("joints"))
    return F.aggregate(parts, start, step)


def space_polygons(lines: DataFrame) -> DataFrame:
    """Every outline feature of every storey as a ring, or a reject reason.

    ``upload_id, layer, gid, status, area, vertices, ring``; status is
    ``ok``, ``no_geometry``, ``not_closed`` or ``too_few_points``.
    """
    outlines = distinct_features(lines.where(is_storey_layer(F.col("layer"))).select("upload_id", "gid", "layer", "geom"))
    parts = outlines.withColumn("parts", F.filter("geom", lambda part: F.size(part) > 0))
    joined = parts.withColumn("j", F.when(F.size("parts") > 0, _join_parts(F.col("parts"))))
    pts = F.col("j.pts")
    closed = (F.size("j.rest") == 0) & (pts[0] == F.element_at(pts, -1))
    status = (F.when(F.col("geom").isNull(), F.lit("no_geometry"))
              .when(F.col("j").isNull() | ~closed, F.lit("not_closed"))
              .when(F.size(pts) < 4, F.lit("too_few_points"))
              .otherwise(F.lit("ok")))
    out = joined.withColumn("status", status).withColumn("ring", F.when(F.col("status") == "ok", pts))
    return out.select("upload_id", "layer", "gid", "status",
                      F.when(F.col("status") == "ok", geo.ring_area(F.col("ring"))).alias("area"),
                      F.when(F.col("status") == "ok", F.size("ring")).cast("bigint").alias("vertices"),
                      "ring")


def corridor_labels(points: DataFrame) -> DataFrame:
    """Text points marking corridor space: ``upload_id, gid, x, y, text``."""
    return (distinct_features(points.where(is_corridor_text(F.col("text")) & F.col("geom").isNotNull()))
            .select("upload_id", "gid", F.col("geom.x").alias("x"), F.col("geom.y").alias("y"), "text"))


def _ring_cells(polys: DataFrame, size: float) -> DataFrame:
    """Polygons with their ``box``, exploded into the at most 2 x 2 cells of their own grid level."""
    xmin, ymin, xmax, ymax = geo.bbox(F.col("ring"))
    # The box and level are columns of their own, so the cell expression refers to them
    # instead of repeating the array scans it is built from.
    boxed = (polys.withColumn("_xmin", xmin).withColumn("_ymin", ymin)
             .withColumn("_xmax", xmax).withColumn("_ymax", ymax))
    box = (F.col("_xmin"), F.col("_ymin"), F.col("_xmax"), F.col("_ymax"))
    leveled = boxed.withColumn("_level", geo.grid_level(*box, size))
    leveled = leveled.withColumn("box", F.struct("_xmin", "_ymin", "_xmax", "_ymax"))
    return leveled.withColumn("cell", F.explode(geo.level_cells(*box, size, F.col("_level")))).drop(
        "_xmin", "_ymin", "_xmax", "_ymax", "_level")


def _box_meets(xmin, ymin, xmax, ymax):
    """Whether a box meets the polygon's ``box``: a quick test before the outline is followed."""
    return ((F.col("box._xmin") <= xmax) & (F.col("box._xmax") >= xmin)
            & (F.col("box._ymin") <= ymax) & (F.col("box._ymax") >= ymin))


def _levels_used(cells: DataFrame) -> DataFrame:
    """Distinct ``upload_id, level`` of exploded polygon cells: one small row per upload and level."""
    return cells.select("upload_id", F.col("cell.level").alias("level")).distinct()


def _small_cells(df: DataFrame, levels: DataFrame, xmin, ymin, xmax, ymax, size: float) -> DataFrame:
    """Small objects exploded into their cells at every grid level their upload's polygons use."""
    with_levels = df.join(levels, "upload_id")
    return with_levels.withColumn("cell", F.explode(geo.level_cells(xmin, ymin, xmax, ymax, size,
                                                                    F.col("level")))).drop("level")


def points_in_polygons(polys: DataFrame, pts: DataFrame, size: float = config.GRID_CELL) -> DataFrame:
    """Pairs of (polygon, point) of one upload with the point strictly inside.

    ``polys``: ``upload_id, gid, ring, ...``; ``pts``: ``upload_id, pgid, p``.
    A multi-level grid equi-join on (upload_id, level, cell) finds the
    candidates: each polygon sits at the level where it spans at most 2 x 2
    cells, each point in exactly one cell per level, so each pair is
    produced once and no polygon explodes into many rows.
    """
    pc = _ring_cells(polys, size)
    p = F.col("p")
    pts_c = _small_cells(pts, _levels_used(pc), p["x"], p["y"], p["x"], p["y"], size)
    cand = pc.join(pts_c, ["upload_id", "cell"])
    near = _box_meets(p["x"], p["y"], p["x"], p["y"])
    return cand.where(near & geo.strictly_inside(F.col("p"), F.col("ring"))).drop("cell", "box")


def corridor_polygons(polygons: DataFrame, labels: DataFrame) -> DataFrame:
    """Valid polygons holding at least one corridor label strictly inside.

    ``upload_id, layer, gid, labels, ring``.
    """
    ok = polygons.where(F.col("status") == "ok").select("upload_id", "layer", "gid", "ring")
    pts = labels.select("upload_id", F.col("gid").alias("pgid"), geo.point(F.col("x"), F.col("y")).alias("p"))
    hits = points_in_polygons(ok, pts)
    counted = hits.groupBy("upload_id", "layer", "gid").agg(F.count_distinct("pgid").alias("labels"))
    return counted.join(ok, ["upload_id", "layer", "gid"]).select(
        "upload_id", "layer", "gid", F.col("labels").cast("bigint"), "ring")


def room_polygons(polygons: DataFrame, corridors: DataFrame) -> DataFrame:
    """Valid polygons that are not corridor: ``upload_id, layer, gid, area, ring``."""
    ok = polygons.where(F.col("status") == "ok")
    return ok.join(corridors.select("upload_id", "gid"), ["upload_id", "gid"], "left_anti").select(
        "upload_id", "layer", "gid", "area", "ring")


def room_centroids(rooms: DataFrame) -> DataFrame:
    """Area centroid of every room: ``upload_id, layer, gid, x, y``."""
    middle = rooms.select("upload_id", "layer", "gid", geo.ring_centroid(F.col("ring")).alias("c"))
    return middle.select("upload_id", "layer", "gid", "c.x", "c.y")


def room_labels(rooms: DataFrame, points: DataFrame) -> DataFrame:
    """Name of every room from the text points strictly inside it."""
    texts = distinct_features(points.where(
        F.col("geom").isNotNull() & F.col("text").isNotNull() & (F.trim(F.regexp_replace("text", r"(?U)\s", " ")) != "")))
    pts = texts.select("upload_id", F.col("gid").alias("pgid"), F.col("geom").alias("p"), "text")
    hits = points_in_polygons(rooms.select("upload_id", "gid", "ring"), pts)
    named = hits.groupBy("upload_id", "gid").agg(F.count_distinct("pgid").alias("labels"),
                                                 F.min_by("text", "pgid").alias("text"))
    clean = F.trim(F.regexp_replace(F.col("text"), r"(?U)\s+", " "))
    return (rooms.select("upload_id", "gid").join(named, ["upload_id", "gid"], "left")
            .select("upload_id", "gid", F.coalesce("labels", F.lit(0)).cast("bigint").alias("labels"),
                    clean.alias("name")))


def door_leaves(lines: DataFrame, min_length: float = config.DOOR_MIN_LENGTH) -> DataFrame:
    """Straight door leaves longer than ``min_length``: ``upload_id, gid, a, b, length``."""
    leaves = distinct_features(lines.where(is_door_leaf_class(F.col("layer"), F.col("subclasses")) & F.col("geom").isNotNull())
                               .select("upload_id", "gid", F.flatten("geom").alias("points"), "geom"))
    leaves = leaves.withColumn("length", geo.multi_length(F.col("geom")))
    a, b = F.try_element_at("points", F.lit(1)), F.try_element_at("points", F.lit(-1))
    return (leaves.where(F.col("length") > min_length)
            .select("upload_id", "gid", a.alias("a"), b.alias("b"), "length"))


def door_centres(leaves: DataFrame) -> DataFrame:
    """One door per distinct (upload_id, a, b): least gid, copies, midpoint ``c``."""
    g = leaves.groupBy("upload_id", "a", "b").agg(F.min("gid").alias("gid"),
                                                  F.count_distinct("gid").alias("copies"))
    centre = geo.point((F.col("a.x") + F.col("b.x")) / 2.0, (F.col("a.y") + F.col("b.y")) / 2.0)
    return g.select("upload_id", "gid", "a", "b", centre.alias("c"), F.col("copies").cast("bigint"))


def door_probes(doors: DataFrame, reach: float = config.PROBE_REACH) -> DataFrame:
    """Probe from each leaf's start away from the leaf: adds ``tip``.

    A leaf that ends where it starts has no direction, and its probe no length.
    """
    dx = F.col("a.x") - F.col("b.x")
    dy = F.col("a.y") - F.col("b.y")
    norm = F.greatest(F.hypot(dx, dy), F.lit(1e-300))
    tip = geo.point(F.col("a.x") + F.lit(reach) * dx / norm, F.col("a.y") + F.lit(reach) * dy / norm)
    return doors.withColumn("tip", tip)


def storey_spaces(rooms: DataFrame, corridors: DataFrame) -> DataFrame:
    """Pieces of every storey's spaces: ``upload_id, layer, gid, space_id, kind, ring``.

    All corridor pieces of a storey form one space whose id is their
    greatest gid; each room is its own space.
    """
    corr_id = corridors.groupBy("upload_id", "layer").agg(F.max("gid").alias("space_id"))
    corr = corridors.join(corr_id, ["upload_id", "layer"]).select(
        "upload_id", "layer", "gid", "space_id", F.lit("corridor").alias("kind"), "ring")
    room = rooms.select("upload_id", "layer", "gid", F.col("gid").alias("space_id"), F.lit("room").alias("kind"),
                        "ring")
    return room.unionByName(corr)


def probe_hits(probes: DataFrame, spaces: DataFrame, size: float = config.GRID_CELL) -> DataFrame:
    """Spaces each door's probe meets on every storey of its upload.

    ``upload_id, layer, door, space_id, kind, c``; one row per (door, storey, space).
    """
    p = probes.select("upload_id", F.col("gid").alias("door"), "a", "tip", "c")
    pxmin, pymin = F.least(F.col("a.x"), F.col("tip.x")), F.least(F.col("a.y"), F.col("tip.y"))
    pxmax, pymax = F.greatest(F.col("a.x"), F.col("tip.x")), F.greatest(F.col("a.y"), F.col("tip.y"))
    sc = _ring_cells(spaces, size)
    pc = _small_cells(p, _levels_used(sc), pxmin, pymin, pxmax, pymax, size)
    # Tested first, so that no outline is shuffled to remove repeated pairs.
    near = _box_meets(pxmin, pymin, pxmax, pymax)
    met = sc.join(pc, ["upload_id", "cell"]).where(near & geo.segment_meets_polygon(F.col("a"), F.col("tip"), F.col("ring")))
    return met.select("upload_id", "layer", "door", "space_id", "kind", "c").dropDuplicates(
        ["upload_id", "layer", "door", "space_id"])


def space_adjacency(hits: DataFrame) -> DataFrame:
    """Pairs of distinct spaces met by one door probe on one storey.

    ``upload_id, layer, space1, space2, kind1, kind2, cx, cy``, space1 < space2.
    """
    h1 = hits.select("upload_id", "layer", "door", F.col("space_id").alias("space1"),
                     F.col("kind").alias("kind1"), "c")
    h2 = hits.select("upload_id", "layer", "door", F.col("space_id").alias("space2"), F.col("kind").alias("kind2"))
    pairs = h1.join(h2, ["upload_id", "layer", "door"]).where(F.col("space1") < F.col("space2"))
    return pairs.select("upload_id", "layer", "space1", "space2", "kind1", "kind2",
                        F.col("c.x").alias("cx"), F.col("c.y").alias("cy")).distinct()
