"""Jobs over CAD drawings: storeys, spaces, rooms, doors and their audits.

Each public function takes a Spark session and the folder holding the
``cad_lines`` and ``cad_points`` tables (and ``drawings`` where needed).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorgraph.functions import geometry as geo
from floorgraph.operators import drawing as dr
from floorgraph.operators.revisions import current_revisions, load_order
from floorgraph.session import cut, work_path
from floorgraph.sources.staging import stage
from floorgraph.sources.tables import table
from floorgraph.sources.versions import current, publish, written_files


class Drawings:
    """The derived tables of every upload's CAD features, built once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def lines(self) -> DataFrame:
        return table(self.spark, self.folder, "cad_lines")

    @cached_property
    def points(self) -> DataFrame:
        return table(self.spark, self.folder, "cad_points")

    @cached_property
    def floors(self) -> DataFrame:
        return cut(dr.floor_layers(self.lines))

    @cached_property
    def polygons(self) -> DataFrame:
        return cut(dr.space_polygons(self.lines))

    @cached_property
    def labels(self) -> DataFrame:
        return dr.corridor_labels(self.points)

    @cached_property
    def corridors(self) -> DataFrame:
        return cut(dr.corridor_polygons(self.polygons, self.labels))

    @cached_property
    def rooms(self) -> DataFrame:
        return cut(dr.room_polygons(self.polygons, self.corridors))

    @cached_property
    def centroids(self) -> DataFrame:
        return cut(dr.room_centroids(self.rooms))

    @cached_property
    def leaves(self) -> DataFrame:
        return cut(dr.door_leaves(self.lines))

    @cached_property
    def doors(self) -> DataFrame:
        return cut(dr.door_probes(dr.door_centres(self.leaves)))

    @cached_property
    def spaces(self) -> DataFrame:
        return dr.storey_spaces(self.rooms, self.corridors)

    @cached_property
    def hits(self) -> DataFrame:
        return cut(dr.probe_hits(self.doors, self.spaces))

    @cached_property
    def adjacency(self) -> DataFrame:
        return cut(dr.space_adjacency(self.hits))

    @cached_property
    def isolated(self) -> DataFrame:
        sides = self.adjacency.select("upload_id", "layer", F.explode(F.array("space1", "space2")).alias("gid"))
        return cut(self.rooms.select("upload_id", "layer", "gid").join(sides, ["upload_id", "layer", "gid"], "left_anti"))


def floor_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Storeys of every drawing with their number and feature count."""
    return Drawings(spark, folder).floors


def feature_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Stable 1-based ids of the valid outline features of every storey."""
    return dr.feature_numbering(Drawings(spark, folder).lines)


def space_polygons(spark: SparkSession, folder: str, rejects_dir: str | None = None) -> DataFrame:
    """Closed polygons of every storey's outlines; rejected outlines are written with their reason."""
    d = Drawings(spark, folder)
    path = rejects_dir or work_path(spark, "outline-rejects")
    (d.polygons.where(F.col("status") != "ok").select("upload_id", "layer", "gid", F.col("status").alias("reason"))
     .write.mode("overwrite").parquet(path))
    return d.polygons.drop("ring")


def corridor_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Text points that mark corridor space."""
    return Drawings(spark, folder).labels


def corridor_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Valid polygons holding a corridor label strictly inside."""
    return Drawings(spark, folder).corridors.drop("ring")


def room_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Valid polygons that are not corridor, with their area."""
    return Drawings(spark, folder).rooms.drop("ring")


def room_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Area centroid of every room."""
    return Drawings(spark, folder).centroids


def room_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Room names from the text points inside each room."""
    d = Drawings(spark, folder)
    return dr.room_labels(d.rooms, d.points)


def door_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Straight door leaf lines of every drawing."""
    lv = Drawings(spark, folder).leaves
    return lv.select("upload_id", "gid", F.col("a.x").alias("ax"), F.col("a.y").alias("ay"),
                     F.col("b.x").alias("bx"), F.col("b.y").alias("by"), "length")


def door_centres(spark: SparkSession, folder: str) -> DataFrame:
    """One door per distinct leaf geometry at the leaf's midpoint."""
    d = Drawings(spark, folder).doors
    return d.select("upload_id", "gid", F.col("c.x").alias("cx"), F.col("c.y").alias("cy"), "copies")


def door_probes(spark: SparkSession, folder: str) -> DataFrame:
    """The probe segment of every door."""
    d = Drawings(spark, folder).doors
    return d.select("upload_id", "gid", F.col("a.x").alias("ax"), F.col("a.y").alias("ay"),
                    F.col("tip.x").alias("tipx"), F.col("tip.y").alias("tipy"))


def space_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of spaces joined by a door on each storey, with the door centre."""
    return Drawings(spark, folder).adjacency


def room_door_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links from each room's centroid to each of its door centres."""
    return _room_door_links(Drawings(spark, folder))


def _room_door_links(d: Drawings) -> DataFrame:
    adj = d.adjacency
    sides = (adj.where(F.col("kind1") == "room").select("upload_id", "layer", F.col("space1").alias("gid"), "cx", "cy")
             .unionByName(adj.where(F.col("kind2") == "room")
                          .select("upload_id", "layer", F.col("space2").alias("gid"), "cx", "cy")))
    links = sides.join(d.centroids, ["upload_id", "layer", "gid"])
    return links.select("upload_id", "layer", "gid", "cx", "cy",
                        F.hypot(F.col("cx") - F.col("x"), F.col("cy") - F.col("y")).alias("length")).distinct()


def door_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Doors that join nothing, one space only, or more than two spaces."""
    d = Drawings(spark, folder)
    met = d.hits.groupBy("upload_id", F.col("door").alias("gid")).agg(
        F.count_distinct("layer", "space_id").alias("spaces_met"))
    out = (d.doors.select("upload_id", "gid").join(met, ["upload_id", "gid"], "left")
           .withColumn("spaces_met", F.coalesce("spaces_met", F.lit(0)).cast("bigint")))
    status = (F.when(F.col("spaces_met") == 0, "none").when(F.col("spaces_met") == 1, "dead_end")
              .when(F.col("spaces_met") == 2, "ok").otherwise("ambiguous"))
    return out.withColumn("status", status)


def isolated_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms that no door joins to anything."""
    return Drawings(spark, folder).isolated


def storey_space_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per storey: rooms, corridor pieces, rejected outlines, adjacencies and isolated rooms."""
    d = Drawings(spark, folder)
    key = ["upload_id", "layer"]

    def count_of(df, name):
        return df.groupBy(*key).agg(F.count(F.lit(1)).alias(name))

    out = (d.floors.select(*key)
           .join(count_of(d.rooms, "rooms"), key, "left")
           .join(count_of(d.corridors, "corridor_pieces"), key, "left")
           .join(count_of(d.polygons.where(F.col("status") != "ok"), "rejected"), key, "left")
           .join(count_of(d.adjacency, "adjacencies"), key, "left")
           .join(count_of(d.isolated, "isolated"), key, "left"))
    cols = ["rooms", "corridor_pieces", "rejected", "adjacencies", "isolated"]
    out = out.select(*key, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    return out.withColumn("has_corridor", F.col("corridor_pieces") > 0)


def drawing_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload, feature counts by role."""
    d = Drawings(spark, folder)
    lines = dr.distinct_features(d.lines)
    points = dr.distinct_features(d.points)
    storey = dr.is_storey_layer(F.col("layer"))
    l_stats = lines.groupBy("upload_id").agg(
        F.sum(storey.cast("long")).alias("outline_features"),
        F.sum(dr.is_door_leaf_class(F.col("layer"), F.col("subclasses")).cast("long")).alias("door_leaves"),
        F.sum(F.col("geom").isNull().cast("long")).alias("null_lines"),
        F.count_distinct(F.when(storey, F.col("layer"))).alias("storeys"))
    p_stats = points.groupBy("upload_id").agg(
        F.sum(F.col("geom").isNull().cast("long")).alias("null_points"),
        F.sum(dr.is_corridor_text(F.col("text")).cast("long")).alias("corridor_labels"))
    ids = lines.select("upload_id").unionByName(points.select("upload_id")).distinct()
    out = ids.join(l_stats, "upload_id", "left").join(p_stats, "upload_id", "left").fillna(0)
    return out.select("upload_id", F.col("outline_features").cast("bigint"), F.col("door_leaves").cast("bigint"),
                      (F.col("null_lines") + F.col("null_points")).cast("bigint").alias("null_geometry"),
                      F.col("corridor_labels").cast("bigint"), F.col("storeys").cast("bigint"))


def write_room_nodes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one room-node file per storey and read the nodes back.

    ``stanza_id`` is the room's gid and ``id`` its 1-based rank by gid within
    the storey.  A rerun replaces all files, so a storey that has lost its
    rooms has none.  The list of written files is the table's ``manifest``.
    """
    d = Drawings(spark, folder)
    w = Window.partitionBy("upload_id", "layer").orderBy("gid")
    nodes = d.centroids.select("upload_id", "layer", F.col("gid").alias("stanza_id"),
                               F.row_number().over(w).cast("bigint").alias("id"), "x", "y")
    path = out_dir or work_path(spark, "room-nodes")
    publish(spark, path, ("upload_id", "layer"), table=nodes.repartition("upload_id", "layer"))
    back = current(spark, path)
    publish(spark, f"{path}/manifest", table=written_files(spark, path).select("upload_id", "layer", "file"))
    return back.select(F.col("upload_id").cast("bigint"), F.col("layer").cast("string"), "stanza_id", "id", "x", "y")


def current_plan_rooms(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Room centroids of the current revision of every plan.

    A rerun replaces the written table, so a newer revision replaces its
    plan's rows and a withdrawn plan has none.
    """
    d = Drawings(spark, folder)
    revisions = current_revisions(table(spark, folder, "drawings")).select("plan_id", "upload_id")
    rooms = d.centroids.join(revisions, "upload_id").select("plan_id", "upload_id", "layer", "gid", "x", "y")
    path = out_dir or work_path(spark, "plan-rooms")
    publish(spark, path, table=rooms)
    return current(spark, path)


def revision_door_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Door leaves added or removed between consecutive revisions of each plan."""
    d = Drawings(spark, folder)
    order = load_order(table(spark, folder, "drawings"))
    pairs = order.where(F.col("prev_upload").isNotNull()).select(
        "plan_id", F.col("prev_upload").alias("from_upload"), F.col("upload_id").alias("to_upload"))
    leaves = d.leaves.select("upload_id", "a", "b").distinct()
    before = pairs.join(leaves.withColumnRenamed("upload_id", "from_upload"), "from_upload")
    after = pairs.join(leaves.withColumnRenamed("upload_id", "to_upload"), "to_upload")
    key = ["plan_id", "from_upload", "to_upload", "a", "b"]
    removed = before.join(after, key, "left_anti").withColumn("change", F.lit("removed"))
    added = after.join(before, key, "left_anti").withColumn("change", F.lit("added"))
    out = removed.unionByName(added)
    return out.select("plan_id", "from_upload", "to_upload", F.col("a.x").alias("ax"), F.col("a.y").alias("ay"),
                      F.col("b.x").alias("bx"), F.col("b.y").alias("by"), "change")


def load_drawing_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stage CAD line and point features as clean tables and quarantine unusable ones."""
    d = Drawings(spark, folder)
    return stage(d.lines, d.points, out_dir or work_path(spark, "staged-features"))
