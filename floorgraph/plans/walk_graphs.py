"""The drawing-to-graph job: CAD features to room nodes and weighted walking links.

Per storey (``upload_id, layer``), a walking path runs room centroid ->
door centre -> foot on the corridor centreline -> stations along it, or
centroid -> door centre -> centroid between two rooms.  Links of the three
kinds are exported with their Euclidean length; zero-length self-links from
chains and junctions are dropped unless ``keep_loops``.  Graph ids are
``upload_id * 1024 + floor_no``; storeys beyond the 1023rd of a drawing have
ids of their own below zero.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorgraph.functions.calibration import travel_time
from floorgraph.operators import corridors as co
from floorgraph.operators import drawing as dr
from floorgraph.operators import outlines
from floorgraph.plans.drawings import Drawings, _room_door_links
from floorgraph.plans import stored_graphs as sg
from floorgraph.session import cut, work_path
from floorgraph.sources.tables import table
from floorgraph.sources.versions import current, publish, written_files

STOREY = ["upload_id", "layer"]
USUAL_FLOORS, MOST_FLOORS = 1 << 10, 1 << 32
# Exported integer lengths are centimetres of the drawing's metres.
EXPORT_SCALE = 100.0


class WalkGraphs(Drawings):
    """Drawing tables plus the corridor spine and links of every storey."""

    @cached_property
    def areas(self) -> DataFrame:
        return cut(outlines.united_areas(self.corridors))

    @cached_property
    def spines(self) -> DataFrame:
        return cut(co.centrelines(self.areas))

    @cached_property
    def segments(self) -> DataFrame:
        return cut(co.segments(self.spines))

    @cached_property
    def feet(self) -> DataFrame:
        return cut(co.door_feet(self.adjacency, self.segments))

    @cached_property
    def stations(self) -> DataFrame:
        return cut(co.stations(self.feet, self.segments))

    @cached_property
    def positions(self) -> DataFrame:
        return cut(co.station_positions(self.stations, self.segments))

    @cached_property
    def chains(self) -> DataFrame:
        return cut(co.station_chains(self.positions))

    @cached_property
    def junctions(self) -> DataFrame:
        return cut(co.junction_links(self.stations))

    @cached_property
    def corridor(self) -> DataFrame:
        return cut(co.corridor_links(self.chains, self.junctions))

    def links(self, keep_loops: bool = False) -> DataFrame:
        """All links of every storey: ``upload_id, layer, kind, id, a, b, length``."""
        key = ("links", keep_loops)
        if key not in self.__dict__:
            self.__dict__[key] = cut(self._links(keep_loops))
        return self.__dict__[key]

    def _links(self, keep_loops: bool) -> DataFrame:
        rd = _room_door_links(self).join(self.centroids, ["upload_id", "layer", "gid"]).select(
            *STOREY, F.lit("room_door").alias("kind"),
            F.struct(F.col("x"), F.col("y")).alias("a"), F.struct(F.col("cx").alias("x"), F.col("cy").alias("y")).alias("b"))
        dc = self.feet.select(*STOREY, F.lit("door_corridor").alias("kind"), F.col("c").alias("a"),
                              F.col("foot").alias("b"))
        cl = self.corridor.select(*STOREY, F.lit("corridor").alias("kind"), "a", "b")
        allk = rd.unionByName(dc).unionByName(cl).distinct()
        if not keep_loops:
            allk = allk.where(F.col("a") != F.col("b"))
        w = Window.partitionBy(*STOREY, "kind").orderBy("a", "b")
        return (allk.withColumn("id", F.row_number().over(w).cast("bigint"))
                .withColumn("length", F.hypot(F.col("b.x") - F.col("a.x"), F.col("b.y") - F.col("a.y"))))

    @cached_property
    def graph_ids(self) -> DataFrame:
        upload, floor = F.col("upload_id"), F.col("floor_no")
        graph_id = F.when(floor < USUAL_FLOORS, upload * USUAL_FLOORS + floor).otherwise(-(upload * MOST_FLOORS + floor))
        return self.floors.select(*STOREY, graph_id.alias("graph_id"), "floor_no")

    def room_nodes(self) -> DataFrame:
        w = Window.partitionBy(*STOREY).orderBy("gid")
        return self.centroids.select(*STOREY, F.col("gid").alias("stanza_id"),
                                     F.row_number().over(w).cast("bigint").alias("id"), "x", "y")

    def as_stored(self, keep_loops: bool = False) -> tuple[DataFrame, DataFrame]:
        """The graphs in stored form: (room points, link lines) keyed by ``graph_id``."""
        ids = self.graph_ids
        rooms = self.room_nodes().join(ids, STOREY).select(
            "graph_id", F.lit("drawing").alias("source_file"), "stanza_id", "id",
            F.struct(F.col("x"), F.col("y")).alias("geom"))
        links = self.links(keep_loops).join(ids, STOREY).select(
            "graph_id", F.lit("drawing").alias("source_file"), "id",
            F.floor(F.col("length") * EXPORT_SCALE).cast("bigint").alias("st_length"),
            F.array("a", "b").alias("geom"))
        return rooms, links


def merged_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Each storey's corridor pieces dissolved into one area with id the greatest gid."""
    return co.merged_corridors(WalkGraphs(spark, folder).areas)


def oblique_corridor_centrelines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The corridors of the drawings in ``angled_lines``: area, holes, and dead ends and length of their centrelines.

    Writes the centreline of every connected corridor as straight segments.
    """
    labels = dr.corridor_labels(table(spark, folder, "angled_points"))
    corridors = cut(dr.corridor_polygons(dr.space_polygons(table(spark, folder, "angled_lines")), labels))
    areas = cut(outlines.united_areas(corridors))
    path = out_dir or work_path(spark, "corridor-axes")
    publish(spark, path, table=outlines.area_centrelines(areas))
    length = F.aggregate("axis", F.lit(0.0), lambda s, p: s + F.hypot(p["b"]["x"] - p["a"]["x"], p["b"]["y"] - p["a"]["y"]))
    return areas.join(current(spark, path), [*STOREY, "gid"]).select(*STOREY, "gid", "area", "holes", "ends", length.alias("length"))


def floor_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """All spaces of each storey: the dissolved corridor plus every room."""
    w = WalkGraphs(spark, folder)
    corr = co.merged_corridors(w.areas).select(*STOREY, "space_id", F.lit("corridor").alias("kind"), "parts", "area")
    rooms = w.rooms.select(*STOREY, F.col("gid").alias("space_id"), F.lit("room").alias("kind"),
                           F.array("ring").alias("parts"), "area")
    return corr.unionByName(rooms)


def _xy(col: str, prefix: str):
    return [F.col(f"{col}.x").alias(f"{prefix}x"), F.col(f"{col}.y").alias(f"{prefix}y")]


def space_centrelines(spark: SparkSession, folder: str) -> DataFrame:
    """The corridor spine of every storey as pieces ``(ax, ay) -> (bx, by)``."""
    s = WalkGraphs(spark, folder).spines
    return s.select(*STOREY, "space_id", *_xy("a", "a"), *_xy("b", "b"))


def centreline_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct straight centreline segments of every storey, numbered."""
    s = WalkGraphs(spark, folder).segments
    return s.select(*STOREY, "segment_id", *_xy("a", "a"), *_xy("b", "b"))


def door_corridor_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links from each corridor door's centre to its nearest centreline point."""
    f = WalkGraphs(spark, folder).feet
    return f.select(*STOREY, "segment_id", *_xy("c", "c"), *_xy("foot", "foot"),
                    F.hypot(F.col("foot.x") - F.col("c.x"), F.col("foot.y") - F.col("c.y")).alias("length"))


def corridor_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations on the centreline: segment ends and door feet, each with the line it ends."""
    s = WalkGraphs(spark, folder).stations
    return s.select(*STOREY, "station_id", "owner", *_xy("p", ""))


def station_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each station as a fraction along every segment it lies on."""
    p = WalkGraphs(spark, folder).positions
    return p.select(*STOREY, "segment_id", *_xy("p", ""), "fraction")


def station_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Links between consecutive station positions of each segment."""
    c = WalkGraphs(spark, folder).chains
    return c.select(*STOREY, "segment_id", *_xy("a", "a"), *_xy("b", "b"), "length")


def junction_links(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-length links between coincident stations of different segments."""
    j = WalkGraphs(spark, folder).junctions
    return j.select(*STOREY, "id1", "id2", *_xy("a", ""), "length")


def corridor_links(spark: SparkSession, folder: str) -> DataFrame:
    """All corridor links of each storey, renumbered, with recomputed lengths."""
    c = WalkGraphs(spark, folder).corridor
    return c.select(*STOREY, "id", *_xy("a", "a"), *_xy("b", "b"), "length")


def exported_links(spark: SparkSession, folder: str, keep_loops: bool = False) -> DataFrame:
    """The full link set of every storey with kind, id and length."""
    l = WalkGraphs(spark, folder).links(keep_loops)
    return l.select(*STOREY, "kind", "id", *_xy("a", "a"), *_xy("b", "b"), "length")


def drawing_to_walk_graph(spark: SparkSession, folder: str, keep_loops: bool = False) -> DataFrame:
    """Room nodes and weighted walking links of every storey, in one table.

    ``element`` is ``room`` for a room node (a = b = centroid, with its
    ``stanza_id``) or the link kind; ``time`` uses the default calibration on
    the exported centimetre length.
    """
    w = WalkGraphs(spark, folder)
    ids = w.graph_ids
    rooms = w.room_nodes().join(ids, STOREY).select(
        "graph_id", *STOREY, F.lit("room").alias("element"), "id", "stanza_id",
        F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("x").alias("bx"), F.col("y").alias("by"),
        F.lit(0.0).alias("length"))
    links = w.links(keep_loops).join(ids, STOREY).select(
        "graph_id", *STOREY, F.col("kind").alias("element"), "id", F.lit(None).cast("bigint").alias("stanza_id"),
        *_xy("a", "a"), *_xy("b", "b"), "length")
    out = rooms.unionByName(links)
    return out.withColumn("time", travel_time(F.floor(F.col("length") * EXPORT_SCALE)))


def write_walk_links(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one link file per storey (id, integer length, line) and read them back."""
    w = WalkGraphs(spark, folder)
    links = w.links().select(*STOREY, "id", F.floor(F.col("length") * EXPORT_SCALE).cast("bigint").alias("st_length"),
                             F.array("a", "b").alias("geom"))
    path = out_dir or work_path(spark, "walk-links")
    publish(spark, path, STOREY, table=links.repartition(*STOREY))
    back = current(spark, path)
    publish(spark, f"{path}/manifest", table=written_files(spark, path).select(*STOREY, "file"))
    return back.select(*STOREY, "id", "st_length", "geom")


def drawing_site_room_to_room(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: build each storey's walking graph and pick the room quickest to reach from all rooms."""
    w = WalkGraphs(spark, folder)
    rooms, links = w.as_stored()
    g = sg.StoredGraphs(spark, folder)
    g.__dict__["rooms"] = cut(rooms)
    g.__dict__["links"] = cut(links)
    best = sg._site(g, "room_to_room").select("graph_id", "x", "y", "total", "reached")
    return best.join(w.graph_ids, "graph_id").select("graph_id", *STOREY, "x", "y", "total", "reached")
