"""Jobs over stored walking graphs (room point files and link line files).

Each public function takes a Spark session and the folder holding the
``graph_rooms`` and ``graph_links`` tables (and ``room_occupancy`` where
needed) and returns a DataFrame.  Jobs that persist a table take an optional
output folder; without one they write under the session's checkpoint folder.
Jobs that return walking times take the ``pace`` to reckon with.
"""

from __future__ import annotations

import functools
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorgraph import config
from floorgraph.config import USUAL_PACE, Pace
from floorgraph.functions.calibration import integer_travel_time, travel_time
from floorgraph.functions.geometry import path_length
from floorgraph.operators import components as comp_ops
from floorgraph.operators import graph as graph_ops
from floorgraph.operators import measures
from floorgraph.operators import paths
from floorgraph.operators import siting
from floorgraph.operators.occupancy import current_occupancy
from floorgraph.session import cut, work_path
from floorgraph.sources.tables import table


# More zero-length links than any shortest route has.
LEVEL_LINKS = 1 << 24


class StoredGraphs:
    """Node, edge and component tables of every stored graph in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def rooms(self) -> DataFrame:
        return table(self.spark, self.folder, "graph_rooms")

    @cached_property
    def links(self) -> DataFrame:
        return table(self.spark, self.folder, "graph_links")

    # The derived tables are materialised as reliable checkpoints: every job
    # reuses them several times, and a cut lineage keeps the plans of the
    # iterative steps built on them small.

    @cached_property
    def nodes(self) -> DataFrame:
        return cut(graph_ops.graph_nodes(self.rooms, self.links))

    @cached_property
    def edges(self) -> DataFrame:
        return cut(graph_ops.graph_edges(self.links))

    @cached_property
    def numbered(self) -> DataFrame:
        return cut(graph_ops.numbered_edges(self.nodes, self.edges))

    @cached_property
    def labelled(self) -> DataFrame:
        """Nodes with ``component`` (least node id of the component) and ``size``."""
        return cut(comp_ops.with_components(self.nodes, self.numbered))

    @cached_property
    def main(self) -> "StoredGraphs":
        """The same graphs cut down to their main components."""
        keep = comp_ops.main_components(self.labelled)
        kept = cut(self.labelled.join(keep, ["graph_id", "component"], "left_semi"))
        view = StoredGraphs(self.spark, self.folder)
        view.__dict__["nodes"] = kept.select("graph_id", "x", "y", "node_id", "is_room")
        view.__dict__["labelled"] = kept
        ids = kept.select("graph_id", F.col("node_id").alias("src"))
        view.__dict__["numbered"] = cut(self.numbered.join(ids, ["graph_id", "src"], "left_semi"))
        return view


def _write(df: DataFrame, spark: SparkSession, out_dir: str | None, name: str, partition_by=None) -> DataFrame:
    path = out_dir or work_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def _xy(nodes: DataFrame, id_col: str, x: str, y: str) -> DataFrame:
    return nodes.select("graph_id", F.col("node_id").alias(id_col), F.col("x").alias(x), F.col("y").alias(y))


# ---------------------------------------------------------------- reading

def stored_graph_nodes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Node table of every stored graph, written and read back."""
    g = StoredGraphs(spark, folder)
    return _write(g.nodes, spark, out_dir, "graph-nodes")


def stored_graph_edges(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Undirected weighted edges between coordinate nodes, written and read back."""
    g = StoredGraphs(spark, folder)
    return _write(g.edges, spark, out_dir, "graph-edges")


def link_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed Euclidean length of every stored link against its stored integer length."""
    links = StoredGraphs(spark, folder).links
    return links.select("graph_id", "id", "st_length", path_length(F.col("geom")).alias("length")).withColumn(
        "agrees", F.floor("length") == F.col("st_length"))


def stored_graph_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-graph audit of stored files; also writes the cleaned node and edge tables."""
    g = StoredGraphs(spark, folder)
    base = out_dir or work_path(spark, "graph-audit")
    g.nodes.write.mode("overwrite").parquet(f"{base}/nodes")
    g.edges.write.mode("overwrite").parquet(f"{base}/edges")
    first, last = F.element_at("geom", 1), F.element_at("geom", -1)
    link_stats = g.links.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.sum(((first["x"] == last["x"]) & (first["y"] == last["y"])).cast("long")).alias("self_links"),
        F.sum((F.floor(path_length(F.col("geom"))) != F.col("st_length")).cast("long")).alias("length_mismatch"))
    edge_rows = g.edges.groupBy("graph_id").agg(F.count(F.lit(1)).alias("edge_rows"))
    room_pts = g.rooms.select("graph_id", F.col("geom.x").alias("x"), F.col("geom.y").alias("y"))
    room_stats = room_pts.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("room_rows"), F.count_distinct("x", "y").alias("distinct_rooms"))
    ends = graph_ops.link_ends(g.links)
    end_pts = ends.select("graph_id", F.col("ax").alias("x"), F.col("ay").alias("y")).unionByName(
        ends.select("graph_id", F.col("bx").alias("x"), F.col("by").alias("y")))
    unlinked = (room_pts.distinct().join(end_pts, ["graph_id", "x", "y"], "left_anti")
                .groupBy("graph_id").agg(F.count(F.lit(1)).alias("unlinked_rooms")))
    ids = g.rooms.select("graph_id").unionByName(g.links.select("graph_id")).distinct()
    out = (ids.join(link_stats, "graph_id", "left").join(edge_rows, "graph_id", "left")
           .join(room_stats, "graph_id", "left").join(unlinked, "graph_id", "left").fillna(0))
    audit = out.select(
        "graph_id", F.col("link_rows").cast("bigint"),
        (F.col("link_rows") - F.col("edge_rows")).cast("bigint").alias("collapsed"),
        F.col("self_links").cast("bigint"), F.col("length_mismatch").cast("bigint"),
        F.col("room_rows").cast("bigint"),
        (F.col("room_rows") - F.col("distinct_rooms")).cast("bigint").alias("repeated_rooms"),
        F.col("unlinked_rooms").cast("bigint"))
    return _write(audit, spark, f"{base}/audit", "graph-audit")


# ---------------------------------------------------------------- edge times

def edge_travel_times(spark: SparkSession, folder: str, seconds_per_unit: float | None = None) -> DataFrame:
    """Real-valued walking time of every edge; default calibration 51 s per 5,594 units."""
    e = StoredGraphs(spark, folder).edges
    t = travel_time(F.col("length")) if seconds_per_unit is None else F.col("length") * F.lit(seconds_per_unit)
    loop = (F.col("x1") == F.col("x2")) & (F.col("y1") == F.col("y2"))
    return e.select("graph_id", "x1", "y1", "x2", "y2",
                    F.when(loop, F.lit(0.0)).otherwise(F.greatest(t, F.lit(0.0))).alias("time"))


def integer_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-second edge times by integer division; short edges take zero seconds."""
    e = StoredGraphs(spark, folder).edges
    return e.select("graph_id", "x1", "y1", "x2", "y2", integer_travel_time(F.col("length")).alias("time")
                    ).withColumn("zero", F.col("time") == 0)


# ---------------------------------------------------------------- counts and degrees

def node_counts(spark: SparkSession, folder: str) -> DataFrame:
    g = StoredGraphs(spark, folder)
    return measures.counts(g.nodes, g.numbered).select("graph_id", "nodes", "rooms")


def edge_counts(spark: SparkSession, folder: str) -> DataFrame:
    g = StoredGraphs(spark, folder)
    return measures.counts(g.nodes, g.numbered).select("graph_id", "edges", "loops")


def average_degree(spark: SparkSession, folder: str) -> DataFrame:
    g = StoredGraphs(spark, folder)
    return measures.degree_and_density(measures.counts(g.nodes, g.numbered)).select("graph_id", "average_degree")


def graph_density(spark: SparkSession, folder: str) -> DataFrame:
    g = StoredGraphs(spark, folder)
    return measures.degree_and_density(measures.counts(g.nodes, g.numbered)).select("graph_id", "density")


def degree_centrality(spark: SparkSession, folder: str) -> DataFrame:
    g = StoredGraphs(spark, folder)
    return measures.degree_centrality(g.nodes, g.numbered).select("graph_id", "x", "y", "value")


def degree_connectivity(spark: SparkSession, folder: str) -> DataFrame:
    g = StoredGraphs(spark, folder)
    return measures.degree_connectivity(g.nodes, g.numbered)


def average_clustering(spark: SparkSession, folder: str) -> DataFrame:
    g = StoredGraphs(spark, folder)
    return measures.average_clustering(g.nodes, g.numbered)


# ---------------------------------------------------------------- components

def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    g = StoredGraphs(spark, folder)
    return g.labelled.select("graph_id", "x", "y", F.col("component").cast("bigint"), F.col("size").cast("bigint"))


def main_component(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Nodes of each graph's main component with their degree in it; writes the cleaned graph."""
    m = StoredGraphs(spark, folder).main
    base = out_dir or work_path(spark, "main-component")
    deg = graph_ops.degrees(m.nodes, m.numbered).select("graph_id", "x", "y", "is_room", "degree")
    nodes = _write(deg, spark, f"{base}/nodes", "main-nodes")
    ends = (m.numbered.join(_xy(m.nodes, "src", "x1", "y1"), ["graph_id", "src"])
            .join(_xy(m.nodes, "dst", "x2", "y2"), ["graph_id", "dst"])
            .select("graph_id", "x1", "y1", "x2", "y2", "length", travel_time(F.col("length")).alias("time")))
    ends.write.mode("overwrite").parquet(f"{base}/edges")
    return nodes


def _cut_vertices(g: StoredGraphs) -> DataFrame:
    return measures.cut_vertices(g.labelled, g.numbered)


def cut_vertices(spark: SparkSession, folder: str) -> DataFrame:
    g = StoredGraphs(spark, folder)
    cv = _cut_vertices(g)
    return cv.join(g.nodes, ["graph_id", "node_id"]).select("graph_id", "x", "y", F.col("split").cast("bigint"))


def _biconnected(g: StoredGraphs) -> DataFrame:
    comps = g.labelled.groupBy("graph_id").agg(F.count_distinct("component").alias("components"),
                                               F.count(F.lit(1)).alias("n"))
    cuts = _cut_vertices(g).groupBy("graph_id").agg(F.count(F.lit(1)).alias("cuts"))
    return (comps.join(cuts, "graph_id", "left")
            .select("graph_id", ((F.col("components") == 1) & (F.col("n") >= 2)
                                 & (F.coalesce("cuts", F.lit(0)) == 0)).alias("biconnected")))


def biconnectivity(spark: SparkSession, folder: str) -> DataFrame:
    return _biconnected(StoredGraphs(spark, folder))


# ---------------------------------------------------------------- distances

def shortest_path_distances(spark: SparkSession, folder: str, pace: Pace = USUAL_PACE) -> DataFrame:
    """All reachable ordered pairs of every graph with exact length and time."""
    g = StoredGraphs(spark, folder)
    prepared = (g.labelled.withColumn("is_source", F.lit(True)).withColumn("is_target", F.lit(True))
                .withColumn("weight", F.lit(1).cast("long")))
    return paths.run_from_sources(prepared, g.numbered, "places").withColumn("time", travel_time(F.col("length"), *pace))


def directed_shortest_paths(spark: SparkSession, folder: str, pace: Pace = USUAL_PACE) -> DataFrame:
    """Shortest times when every stored link is one-way from its first to its last point."""
    g = StoredGraphs(spark, folder)
    arcs = graph_ops.directed_arcs(g.nodes, g.links)
    prepared = (g.labelled.withColumn("is_source", F.lit(True)).withColumn("is_target", F.lit(True))
                .withColumn("weight", F.lit(1).cast("long")))
    return paths.run_from_sources(prepared, arcs, "places", directed=True).withColumn("time", travel_time(F.col("length"), *pace))


def total_travel_times(spark: SparkSession, folder: str, sources: str = "all", pace: Pace = USUAL_PACE) -> DataFrame:
    """Per node, the summed time from all chosen sources that reach it ('all' or 'rooms')."""
    g = StoredGraphs(spark, folder)
    t = siting.node_totals(g.labelled, g.numbered, sources=sources)
    return siting.with_seconds(t, pace).select("graph_id", "x", "y", "is_room", "total", "reached")


def reach_within_cutoff(spark: SparkSession, folder: str, cutoff: float = 60.0, pace: Pace = USUAL_PACE) -> DataFrame:
    """Per node, the number of rooms within ``cutoff`` seconds of walking."""
    g = StoredGraphs(spark, folder)
    # Distances are symmetric, so running from the rooms counts rooms within reach of every node.
    prepared = (g.labelled.withColumn("is_source", F.col("is_room")).withColumn("is_target", F.lit(True))
                .withColumn("weight", F.lit(1).cast("long")))
    within = paths.run_from_sources(prepared, g.numbered, "within", cutoff=cutoff, seconds=pace.seconds, units=pace.units)
    return (g.nodes.join(within.withColumnRenamed("node", "node_id"), ["graph_id", "node_id"], "left")
            .select("graph_id", "x", "y", F.coalesce("within", F.lit(0)).cast("bigint").alias("rooms_within")))


# ---------------------------------------------------------------- siting

def _variant_totals(g: StoredGraphs, variant: str) -> DataFrame:
    sources = "rooms" if variant == "room_to_room" else "all"
    targets_rooms = variant != "all_to_all"
    return siting.node_totals(g.labelled, g.numbered, sources=sources, targets_rooms=targets_rooms)


def _site(g: StoredGraphs, variant: str, pace: Pace = USUAL_PACE, with_room_flag: bool = False) -> DataFrame:
    best = siting.best_site(siting.quickest_nodes(g.labelled, g.numbered, variant, pace), extra=("is_room",) if with_room_flag else ())
    return siting.with_seconds(best, pace)


def site_room_to_room(spark: SparkSession, folder: str, pace: Pace = USUAL_PACE) -> DataFrame:
    """Per graph, the room with the least summed walking time from all rooms."""
    return _site(StoredGraphs(spark, folder), "room_to_room", pace).select("graph_id", "x", "y", "total", "reached")


def site_all_to_room(spark: SparkSession, folder: str, pace: Pace = USUAL_PACE) -> DataFrame:
    """Per graph, the room with the least summed walking time from every node."""
    return _site(StoredGraphs(spark, folder), "all_to_room", pace).select("graph_id", "x", "y", "total", "reached")


def site_all_to_all(spark: SparkSession, folder: str, pace: Pace = USUAL_PACE) -> DataFrame:
    """Per graph, the 1-median: the node with the least summed time from every node (total > 1 s)."""
    s = _site(StoredGraphs(spark, folder), "all_to_all", pace, with_room_flag=True)
    return s.select("graph_id", "x", "y", "is_room", "total", "reached")


def ranked_candidate_sites(spark: SparkSession, folder: str, n: int = 3, pace: Pace = USUAL_PACE) -> DataFrame:
    """The ``n`` best candidates per graph and siting variant, ranked from 1."""
    g = StoredGraphs(spark, folder)
    from_all = cut(_variant_totals(g, "all_to_all"))
    parts = []
    for variant in siting.VARIANTS:
        totals = _variant_totals(g, variant) if variant == "room_to_room" else from_all
        cands = siting.candidates(totals, variant, pace)
        ranked = siting.with_seconds(siting.ranked_sites(cands, n), pace)
        parts.append(ranked.select("graph_id", F.lit(variant).alias("variant"), "rank", "x", "y", "total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaned_site_room_to_room(spark: SparkSession, folder: str, out_dir: str | None = None, pace: Pace = USUAL_PACE) -> DataFrame:
    """Drop islands from each graph, then pick the room quickest to reach from all rooms."""
    g = StoredGraphs(spark, folder).main
    best = _site(g, "room_to_room", pace).select("graph_id", "x", "y", "total", "reached")
    return _write(best, spark, out_dir, "cleaned-sites")


def site_response_times(spark: SparkSession, folder: str, pace: Pace = USUAL_PACE) -> DataFrame:
    """Walking time from each graph's room-to-room site to every room, ranked slowest first."""
    g = StoredGraphs(spark, folder)
    site = _site(g, "room_to_room").select("graph_id", "x", "y")
    # Materialised once: the second search below reads the sites several times.
    site_ids = cut(site.join(g.nodes, ["graph_id", "x", "y"]).select("graph_id", F.col("node_id").alias("site")))
    prepared = (g.labelled.join(site_ids.withColumnRenamed("site", "node_id").withColumn("is_source", F.lit(True)),
                                ["graph_id", "node_id"], "left")
                .withColumn("is_source", F.coalesce("is_source", F.lit(False)))
                .withColumn("is_target", F.col("is_room")).withColumn("weight", F.lit(1).cast("long")))
    pairs = paths.run_from_sources(prepared, g.numbered, "pairs", targets_all=False)
    rooms = g.nodes.where("is_room").join(site_ids, "graph_id")
    out = rooms.join(pairs.select("graph_id", F.col("node").alias("node_id"), "length"),
                     ["graph_id", "node_id"], "left")
    out = out.withColumn("time", travel_time(F.col("length"), *pace))
    w = Window.partitionBy("graph_id").orderBy(F.col("length").desc_nulls_last(), "x", "y")
    return out.select("graph_id", "x", "y", "time", F.row_number().over(w).cast("bigint").alias("rank"))


def with_occupants(g: StoredGraphs) -> DataFrame:
    """The labelled nodes with the people now counted in their rooms, 0 where there are none."""
    occ = current_occupancy(table(g.spark, g.folder, "room_occupancy"), g.rooms)
    # Repeated room rows are copies of one room: each room's weight counts once at its point.
    weights = (g.rooms.select("graph_id", "stanza_id", F.col("geom.x").alias("x"), F.col("geom.y").alias("y"))
               .distinct()
               .join(occ.select("graph_id", "stanza_id", "occupants"), ["graph_id", "stanza_id"])
               .groupBy("graph_id", "x", "y").agg(F.sum("occupants").cast("long").alias("occupants")))
    return (g.labelled.join(weights, ["graph_id", "x", "y"], "left")
            .withColumn("occupants", F.coalesce("occupants", F.lit(0)).cast("long")))


def occupancy_weighted_site(spark: SparkSession, folder: str, pace: Pace = USUAL_PACE) -> DataFrame:
    """Per graph, the room minimising walking time weighted by its current headcount."""
    g = StoredGraphs(spark, folder)
    labelled = with_occupants(g)
    totals = siting.node_totals(labelled, g.numbered, sources="rooms", weight_col="occupants",
                                targets_rooms=True)
    cands = siting.candidates(totals, "room_to_room")
    return siting.with_seconds(siting.best_site(cands), pace).select("graph_id", "x", "y", "total")


def site_with_link_paces(spark: SparkSession, folder: str,
                         rate: float = config.CALIBRATION_SECONDS / config.CALIBRATION_UNITS) -> DataFrame:
    """Per graph, the best room when links have their own walking speeds.

    ``length_only_total`` is what the room chosen by length alone costs at
    these speeds.  ``rate`` is seconds per length unit at the usual speed.
    """
    g = StoredGraphs(spark, folder)
    ends = [F.struct(F.col(f"{c}.x").alias("x"), F.col(f"{c}.y").alias("y")) for c in "ab"]
    paces = (table(spark, folder, "link_paces").where("pace_pct > 0")
             .groupBy("graph_id", F.least(*ends).alias("low"), F.greatest(*ends).alias("high"))
             .agg(F.max_by("pace_pct", "pace_id").alias("pace")))
    low, high = (_xy(g.nodes, end, "x", "y").select("graph_id", end, F.struct("x", "y").alias(name))
                 for end, name in (("src", "low"), ("dst", "high")))
    paced = (g.numbered.join(low, ["graph_id", "src"]).join(high, ["graph_id", "dst"])
             .join(paces, ["graph_id", "low", "high"], "left")
             .select("graph_id", "src", "dst", (F.col("length") * F.coalesce("pace", F.lit(100))).alias("length")))
    totals = cut(siting.node_totals(g.labelled, cut(paced), sources="rooms", targets_rooms=True))
    by_length = siting.best_site(siting.quickest_nodes(g.labelled, g.numbered, "room_to_room")).select("graph_id", "x", "y")
    usual = totals.join(by_length, ["graph_id", "x", "y"]).select("graph_id", F.col("total_length").alias("usual"))
    best = siting.best_site(siting.candidates(totals, "room_to_room")).join(usual, "graph_id", "left")
    return best.select("graph_id", "x", "y", (F.col("total_length") / 100 * F.lit(rate)).alias("total"),
                       (F.col("usual") / 100 * F.lit(rate)).alias("length_only_total"))


def device_coverage_plan(spark: SparkSession, folder: str, cutoff: float = 60.0, out_dir: str | None = None) -> DataFrame:
    """Rooms for the devices of each storey, so that every room is within ``cutoff`` seconds of one.

    Each choice covers the most rooms that are still open, ties going to the
    least (x, y).  Only the main component of a graph counts.
    """
    g = StoredGraphs(spark, folder).main
    prepared = (g.labelled.withColumn("is_source", F.col("is_room")).withColumn("is_target", F.col("is_room"))
                .withColumn("weight", F.lit(1).cast("long")))
    near = paths.run_from_sources(prepared, g.numbered, "pairs", targets_all=False).where(
        config.CALIBRATION_SECONDS * F.col("length") <= config.CALIBRATION_UNITS * F.lit(cutoff))
    # Node ids follow (x, y), so the least id breaks ties.  Every round chooses one room in each graph.
    open_ = cut(near.select("graph_id", "source", "node"))
    chosen = []
    while open_.take(1):
        gains = open_.groupBy("graph_id", "source").agg(F.count("*").alias("gain"))
        best = cut(gains.groupBy("graph_id").agg(F.min(F.struct((-F.col("gain")).alias("minus"), "source")).alias("best")).select(
            "graph_id", F.lit(len(chosen) + 1).cast("long").alias("rank"), F.col("best.source").alias("node_id"),
            (-F.col("best.minus")).alias("newly_covered")))
        chosen.append(best)
        covered = open_.join(best.select("graph_id", F.col("node_id").alias("source")), ["graph_id", "source"]).select("graph_id", "node")
        open_ = cut(open_.join(covered, ["graph_id", "node"], "left_anti"))
    if not chosen:
        chosen = [g.nodes.limit(0).select("graph_id", F.lit(0).cast("long").alias("rank"), "node_id", F.lit(0).cast("long").alias("newly_covered"))]
    plan = functools.reduce(DataFrame.union, chosen).join(g.nodes, ["graph_id", "node_id"])
    return _write(plan.select("graph_id", "rank", "x", "y", "newly_covered"), spark, out_dir, "coverage-plan")


# ---------------------------------------------------------------- path measures and reports

def _path_sums(g: StoredGraphs) -> DataFrame:
    """Per graph: components, n and the exact sum of all ordered-pair lengths."""
    t = siting.node_totals(g.labelled, g.numbered, sources="all")
    return t.groupBy("graph_id").agg(F.count_distinct("component").alias("components"),
                                     F.count(F.lit(1)).alias("n"), F.sum("total_length").alias("sum_length"))


def _apl(sums: DataFrame, pace: Pace) -> DataFrame:
    apl = travel_time(F.col("sum_length"), *pace) / (F.col("n") * (F.col("n") - 1))
    return sums.select("graph_id", F.col("components").cast("bigint"),
                       F.when((F.col("components") == 1) & (F.col("n") > 1), apl).alias("average_path_length"))


def average_path_length(spark: SparkSession, folder: str, pace: Pace = USUAL_PACE) -> DataFrame:
    """Mean shortest walking time between distinct nodes of every connected graph."""
    return _apl(_path_sums(StoredGraphs(spark, folder)), pace)


def betweenness_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised betweenness of every node: share of shortest routes through it."""
    g = StoredGraphs(spark, folder)
    return _betweenness(g, g.labelled.withColumn("is_source", F.lit(True)))


def zero_weight_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Betweenness where, of equally short routes, those with the fewest zero-length links count.

    So two nodes drawn at almost the same place don't take routes from each other.
    """
    g = StoredGraphs(spark, folder)
    # Every link gets a positive weight in which lengths come first and zero-length links second.
    links = g.numbered.withColumn("length", F.col("length") * LEVEL_LINKS + (F.col("length") == 0).cast("long"))
    return _betweenness(g, g.labelled.withColumn("is_source", F.lit(True)), edges=links)


def _betweenness(g: StoredGraphs, prepared: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    prepared = prepared.withColumn("is_target", F.lit(True)).withColumn("weight", F.lit(1).cast("long"))
    raw = paths.run_from_sources(prepared, g.numbered if edges is None else edges, "routes")
    n = g.nodes.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n"))
    out = (g.nodes.join(raw.withColumnRenamed("node", "node_id"), ["graph_id", "node_id"], "left")
           .join(n, "graph_id"))
    value = F.when(F.col("n") <= 2, F.lit(0.0)).otherwise(
        F.coalesce("value", F.lit(0.0)) / ((F.col("n") - 1) * (F.col("n") - 2)))
    return out.select("graph_id", "x", "y", value.alias("value"))


def _report(g: StoredGraphs, pace: Pace) -> DataFrame:
    c = measures.degree_and_density(measures.counts(g.nodes, g.numbered))
    apl = _apl(_path_sums(g), pace)
    return (c.join(apl, "graph_id").join(_biconnected(g), "graph_id")
            .join(measures.average_clustering(g.nodes, g.numbered), "graph_id")
            .select("graph_id", "components", "nodes", "edges", "average_degree", "density", "biconnected",
                    "average_clustering", "average_path_length"))


def walk_graph_report(spark: SparkSession, folder: str, out_dir: str | None = None, pace: Pace = USUAL_PACE) -> DataFrame:
    """One row of network measures per stored graph, written as a report table."""
    return _write(_report(StoredGraphs(spark, folder), pace), spark, out_dir, "graph-report")


def cleaned_graph_report(spark: SparkSession, folder: str, pace: Pace = USUAL_PACE) -> DataFrame:
    """The report after dropping everything outside each graph's main component."""
    g = StoredGraphs(spark, folder)
    dropped = (g.nodes.groupBy("graph_id").agg(F.count(F.lit(1)).alias("all_nodes")))
    rep = _report(g.main, pace)
    return (rep.join(dropped, "graph_id")
            .withColumn("dropped_nodes", (F.col("all_nodes") - F.col("nodes")).cast("bigint")).drop("all_nodes"))


# ---------------------------------------------------------------- estimates

# An estimate misses its bound in one run of a million at most.
RISK = 1e-6


def _error(mean, squares, k, spread, chances):
    """How far the mean of ``k`` sampled values can be from that of all.

    This is the empirical Bernstein bound (Maurer and Pontil, 2009) for values
    in a range of ``spread``, of which ``squares`` is the mean square; it holds
    for ``chances`` such means at once.
    """
    luck = F.log(F.lit(3 / RISK) * chances)
    return F.sqrt(2 * F.greatest(squares - mean * mean, F.lit(0.0)) * luck / k) + 3 * spread * luck / k


def _in_batches(nodes: DataFrame, first: int, search, settled) -> DataFrame:
    """Search from more and more nodes of each graph until its result is ``settled``.

    The first batch has about ``first`` nodes of every graph, drawn by a hash;
    each further one doubles their number, in the end up to all.  ``search``
    takes nodes with ``is_source`` and returns sums that add up over batches by
    ``graph_id, node``.  ``settled`` gets them with ``n``, the graph's nodes, and
    ``k``, those searched from, and returns the graphs that need no more.
    """
    size = nodes.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64(F.lit(17), "graph_id", "node_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    waiting = cut(nodes.join(size, "graph_id").withColumn("draw", draw))
    done, sums, taken, upto = [], None, None, first
    while waiting.take(1):
        share, before = F.lit(float(upto)) / F.col("n"), F.lit(0.0 if upto == first else upto / 2) / F.col("n")
        marked = waiting.withColumn("is_source", (F.col("draw") < share) & (F.col("draw") >= before))
        found = search(marked.drop("n", "draw"))
        more = marked.groupBy("graph_id", "n").agg(F.sum(F.col("is_source").cast("long")).alias("k"))
        if sums is not None:
            found, more = found.unionByName(sums), more.unionByName(taken)
        kept = [c for c in found.columns if c not in ("graph_id", "node")]
        sums = cut(found.groupBy("graph_id", "node").agg(*[F.sum(c).alias(c) for c in kept]))
        taken = cut(more.groupBy("graph_id", "n").agg(F.sum("k").alias("k")))
        joined = taken.join(sums, "graph_id", "left")
        ready = cut(settled(joined.where("k > 0")).select("graph_id").union(taken.where("k >= n").select("graph_id")).distinct())
        done.append(joined.join(ready, "graph_id", "left_semi"))
        waiting, sums, taken = (cut(df.join(ready, "graph_id", "left_anti")) for df in (waiting, sums, taken))
        upto *= 2
    if not done:
        return size.join(search(nodes.withColumn("is_source", F.lit(False))), "graph_id").withColumn("k", F.col("n"))
    return functools.reduce(DataFrame.unionByName, done)


def approx_average_path_length(spark: SparkSession, folder: str, error: float = 0.02, first: int = 20_000) -> DataFrame:
    """Mean shortest walking time of connected graphs, at most ``error`` times the exact value off.

    Searches start from a sample of the nodes that grows until the error is
    surely small enough; graphs up to ``first`` nodes are exact.
    """
    g = StoredGraphs(spark, folder)
    graphs = g.labelled.groupBy("graph_id").agg(F.count_distinct("component").alias("components"), F.count(F.lit(1)).alias("all"))
    whole = g.labelled.join(graphs.where("components = 1 and all > 1").select("graph_id"), "graph_id", "left_semi")

    def search(nodes: DataFrame) -> DataFrame:
        prepared = nodes.withColumn("is_target", F.lit(True)).withColumn("weight", F.lit(1).cast("long"))
        return paths.run_from_sources(prepared, g.numbered, "farness")

    def means(sums: DataFrame) -> DataFrame:
        each = F.col("total") / (F.col("n") - 1)
        # No two nodes are farther apart than twice the way from any node to its farthest.
        return sums.groupBy("graph_id", "n", "k").agg(F.avg(each).alias("mean"), F.avg(each * each).alias("squares"), (2 * F.min("farthest")).alias("spread"))

    def settled(sums: DataFrame) -> DataFrame:
        off = _error(F.col("mean"), F.col("squares"), F.col("k"), F.col("spread"), F.lit(1))
        return means(sums).withColumn("off", off).where(F.col("off") <= error * (F.col("mean") - F.col("off")))

    found = means(_in_batches(whole, first, search, settled))
    return graphs.join(found, "graph_id", "left").select("graph_id", F.col("components").cast("bigint"), travel_time(F.col("mean")).alias("average_path_length"))


def approx_betweenness(spark: SparkSession, folder: str, error: float = 0.05, least: float = 0.001, first: int = 20_000) -> DataFrame:
    """Node betweenness, off by at most ``error`` times the exact value or by ``least``, whichever is more.

    Searches start from a sample of the nodes that grows until this surely
    holds for every node of the graph; graphs up to ``first`` nodes are exact.
    """
    g = StoredGraphs(spark, folder)

    def search(nodes: DataFrame) -> DataFrame:
        prepared = nodes.withColumn("is_target", F.lit(True)).withColumn("weight", F.lit(1).cast("long"))
        return paths.run_from_sources(prepared, g.numbered, "between")

    def settled(sums: DataFrame) -> DataFrame:
        sums, others = sums.where("n > 2"), F.col("n") - 2
        mean, squares = F.col("value") / (F.col("k") * others), F.col("squares") / (F.col("k") * others * others)
        off = _error(mean, squares, F.col("k"), F.lit(1), F.col("n"))
        near = (F.col("n") > 2) & (F.col("k") > 0) & (off <= F.greatest(error * (mean - off), F.lit(least)))
        # A node on no route so far has the error of a mean of zero.
        none = 3 * F.log(F.lit(3 / RISK) * F.col("n")) / F.col("k") <= least
        return sums.groupBy("graph_id", "n", "k").agg(F.bool_and(F.coalesce(near, F.lit(True))).alias("near")).where(F.col("near") & none)

    found = _in_batches(g.labelled, first, search, settled).where("node is not null and n > 2")
    value = F.col("value") * F.col("n") / F.col("k") / ((F.col("n") - 1) * (F.col("n") - 2))
    return g.nodes.join(found.select("graph_id", F.col("node").alias("node_id"), value.alias("value")), ["graph_id", "node_id"], "left").select(
        "graph_id", "x", "y", F.coalesce("value", F.lit(0.0)).alias("value"))
