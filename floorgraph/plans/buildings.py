"""Jobs over whole buildings: storeys joined by their stairs and lifts.

They read ``shaft_stops`` (one row per stop of a staircase or lift) beside the
stored walking graphs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorgraph import config
from floorgraph.functions.bottlenecks import people_by_link
from floorgraph.functions.calibration import travel_time
from floorgraph.operators import components as comp_ops
from floorgraph.operators import paths, siting
from floorgraph.plans.stored_graphs import StoredGraphs, with_occupants
from floorgraph.session import cut, task_partitions, work_path
from floorgraph.sources.tables import table
from floorgraph.sources.versions import current, publish


def attached_stops(stops: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each shaft's stop on a storey with the nearest node there that is no room.

    ``shaft_id, graph_id, stop_id, kind, run, node_id, x, y``.  Stops without a
    finite position, a run or such a node are left out; of repeated stops the
    one with the least id stays.
    """
    def finite(v):
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))

    usable = stops.where(F.col("run").isNotNull() & F.col("geom").isNotNull() & finite(F.col("geom.x")) & finite(F.col("geom.y")))
    near = usable.join(nodes.where(~F.col("is_room")).select("graph_id", "node_id", "x", "y"), "graph_id")
    dx, dy = F.col("x") - F.col("geom.x"), F.col("y") - F.col("geom.y")
    at = near.groupBy("shaft_id", "graph_id", "stop_id", "kind", "run").agg(
        F.min(F.struct((dx * dx + dy * dy).alias("far"), "x", "y", "node_id")).alias("at"))
    kept = at.groupBy("shaft_id", "graph_id").agg(F.min_by(F.struct("stop_id", "kind", "run", "at"), "stop_id").alias("stop"))
    return kept.select("shaft_id", "graph_id", "stop.stop_id", "stop.kind", "stop.run", "stop.at.node_id", "stop.at.x", "stop.at.y")


class Buildings:
    """Storeys, the links between them, and the building each storey belongs to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.graphs = StoredGraphs(spark, folder)
        self.stops = cut(attached_stops(table(spark, folder, "shaft_stops"), self.graphs.nodes))
        place = F.struct("graph_id", "node_id", "x", "y", "run")
        after = F.lead(place).over(Window.partitionBy("shaft_id").orderBy("run", "graph_id"))
        links = self.stops.select("shaft_id", place.alias("a"), after.alias("b")).where(F.col("b").isNotNull())
        one = F.lit(0).cast("long").alias("graph_id")  # all storeys as the nodes of one graph
        storeys = self.graphs.nodes.select("graph_id").distinct()
        joined = comp_ops.star_labels(
            storeys.select(one, F.col("graph_id").alias("node_id")),
            links.select(one, F.col("a.graph_id").alias("src"), F.col("b.graph_id").alias("dst")))
        self.storeys = cut(joined.select(F.col("node_id").alias("graph_id"), F.col("component").alias("building_id")))
        self.links = cut(links.join(self.storeys, F.col("a.graph_id") == F.col("graph_id")).select(
            "building_id", "shaft_id", "a", "b", (F.col("b.run") - F.col("a.run")).alias("length")))

    def joined(self) -> tuple[DataFrame, DataFrame]:
        """Nodes and edges keyed by building; nodes are numbered anew in order of storey, x and y."""
        order = Window.partitionBy("building_id").orderBy("storey", "x", "y")
        nodes = cut(self.graphs.nodes.join(self.storeys, "graph_id").select(
            "building_id", F.col("graph_id").alias("storey"), "node_id", "x", "y", "is_room").withColumn("number", F.row_number().over(order).cast("long")))
        ends = self.graphs.numbered.join(self.storeys, "graph_id").select(
            "building_id", F.col("graph_id").alias("g1"), F.col("src").alias("n1"), F.col("graph_id").alias("g2"), F.col("dst").alias("n2"), "length")
        ends = ends.union(self.links.select("building_id", "a.graph_id", "a.node_id", "b.graph_id", "b.node_id", "length"))
        one, two = (nodes.select("building_id", F.col("storey").alias(f"g{i}"), F.col("node_id").alias(f"n{i}"), F.col("number").alias(name))
                    for i, name in ((1, "src"), (2, "dst")))
        edges = ends.join(one, ["building_id", "g1", "n1"]).join(two, ["building_id", "g2", "n2"])
        return (nodes.select(F.col("building_id").alias("graph_id"), F.col("number").alias("node_id"), "storey", "x", "y", "is_room"),
                edges.select(F.col("building_id").alias("graph_id"), "src", "dst", "length"))


def storey_connectors(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Links between storeys through stairs and lifts, each with its building.

    Also writes the joined ``nodes`` and ``edges`` of every building.
    """
    b = Buildings(spark, folder)
    nodes, edges = b.joined()
    publish(spark, out_dir or work_path(spark, "buildings"), nodes=nodes, edges=edges)
    return b.links.select(
        "building_id", "shaft_id", F.col("a.graph_id").alias("graph1"), F.col("a.x").alias("x1"), F.col("a.y").alias("y1"),
        F.col("b.graph_id").alias("graph2"), F.col("b.x").alias("x2"), F.col("b.y").alias("y2"), F.col("length").cast("long"))


def building_site(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The room of each building that is quickest to reach from all its rooms, islands aside."""
    nodes, edges = Buildings(spark, folder).joined()
    labelled = comp_ops.with_components(nodes, cut(edges))
    main = cut(labelled.join(comp_ops.main_components(labelled), ["graph_id", "component"], "left_semi"))
    kept = edges.join(main.select("graph_id", F.col("node_id").alias("src")), ["graph_id", "src"], "left_semi")
    rooms = main.where("is_room").groupBy("graph_id").agg(F.count("*").alias("rooms"), F.count_distinct("storey").alias("storeys"))
    totals = siting.quickest_nodes(main, kept, "room_to_room")
    best = totals.groupBy("graph_id").agg(F.min_by(F.struct("storey", "x", "y", "total_length"), F.struct("total_length", "node_id")).alias("best"))
    sites = best.join(rooms, "graph_id").select(
        F.col("graph_id").alias("building_id"), F.col("best.storey").alias("graph_id"), "best.x", "best.y",
        travel_time(F.col("best.total_length")).alias("total"), "rooms", "storeys")
    path = out_dir or work_path(spark, "building-sites")
    publish(spark, path, table=sites)
    return current(spark, path)


def nearest_stairs(spark: SparkSession, folder: str, cutoff: float = 60.0) -> DataFrame:
    """Every room with the nearest stairs on its storey, if they are within ``cutoff`` seconds."""
    g = StoredGraphs(spark, folder)
    stairs = cut(attached_stops(table(spark, folder, "shaft_stops"), g.nodes).where("kind = 'stairs'").select("graph_id", "node_id", "shaft_id"))
    sources = stairs.select("graph_id", "node_id", F.lit(True).alias("is_source")).distinct()
    marked = g.labelled.join(sources, ["graph_id", "node_id"], "left").withColumn("is_source", F.coalesce("is_source", F.lit(False))).withColumn(
        "is_target", F.col("is_room")).withColumn("weight", F.lit(1).cast("long"))
    pairs = paths.run_from_sources(marked, g.numbered, "pairs", targets_all=False)
    near = pairs.join(stairs.withColumnRenamed("node_id", "source"), ["graph_id", "source"]).groupBy(
        "graph_id", F.col("node").alias("node_id")).agg(F.min(F.struct("length", "shaft_id")).alias("near")).where(
        config.CALIBRATION_SECONDS * F.col("near.length") <= config.CALIBRATION_UNITS * F.lit(cutoff))
    return g.nodes.where("is_room").join(near, ["graph_id", "node_id"], "left").select(
        "graph_id", "x", "y", "near.shaft_id", travel_time(F.col("near.length")).alias("time"))


def evacuation_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Per storey, the corridor links that people must pass on their way to the nearest stairs, the busiest first.

    A corridor link touches neither a room nor a node next to one.  ``evacuees``
    are all people of the storey who can reach stairs.  Each connected part of
    a storey is searched by one task.
    """
    g = StoredGraphs(spark, folder)
    stairs = attached_stops(table(spark, folder, "shaft_stops"), g.nodes).where("kind = 'stairs'")
    exits = stairs.select("graph_id", "node_id", F.lit(True).alias("is_exit")).distinct()
    keys = ["graph_id", "component"]
    nodes = cut(with_occupants(g).join(exits, ["graph_id", "node_id"], "left").select(
        *keys, "node_id", "is_room", "occupants", F.coalesce("is_exit", F.lit(False)).alias("is_exit")))
    links = g.numbered.where("src != dst").select("graph_id", "src", "dst", "length").join(
        g.labelled.select("graph_id", F.col("node_id").alias("src"), "component"), ["graph_id", "src"])

    def search(key: tuple, nodes: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        place = {v: i for i, v in enumerate(nodes["node_id"].tolist())}
        ends = [(place[a], place[b], w) for a, b, w in zip(links["src"].tolist(), links["dst"].tolist(), links["length"].tolist(), strict=True)]
        people = dict(enumerate(nodes["occupants"].tolist()))
        passing, evacuees = people_by_link(len(nodes), ends, np.flatnonzero(nodes["is_exit"]).tolist(), people)
        rows = [(int(key[0]), a, b, n, 0) for a, b, n in zip(links["src"].tolist(), links["dst"].tolist(), passing, strict=True) if n]
        return pd.DataFrame([*rows, (int(key[0]), -1, -1, 0, evacuees)], columns=["graph_id", "src", "dst", "people", "evacuees"])

    parts = task_partitions(spark)
    left, right = (df.select([F.col(c).alias(c) for c in df.columns]).repartition(parts, *keys) for df in (nodes, links))
    found = cut(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "graph_id long, src long, dst long, people long, evacuees long"))
    evacuees = found.groupBy("graph_id").agg(F.sum("evacuees").alias("evacuees"))
    rooms = nodes.where("is_room").select("graph_id", "node_id")
    ends = g.numbered.select("graph_id", F.col("src").alias("node_id"), F.col("dst").alias("to")).union(g.numbered.select("graph_id", "dst", "src"))
    near_rooms = cut(ends.join(rooms, ["graph_id", "node_id"]).select("graph_id", F.col("to").alias("node_id")).union(rooms).distinct())
    busy = found.where("people > 0").drop("evacuees")
    for end, x, y in (("src", "x1", "y1"), ("dst", "x2", "y2")):
        busy = busy.join(near_rooms.withColumnRenamed("node_id", end), ["graph_id", end], "left_anti").join(
            g.nodes.select("graph_id", F.col("node_id").alias(end), F.col("x").alias(x), F.col("y").alias(y)), ["graph_id", end])
    order = Window.partitionBy("graph_id").orderBy(F.desc("people"), "x1", "y1", "x2", "y2")
    return busy.join(evacuees, "graph_id").select(
        "graph_id", F.row_number().over(order).cast("long").alias("rank"), "x1", "y1", "x2", "y2", "people", "evacuees")
