"""Stored walking graphs: node and edge tables keyed by coordinates.

A stored graph is a room point file and a link line file per storey.  Nodes
are the distinct exact coordinates of room points and of link ends; a link
joins its first and last point, ignoring inner points and direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorgraph.functions.calibration import travel_time


def link_ends(links: DataFrame) -> DataFrame:
    """First and last point of every stored link, plus its stored length."""
    first = F.element_at("geom", 1)
    last = F.element_at("geom", -1)
    return links.where(F.size("geom") > 0).select(
        "graph_id",
        first["x"].alias("ax"), first["y"].alias("ay"),
        last["x"].alias("bx"), last["y"].alias("by"),
        F.col("st_length").alias("length"),
    )


def graph_nodes(rooms: DataFrame, links: DataFrame) -> DataFrame:
    """One row per (graph_id, x, y): ``node_id`` (1-based in (x, y) order) and ``is_room``."""
    ends = link_ends(links)
    points = (
        rooms.select("graph_id", F.col("geom.x").alias("x"), F.col("geom.y").alias("y"),
                     F.lit(True).alias("is_room"))
        .unionByName(ends.select("graph_id", F.col("ax").alias("x"), F.col("ay").alias("y"),
                                 F.lit(False).alias("is_room")))
        .unionByName(ends.select("graph_id", F.col("bx").alias("x"), F.col("by").alias("y"),
                                 F.lit(False).alias("is_room")))
    )
    nodes = points.groupBy("graph_id", "x", "y").agg(F.bool_or("is_room").alias("is_room"))
    order = Window.partitionBy("graph_id").orderBy("x", "y")
    return nodes.withColumn("node_id", F.row_number().over(order).cast("bigint")).select(
        "graph_id", "x", "y", "node_id", "is_room")


def graph_edges(links: DataFrame) -> DataFrame:
    """Undirected edges: one row per graph and unordered pair of link ends.

    ``(x1, y1) <= (x2, y2)``; ``length`` is the least stored length among the
    collapsed links, ``copies`` how many links were collapsed.
    """
    ends = link_ends(links)
    a = F.struct(F.col("ax").alias("x"), F.col("ay").alias("y"))
    b = F.struct(F.col("bx").alias("x"), F.col("by").alias("y"))
    lo, hi = F.least(a, b), F.greatest(a, b)
    return (
        ends.select("graph_id", lo["x"].alias("x1"), lo["y"].alias("y1"),
                    hi["x"].alias("x2"), hi["y"].alias("y2"), "length")
        .groupBy("graph_id", "x1", "y1", "x2", "y2")
        .agg(F.min("length").alias("length"), F.count(F.lit(1)).alias("copies"))
        .withColumn("time", travel_time(F.col("length")))
        .select("graph_id", "x1", "y1", "x2", "y2", "length", "time", "copies")
    )


def numbered_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with node ids: ``graph_id, src, dst, length`` where ``src <= dst``."""
    n1 = nodes.select("graph_id", F.col("x").alias("x1"), F.col("y").alias("y1"),
                      F.col("node_id").alias("src"))
    n2 = nodes.select("graph_id", F.col("x").alias("x2"), F.col("y").alias("y2"),
                      F.col("node_id").alias("dst"))
    return (edges.join(n1, ["graph_id", "x1", "y1"]).join(n2, ["graph_id", "x2", "y2"])
            .select("graph_id", "src", "dst", "length"))


def directed_arcs(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """One arc per stored link from its first to its last point; parallel arcs keep the least length."""
    ends = link_ends(links)
    n1 = nodes.select("graph_id", F.col("x").alias("ax"), F.col("y").alias("ay"),
                      F.col("node_id").alias("src"))
    n2 = nodes.select("graph_id", F.col("x").alias("bx"), F.col("y").alias("by"),
                      F.col("node_id").alias("dst"))
    return (ends.join(n1, ["graph_id", "ax", "ay"]).join(n2, ["graph_id", "bx", "by"])
            .groupBy("graph_id", "src", "dst").agg(F.min("length").alias("length")))


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Degree of every node (a self-loop adds 2; isolated nodes have 0).

    ``edges`` carries node ids ``src`` and ``dst``.
    """
    ends = edges.select("graph_id", F.explode(F.array("src", "dst")).alias("node_id"))
    counts = ends.groupBy("graph_id", "node_id").agg(F.count(F.lit(1)).alias("degree"))
    return (nodes.join(counts, ["graph_id", "node_id"], "left")
            .withColumn("degree", F.coalesce("degree", F.lit(0)).cast("bigint")))
