"""Network measures of many stored graphs at once.

Inputs are the node table (``graph_id, node_id, is_room, ...``) and the
numbered undirected edge table (``graph_id, src, dst, length``, ``src <=
dst``, self-loops possible).  Every result is keyed by ``graph_id`` (and
node or degree), computed with joins and aggregates; the cut vertices of a
component of bounded size are searched inside a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorgraph.functions.articulation import cut_vertex_splits
from floorgraph.functions.calibration import travel_time
from floorgraph.operators.blocks import block_splits
from floorgraph.operators.graph import degrees
from floorgraph.session import cut, task_partitions

MAX_COMPONENT_ARCS = 5_000_000


def counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``graph_id, nodes, rooms, edges, loops`` for every graph of ``nodes``."""
    n = nodes.groupBy("graph_id").agg(F.count(F.lit(1)).alias("nodes"),
                                      F.sum(F.col("is_room").cast("long")).alias("rooms"))
    m = edges.groupBy("graph_id").agg(F.count(F.lit(1)).alias("edges"),
                                      F.sum((F.col("src") == F.col("dst")).cast("long")).alias("loops"))
    return (n.join(m, "graph_id", "left")
            .select("graph_id", "nodes", "rooms",
                    F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
                    F.coalesce("loops", F.lit(0)).cast("bigint").alias("loops")))


def degree_and_density(c: DataFrame) -> DataFrame:
    """Add ``average_degree = 2m / n`` and ``density = 2m / (n(n-1))`` (0 when n <= 1)."""
    return (c.withColumn("average_degree", (F.lit(2.0) * F.col("edges")) / F.col("nodes"))
            .withColumn("density", F.when(F.col("nodes") <= 1, F.lit(0.0)).otherwise(
                (F.lit(2.0) * F.col("edges")) / (F.col("nodes") * (F.col("nodes") - 1)))))


def degree_centrality(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``degree / (n - 1)`` per node; NULL in a one-node graph."""
    deg = degrees(nodes, edges)
    n = nodes.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n"))
    return (deg.join(n, "graph_id")
            .withColumn("value", F.when(F.col("n") > 1, F.col("degree") / (F.col("n") - 1))))


def degree_connectivity(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Length-weighted average neighbour degree per (graph, degree).

    Ratio of sums over the nodes of each degree.  A self-loop's weight counts
    once above and twice below the line.  The linear time calibration
    cancels, so exact integer lengths are summed.
    """
    deg = degrees(nodes, edges).select("graph_id", "node_id", "degree")
    plain = edges.where(F.col("src") != F.col("dst"))
    arcs = plain.select("graph_id", F.col("src").alias("u"), F.col("dst").alias("v"), "length").unionByName(
        plain.select("graph_id", F.col("dst").alias("u"), F.col("src").alias("v"), "length"))
    du = deg.select("graph_id", F.col("node_id").alias("u"), F.col("degree").alias("ku"))
    dv = deg.select("graph_id", F.col("node_id").alias("v"), F.col("degree").alias("kv"))
    contrib = (arcs.join(du, ["graph_id", "u"]).join(dv, ["graph_id", "v"])
               .select("graph_id", F.col("ku").alias("degree"),
                       (F.col("length") * F.col("kv")).alias("num"), F.col("length").alias("den")))
    loops = (edges.where(F.col("src") == F.col("dst"))
             .join(du.withColumnRenamed("u", "src"), ["graph_id", "src"])
             .select("graph_id", F.col("ku").alias("degree"), (F.col("length") * F.col("ku")).alias("num"),
                     (F.col("length") * 2).alias("den")))
    sums = contrib.unionByName(loops).groupBy("graph_id", "degree").agg(
        F.sum("num").alias("num"), F.sum("den").alias("den"))
    present = deg.select("graph_id", "degree").distinct()
    return (present.join(sums, ["graph_id", "degree"], "left")
            .select("graph_id", F.col("degree").cast("bigint").alias("degree"),
                    F.when(F.coalesce("den", F.lit(0)) == 0, F.lit(0.0))
                    .otherwise(F.col("num").cast("double") / F.col("den")).alias("value")))


def clustering(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Weighted clustering coefficient (Onnela et al., 2005) of every node.

    Triangles are listed once each by a degree-ordered self-join: every edge
    points from its lower to its higher (degree, id) end, so a node's wedges
    stay within O(sqrt(m)).  Weights are travel times scaled by the graph's
    largest; self-loops are ignored.
    """
    plain = edges.where(F.col("src") != F.col("dst")).withColumn("w", travel_time(F.col("length")))
    deg = degrees(nodes, plain).select("graph_id", "node_id", "degree")
    wmax = plain.groupBy("graph_id").agg(F.max("w").alias("wmax"))
    ru = deg.select("graph_id", F.col("node_id").alias("src"), F.col("degree").alias("ds"))
    rv = deg.select("graph_id", F.col("node_id").alias("dst"), F.col("degree").alias("dd"))
    ranked = plain.join(ru, ["graph_id", "src"]).join(rv, ["graph_id", "dst"])
    rank_s = F.struct(F.col("ds").alias("k"), F.col("src").alias("id"))
    rank_d = F.struct(F.col("dd").alias("k"), F.col("dst").alias("id"))
    low_first = rank_s < rank_d
    oriented = ranked.select(
        "graph_id",
        F.when(low_first, F.col("src")).otherwise(F.col("dst")).alias("a"),
        F.when(low_first, F.col("dst")).otherwise(F.col("src")).alias("b"),
        F.when(low_first, rank_d).otherwise(rank_s).alias("rb"),
        "w")
    e1 = oriented.select("graph_id", "a", F.col("b").alias("v"), F.col("rb").alias("rv"), F.col("w").alias("w1"))
    e2 = oriented.select("graph_id", "a", F.col("b").alias("z"), F.col("rb").alias("rz"), F.col("w").alias("w2"))
    wedges = e1.join(e2, ["graph_id", "a"]).where(F.col("rv") < F.col("rz"))
    closing = oriented.select("graph_id", F.col("a").alias("v"), F.col("b").alias("z"), F.col("w").alias("w3"))
    tri = wedges.join(closing, ["graph_id", "v", "z"]).join(wmax, "graph_id")
    tri = tri.withColumn("c", F.when(F.col("wmax") > 0, F.cbrt(F.col("w1") * F.col("w2") * F.col("w3"))
                                     / F.col("wmax")).otherwise(F.lit(0.0)))
    per_node = (tri.select("graph_id", F.explode(F.array("a", "v", "z")).alias("node_id"), "c")
                .groupBy("graph_id", "node_id").agg(F.sum("c").alias("s")))
    return (deg.join(per_node, ["graph_id", "node_id"], "left")
            .withColumn("clustering", F.when(F.col("degree") < 2, F.lit(0.0)).otherwise(
                F.lit(2.0) * F.coalesce("s", F.lit(0.0)) / (F.col("degree") * (F.col("degree") - 1)))))


def average_clustering(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Mean weighted clustering over all nodes of each graph."""
    return clustering(nodes, edges).groupBy("graph_id").agg(F.avg("clustering").alias("average_clustering"))


_SPLITS = T.StructType([T.StructField("graph_id", T.LongType()), T.StructField("node_id", T.LongType()),
                        T.StructField("split", T.LongType())])


def _splits_task(key, pdf):
    graph_id = int(key[0])
    nodes = pdf["node_id"].to_numpy(np.int64)
    ids = np.unique(np.concatenate([nodes, pdf["dst"].dropna().to_numpy(np.int64)]))
    edges = pdf.dropna(subset=["dst"])
    src = np.searchsorted(ids, edges["node_id"].to_numpy(np.int64))
    dst = np.searchsorted(ids, edges["dst"].to_numpy(np.int64))
    adj = [[] for _ in range(len(ids))]
    for u, v in zip(src.tolist(), dst.tolist()):
        if u != v:
            adj[u].append(v)
            adj[v].append(u)
    found = cut_vertex_splits(len(ids), adj)
    keys = np.fromiter(found.keys(), dtype=np.int64, count=len(found))
    return pd.DataFrame({"graph_id": np.full(len(found), graph_id, dtype=np.int64),
                         "node_id": ids[keys] if len(found) else np.zeros(0, dtype=np.int64),
                         "split": np.fromiter(found.values(), dtype=np.int64, count=len(found))})


def cut_vertices(labelled: DataFrame, edges: DataFrame,
                 max_component_arcs: int = MAX_COMPONENT_ARCS) -> DataFrame:
    """``graph_id, node_id, split`` for every cut vertex.

    ``labelled`` carries ``component`` (see ``with_components``).  A component
    of at most ``max_component_arcs`` edges is searched by one task; larger
    ones are spread over all tasks (see ``blocks``).
    """
    comp = labelled.select("graph_id", "node_id", "component")
    plain = edges.where(F.col("src") != F.col("dst")).select(
        "graph_id", F.least("src", "dst").alias("node_id"), F.greatest("src", "dst").alias("dst")).distinct()
    e = plain.join(comp, ["graph_id", "node_id"])
    large = cut(e.groupBy("graph_id", "component").count().where(F.col("count") > max_component_arcs).select("graph_id", "component"))
    keys = ["graph_id", "component"]
    rows = e.join(large, keys, "left_anti").select(*keys, "node_id", F.col("dst").cast("long"))
    rows = rows.repartition(task_partitions(edges.sparkSession), *keys)
    found = rows.groupBy(*keys).applyInPandas(_splits_task, _SPLITS)
    if large.take(1):
        spread = e.join(large, keys, "left_semi").select("graph_id", F.col("node_id").alias("src"), "dst")
        found = found.unionByName(block_splits(comp.join(large, keys, "left_semi"), spread))
    return found
