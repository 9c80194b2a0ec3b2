"""Connected components of many graphs at once, fully distributed.

The alternating large-star / small-star rounds of Kiveris et al. (2014)
contract every component to a star around its least node id.  Each round is
a pair of shuffles over the edge list only, so no graph ever has to fit in
one task; lineage is cut by a reliable checkpoint every round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorgraph.session import cut, task_partitions

# Graphs with at most this many edges are labelled inside one task.
MAX_TASK_EDGES = 5_000_000
BUNDLE_EDGES = 100_000

_LABELS = T.StructType([T.StructField("graph_id", T.LongType()), T.StructField("node_id", T.LongType()),
                        T.StructField("component", T.LongType())])


def _union_find_task(pdf):
    """Least-id labels of the edge lists of some graphs by union-find with path halving."""
    graph = np.tile(pdf["graph_id"].to_numpy(np.int64), 2)
    ends = np.concatenate([pdf["u"].to_numpy(np.int64), pdf["v"].to_numpy(np.int64)])
    order = np.lexsort((ends, graph))
    graph, ids = graph[order], ends[order]
    new = np.r_[True, (graph[1:] != graph[:-1]) | (ids[1:] != ids[:-1])]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    graph, ids = graph[new], ids[new]
    parent = list(range(len(ids)))
    for a, b in zip(*place.reshape(2, -1).tolist()):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        while parent[b] != b:
            parent[b] = parent[parent[b]]
            b = parent[b]
        if a != b:
            # Keep the smaller index as root: ids are sorted, so roots are least ids.
            if a < b:
                parent[b] = a
            else:
                parent[a] = b
    roots = np.empty(len(ids), dtype=np.int64)
    for i in range(len(ids)):
        r = i
        while parent[r] != r:
            r = parent[r]
        roots[i] = r
    return pd.DataFrame({"graph_id": graph, "node_id": ids, "component": ids[roots]})


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select("graph_id", F.col("v").alias("u"), F.col("u").alias("v")))
    least_nbr = both.groupBy("graph_id", "u").agg(F.min("v").alias("m"))
    least_nbr = least_nbr.withColumn("m", F.least("u", "m"))
    return (both.join(least_nbr, ["graph_id", "u"]).where(F.col("v") > F.col("u"))
            .select("graph_id", F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    oriented = pairs.select("graph_id", F.greatest("u", "v").alias("u"),
                            F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    least_nbr = oriented.groupBy("graph_id", "u").agg(F.min("v").alias("m"))
    moved = (oriented.join(least_nbr, ["graph_id", "u"])
             .select("graph_id", F.col("v").alias("u"), F.col("m").alias("v"))
             .where(F.col("u") != F.col("v")))
    return moved.unionByName(least_nbr.select("graph_id", "u", F.col("m").alias("v"))).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("graph_id", "u", "v") % 1000000007).alias("h")).first()
    return (row["n"], row["h"])


def component_labels(nodes: DataFrame, edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES) -> DataFrame:
    """Label each node with the least ``node_id`` of its connected component.

    Graphs whose edge count is within ``max_task_edges`` are labelled by
    union-find, many graphs to a task; larger graphs go through the
    distributed star rounds, so no oversize graph is ever held by one task.
    """
    pairs = (edges.where(F.col("src") != F.col("dst"))
             .select("graph_id", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")))
    sizes = pairs.groupBy("graph_id").agg(F.count(F.lit(1)).alias("m"))
    fits = F.col("m") <= max_task_edges
    large = sizes.where(~fits).select("graph_id")
    count, any_large = sizes.agg(F.sum(F.when(fits, F.col("m"))), F.coalesce(F.bool_or(~fits), F.lit(False))).first()
    # Small graphs share a call, since each call has a cost of its own.
    parts = task_partitions(edges.sparkSession)
    bundle = F.pmod(F.xxhash64("graph_id"), F.lit(max(parts, (count or 0) // BUNDLE_EDGES)))
    local = pairs.join(large, "graph_id", "left_anti") if any_large else pairs
    labels = (local.withColumn("bundle", bundle).repartition(parts, "bundle")
              .groupBy("bundle").applyInPandas(_union_find_task, _LABELS))
    if any_large:
        big_nodes = nodes.join(large, "graph_id", "left_semi")
        big_edges = edges.join(large, "graph_id", "left_semi")
        labels = labels.unionByName(star_labels(big_nodes, big_edges).where(F.col("component") != F.col("node_id")))
    return (nodes.select("graph_id", "node_id")
            .join(labels, ["graph_id", "node_id"], "left")
            .withColumn("component", F.coalesce("component", "node_id")))


def star_labels(nodes: DataFrame, edges: DataFrame, max_rounds: int = 500) -> DataFrame:
    """Label each node with the least ``node_id`` of its connected component.

    ``nodes`` has ``graph_id, node_id``; ``edges`` has ``graph_id, src, dst``
    (node ids, undirected).  Returns ``graph_id, node_id, component``.  A
    node without edges is its own component.  Raises ``RuntimeError`` if the
    rounds do not converge within ``max_rounds``; no partial labels are
    returned.
    """
    pairs = (edges.where(F.col("src") != F.col("dst"))
             .select("graph_id", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
             .distinct())
    pairs = cut(pairs)
    previous = _fingerprint(pairs)
    for _ in range(max_rounds):
        pairs = cut(_small_star(_large_star(pairs)))
        current = _fingerprint(pairs)
        if current == previous:
            break
        previous = current
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # At the fixpoint every pair (u, v) points a node u at its component's least node v.
    labels = pairs.groupBy("graph_id", "u").agg(F.min("v").alias("component"))
    return (nodes.select("graph_id", "node_id")
            .join(labels.withColumnRenamed("u", "node_id"), ["graph_id", "node_id"], "left")
            .withColumn("component", F.coalesce("component", "node_id")))


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` plus ``component`` and the component's node count ``size``."""
    labels = component_labels(nodes, edges)
    sized = labels.groupBy("graph_id", "component").agg(F.count(F.lit(1)).alias("size"))
    return (nodes.join(labels, ["graph_id", "node_id"])
            .join(sized, ["graph_id", "component"]))


def main_components(labelled: DataFrame) -> DataFrame:
    """Per graph, the component with the most nodes; ties to the least label.

    The label is the component's least node id, i.e. its least (x, y), so
    the tie rule is the least (x, y).  Returns ``graph_id, component``.
    """
    sizes = labelled.select("graph_id", "component", "size").distinct()
    return sizes.groupBy("graph_id").agg(
        F.min_by("component", F.struct(-F.col("size"), F.col("component"))).alias("component"))
