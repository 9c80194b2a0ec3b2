"""Facility siting: per graph, the node with the least summed walking time.

Totals are sums of exact integer lengths (optionally weighted by integer
headcounts) and are converted to seconds only at the end, so true ties stay
ties.  Picking a winner is a hash aggregate with ``min_by``; ranking the
best ``n`` is a window whose group limit Spark pushes below the sort.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorgraph import config
from floorgraph.functions.calibration import travel_time
from floorgraph.functions.median import least_total
from floorgraph.functions.shortest import adjacency
from floorgraph.operators.paths import MAX_TASK_ARCS, run_from_sources
from floorgraph.session import cut, task_partitions

VARIANTS = ("room_to_room", "all_to_room", "all_to_all")


def node_totals(nodes: DataFrame, arcs: DataFrame, sources: str = "all", weight_col: str | None = None,
                targets_rooms: bool = False) -> DataFrame:
    """Per node: ``total_length`` (sum over reaching sources) and ``reached``.

    ``nodes`` needs ``graph_id, node_id, x, y, is_room, component``.  Nodes
    no source reaches get 0 and 0.
    """
    prepared = nodes.withColumn("is_source", F.col("is_room") if sources == "rooms" else F.lit(True))
    prepared = prepared.withColumn("is_target", F.col("is_room") if targets_rooms else F.lit(True))
    prepared = prepared.withColumn("weight", F.col(weight_col) if weight_col else F.lit(1).cast("long"))
    sums = run_from_sources(prepared, arcs, "sums", targets_all=not targets_rooms)
    out = nodes.join(sums.withColumnRenamed("node", "node_id"), ["graph_id", "node_id"], "left")
    return (out.withColumn("total_length", F.coalesce("total", F.lit(0)).cast("bigint"))
            .withColumn("reached", F.coalesce("reached", F.lit(0)).cast("bigint")).drop("total"))


def candidates(totals: DataFrame, variant: str, pace: config.Pace = config.USUAL_PACE) -> DataFrame:
    """Filter totals to the candidates of a siting variant."""
    if variant == "all_to_all":
        # total > 1 second, tested exactly on the integer length sum.
        return totals.where(F.col("total_length") * F.lit(pace.seconds) > F.lit(pace.units))
    return totals.where(F.col("is_room") & (F.col("total_length") != 0))


def quickest_nodes(nodes: DataFrame, arcs: DataFrame, variant: str, pace: config.Pace = config.USUAL_PACE,
                   max_task_arcs: int = MAX_TASK_ARCS) -> DataFrame:
    """The best candidate of every connected component, found without searching from all nodes.

    ``nodes`` and ``arcs`` as in ``node_totals``; the result has the columns of
    ``nodes`` with ``total_length``, ``reached`` and ``searches``, the number of
    searches that it took.  Components with more than ``max_task_arcs`` arcs
    are summed from all nodes by all tasks.
    """
    above = pace.units // pace.seconds if variant == "all_to_all" else 0
    is_source = F.col("is_room") if variant == "room_to_room" else F.lit(True)
    is_target = F.lit(True) if variant == "all_to_all" else F.col("is_room")
    keys = ["graph_id", "component"]
    marked = nodes.select(*keys, "node_id", is_source.alias("is_source"), is_target.alias("is_target"))
    links = arcs.where("src != dst").join(nodes.select("graph_id", F.col("node_id").alias("src"), "component"), ["graph_id", "src"])
    large = cut(links.groupBy(*keys).count().where(F.col("count") > max_task_arcs).select(*keys))

    def search(key: tuple, nodes: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("node_id")
        ids = nodes["node_id"].to_numpy()
        sources, targets = (np.flatnonzero(nodes[c].to_numpy(bool)) for c in ("is_source", "is_target"))
        found = None
        if len(sources) and len(targets) and len(links):
            ends = (np.searchsorted(ids, links[c].to_numpy()) for c in ("src", "dst"))
            found = least_total(adjacency(len(ids), *ends, links["length"].to_numpy()), sources, targets, above)
        rows = [] if found is None else [(int(key[0]), int(ids[found[0]]), found[1], len(sources), found[2])]
        return pd.DataFrame(rows, columns=["graph_id", "node_id", "total_length", "reached", "searches"])

    parts = task_partitions(nodes.sparkSession)
    # Fresh columns: both sides come from ``nodes``.
    left, right = (df.select([F.col(c).alias(c) for c in df.columns]).repartition(parts, *keys) for df in (
        marked.join(large, keys, "left_anti"), links.select(*keys, "src", "dst", "length")))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "graph_id long, node_id long, total_length long, reached long, searches long")
    best = nodes.join(found, ["graph_id", "node_id"])
    if large.take(1):
        rest = nodes.join(large, keys, "left_semi")
        totals = node_totals(rest, arcs, "rooms" if variant == "room_to_room" else "all", targets_rooms=variant != "all_to_all")
        best = best.unionByName(candidates(totals, variant, pace).withColumn("searches", F.lit(None).cast("long")))
    return best


def best_site(cands: DataFrame, extra: tuple = ()) -> DataFrame:
    """The least ``total_length`` per graph, ties to the least (x, y)."""
    keep = F.struct("x", "y", "total_length", "reached", *extra)
    order = F.struct("total_length", "x", "y")
    best = cands.groupBy("graph_id").agg(F.min_by(keep, order).alias("best"))
    return best.select("graph_id", "best.*")


def ranked_sites(cands: DataFrame, n: int) -> DataFrame:
    """Rank candidates per graph by (total_length, x, y); keep ranks up to ``n``."""
    w = Window.partitionBy("graph_id").orderBy("total_length", "x", "y")
    return cands.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= n)


def with_seconds(df: DataFrame, pace: config.Pace = config.USUAL_PACE) -> DataFrame:
    """Add ``total`` in seconds to summed lengths."""
    return df.withColumn("total", travel_time(F.col("total_length"), *pace))
