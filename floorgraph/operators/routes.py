"""Shares of shortest routes in components too large for one task, after Brandes (2001).

Distances come from ``paths``.  A step leads from a node to one farther from the
source that a shortest route may visit next, so routes are counted by joins:
in each round those with one step more, outward from the source, and then back
from their ends.  Links of length zero don't bring a route farther; all ways
over such links alone are listed beforehand and go with the step that follows.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorgraph.functions.shortest import adjacency, level_routes
from floorgraph.operators.components import component_labels
from floorgraph.session import cut

PAIR = ["graph_id", "source"]


def _level_ways(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Ways over links of length zero, none included: ``graph_id, start, last, through``.

    ``through`` has all nodes but the last.  Every task lists the ways among one
    group of nodes that such links join.  Their number grows steeply
    with the group's size: four by four nodes in a grid have 28,512.
    """
    alone = nodes.select("graph_id", F.col("node_id").alias("start"), F.col("node_id").alias("last"), F.array().cast("array<bigint>").alias("through"))
    level = arcs.where("length = 0 and src != dst").select("graph_id", "src", "dst").distinct()
    joined = nodes.select("graph_id", "node_id").join(level.select("graph_id", F.explode(F.array("src", "dst")).alias("node_id")).distinct(), ["graph_id", "node_id"])
    groups = component_labels(joined, level).select("graph_id", F.col("node_id").alias("src"), F.col("component").alias("group"))

    def listed(key: tuple, links: pd.DataFrame) -> pd.DataFrame:
        ids = sorted({*links["src"], *links["dst"]})
        place = {v: i for i, v in enumerate(ids)}
        adj = adjacency(len(ids), links["src"].map(place), links["dst"].map(place), links["src"] * 0)
        ways = [[ids[v] for v in way] for ways in level_routes(adj).values() for way in ways if len(way) > 1]
        return pd.DataFrame({"graph_id": [int(key[0])] * len(ways), "start": [w[0] for w in ways], "last": [w[-1] for w in ways],
                             "through": [w[:-1] for w in ways]})

    ways = level.join(groups, ["graph_id", "src"]).groupBy("graph_id", "group").applyInPandas(listed, "graph_id long, start long, last long, through array<bigint>")
    return alone.unionByName(ways)


def _series(first: DataFrame, steps: DataFrame, at: str, to: str) -> DataFrame:
    """Sum of ``amount`` by pair and ``node`` over all numbers of steps from ``at`` to ``to``."""
    found = [first]
    while found[-1].take(1):
        moved = found[-1].withColumnRenamed("node", at).join(steps, [*PAIR, at])
        found.append(cut(moved.groupBy(*PAIR, F.col(to).alias("node")).agg(F.sum(F.col("amount") * F.col("ways")).alias("amount"))))
    return cut(reduce(DataFrame.unionByName, found).groupBy(*PAIR, "node").agg(F.sum("amount").alias("amount")))


def spread_route_shares(nodes: DataFrame, arcs: DataFrame, distances: DataFrame) -> DataFrame:
    """``graph_id, node, value, squares``: shares of shortest routes through each node, and their squares, summed over sources.

    ``nodes`` has ``graph_id, node_id``; ``arcs`` undirected ``graph_id, src, dst,
    length``; ``distances`` ``graph_id, source, node, length`` of all pairs.
    """
    distances = cut(distances.select(*PAIR, "node", "length"))
    both = arcs.where("length > 0 and src != dst").select("graph_id", "src", "dst", "length")
    both = both.unionByName(both.select("graph_id", F.col("dst").alias("src"), F.col("src").alias("dst"), "length"))
    links = both.groupBy("graph_id", F.col("src").alias("last"), F.col("dst").alias("next")).agg(F.min("length").alias("more"))
    reached = distances.select(*PAIR, F.col("node").alias("next"), F.col("length").alias("beyond"))
    single = cut(distances.withColumnRenamed("node", "last").join(links, ["graph_id", "last"]).join(reached, [*PAIR, "next"])
                 .where("length + more = beyond").select(*PAIR, "last", "next"))
    ways = cut(_level_ways(nodes, arcs))
    counted = ways.groupBy("graph_id", "start", "last").agg(F.count("*").cast("double").alias("ways"))
    steps = cut(single.join(counted, ["graph_id", "last"]).groupBy(*PAIR, "start", "next").agg(F.sum("ways").alias("ways")))

    begin = distances.where("source = node").select(*PAIR, "node", F.lit(1.0).alias("amount"))
    arriving = _series(begin, steps, "start", "next").withColumnsRenamed({"node": "start", "amount": "arriving"})
    ends = arriving.join(counted, ["graph_id", "start"])
    ending = ends.groupBy(*PAIR, "last").agg(F.sum(F.col("arriving") * F.col("ways")).alias("routes"))
    here = cut(ending.select(*PAIR, "last", F.when(F.col("last") == F.col("source"), 0.0).otherwise(1 / F.col("routes")).alias("here")))
    own = ends.join(here, [*PAIR, "last"]).groupBy(*PAIR, F.col("start").alias("node")).agg(F.sum(F.col("ways") * F.col("here")).alias("amount"))
    entering = _series(cut(own), steps, "next", "start").withColumnsRenamed({"node": "next", "amount": "entering"})
    beyond = single.join(entering, [*PAIR, "next"]).groupBy(*PAIR, "last").agg(F.sum("entering").alias("beyond"))

    routes = (arriving.join(ways, ["graph_id", "start"]).join(here, [*PAIR, "last"]).join(beyond, [*PAIR, "last"], "left")
              .withColumn("beyond", F.coalesce("beyond", F.lit(0.0))))
    last = routes.select(*PAIR, F.col("last").alias("node"), (F.col("arriving") * F.col("beyond")).alias("share"))
    passed = routes.select(*PAIR, F.explode("through").alias("node"), (F.col("arriving") * (F.col("here") + F.col("beyond"))).alias("share"))
    shares = last.unionByName(passed).where("node != source").groupBy(*PAIR, "node").agg(F.sum("share").alias("share"))
    return shares.groupBy("graph_id", "node").agg(F.sum("share").alias("value"), F.sum(F.col("share") * F.col("share")).alias("squares"))
