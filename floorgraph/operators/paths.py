"""All-pairs walking distances and what is derived from them, per component.

Work is split into tasks keyed by ``(graph_id, component, batch)``: each task
holds one batch of sources plus the arcs of their connected component and
searches from all of them at once.  Batches are sized so that a task emits at
most ``pairs_per_task`` source-target pairs, and the summing modes fold the
pairs into per-node partial sums inside the task (a map-side combine), so
the shuffle carries O(nodes x batches) rows instead of O(nodes^2).  Sums over all
undirected paths are taken block by block (see ``functions.blocks``), which needs a
search only where a floor has loops.

Components with more arcs than ``max_task_arcs`` are not sent to one task:
their distances come from a distributed relaxation in buckets of distance
(joins and min-aggregates) instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorgraph import config
from floorgraph.functions.blocks import Blocks
from floorgraph.functions.shortest import UNREACHED, Distances, RouteShares, adjacency, dijkstra
from floorgraph.operators.routes import spread_route_shares
from floorgraph.session import cut, task_partitions, work_path

PAIRS_PER_TASK = 4_000_000
CELLS = 1_000_000  # nodes and arcs, times sources, that are searched at once
MAX_TASK_ARCS = 5_000_000
BUNDLE = 50_000  # nodes of small components that share a task
SOURCE_SHARE = 1_000  # a batch searched by blocks has at least this part of ``PAIRS_PER_TASK`` as sources
BUCKET_STEPS = 8  # width of a bucket of distances, in arcs of usual length

_PAIRS = T.StructType([
    T.StructField("graph_id", T.LongType()), T.StructField("source", T.LongType()),
    T.StructField("node", T.LongType()), T.StructField("length", T.LongType())])
_PLACES = T.StructType([
    T.StructField("graph_id", T.LongType()), T.StructField("sx", T.DoubleType()), T.StructField("sy", T.DoubleType()),
    T.StructField("tx", T.DoubleType()), T.StructField("ty", T.DoubleType()), T.StructField("length", T.LongType())])
_SUMS = T.StructType([
    T.StructField("graph_id", T.LongType()), T.StructField("node", T.LongType()),
    T.StructField("total", T.LongType()), T.StructField("reached", T.LongType())])
_WITHIN = T.StructType([
    T.StructField("graph_id", T.LongType()), T.StructField("node", T.LongType()),
    T.StructField("within", T.LongType())])
_BETWEEN = T.StructType([
    T.StructField("graph_id", T.LongType()), T.StructField("node", T.LongType()),
    T.StructField("value", T.DoubleType()), T.StructField("squares", T.DoubleType())])
_ROUTES = T.StructType([
    T.StructField("graph_id", T.LongType()), T.StructField("node", T.LongType()),
    T.StructField("value", T.DoubleType())])
_FARNESS = T.StructType([
    T.StructField("graph_id", T.LongType()), T.StructField("node", T.LongType()),
    T.StructField("total", T.LongType()), T.StructField("farthest", T.LongType())])


def _kernel(mode: str, directed: bool, cutoff: float | None, seconds: int, units: int):
    """Build the per-task function for ``cogroup(...).applyInArrow``."""

    def run(key, left, right):
        graph_id = key[0].as_py()
        left = {c: left[c].to_numpy() for c in left.column_names}
        right = {c: right[c].to_numpy() for c in ("src", "dst", "length")}
        ids = np.unique(np.concatenate([right["src"], right["dst"], left["node_id"]]))
        n = len(ids)
        src, dst, place = (np.searchsorted(ids, x) for x in (right["src"], right["dst"], left["node_id"]))
        adj = adjacency(n, src, dst, right["length"], directed=directed)
        is_source = left["role"] == "source"
        every, weights = place[is_source], left["weight"][is_source]
        is_target = None
        if not is_source.all():
            is_target = np.zeros(n, dtype=bool)
            is_target[place[~is_source]] = True
        if mode == "within":
            within = np.zeros(n, dtype=np.int64)
            for s in every.tolist():
                # one unit more than the cutoff allows; the exact test follows
                dist = dijkstra(adj, s, cutoff * units / seconds + 1)
                vs = np.fromiter(dist.keys(), dtype=np.int64, count=len(dist))
                ds = np.fromiter(dist.values(), dtype=np.int64, count=len(dist))
                within[vs[(ds * seconds) / units <= cutoff]] += 1
            keep = (within > 0) if is_target is None else is_target & (within > 0)
            return pa.table({"graph_id": np.full(int(keep.sum()), graph_id, dtype=np.int64),
                                 "node": ids[keep], "within": within[keep]})
        total, reached = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        distances = Distances(adj, len(every))
        shares = RouteShares(adj) if mode == "between" else None
        value, squares = np.zeros(n), np.zeros(n)
        out = []
        step = max(1, CELLS // (n + 2 * len(src)))
        for at in range(0, len(every), step):
            some = every[at:at + step]
            away = distances(some)
            if mode == "between":
                share = shares(some, away)
                value += share.sum(axis=0)
                squares += (share * share).sum(axis=0)
                continue
            met = away < UNREACHED
            if mode == "sums":
                total += np.where(met, away, 0) @ weights[at:at + step]
                reached += met.sum(axis=1)
            elif mode == "farness":
                known = np.where(met, away, 0)
                out.append((ids[some], known.sum(axis=0), known.max(axis=0)))
            else:
                source, node = np.nonzero(met.T if is_target is None else met.T & is_target)
                out.append((some[source], node, away[node, source]))
        if out:
            a, b, c = (np.concatenate(x) for x in zip(*out, strict=True))
        else:
            a = b = c = np.zeros(0, dtype=np.int64)
        if mode == "pairs":
            return pa.table({"graph_id": np.full(len(a), graph_id, dtype=np.int64), "source": ids[a], "node": ids[b], "length": c})
        if mode == "places":
            x, y = np.zeros(n), np.zeros(n)
            x[place], y[place] = left["x"], left["y"]
            return pa.table({"graph_id": np.full(len(a), graph_id, dtype=np.int64),
                                 "sx": x[a], "sy": y[a], "tx": x[b], "ty": y[b], "length": c})
        if mode == "farness":
            return pa.table({"graph_id": np.full(len(a), graph_id, dtype=np.int64), "node": a, "total": b, "farthest": c})
        keep = np.ones(n, dtype=bool) if is_target is None else is_target
        if mode == "sums":
            keep = keep & (reached > 0)
            return pa.table({"graph_id": np.full(int(keep.sum()), graph_id, dtype=np.int64),
                                 "node": ids[keep], "total": total[keep], "reached": reached[keep]})
        keep = keep & (value != 0)
        return pa.table({"graph_id": np.full(int(keep.sum()), graph_id, dtype=np.int64),
                             "node": ids[keep], "value": value[keep], "squares": squares[keep]})

    return run


def _block_kernel(mode: str):
    """The function of a task that sums by blocks; it may hold many components of many graphs."""

    def run(key, left, right):
        left, right = ({c: t[c].to_numpy() for c in t.column_names if c not in ("role", "component")} for t in (left, right))
        graphs = np.concatenate([left["graph_id"], right["graph_id"], right["graph_id"]])
        ids = np.concatenate([left["node_id"], right["src"], right["dst"]])
        order = np.lexsort((ids, graphs))
        graphs, ids = graphs[order], ids[order]
        new = np.r_[True, (graphs[1:] != graphs[:-1]) | (ids[1:] != ids[:-1])]
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.cumsum(new) - 1
        graphs, ids = graphs[new], ids[new]
        rows, src, dst = np.split(place, [len(left["node_id"]), len(left["node_id"]) + len(right["src"])])
        batch = key[2].as_py()
        blocks = Blocks(adjacency(len(ids), src, dst, right["length"]), ids % left["batches"][0] == batch, batch == 0, CELLS)
        sources = np.bincount(rows, left["is_source"], len(ids)).astype(np.int64)
        if mode == "routes":
            return pa.table({"graph_id": graphs, "node": ids, "value": blocks.route_shares(sources)})
        weight = np.zeros(len(ids), dtype=np.int64)
        np.add.at(weight, rows, left["weight"])
        reached = np.array(blocks.gathered(sources)[1], dtype=np.int64)
        keep = (np.bincount(rows, left["is_target"], len(ids)) > 0) & (reached > 0)
        return pa.table({"graph_id": graphs[keep], "node": ids[keep], "total": blocks.total_lengths(weight)[keep],
                         "reached": reached[keep] * (batch == 0)})

    return run


def _sum_by_blocks(nodes: DataFrame, arcs: DataFrame, plan: DataFrame, mode: str, targets_all: bool) -> DataFrame:
    """``mode``'s sums of the components in ``plan``, of which those with one batch share tasks."""
    spark = nodes.sparkSession
    parts = task_partitions(spark)
    bundles = max(parts, (plan.agg(F.sum("n")).first()[0] or 0) // BUNDLE)
    alone = F.col("batches") > 1
    dealt = plan.select("graph_id", "component", "batches", F.explode(F.sequence(F.lit(0).cast("long"), F.col("batches").cast("long") - 1)).alias("batch"),
                        F.when(alone, F.col("graph_id")).otherwise(F.pmod(F.xxhash64("graph_id", "component"), F.lit(bundles))).alias("bundle"),
                        F.when(alone, F.col("component")).alias("part"))
    keys = ["bundle", "part", "batch"]
    left = nodes.join(dealt, ["graph_id", "component"]).select(
        *keys, "graph_id", "node_id", F.col("batches").cast("long").alias("batches"), F.col("is_source").cast("long").alias("is_source"),
        (F.lit(1) if targets_all else F.col("is_target")).cast("long").alias("is_target"),
        F.when(F.col("is_source"), F.coalesce("weight", F.lit(1))).otherwise(0).cast("long").alias("weight"))
    right = arcs.join(dealt, ["graph_id", "component"]).select(*keys, "graph_id", "src", "dst", "length")
    # Fresh attribute ids: both sides derive from ``nodes``.
    left, right = (df.select([F.col(c).alias(c) for c in df.columns]).repartition(parts, *keys) for df in (left, right))
    sums = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_block_kernel(mode), _ROUTES if mode == "routes" else _SUMS)
    return sums.groupBy("graph_id", "node").agg(*[F.sum(c).alias(c) for c in sums.columns[2:]])


def _plan_batches(nodes: DataFrame, arcs: DataFrame, pairs_per_task: int, least_sources: int = 0) -> DataFrame:
    """Per component: node count, source count, arc count and batch count."""
    pairs = F.greatest(F.lit(pairs_per_task), F.col("n") * least_sources)
    comp_nodes = nodes.groupBy("graph_id", "component").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("is_source").cast("long")).alias("ns"))
    comp_arcs = arcs.groupBy("graph_id", "component").agg(F.count(F.lit(1)).alias("arcs"))
    return (comp_nodes.join(comp_arcs, ["graph_id", "component"], "left")
            .withColumn("arcs", F.coalesce("arcs", F.lit(0)))
            .withColumn("batches", F.greatest(F.lit(1), F.ceil(F.col("ns") * F.col("n") / pairs)))
            .where(F.col("ns") > 0))


def _arcs_with_component(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    comp = nodes.select("graph_id", F.col("node_id").alias("src"), "component")
    return arcs.join(comp, ["graph_id", "src"]).select("graph_id", "component", "src", "dst", "length")


def _search_batches(nodes: DataFrame, arcs: DataFrame, small: DataFrame, mode: str, targets_all: bool, fn) -> DataFrame:
    """``mode``'s rows of the components in ``small``, each batch of sources searched by a task."""
    place = ["x", "y"] if mode == "places" else []
    src_rows = (nodes.where("is_source").join(small, ["graph_id", "component"])
                .select("graph_id", "component",
                        F.pmod(F.xxhash64("node_id"), F.col("batches")).alias("batch"),
                        "node_id", F.coalesce(F.col("weight"), F.lit(1)).cast("long").alias("weight"),
                        F.lit("source").alias("role"), *place))
    left = src_rows
    batch_list = small.select("graph_id", "component",
                              F.explode(F.sequence(F.lit(0), F.col("batches") - 1)).alias("batch"))
    if place or not targets_all:
        tgt_rows = (nodes.where(F.lit(True) if targets_all else F.col("is_target")).join(batch_list, ["graph_id", "component"])
                    .select("graph_id", "component", F.col("batch").cast("long").alias("batch"), "node_id",
                            F.lit(0).cast("long").alias("weight"), F.lit("target").alias("role"), *place))
        left = left.unionByName(tgt_rows)
    right = arcs.join(batch_list, ["graph_id", "component"]).select(
        "graph_id", "component", F.col("batch").cast("long").alias("batch"), "src", "dst", "length")
    left = left.withColumn("batch", F.col("batch").cast("long"))
    schema = {"pairs": _PAIRS, "places": _PLACES, "sums": _SUMS, "within": _WITHIN, "between": _BETWEEN, "farness": _FARNESS}[mode]
    keys = ["graph_id", "component", "batch"]
    # Fresh attribute ids: both sides derive from ``nodes``.
    parts = task_partitions(nodes.sparkSession)
    left = left.select([F.col(c).alias(c) for c in left.columns]).repartition(parts, *keys)
    right = right.select([F.col(c).alias(c) for c in right.columns]).repartition(parts, *keys)
    result = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(fn, schema)
    if mode in ("sums", "within", "between"):
        # Fold the per-batch partial sums of each node.
        if mode == "sums":
            result = result.groupBy("graph_id", "node").agg(F.sum("total").alias("total"),
                                                           F.sum("reached").alias("reached"))
        elif mode == "within":
            result = result.groupBy("graph_id", "node").agg(F.sum("within").alias("within"))
        else:
            result = result.groupBy("graph_id", "node").agg(F.sum("value").alias("value"), F.sum("squares").alias("squares"))
    return result


def run_from_sources(nodes: DataFrame, arcs: DataFrame, mode: str, *, directed: bool = False,
                     targets_all: bool = True, cutoff: float | None = None,
                     pairs_per_task: int = PAIRS_PER_TASK, max_task_arcs: int = MAX_TASK_ARCS,
                     seconds: int = config.CALIBRATION_SECONDS,
                     units: int = config.CALIBRATION_UNITS) -> DataFrame:
    """Run shortest paths from every source node and return ``mode``'s rows.

    ``nodes``: ``graph_id, node_id, component, is_source, is_target, weight``.
    ``arcs``: ``graph_id, src, dst, length`` (node ids; both directions are
    used unless ``directed``).  Modes:

    * ``pairs``: ``graph_id, source, node, length`` for every reached target.
    * ``places``: the same with coordinates, ``graph_id, sx, sy, tx, ty, length``,
      so that the pairs need no join; ``nodes`` has ``x, y`` too.
    * ``sums``: ``graph_id, node, total, reached``: per target, the sum of
      ``weight * length`` over sources reaching it and how many do.
    * ``within``: ``graph_id, node, within``: sources within ``cutoff`` seconds.
    * ``between``: ``graph_id, node, value, squares``: shares of shortest routes
      and their squares, summed over sources.
    * ``routes``: ``graph_id, node, value``: the same shares without their squares,
      undirected only.
    * ``farness``: ``graph_id, node, total, farthest``: per source, the sum of
      lengths to all nodes it reaches and the greatest of them.
    """
    arcs_c = _arcs_with_component(nodes, arcs)
    by_blocks = mode == "routes" or mode == "sums" and not directed
    plan = cut(_plan_batches(nodes, arcs_c, pairs_per_task, pairs_per_task // SOURCE_SHARE if by_blocks else 0))
    small = plan.where(F.col("arcs") <= max_task_arcs).select("graph_id", "component", "batches")
    large = plan.where(F.col("arcs") > max_task_arcs).select("graph_id", "component")

    if by_blocks:
        result = _sum_by_blocks(nodes, arcs_c, plan.where(F.col("arcs") <= max_task_arcs), mode, targets_all)
    else:
        result = _search_batches(nodes, arcs_c, small, mode, targets_all, _kernel(mode, directed, cutoff, seconds, units))
    if not _has_rows(large):
        return result
    big_nodes = nodes.join(large, ["graph_id", "component"], "left_semi")
    big_arcs = arcs.join(big_nodes.select("graph_id", F.col("node_id").alias("src")), ["graph_id", "src"],
                         "left_semi")
    pairs = relax_distances(big_nodes.where("is_source").select("graph_id", F.col("node_id").alias("source"),
                                                               F.coalesce("weight", F.lit(1)).alias("weight")),
                            big_arcs, directed=directed)
    if not targets_all:
        pairs = pairs.join(big_nodes.where("is_target").select("graph_id", F.col("node_id").alias("node")),
                           ["graph_id", "node"], "left_semi")
    if mode in ("between", "routes"):
        extra = spread_route_shares(big_nodes, big_arcs, pairs).select(*result.columns)
    elif mode == "farness":
        extra = pairs.groupBy("graph_id", F.col("source").alias("node")).agg(F.sum("length").alias("total"), F.max("length").alias("farthest"))
    elif mode == "pairs":
        extra = pairs.select("graph_id", "source", "node", "length")
    elif mode == "places":
        ends = [big_nodes.select("graph_id", F.col("node_id").alias(end), F.col("x").alias(f"{c}x"), F.col("y").alias(f"{c}y"))
                for end, c in (("source", "s"), ("node", "t"))]
        extra = pairs.join(ends[0], ["graph_id", "source"]).join(ends[1], ["graph_id", "node"]).select(
            "graph_id", "sx", "sy", "tx", "ty", "length")
    elif mode == "sums":
        extra = pairs.groupBy("graph_id", "node").agg(
            F.sum(F.col("length") * F.col("weight")).alias("total"), F.count(F.lit(1)).alias("reached"))
    else:
        t = (F.col("length") * F.lit(seconds)).cast("double") / F.lit(float(units))
        extra = pairs.where(t <= F.lit(cutoff)).groupBy("graph_id", "node").agg(
            F.count(F.lit(1)).alias("within"))
    return result.unionByName(extra)


def _has_rows(df: DataFrame) -> bool:
    return len(df.take(1)) > 0


def relax_distances(sources: DataFrame, arcs: DataFrame, directed: bool = False) -> DataFrame:
    """Shortest paths from many sources by all tasks together, in buckets of distance.

    ``sources``: ``graph_id, source, weight``; ``arcs``: ``graph_id, src, dst,
    length``.  Pairs are settled from the nearest bucket on (Meyer and Sanders,
    2003): its pairs are led on along the arcs until none in it improves, and then
    written for good.  A round reads and writes only pairs that are still open, and
    compares them with settled ones no farther back than the longest arc.
    Returns ``graph_id, source, weight, node, length``.
    """
    spark = arcs.sparkSession
    a = arcs.where(F.col("src") != F.col("dst")).select("graph_id", "src", "dst", "length")
    if not directed:
        a = a.unionByName(a.select("graph_id", F.col("dst").alias("src"), F.col("src").alias("dst"), "length"))
    steps = cut(a.groupBy("graph_id", F.col("src").alias("node"), "dst").agg(F.min("length").alias("step")))
    longest, usual = steps.agg(F.max("step"), F.avg("step")).first()
    width = max(1, int(BUCKET_STEPS * (usual or 0)))
    keys = ["graph_id", "source", "node"]
    pairs = cut(sources.select("graph_id", "source", "weight", F.col("source").alias("node"), F.lit(0).cast("long").alias("length")))
    path, schema = work_path(spark, "settled-pairs"), T.StructType([*pairs.schema.fields, T.StructField("bucket", T.LongType())])
    written = False
    while (nearest := pairs.agg(F.min("length")).first()[0]) is not None:
        bucket = nearest // width
        inside = F.col("length") < (bucket + 1) * width
        settled = None
        if written:
            settled = spark.read.schema(schema).parquet(path).where(F.col("bucket") >= (nearest - longest) // width).select(*keys)
        fresh = pairs.where(inside)
        while True:
            led = (fresh.join(steps, ["graph_id", "node"])
                   .groupBy("graph_id", "source", "weight", F.col("dst").alias("node")).agg(F.min(F.col("length") + F.col("step")).alias("length")))
            if settled is not None:
                led = led.join(settled, keys, "left_anti")
            old = pairs.select(*keys, F.col("length").alias("old"))
            better = cut(led.join(old, keys, "left").where(F.col("old").isNull() | (F.col("length") < F.col("old"))).drop("old"))
            pairs = cut(pairs.join(better.select(*keys), keys, "left_anti").unionByName(better))
            fresh = better.where(inside)
            if not _has_rows(fresh):
                break
        pairs.where(inside).withColumn("bucket", F.lit(bucket)).write.mode("append").partitionBy("bucket").parquet(path)
        written = True
        pairs = cut(pairs.where(~inside))
    return spark.read.schema(schema).parquet(path).drop("bucket") if written else pairs
