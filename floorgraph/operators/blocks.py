"""Cut vertices of components too large for one task, after Tarjan and Vishkin (1985).

A depth-first search visits one node after the other.  This method instead
takes any spanning tree, numbers the steps of a walk around it, and asks of
every subtree how far its other edges lead.  Tree edges that must lie on a common
cycle are linked; the linked groups are the blocks of the graph, and a node in
several blocks is a cut vertex.  Every step is a join or an aggregate over
nodes or edges, in about as many rounds as the node count has binary digits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorgraph.operators.components import component_labels
from floorgraph.session import cut


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Edges ``graph_id, src, dst`` that join each component without a cycle.

    ``edges`` are distinct, with ``src`` less than ``dst``.  In each round every
    tree built so far takes its least edge to another one.
    """
    between = cut(edges.select("graph_id", F.col("src").alias("u"), F.col("dst").alias("v"), F.struct("src", "dst").alias("edge")))
    taken = []
    while between.take(1):
        both = between.unionByName(between.select("graph_id", F.col("v").alias("u"), F.col("u").alias("v"), "edge"))
        least = cut(both.groupBy("graph_id", "u").agg(F.min(F.struct("edge", "v")).alias("m")).select("graph_id", "u", "m.v", "m.edge"))
        taken.append(least.select("graph_id", "edge.src", "edge.dst"))
        trees = both.select("graph_id", F.col("u").alias("node_id")).distinct()
        joined = cut(component_labels(trees, least.select("graph_id", F.col("u").alias("src"), F.col("v").alias("dst"))))
        for end in ("u", "v"):
            between = (between.join(joined.withColumnRenamed("node_id", end), ["graph_id", end])
                       .drop(end).withColumnRenamed("component", end))
        pairs = between.where("u != v").groupBy("graph_id", F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        between = cut(pairs.agg(F.min("edge").alias("edge")))
    return cut(reduce(DataFrame.unionByName, taken).distinct()) if taken else edges.select("graph_id", "src", "dst")


def _tour(tree: DataFrame, roots: DataFrame) -> DataFrame:
    """The steps of a walk around every tree, along each edge once in both directions: ``graph_id, root, a, b, step``.

    Coming from a to b, the walk goes on to b's neighbour after a, in a circle.
    How many steps are left is found by doubling: each step adds the count of
    the one it points to and then points to where that one did.
    """
    steps = tree.select("graph_id", F.col("src").alias("a"), F.col("dst").alias("b"))
    steps = steps.unionByName(tree.select("graph_id", F.col("dst").alias("a"), F.col("src").alias("b"))).join(
        roots.withColumnRenamed("node_id", "a"), ["graph_id", "a"])
    around = Window.partitionBy("graph_id", "a").orderBy("b")
    first = F.min("b").over(Window.partitionBy("graph_id", "a"))
    after = steps.withColumn("next", F.lead("b").over(around)).withColumn("first", first)
    # The walk starts at the root's first neighbour and ends when it would start again.
    ends = (F.col("a") == F.col("root")) & F.col("next").isNull()
    walk = cut(after.select("graph_id", "root", F.col("b").alias("a"), F.col("a").alias("b"),
                            F.when(~ends, F.struct(F.col("a"), F.coalesce("next", "first").alias("b"))).alias("to"), F.lit(1).cast("long").alias("left")))
    while walk.where("to is not null").take(1):
        ahead = walk.select("graph_id", F.struct("a", "b").alias("to"), F.col("to").alias("further"), F.col("left").alias("more"))
        walk = cut(walk.join(ahead, ["graph_id", "to"], "left").select(
            "graph_id", "root", "a", "b", F.col("further").alias("to"), (F.col("left") + F.coalesce("more", F.lit(0))).alias("left")))
    total = F.max("left").over(Window.partitionBy("graph_id", "root"))
    return walk.select("graph_id", "root", "a", "b", (total - F.col("left")).alias("step"))


def _extremes(values: DataFrame, spans: DataFrame) -> DataFrame:
    """Least ``low`` and greatest ``high`` of the values within every span.

    ``values`` has ``graph_id, root, step, low, high`` for every step, ``spans``
    ``graph_id, root, node_id, enter, leave``.  Values of one, two, four and more
    neighbouring steps are put together; two overlapping runs cover a span.
    """
    size = F.col("leave") - F.col("enter") + 1
    spans = cut(spans.withColumn("digits", F.floor(F.log2(size.cast("double"))).cast("int")))
    deepest = spans.agg(F.max("digits")).first()[0]
    found, keys = [], ["graph_id", "root", "step"]
    for digit in range((deepest if deepest is not None else -1) + 1):
        run = 1 << digit
        due = spans.where(F.col("digits") == digit).select("graph_id", "root", "node_id", F.explode(
            F.array("enter", F.col("leave") - run + 1)).alias("step"))
        found.append(due.join(values, keys).groupBy("graph_id", "root", "node_id").agg(F.min("low").alias("low"), F.max("high").alias("high")))
        ahead = values.select("graph_id", "root", (F.col("step") - run).alias("step"), F.col("low").alias("l"), F.col("high").alias("h"))
        values = cut(values.join(ahead, keys, "left").select(*keys, F.least("low", "l").alias("low"), F.greatest("high", "h").alias("high")))
    return reduce(DataFrame.unionByName, found)


def block_splits(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``graph_id, node_id, split`` of every cut vertex, ``split`` being the parts that its removal leaves.

    ``nodes`` has ``graph_id, node_id, component``, the least node of its
    component; ``edges`` are distinct, with ``src`` less than ``dst``.
    """
    roots = nodes.select("graph_id", "node_id", F.col("component").alias("root"))
    tree = spanning_forest(edges)
    tour = cut(_tour(tree, roots))
    back = tour.select("graph_id", F.col("b").alias("a"), F.col("a").alias("b"), F.col("step").alias("leave"))
    placed = cut(tour.join(back, ["graph_id", "a", "b"]).where("step < leave").select(
        "graph_id", "root", F.col("b").alias("node_id"), F.col("a").alias("parent"), F.col("step").alias("enter"), "leave"))
    if not placed.take(1):
        return nodes.select("graph_id", "node_id", F.lit(0).cast("long").alias("split")).where(F.lit(False))
    # The root is entered before the first step.
    entered = placed.select("graph_id", "node_id", "enter", "leave").unionByName(
        placed.select("graph_id", F.col("root").alias("node_id"), F.lit(-1).cast("long").alias("enter"), F.lit(2**62).alias("leave")).distinct())
    other = edges.select("graph_id", "src", "dst").join(tree, ["graph_id", "src", "dst"], "left_anti")
    for end in ("src", "dst"):
        own = entered.select("graph_id", F.col("node_id").alias(end), F.col("enter").alias(f"{end}_enter"), F.col("leave").alias(f"{end}_leave"))
        other = other.join(own, ["graph_id", end])
    other = cut(other)
    reach = other.select("graph_id", F.col("src").alias("node_id"), F.col("dst_enter").alias("to")).unionByName(
        other.select("graph_id", F.col("dst").alias("node_id"), F.col("src_enter").alias("to")))
    reach = reach.groupBy("graph_id", "node_id").agg(F.min("to").alias("low"), F.max("to").alias("high"))
    values = (tour.join(placed.select("graph_id", "root", "node_id", F.col("enter").alias("step")), ["graph_id", "root", "step"], "left")
              .join(reach, ["graph_id", "node_id"], "left").select("graph_id", "root", "step", "low", "high"))
    lead = _extremes(cut(values), placed.select("graph_id", "root", "node_id", "enter", "leave"))
    above = placed.select("graph_id", F.col("node_id").alias("parent"), F.col("enter").alias("from"), F.col("leave").alias("till"))
    on_cycle = (placed.join(lead, ["graph_id", "root", "node_id"]).join(above, ["graph_id", "parent"])
                .where("low < from or high > till").select("graph_id", F.col("node_id").alias("src"), F.col("parent").alias("dst")))
    across = other.where("src_leave < dst_enter or dst_leave < src_enter").select("graph_id", "src", "dst")
    blocks = cut(component_labels(placed.select("graph_id", "node_id"), on_cycle.unionByName(across)))
    of = placed.select("graph_id", "node_id", "parent").join(blocks, ["graph_id", "node_id"])
    member = of.select("graph_id", "node_id", "component").unionByName(of.select("graph_id", F.col("parent").alias("node_id"), "component"))
    return member.groupBy("graph_id", "node_id").agg(F.count_distinct("component").alias("split")).where("split > 1")
