"""Connected components by alternating large-star and small-star steps.

Each step hangs neighbours on the smallest node they can see, so a path of n
links needs about log n rounds, and no node's links are gathered in one task:
minima are partly aggregated before the shuffle, and the joins may be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorgraph.session import cut


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("u", "m").alias("m"))
    return (both.where("v > u").join(least, F.col("u") == F.col("k")).where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = (down.join(least.withColumnRenamed("u", "k"), F.col("u") == F.col("k")).where("v <> m")
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node but the smallest ones themselves.

    ``links`` has the long columns ``u`` and ``v``; null ends and self-links
    are ignored.  Returns ``node`` and ``component``; a node that is missing
    there is its own component.
    """
    links = cut(links.select("u", "v").where("u <> v").distinct())
    seen = None
    while True:
        links = cut(_small_star(_large_star(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
