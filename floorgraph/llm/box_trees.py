"""Exact largest inner products of integer vectors with one k-d tree per shard.

Each shard splits its vectors at the median of the widest dimension until few
are left, and keeps a tight box around every part.  A query visits the parts
by the largest product that their boxes allow, and stops when that is below its
k-th best.  Each query first searches one shard; the k-th best found there
goes with it to the others.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from floorgraph.llm.near_duplicates import saved
from floorgraph.llm.vectors import first_copies, matrix, ranked, usable

LEAF_ROWS = 256
LOWEST = -(2**63)


def whole_numbers(x: np.ndarray) -> np.ndarray:
    """floor(256 x) in a type whose sums of products are exact."""
    x = np.floor(256 * x)
    if np.abs(x).max(initial=0) ** 2 * x.shape[1] < 2**52:
        return x
    return np.array([[int(v) for v in row] for row in x.tolist()], object).reshape(x.shape)


class BoxTree:
    """Rows in tree order; for each node its rows, its box and its children."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        order = np.arange(len(ids))
        self.span, self.children = [(0, len(ids))], []
        for a, b in self.span:  # grows while it is read
            part = x[order[a:b]]
            if b - a <= LEAF_ROWS or not (wide := part.max(axis=0) - part.min(axis=0)).max() > 0:
                self.children.append(())
                continue
            middle = (b - a) // 2
            values = part[:, int(wide.argmax())]
            order[a:b] = order[a:b][np.argsort(values, kind="stable")]
            self.children.append((len(self.span), len(self.span) + 1))
            self.span += [(a, a + middle), (a + middle, b)]
        self.ids, self.x = ids[order], x[order]
        self.low = np.array([self.x[a:b].min(axis=0) for a, b in self.span])
        self.high = np.array([self.x[a:b].max(axis=0) for a, b in self.span])

    def search(self, query_id: int, q: np.ndarray, most: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """The ``k`` best (score, -id) of one query, of those that score at least ``least``.

        ``most`` is the largest product that each node's box allows.
        """
        best: list[tuple[int, int]] = []
        queue = [(-most[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < least:
                break
            for child in self.children[node]:
                if most[child] >= least:
                    heapq.heappush(queue, (-most[child], child))
            if self.children[node]:
                continue
            a, b = self.span[node]
            scores = self.x[a:b] @ q
            for i in np.flatnonzero(scores >= least):
                if self.ids[a + i] != query_id:
                    entry = (int(scores[i]), -int(self.ids[a + i]))
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, entry)
            if len(best) == k:
                least = max(least, best[0][0])
        return best


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 16_384) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``, whose components x count as
    the integers floor(256 x).  A query isn't its own neighbour.  Vectors that
    are null or not finite take no part, and repeated rows count once.  Ties go
    to the smaller ``vec_id``.  Scores beyond the range of a long are cut to it.
    """
    rows = saved(first_copies(usable(vectors, "vec_id"), k + 1), "vectors")
    asked = saved(usable(queries, "vec_id").distinct(), "queries")
    shards = F.lit(-(-rows.count() // shard_rows) or 1).cast("long")
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), shards))
    home = F.pmod(F.xxhash64("id", F.lit(1)), shards)
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {name: [] for name in schema.names}
        if len(candidates) and len(queries):
            x, q = whole_numbers(matrix(candidates["vector"])), whole_numbers(matrix(queries["vector"]))
            if x.dtype != q.dtype or (x.dtype != object and np.abs(x).max() * np.abs(q).max() * x.shape[1] >= 2**53):
                x, q = (np.array([[int(v) for v in row] for row in m.tolist()], object) for m in (x, q))
            tree = BoxTree(candidates["id"].to_numpy(), x)
            for at in range(0, len(q), 512):
                part = q[at:at + 512]
                most = np.maximum(part, 0) @ tree.high.T + np.minimum(part, 0) @ tree.low.T
                for query_id, own, bounds, least in zip(queries["id"][at:at + 512].to_pylist(), part, most,
                                                        queries["least"][at:at + 512].to_pylist(), strict=True):
                    for score, vec_id in tree.search(query_id, own, bounds, k, -math.inf if least == LOWEST else least):
                        out["query_id"].append(query_id)
                        out["vec_id"].append(-vec_id)
                        out["score"].append(min(max(score, LOWEST), 2**63 - 1))
        return pa.table(out, schema=schema)

    def searched(queries: DataFrame) -> DataFrame:
        return rows.groupBy("shard").cogroup(queries.groupBy("shard")).applyInArrow(
            search, "query_id long, vec_id long, score long")

    first = saved(searched(asked.select("id", "vector", home.alias("shard"), F.lit(LOWEST).alias("least"))), "first-shard")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    kth = first.withColumn("place", F.row_number().over(order)).where(F.col("place") == k).select(
        F.col("query_id").alias("id"), F.col("score").alias("least"))
    others = (asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), shards - 1))).where(F.col("shard") != home)
              .join(kth, "id", "left").select("id", "vector", "shard", F.coalesce("least", F.lit(LOWEST)).alias("least")))
    return ranked(first.union(searched(others)), k)
