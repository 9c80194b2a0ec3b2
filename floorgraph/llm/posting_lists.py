"""Approximate nearest neighbours by cosine over balanced posting lists.

Centroids come from splitting a sample in halves again and again, so that all
lists get about as many vectors.  A vector near the border of several lists is
kept in each of them.  The centroids stay in memory with links to their
neighbours, and a best-first walk along these links finds the lists of a vector
or a query.  A query reads only lists whose centroid is not much farther than
the nearest one.  How many that must be depends on the vectors and on the size
of the table, so it follows from the true neighbours of some queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorgraph.llm.near_duplicates import saved
from floorgraph.llm.vectors import first_copies, matrix, ranked, usable

BLOCK_ROWS = 4096


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class CentroidGraph:
    """Unit centroids and, for each, the numbers of its nearest others."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, degree: int = 24) -> CentroidGraph:
        """Split the sample into ``lists`` equally large parts (a power of two) and link their centres."""
        parts = [_unit(sample)]
        while len(parts) < lists:
            halves = []
            for part in parts:
                a, b = part[0], part[int((part @ part[0]).argmin())]
                for _ in range(5):  # two means, kept equally large
                    near = np.argsort(part @ (b - a), kind="stable")
                    low, high = part[near[:len(part) // 2]], part[near[len(part) // 2:]]
                    a, b = low.mean(axis=0), high.mean(axis=0)
                halves += [low, high]
            parts = halves
        centroids = np.array([part.mean(axis=0) for part in parts])
        centroids = centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        n = len(centroids)
        links = np.empty((n, min(degree, n)), np.int64)
        for at in range(0, n, 1024):
            links[at:at + 1024] = np.argsort(-(centroids[at:at + 1024] @ centroids.T), axis=1, kind="stable")[:, :links.shape[1]]
        # the last links lead far away, so that every part of the graph can be reached
        far = np.random.default_rng(0).integers(0, n, (n, links.shape[1] // 4))
        links[:, links.shape[1] - far.shape[1]:] = far
        return cls(centroids, links)

    def nearest(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each unit vector, about the ``width`` nearest lists with their distances, nearest first."""
        width = min(width, len(self.centroids))
        rows = np.arange(len(x))[:, None]
        if width * self.links.shape[1] >= len(self.centroids):  # a walk would meet nearly all centroids
            near = x @ self.centroids.T
            lists = np.argsort(-near, axis=1, kind="stable")[:, :width]
            return lists, np.sqrt(np.maximum(0, 2 - 2 * near[rows, lists]))
        start = np.linspace(0, len(self.centroids) - 1, width).astype(np.int64)
        lists, near = np.tile(start, (len(x), 1)), x @ self.centroids[start].T
        open_ = np.ones(lists.shape, bool)
        while open_.any():
            best = np.where(open_, near, -np.inf).argmax(axis=1)[:, None]
            open_[rows, best] = False
            new = self.links[lists[rows, best][:, 0]]
            score = np.einsum("ij,ikj->ik", x, self.centroids[new])
            known = (new[:, :, None] == lists[:, None, :]).any(axis=2)
            known |= np.tril(new[:, :, None] == new[:, None, :], -1).any(axis=2)
            score[known] = -np.inf
            lists, near = np.hstack([lists, new]), np.hstack([near, score])
            open_ = np.hstack([open_, ~known])
            keep = np.argsort(-near, axis=1, kind="stable")[:, :width]
            lists, near, open_ = lists[rows, keep], near[rows, keep], open_[rows, keep]
        return lists, np.sqrt(np.maximum(0, 2 - 2 * near))


def _within(far: np.ndarray, ratio: float) -> np.ndarray:
    """Which distances, sorted in each row, are at most ``ratio`` times the first."""
    return far <= ratio * np.maximum(far[:, :1], 1e-9) + 1e-9


def _in_lists(rows: DataFrame, graph: CentroidGraph, ratio: float, most: int) -> DataFrame:
    """One row per vector and list whose centroid is at most ``ratio`` times as far as the nearest."""
    def assign(batches):
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                lists, far = graph.nearest(_unit(matrix(batch["vector"])), most)
                row, place = np.nonzero(_within(far, ratio))
                yield batch.take(pa.array(row)).append_column("list", pa.array(lists[row, place]))

    return rows.mapInArrow(assign, "id long, vector array<double>, list long")


def _best_pairs(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best candidates of each query in one block."""
    ux, uq = _unit(x), _unit(q)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for at in range(0, len(uq), 512):
        near = uq[at:at + 512] @ ux.T
        near[query_ids[at:at + 512, None] == ids] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k, None] if len(ids) > k else np.full((len(near), 1), -2.0)
        # products of a matrix may differ in the last digits, so the scores are taken pair by pair
        i, j = np.nonzero(near >= np.maximum(least - 1e-9, -2))
        i = i + at
        found.append((query_ids[i], ids[j], (uq[i] * ux[j]).sum(axis=1)))
    query, vec, score = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.table({"query_id": query, "vec_id": vec, "score": score})


def _true_neighbours(rows: DataFrame, tried: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of all rows for each of a few queries: ``query_id`` and the neighbour's ``vector``."""
    query_ids, q = tried["id"].to_numpy(), matrix(tried["vector"])

    def compare(batches):
        for batch in batches:
            if len(batch):
                yield from _best_pairs(batch["id"].to_numpy(), matrix(batch["vector"]), query_ids, q, k).to_batches()

    best = ranked(rows.mapInArrow(compare, "query_id long, vec_id long, score double"), k)
    return rows.join(F.broadcast(best), F.col("id") == F.col("vec_id")).select("query_id", "vector").toArrow()


def _lists_to_read(graph: CentroidGraph, tried: pa.Table, neighbours: pa.Table, recall: float, border: float, replicas: int,
                   probes: int, reach: float) -> tuple[int, float]:
    """Raise ``probes`` and ``reach`` until the lists read hold the share ``recall`` of the neighbours."""
    if not len(neighbours):
        return probes, reach
    kept_in, far = graph.nearest(_unit(matrix(neighbours["vector"])), replicas)
    kept_in = np.where(_within(far, border), kept_in, -1)
    ids, first = np.unique(tried["id"].to_numpy(), return_index=True)
    asking = first[np.searchsorted(ids, neighbours["query_id"].to_numpy())]
    q = _unit(matrix(tried["vector"]))
    while True:
        lists, far = graph.nearest(q, probes)
        holds = np.zeros((len(asking), lists.shape[1]), bool)
        for own in kept_in.T:
            holds |= lists[asking] == own[:, None]
        if (holds & _within(far, reach)[asking]).any(axis=1).mean() >= recall:
            return probes, reach
        if holds.any(axis=1).mean() < recall:
            probes += probes // 4 + 1
        else:
            reach = reach * 1.05 if reach < 100 else np.inf


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, k: int = 5, list_rows: int = 512, most_lists: int = 8192,
                      sample: int = 20_000, replicas: int = 4, border: float = 1.1, probes: int = 48,
                      reach: float = 1.35, recall: float = 0.95, trials: int = 256) -> DataFrame:
    """About the ``k`` nearest vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score`` (the cosine).

    Both tables have ``vec_id`` and ``embedding``; a query isn't its own
    neighbour.  Vectors that are null, zero or not finite take no part, and
    repeated rows count once.  Ties go to the smaller ``vec_id``.

    Lists hold about ``list_rows`` vectors, but there are at most
    ``most_lists`` of them; they are fitted on about ``sample`` vectors.  A
    vector is kept in up to ``replicas`` lists within ``border`` times its
    nearest distance, and a query reads up to ``probes`` lists within
    ``reach`` times its own.  Both are raised as far as it takes to find the
    share ``recall`` of the true neighbours of ``trials`` queries, which are
    compared with all vectors.
    """
    def not_zero(rows: DataFrame) -> DataFrame:
        return rows.where(F.exists("vector", lambda x: x != 0))

    rows = saved(first_copies(not_zero(usable(vectors, "vec_id")), k + 1), "vectors")
    asked = not_zero(usable(queries, "vec_id")).distinct()
    total = rows.count()
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()["vector"]
    if not total:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    lists = 1
    while lists * list_rows < total and lists < most_lists and lists * 8 <= len(chosen):
        lists *= 2
    graph = CentroidGraph.fit(matrix(chosen), lists)

    placed = saved(_in_lists(rows, graph, border, replicas), "posting-lists")
    tried = asked.orderBy(F.xxhash64("id", F.lit("trial")), "id").limit(trials).toArrow()
    if lists > 1 and len(tried):
        probes, reach = _lists_to_read(graph, tried, _true_neighbours(rows, tried, k), recall, border, replicas, probes, reach)
    asking = _in_lists(asked, graph, reach, probes)
    # long lists and many queries of one list are dealt into blocks
    sizes = placed.groupBy("list").count().select("list", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    sizes = saved(sizes, "list-sizes")  # one row per list, of which there are at most most_lists
    placed = placed.join(F.broadcast(sizes), "list").select("id", "vector", "list", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    asking = asking.join(F.broadcast(sizes), "list").select(
        "id", "vector", "list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return _best_pairs(candidates["id"].to_numpy(), matrix(candidates["vector"]), queries["id"].to_numpy(),
                           matrix(queries["vector"]), k)

    found = placed.groupBy("list", "block").cogroup(asking.groupBy("list", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    return ranked(found, k)
