"""Mix the documents of several sources to target weights.

Each source's target is cut into blocks of equally many words.  Sainte-Laguë
apportionment gives every source, and within it every shard, a whole number of
blocks by highest quotients.  A shard's documents are put in a seeded order,
and its blocks are taken from a seeded place on, going round as often as the
quota asks.  So only the documents at the two ends of that stretch are cut.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from floorgraph.llm.near_duplicates import saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: seats go to the highest quotients votes / 1, 3, 5 and so on.

    Equal quotients go to the earlier party.
    """
    votes = np.asarray(votes, float)
    given = np.zeros(len(votes), np.int64)
    if seats <= 0 or not votes.sum() > 0:
        return given
    low, high = 0.0, 2 * votes.max()
    for _ in range(100):  # the lowest price at which no more seats are bought than there are
        price = (low + high) / 2
        if price <= low or price >= high:
            break
        low, high = (low, price) if np.floor(votes / price + 0.5).sum() <= seats else (price, high)
    # seats at about that price are left for exact comparison
    given = np.floor(votes / (high * (1 + 1e-9)) + 0.5).astype(np.int64)
    heap = [(-v / (2 * int(g) + 1), i) for i, (v, g) in enumerate(zip(votes, given, strict=True)) if v > 0]
    heapq.heapify(heap)
    for _ in range(seats - int(given.sum())):
        _, i = heap[0]
        given[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * int(given[i]) + 1), i))
    return given


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], share: float, most: float) -> dict[
        str | None, float]:
    """Words wanted of each source: ``share`` of all words by weight, at most ``most`` times its own.

    What a source can't give is shared among the others by weight.
    """
    out: dict[str | None, float] = {}
    open_ = [s for s in sizes if weights[s] > 0]
    left = share * sum(sizes.values())
    while open_:
        total = sum(weights[s] for s in open_)
        full = [s for s in open_ if left * weights[s] / total > most * sizes[s]]
        for s in full or open_:
            out[s] = float(most * sizes[s]) if full else left * weights[s] / total
        if not full:
            break
        left -= sum(out[s] for s in full)
        open_ = [s for s in open_ if s not in out]
    return {s: out.get(s, 0.0) for s in sizes}


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | tuple[float, ...], share: float = 1.0,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """Decide how many words of each document go into the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  ``weights`` gives each
    source's weight, or a pattern that is dealt to the sources in code-point
    order, null last.  The mix has ``share`` times the words of all documents,
    and at most ``most`` times those of any document.  Returns one row per
    input row: ``doc_id``, ``text_hash`` (which tells apart rows that share an
    id), ``size``, ``source_size``, ``target`` and ``taken``, all in words.  A
    null text has no words.  The totals of all sources must fit the driver.
    """
    spark = docs.sparkSession
    sized = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    totals = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    if not isinstance(weights, Mapping):
        weights = {s: weights[i % len(weights)] for i, s in enumerate(sources)}
    wanted = targets({s: totals[s] for s in sources}, weights, share, most)
    blocks = apportion(np.array([wanted[s] for s in sources]), round(sum(wanted.values()) / BLOCK_WORDS))
    table = spark.createDataFrame(
        [(s, i, totals[s], wanted[s], int(n), -(-totals[s] // SHARD_WORDS) or 1)
         for i, (s, n) in enumerate(zip(sources, blocks, strict=True))],
        "name string, number int, source_size long, target double, blocks long, shards long")
    placed = sized.join(table, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "place", F.xxhash64(F.lit(seed), "doc_id", "text_hash")).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed + 1), "place"), F.col("shards")))

    def quotas(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        return rows.assign(quota=apportion(rows["words"].to_numpy(), int(rows["blocks"].iloc[0])))[
            ["number", "shard", "words", "quota"]]

    shards = placed.groupBy("number", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks")).groupBy(
        "number").applyInPandas(quotas, "number int, shard long, words long, quota long")
    end = F.sum("size").over(W.partitionBy("number", "shard").orderBy("place", "doc_id", "text_hash").rowsBetween(
        W.unboundedPreceding, 0))
    # a stretch of the shard's words, seen as a ring, on top of whole rounds
    quota = F.least(F.col("quota") * BLOCK_WORDS, F.floor(F.lit(most) * F.col("words")))
    rest, first = F.col("wanted") % F.col("words"), F.pmod(F.xxhash64(F.lit(seed + 2), "number", "shard"), F.col("words"))

    def overlap(a, b):
        return F.greatest(F.lit(0), F.least("end", b) - F.greatest(F.col("end") - F.col("size"), a))

    taken = F.floor(F.col("wanted") / F.col("words")) * F.col("size") + overlap(
        F.col("first"), F.col("first") + F.col("rest")) + overlap(F.lit(0), F.col("first") + F.col("rest") - F.col("words"))
    return (placed.withColumn("end", end).join(shards, ["number", "shard"]).withColumn("wanted", quota)
            .withColumn("rest", F.when(F.col("words") > 0, rest).otherwise(0))
            .withColumn("first", F.when(F.col("words") > 0, first).otherwise(0))
            .select("doc_id", "text_hash", "size", "source_size", "target",
                    F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Carry out what ``mix_sources`` decided about ``docs``.

    A document of which n and a part of its words are taken gives n whole rows
    and one with the first words; documents without taken words go.  The
    columns stay as they are.
    """
    chosen = decisions.where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("size").alias("_size"),
        F.col("taken").alias("_taken")).dropDuplicates(["_id", "_hash"])
    left = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(left < F.col("_size"), F.array_join(F.slice(words, 1, left.cast("int")), "")).otherwise(F.col("text"))
    return (docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")))))
            .select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]))
