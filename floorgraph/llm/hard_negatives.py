"""Hard negatives: for an anchor and each of its positives, rows of other labels that score nearly as high.

An anchor's positives allow overlapping windows of scores.  Their upper limits
cut the scores into slots that don't overlap, and every block of rows keeps its
best few of each slot.  Merged from the highest slot down, what stands below a
positive's upper limit starts with the best rows of its window, so all
windows are answered from one short list per anchor.

Anchors and rows meet in a grid of blocks: each row block is compared with each
anchor block by one matrix product, and only the best of both leave the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from floorgraph.llm.box_trees import LOWEST, whole_numbers
from floorgraph.llm.near_duplicates import saved
from floorgraph.llm.parts import shuffle_partitions
from floorgraph.llm.vectors import matrix

ROW_BLOCK, LEAST_ROWS, ANCHOR_BLOCK = 65_536, 4_096, 8_192


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b`` as exact longs; greater ones are cut to the range of a long."""
    if object not in (a.dtype, b.dtype) and np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(v) for v in row] for row in m.tolist()], object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, LOWEST, 2**63 - 1).astype(np.int64)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > kth)
    return np.r_[above, np.flatnonzero(scores == kth)[:k - len(above)]]


def _rows(vectors: DataFrame) -> DataFrame:
    """``id, label, vector`` of the rows that take part, one for each id."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    rows = rows.join(F.broadcast(length), F.size("vector") == F.col("n"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.label", "r.vector")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """The highest-scoring rows of other labels within a window below each positive of each anchor.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks
    the anchors by ``vec_id``.  A score is the inner product with the anchor,
    with every component x as the integer floor(256 x).  An anchor's positives
    are the ``positives`` best other rows of its label.  A negative's score lies
    between ``least_percent`` and ``most_percent`` of the positive's.  Returned are
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``
    for the ``negatives`` best of each window; ties go to the smaller id.

    Rows without a label, without a vector or with a component that is null or
    not finite take no part, nor do vectors of another length than most.  Of
    rows with one id the one with the least label, then vector, counts.  An
    anchor without positives, or a positive without negatives, gives no row.
    """
    rows = saved(_rows(vectors), "labelled-vectors")
    anchors = saved(rows.withColumnRenamed("id", "vec_id").where(is_anchor).withColumnRenamed("vec_id", "id"), "anchors")
    n, asked = rows.count(), anchors.count()
    tasks = min(shuffle_partitions(vectors.sparkSession), -(-n // LEAST_ROWS))
    across, down = max(1, tasks, -(-n // ROW_BLOCK)), max(1, -(-asked // ANCHOR_BLOCK))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    grid = rows.withColumn("row_block", block(across)).withColumn("anchor_block", every(down)).groupBy("row_block", "anchor_block")

    def compared(anchors: DataFrame, pick) -> DataFrame:
        """What ``pick`` takes from the scores of one anchor: ``anchor_id, slot, vec_id, score``."""
        schema = pa.schema([(name, pa.int64()) for name in ("anchor_id", "slot", "vec_id", "score")])

        def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
            out: list[np.ndarray] = []
            if len(rows) and len(anchors):
                rows = rows.sort_by("id")
                ids, labels, x = rows["id"].to_numpy(), rows["label"].to_numpy(), whole_numbers(matrix(rows["vector"]))
                for at in range(0, len(anchors), 128):
                    part = anchors.slice(at, 128)
                    scores = products(whole_numbers(matrix(part["vector"])), x)
                    for anchor, own in zip(part.drop_columns("vector").to_pylist(), scores, strict=True):
                        for slot, places in pick(anchor, own, labels == anchor["label"], ids):
                            out.append(np.stack([np.full(len(places), anchor["id"]), np.full(len(places), slot), ids[places], own[places]]))
            columns = np.concatenate(out, axis=1) if out else np.empty((4, 0), np.int64)
            return pa.table(list(columns), schema=schema)

        dealt = anchors.withColumn("row_block", every(across)).withColumn("anchor_block", block(down))
        return grid.cogroup(dealt.groupBy("row_block", "anchor_block")).applyInArrow(
            compare, "anchor_id long, slot long, vec_id long, score long")

    def first(found: DataFrame, k: int, *keys: str) -> DataFrame:
        place = F.row_number().over(W.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("place", place).where(F.col("place") <= k).drop("place")

    def same_label(anchor: dict, scores: np.ndarray, same: np.ndarray, ids: np.ndarray) -> list:
        own = np.flatnonzero(same & (ids != anchor["id"]))
        return [(0, own[best(scores[own], positives)])]

    def limit(percent: int, rounded) -> Column:
        return rounded(F.col("score").cast("decimal(20,0)") * percent / 100).cast("long")

    found = first(compared(anchors, same_label), positives, "anchor_id")
    found = saved(found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                               limit(least_percent, F.ceil).alias("least"), limit(most_percent, F.floor).alias("most"))
                  .where("least <= most"), "positives")
    limits = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_set("most")).alias("limits"), F.min("least").alias("least"))

    def by_slot(anchor: dict, scores: np.ndarray, same: np.ndarray, _: np.ndarray) -> list:
        limits = np.array(anchor["limits"])
        others = np.flatnonzero(~same & (scores >= anchor["least"]) & (scores <= limits[-1]))
        slots = np.searchsorted(limits, scores[others])
        kept = []
        for slot, most in enumerate(anchor["limits"]):
            inside = others[slots == slot]
            kept.append((most, inside[best(scores[inside], negatives)]))
        return kept

    slots = first(compared(anchors.join(limits, "id"), by_slot), negatives, "anchor_id", "slot")
    merged = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("lost"), "vec_id", "score"))).alias("below"))
    window = F.filter(F.slice(F.filter("below", lambda r: r["score"] <= F.col("most")), 1, negatives), lambda r: r["score"] >= F.col("least"))
    return (found.join(merged, "anchor_id").select("*", F.posexplode(window).alias("at", "negative"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
                    "positive_score", F.col("negative.score").alias("negative_score")))
