"""Find long runs of words that an earlier document already has, wherever they stand.

Every text is cut into overlapping runs of ``RUN`` words.  Of each ``WINDOW``
neighbouring runs the one with the smallest hash is kept (winnowing), so two
texts that share ``LEAST_WORDS`` words in a row keep an equal run there,
whatever surrounds it and wherever lines end.  Equal runs meet by their hash;
runs that match the same earlier text side by side are joined to a passage,
whose ends are then moved outward word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorgraph.llm.near_duplicates import saved
from floorgraph.llm.shingles import FACTOR, mix, slices, word_hashes

#: Both are powers of two.
RUN, WINDOW = 32, 16
#: Every passage of so many words is found; one of ``RUN`` words or more may be.
LEAST_WORDS = RUN + WINDOW - 1

TEXT = ["doc_id", "text_hash"]


def _kept_runs(words: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and hash of the runs that are the smallest of a window within one text.

    Where few words repeat over and over, equal runs follow each other; they count as one long run.
    """
    if len(words) < LEAST_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    run, size, factor = words, 1, FACTOR
    while size < RUN:
        run = run[:-size] * np.uint64(factor) + run[size:]
        size, factor = size * 2, factor * factor % 2**64
    run = mix(run)
    least, size = run, 1
    while size < WINDOW:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    end = np.repeat(begin[1:], np.diff(begin))[:len(least)]
    least = np.where(np.arange(len(least)) + LEAST_WORDS <= end, least, np.uint64(0))
    # the greatest minimum of all windows that hold a run is its own hash if it is the smallest of one
    most, size = np.pad(least, WINDOW - 1), 1
    while size < WINDOW:
        most, size = np.maximum(most[:-size], most[size:]), size * 2
    place = np.flatnonzero((most == run) & (most > 0))
    run = run[place]
    new = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (np.diff(place) > WINDOW)][:len(place)])
    return place[new], place[np.r_[new[1:], len(place)][:len(new)] - 1] + RUN, run[new]


def _runs(texts: DataFrame) -> DataFrame:
    """``doc_id, text_hash, start, stop, run``: the kept runs of all texts."""
    def cut(batches):
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                words, begin = word_hashes(part["text"])
                start, stop, run = _kept_runs(words, begin)
                row = np.searchsorted(begin, start, "right") - 1
                yield pa.record_batch({c: part[c].take(pa.array(row)) for c in TEXT} | {
                    "start": pa.array((start - begin[row]).astype(np.int32)), "stop": pa.array((stop - begin[row]).astype(np.int32)), "run": pa.array(run.view(np.int64))})

    return texts.mapInArrow(cut, "doc_id long, text_hash long, start int, stop int, run long")


def _surroundings(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """For each span the hashes of the 1, 2, ... words before it and after it."""
    power = np.cumprod(np.full(WINDOW, FACTOR, np.uint64), dtype=np.uint64)

    def look(batches):
        for batch in batches:
            for a, b in slices(batch["text"]):
                part, out = batch.slice(a, b - a), []
                words, begin = word_hashes(part["text"])
                for doc_id, text_hash, spans_of, first, end in zip(*(part[c].to_pylist() for c in (*TEXT, "spans")),
                                                                   begin[:-1].tolist(), begin[1:].tolist(), strict=True):
                    for span in spans_of:
                        start, stop = first + span["start"], first + span["stop"]
                        before, after = words[max(first, start - WINDOW):start][::-1], words[stop:min(end, stop + WINDOW)]
                        out.append((doc_id, text_hash, span["start"], span["stop"],
                                    *(np.cumsum(w * power[:len(w)], dtype=np.uint64).view(np.int64) for w in (before, after))))
                longs = pa.list_(pa.int64())
                kinds = {"doc_id": pa.int64(), "text_hash": pa.int64(), "start": pa.int32(), "stop": pa.int32(), "before": longs, "after": longs}
                columns = zip(*out, strict=True) if out else [()] * len(kinds)
                yield pa.record_batch({n: pa.array(list(c), kind) for (n, kind), c in zip(kinds.items(), columns, strict=True)})

    by_text = spans.groupBy(*TEXT).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return texts.join(by_text, TEXT).select(*TEXT, "text", "spans").mapInArrow(
        look, "doc_id long, text_hash long, start int, stop int, before array<long>, after array<long>")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least ``LEAST_WORDS`` words that a document with a smaller id has too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``text_hash`` (which tells apart rows that share an id),
    ``start`` and ``stop`` (words of the text, from 0, the last one excluded)
    and ``first_doc_id``.  Passages may overlap if they stand in different
    documents.  Words are compared without regard to the case of A-Z or the
    white space between them.  Null texts and rows without an id are left alone.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    first = F.min(F.struct(*TEXT, "start", "stop")).over(Window.partitionBy("run"))
    found = _runs(texts).withColumn("first", first).where("doc_id > first.doc_id").select(
        *TEXT, "start", "stop", *[F.col(f"first.{c}").alias(f"first_{c}") for c in (*TEXT, "start", "stop")])
    # runs at an equal distance from those of the same earlier text continue one another
    side_by_side = [*TEXT, "first_doc_id", "first_text_hash", "shift"]
    found = found.withColumn("shift", F.col("start") - F.col("first_start"))
    order = Window.partitionBy(*side_by_side).orderBy("start")
    gap = F.coalesce(F.col("start") > F.lag("stop").over(order), F.lit(False)).cast("int")
    spans = found.withColumn("gap", gap).withColumn("part", F.sum("gap").over(order)).groupBy(*side_by_side, "part").agg(
        *[F.min(c).alias(c) for c in ("start", "first_start")], *[F.max(c).alias(c) for c in ("stop", "first_stop")])
    spans = saved(spans.drop("part", "shift"), "passages")

    place = [*TEXT, "start", "stop"]
    there = spans.select(*[F.col(f"first_{c}").alias(c) for c in place])
    around = saved(_surroundings(texts, spans.select(*place).union(there)), "surroundings")
    first_around = around.select(*[F.col(c).alias(f"first_{c}") for c in around.columns])
    both = spans.join(around, place).join(first_around, [f"first_{c}" for c in place])
    return both.select(*TEXT, (F.col("start") - F.size(F.array_intersect("before", "first_before"))).alias("start"),
                       (F.col("stop") + F.size(F.array_intersect("after", "first_after"))).alias("stop"), "first_doc_id").distinct()
