"""Remove paragraphs that, word for word or nearly so, stand in an earlier document.

Paragraphs are the lines of a text.  Each gets few, short MinHash bands, tuned
so that hardly any similar pair shares none; colliding paragraphs are joined
and confirmed by their exact Jaccard similarity, and chains of similar ones
form a component, of which only the first document keeps its paragraphs.
Passages inside longer paragraphs or across their ends come from
``repeated_passages``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorgraph.llm.near_duplicates import Banding, near_duplicates, saved
from floorgraph.llm.repeated_passages import repeated_passages

#: A pair at similarity 0.8 shares no band once in 2,700 cases; short bands suit texts that have little in common by chance.
PARAGRAPHS = Banding(words=5, percent=80, rows=3, bands=11, least_words=20)


def repeated_paragraphs(docs: DataFrame, banding: Banding = PARAGRAPHS) -> DataFrame:
    """Paragraphs to remove, each with the first document that has one like it.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``text_hash`` (which tells apart rows that share an id),
    ``paragraph`` (from 0), ``n_shingles`` (its distinct runs of words),
    ``first_doc_id`` and ``component``.  Paragraphs of fewer than
    ``banding.least_words`` words are left alone, as are null texts, rows
    without an id and what repeats within one document only.
    """
    lines = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    # a word and the blank after it take two characters at least
    lines = lines.where(F.length("line") >= 2 * banding.least_words - 1).select(
        F.xxhash64("doc_id", "text_hash", "paragraph").alias("id"), F.col("line").alias("text"), "doc_id", "text_hash", "paragraph")
    found = near_duplicates(lines, banding, carry=("doc_id", "text_hash", "paragraph"))
    placed = saved(found.where("n_shingles > 0").drop("id"), "paragraphs")
    first = placed.groupBy("component").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).where(
        "first_doc_id < last")
    return placed.join(first, "component").where("doc_id > first_doc_id").select(
        "doc_id", "text_hash", "paragraph", "n_shingles", "first_doc_id", "component").distinct()


def repeated_text(docs: DataFrame) -> DataFrame:
    """The rows of ``repeated_paragraphs`` and, with a null ``paragraph``, those of ``repeated_passages``."""
    return repeated_paragraphs(docs).unionByName(repeated_passages(docs), allowMissingColumns=True)


_WORD = re.compile("[^ \t-\r]+")


def _cut(text, paragraphs, passages):
    """The text without these paragraphs and ranges of words; paragraphs of which nothing is left go too."""
    if text is None:
        return None
    words, kept, at = [m.span() for m in _WORD.finditer(text)], [], 0
    for passage in sorted(passages):
        start, stop = max(at, words[passage["start"]][0]), words[passage["stop"] - 1][1]
        if start < stop:
            # line ends stay, so that paragraphs keep their numbers
            kept += [text[at:start], "\n" * text.count("\n", start, stop)]
            at = stop
    rest = "".join([*kept, text[at:]]).split("\n")
    return "\n".join(new for i, (old, new) in enumerate(zip(text.split("\n"), rest, strict=True))
                     if i not in paragraphs and (new == old or new.strip()))


def without_paragraphs(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Take repeated paragraphs, and passages if there are any, out of ``text``; all rows and columns stay."""
    passage = F.when(F.col("start").isNotNull(), F.struct("start", "stop")) if "start" in repeated.columns else F.lit(None).cast("struct<start: int, stop: int>")
    gone = repeated.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set("paragraph").alias("_gone"), F.collect_set(passage).alias("_passages"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    joined = docs.join(gone, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    # only texts with passages are sent to Python
    cut = F.udf(_cut, "string")(F.when(F.size("_passages") > 0, F.col("text")), "_gone", "_passages")
    text = F.when(F.col("_gone").isNull(), F.col("text")).when(F.size("_passages") > 0, cut).otherwise(kept)
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])
