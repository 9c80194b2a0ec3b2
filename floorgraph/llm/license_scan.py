"""Find licence notices by comparing text with licence templates.

Text and templates are normalised to lower-case words, and their sets of word
pairs are compared by the Dice coefficient 2|A and B| / (|A| + |B|).  It can
reach a threshold t only if the sizes of both sets differ by at most the factor
(2 - t) / t, so each passage meets only templates of a fitting size.

A notice may also stand inside a longer passage or run over comment marks.
Every template therefore has key words, of which any similar text holds at
least one; where one occurs, the words around it that would line up with the
template are compared with it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgraph.llm.license_templates import TEMPLATES


#: Words that most texts hold; they are key words only where a template has too few others.
COMMON = frozenset("a all an and any as at be by for from in is it may not of on or that the this to under with you".split())
WORD, BETWEEN = r"[\p{L}\p{N}]+", r"[^\p{L}\p{N}]"


def key_words(words: list[str], least: float) -> set[str]:
    """Words of a template of which each text that reaches ``least`` has one or more."""
    pairs = set(zip(words, words[1:], strict=False))
    may_lack = len(pairs) - math.ceil(least * len(pairs) / (2 - least) - 1e-9)
    keys: set[str] = set()
    for word in sorted(set(words), key=lambda w: (w in COMMON, -len(w), w)):
        if sum(not keys.isdisjoint(pair) for pair in pairs) > may_lack:
            break
        keys.add(word)
    return keys


def word_pairs(text: Column) -> Column:
    """Distinct pairs of neighbouring words, lower-case, without punctuation."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    after = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    before = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.zip_with(before, after, lambda a, b: F.concat(a, F.lit(" "), b)))


def _inside(docs: DataFrame, places: DataFrame, keys: list[str], longest: int, least: float) -> DataFrame:
    """The most similar runs of words as long as a template, none overlapping a better one."""
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.regexp_extract_all("text", F.lit(f"{WORD}{BETWEEN}*"), F.lit(0)).alias("words"))
    hits = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), F.lower(F.regexp_extract(w, WORD, 0)).alias("key"))),
                    lambda h: h["key"].isin(keys))
    around = words.withColumn("hits", hits).select("doc_id", "text_hash", F.explode(F.transform("hits", lambda h: F.struct(
        h["at"].alias("at"), h["key"].alias("key"), F.greatest(h["at"] - longest, F.lit(0)).alias("from"),
        F.slice("words", F.greatest(h["at"] - longest, F.lit(0)) + 1, F.lit(2 * longest)).alias("near")))).alias("hit"))
    begin = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    runs = around.select("doc_id", "text_hash", "hit.*").join(F.broadcast(places), "key").select(
        "doc_id", "text_hash", "license", "template", begin.alias("begin"), (F.col("at") - F.col("offset") + F.col("length")).alias("end"),
        F.regexp_replace(F.array_join(F.slice("near", begin - F.col("from") + 1, F.col("at") - F.col("offset") + F.col("length") - begin), ""),
                         r"\s+$", "").alias("passage"))
    runs = runs.withColumn("pairs", word_pairs(F.col("passage")))
    dice = 2 * F.size(F.array_intersect("pairs", "template")) / (F.size("pairs") + F.size("template"))
    runs = runs.withColumn("minus", -dice).where(F.col("minus") <= -least)
    found = runs.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("minus", "license", "begin", "end", "passage"))).alias("runs"))
    apart = F.aggregate("runs", F.slice("runs", 1, 0), lambda kept, r: F.when(
        F.exists(kept, lambda k: (k["begin"] < r["end"]) & (r["begin"] < k["end"])), kept).otherwise(F.concat(kept, F.array(r))))
    return found.select("doc_id", F.explode(apart).alias("run")).select("doc_id", "run.license", "run.minus", "run.passage")


def license_notices(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licence notices in each document: ``doc_id``, ``license``, ``passage``, ``dice``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Each line
    is compared on its own, and so is each paragraph of several lines between
    blank lines, and each run of words as long as a template.  A passage goes to the most similar template, at equal
    similarity to the first by name, and each licence is reported once per
    document, with its most similar passage (of equal ones the first by code
    point); a run of words is given only if no whole line or paragraph is
    similar enough.  Null texts have no notices.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(name, text) for name, texts in templates.items() for text in texts], "license string, sample string")
    ratio = (2 - least) / least
    pairs = F.size("template")
    samples = [(name, text, re.findall(r"[^\W_]+", text.lower())) for name, texts in templates.items() for text in texts]
    places = [(name, text, word, at, len(words)) for name, text, words in samples
              for keys in [key_words(words, least)] for at, word in enumerate(words) if word in keys]
    keys = sorted({word for _, _, word, _, _ in places})
    places = spark.createDataFrame(places, "license string, sample string, key string, offset int, length int").select(
        "license", word_pairs(F.col("sample")).alias("template"), "key", "offset", "length").where(pairs > 0)
    has_key = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(keys)})(?![\p{{L}}\p{{N}}])"
    docs = docs.where(F.lower("text").rlike(has_key))
    # one row per template and size of passage that it may resemble: bounded by the templates
    known = known.select("license", word_pairs(F.col("sample")).alias("template")).where(pairs > 0).select(
        "license", "template", F.explode(F.sequence(F.ceil(pairs / ratio - 1e-9).cast("int"), F.floor(pairs * ratio + 1e-9).cast("int"))).alias("size"))
    shortest = math.ceil(2 / ratio)
    blocks = F.filter(F.split("text", r"\n[\x20\t\r]*\n"), lambda p: F.contains(p, F.lit("\n")))
    passages = docs.where("text is not null").select("doc_id", F.explode(F.concat(F.split("text", "\n"), blocks)).alias("passage")).where(
        (F.length("passage") >= shortest) & F.lower("passage").rlike(has_key))
    passages = passages.withColumn("pairs", word_pairs(F.col("passage"))).withColumn("size", F.size("pairs"))
    dice = 2 * F.size(F.array_intersect("pairs", "template")) / (F.col("size") + pairs)
    found = passages.join(F.broadcast(known), "size").withColumn("dice", dice).where(F.col("dice") >= least)
    best = found.groupBy("doc_id", "passage").agg(F.min(F.struct((-F.col("dice")).alias("minus"), "license")).alias("best"))
    whole = best.select("doc_id", "best.license", "best.minus", "passage", F.lit(0).alias("part"))
    inside = _inside(docs, places, keys, max((len(words) for _, _, words in samples), default=1), least)
    return whole.unionByName(inside.withColumn("part", F.lit(1))).groupBy("doc_id", "license").agg(
        F.min(F.struct("part", "minus", "passage")).alias("top")).select("doc_id", "license", "top.passage", (-F.col("top.minus")).alias("dice"))
