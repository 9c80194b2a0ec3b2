"""Find texts whose sets of word shingles are nearly equal.

Each text gets many universal hash minima.  Texts that agree on all minima of
a band share a bucket; a pair that the whole signatures make likely is then
confirmed on the full sets.  Buckets are never expanded into all pairs:

- texts with equal sets count as one, however many there are;
- in every bucket each member is compared with the smallest one;
- where this leaves a bucket with members of several components, these are
  compared with each other in blocks of bounded size, which return only the
  links that merge components.

So a link is lost only if its texts share no bucket, which the number of
bands makes as rare as wanted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorgraph.llm.shingles import mix, shingle_sets
from floorgraph.llm.star_components import components
from floorgraph.session import work_path

BLOCK_MEMBERS = 4096


@dataclass(frozen=True)
class Banding:
    """How texts are compared: shingle length, least similarity, bands, and the fewest words that count.

    A pair at the least similarity s misses all buckets with probability
    (1 - s^rows)^bands: under 0.00002 for the defaults.
    """

    words: int = 5
    percent: int = 80
    rows: int = 6
    bands: int = 36
    least_words: int = 1

    @property
    def likely(self) -> float:
        """Share of equal minima, five standard deviations under the least similarity."""
        s, n = self.percent / 100, self.rows * self.bands
        return max(0.0, s - 5 * (s * (1 - s) / n) ** 0.5)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function that works like ``saved``; the tables it wrote are removed at the end."""
    made = []

    def save(df: DataFrame, name: str) -> DataFrame:
        made.append(work_path(spark, name))
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    try:
        yield save
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def signatures(texts: DataFrame, banding: Banding) -> DataFrame:
    """Put in place of ``text``: set size, a digest of the set, band keys and one byte of every minimum.

    A text of too few words has size 0 and no digest, bands or minima.
    """
    n = banding.rows * banding.bands
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64)).astype(np.uint32)
    factor, shift = seeds[:n, None] | np.uint32(1), seeds[n:, None]

    def sign(batches):
        for batch in batches:
            size, digest = np.zeros(len(batch), np.int64), [None] * len(batch)
            least = np.full((len(batch), n), 2**32 - 1, np.uint32)
            for i, shingles in enumerate(shingle_sets(batch["text"], banding.words, banding.least_words)):
                if not len(shingles):
                    continue
                size[i], digest[i] = len(shingles), hashlib.md5(shingles.tobytes()).digest()
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for at in range(0, len(short), 1024):
                    np.minimum(least[i], (short[at:at + 1024] * factor + shift).min(axis=1), out=least[i])
            keys = np.tile(np.arange(banding.bands, dtype=np.uint64), (len(batch), 1))
            for row in np.moveaxis(least.reshape(len(batch), banding.bands, banding.rows), 2, 0):
                keys = mix(keys * np.uint64(31) + row)
            empty = pa.array(size == 0)
            nothing = pa.scalar(None)
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), banding.bands).cast(pa.list_(pa.int64()))
            minima = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(n), len(batch), [None, pa.py_buffer((least >> np.uint32(7)).astype(np.uint8).tobytes())]).cast(pa.binary())
            yield pa.record_batch({c: batch[c] for c in batch.schema.names if c != "text"} | {
                "n_shingles": pa.array(size), "set_key": pa.array(digest, pa.binary()),
                "bands": pa.compute.if_else(empty, nothing.cast(bands.type), bands),
                "minima": pa.compute.if_else(empty, nothing.cast(pa.binary()), minima)})

    kept = [f for f in texts.schema if f.name != "text"]
    return texts.mapInArrow(sign, T.StructType(kept + [
        T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("minima", T.BinaryType())]))


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity from one byte per minimum, of which 1 in 256 agrees by chance."""
    return ((a == b).mean(axis=-1) - 1 / 256) / (1 - 1 / 256)


def _likely(pairs: DataFrame, minima: DataFrame, banding: Banding) -> DataFrame:
    """Keep the pairs whose signatures agree enough."""
    def keep(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(len(batch), -1) for c in "ab")
            yield batch.select(["u", "v"]).filter(pa.array(_agreement(a, b) >= banding.likely)) if len(batch) else \
                batch.select(["u", "v"])

    a, b = (minima.select(F.col("id").alias(key), F.col("minima").alias(name)) for key, name in (("u", "a"), ("v", "b")))
    return pairs.join(a, "u").join(b, "v").select("u", "v", "a", "b").mapInArrow(keep, "u long, v long")


def _confirmed(pairs: DataFrame, sets: DataFrame, banding: Banding) -> DataFrame:
    """Keep the pairs that are similar enough on their full sets."""
    a, b = (sets.select(F.col("id").alias(key), F.col("shingles").alias(name)) for key, name in (("u", "a"), ("v", "b")))
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(a, "u").join(b, "v")
            .where(100 * common >= banding.percent * (F.size("a") + F.size("b") - common)).select("u", "v"))


def _across_components(members: DataFrame, banding: Banding) -> DataFrame:
    """Links between bucket members that belong to different components.

    ``members`` has ``bucket``, ``n`` (its size), ``id``, ``component``,
    ``minima`` and ``shingles``.  Large buckets are dealt into blocks, and each
    pair of blocks is a task of its own.  A task merges components as it goes,
    so it returns fewer links than it has members.
    """
    side = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    members = members.withColumn("own", F.pmod(F.xxhash64("id"), side).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), side - 1)))

    def compare(rows: pa.Table) -> pa.Table:
        i, component, own = (rows[c].to_numpy().copy() for c in ("id", "component", "own"))
        minima = np.frombuffer(b"".join(rows["minima"].to_pylist()), np.uint8).reshape(len(rows), -1)
        sets = pa.concat_arrays(rows["shingles"].chunks)
        size = sets.value_lengths().to_numpy()
        begin = np.cumsum(size) - size
        values, shingle = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        marked = np.zeros(len(values), bool)
        two_blocks = own.min() != own.max()
        links: list[tuple[int, int]] = []
        for at in range(len(i) - 1):
            rest = np.flatnonzero(component[at + 1:] != component[at]) + at + 1
            if two_blocks:
                rest = rest[own[rest] != own[at]]
            near = rest[_agreement(minima[rest], minima[at]) >= banding.likely] if len(rest) else rest
            if not len(near):
                continue
            mine = shingle[begin[at]:begin[at] + size[at]]
            marked[mine] = True
            common = np.array([np.count_nonzero(marked[shingle[begin[j]:begin[j] + size[j]]]) for j in near])
            marked[mine] = False
            for j in near[100 * common >= banding.percent * (size[at] + size[near] - common)]:
                if component[j] != component[at]:
                    links.append((i[at], i[j]))
                    component[component == component[j]] = component[at]
        u, v = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"u": u, "v": v})

    return (members.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                           "own", "id", "component", "minima", "shingles")
            .groupBy("bucket", "low", "high").applyInArrow(compare, "u long, v long"))


def _linked(texts: DataFrame, known: DataFrame, classes: DataFrame, banding: Banding, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Components of the texts that stand for their set; ``save`` keeps what is read more than once."""
    one_each = known.join(classes, "set_key").where("id = first").dropDuplicates(["id", "set_key"])
    one_each = save(one_each.select("id", "bands", "minima"), "distinct-sets")
    minima = one_each.select("id", "minima")

    in_bucket = one_each.select("id", F.explode("bands").alias("bucket"))
    shared = in_bucket.groupBy("bucket").agg(
        F.min("id").alias("hub"), F.max("id").alias("top"), F.count("*").alias("n")).where("hub < top")
    members = save(in_bucket.join(shared.select("bucket", "hub", "n"), "bucket"), "buckets")

    wanted = members.select("id").distinct()
    found = texts.select("id", "text").join(wanted, "id")

    def sets_of(batches):
        for batch in batches:
            shingles = list(shingle_sets(batch["text"], banding.words, banding.least_words))
            yield pa.record_batch({"id": batch["id"], "shingles": pa.array(
                [s.view(np.int64) for s in shingles], pa.list_(pa.int64()))})

    sets = save(found.mapInArrow(sets_of, "id long, shingles array<long>"), "shingles")
    to_hub = members.where("id <> hub").select(F.col("hub").alias("u"), F.col("id").alias("v")).distinct()
    links = save(_confirmed(_likely(to_hub, minima, banding), sets, banding), "links")
    part = components(links)

    placed = members.join(part, members["id"] == part["node"], "left").select(
        "bucket", "n", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.first("n").alias("n"),
        F.bit_xor(F.xxhash64("id")).alias("who")).where("a < b")
    # similar texts share many buckets; of those with the same members one will do
    mixed = mixed.groupBy("who", "n").agg(F.min("bucket").alias("bucket")).select("bucket")
    more = _across_components(placed.join(mixed, "bucket").join(minima, "id").join(sets, "id"), banding)
    return components(part.select(F.col("node").alias("u"), F.col("component").alias("v")).union(more))


def near_duplicates(texts: DataFrame, banding: Banding = Banding(), carry: tuple[str, ...] = ()) -> DataFrame:
    """Group the texts that chains of near-equal shingle sets connect.

    ``texts`` has ``id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``id``, ``n_shingles`` (size of the set),
    ``component``, the smallest id reachable, itself included, and the columns
    that ``carry`` names.  Null texts and texts of too few words have an empty
    set and are linked with nothing.
    Rows with a null id have a null component.  Rows that share an id count as
    one text that resembles whatever any of them resembles.
    """
    texts = texts.select(F.col("id").cast("long").alias("id"), "text", *carry)
    signed = saved(signatures(texts, banding), "signatures")
    known = signed.where("id is not null and set_key is not null")
    classes = known.groupBy("set_key").agg(F.min("id").alias("first"))
    with passing_tables(texts.sparkSession) as save:
        part = _linked(texts, known, classes, banding, save)
    of_set = classes.join(part, classes["first"] == part["node"], "left").select(
        "set_key", F.coalesce("component", "first").alias("component"))
    # the smallest id of a row's own set may still differ where an id has several texts
    return signed.select("id", "n_shingles", "set_key", *carry).join(of_set, "set_key", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"), *carry)
