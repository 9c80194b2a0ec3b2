"""A Merkle tree over the records of a data set, and a check of single records against its root.

Each group of records (a language, say) has a tree of its own, whose leaves
are the digests of its records in order of their ids.  The roots of all groups
are the leaves of one more tree.  Every two neighbouring nodes become one, and
a node without a neighbour is hashed alone.

Nodes are kept in pages: a page has 32 neighbouring nodes and the levels above
them up to their common ancestor, and names the page that its ancestor stands
in.  A recursive query climbs from page to page, appends the siblings on the way
and folds them into the digest of every record.  Records of one page have the
same siblings above it, so they climb in one row.  A billion records take
eight steps, and no task ever holds a whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from floorgraph.llm.near_duplicates import saved
from floorgraph.llm.parts import shuffle_partitions

PAGE_LEVELS = 5
PAGE = 1 << PAGE_LEVELS


def _hashed(data: str) -> str:
    """SQL: the SHA-256 of digests written one after the other as hexadecimal text."""
    return f"unhex(sha2(lower(hex({data})), 256))"


def _folded(levels: str, place: str, digest: str) -> str:
    """SQL: what stands above a page if ``digest`` stands at ``place`` of its lowest level."""
    above = _hashed("CASE WHEN w.place % 2 = 0 THEN concat(w.digest, coalesce(get(level, w.place + 1), X'')) "
                    "ELSE concat(get(level, w.place - 1), w.digest) END")
    return (f"aggregate({levels}, named_struct('place', int({place}), 'digest', {digest}), (w, level) -> "
            f"named_struct('place', int(w.place div 2), 'digest', {above}), w -> w.digest)")


def _siblings(levels: str, place: str) -> str:
    """SQL: the siblings on the way from ``place`` to the top of a page, one after the other."""
    return (f"aggregate({levels}, named_struct('place', int({place}), 'proof', X''), (w, level) -> named_struct("
            "'place', int(w.place div 2), 'proof', concat(w.proof, coalesce(get(level, w.place ^ 1), X''))), w -> w.proof)")


_CLIMB = f"""
WITH RECURSIVE climb (start, parent, place, folded, proof, subroot, root) AS (
  SELECT page, parent, place, transform(members, (m, i) -> {_folded("levels", "i", "coalesce(m.claimed, m.leaf)")}), X'', subroot, top
  FROM {{lowest}}
  UNION ALL
  SELECT r.start, p.parent, p.place, transform(r.folded, digest -> {_folded("p.levels", "r.place", "digest")}),
         concat(r.proof, {_siblings("p.levels", "r.place")}), coalesce(r.subroot, p.subroot), p.top
  FROM climb r JOIN {{upper}} p ON p.page = r.parent
)
SELECT start AS page, folded, proof, subroot, root FROM climb WHERE parent IS NULL
"""


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text, a null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` among those of their ``tree`` and that tree's ``size``.

    Spark sorts by ranges, so a tree may span many tasks; only the number of
    rows that each range has of each tree is added up.
    """
    ranges = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), "tree", *order)
    lines = saved(ranges.sortWithinPartitions("tree", *order).withColumn("line", F.monotonically_increasing_id()), "sorted-leaves")
    lines = lines.withColumn("range", F.shiftright("line", 33))
    counts = lines.groupBy("tree", "range").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    so_far = F.sum("n").over(W.partitionBy("tree").orderBy("range"))
    starts = counts.select("tree", "range", (so_far - F.col("n") - F.col("first")).alias("shift"),
                           F.sum("n").over(W.partitionBy("tree")).alias("size"))
    return lines.join(starts, ["tree", "range"]).withColumn("position", F.col("line") + F.col("shift")).drop("line", "range", "shift")


def _page(tree: Column, height: int, block: Column) -> Column:
    return F.struct(tree.alias("tree"), F.lit(height).alias("height"), block.cast("long").alias("block"))


def _pages(nodes: DataFrame) -> Iterator[DataFrame]:
    """Pages of all trees from the lowest up, from ``tree, position, size, leaf`` and other columns.

    The pages of one height have ``page``, ``size`` (nodes of the tree at this
    height), ``members`` (the rows of ``nodes``), ``levels`` without the
    uppermost, its node ``top``, the ``parent`` page and the ``place`` there.
    The last page of a tree has no parent yet.
    """
    height = 0
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most:
        several = F.col("size") > PAGE

        def higher(levels: Column, _: Column) -> Column:
            last = F.element_at(levels, -1)
            pairs = F.transform(F.sequence(F.lit(0), F.floor((F.size(last) - 1) / 2).cast("int")), lambda i: F.unhex(F.sha2(
                F.lower(F.hex(F.concat(F.get(last, 2 * i), F.coalesce(F.get(last, 2 * i + 1), F.lit(b""))))), 256)))
            return F.when(several | (F.size(last) > 1), F.concat(levels, F.array(pairs))).otherwise(levels)

        member = F.struct("position", *[c for c in nodes.columns if c not in ("tree", "size", "position")])
        runs = nodes.groupBy("tree", F.shiftright("position", PAGE_LEVELS).alias("block"), "size").agg(
            F.sort_array(F.collect_list(member)).alias("members"))
        built = runs.withColumn("all", F.aggregate(F.sequence(F.lit(1), F.lit(PAGE_LEVELS)), F.array(F.col("members.leaf")), higher))
        pages = saved(built.select(
            _page(F.col("tree"), height, F.col("block")).alias("page"), "size", "members",
            F.slice("all", 1, F.size("all") - 1).alias("levels"), F.element_at("all", -1)[0].alias("top"),
            F.when(several, _page(F.col("tree"), height + 1, F.shiftright("block", PAGE_LEVELS))).alias("parent"),
            F.when(several, F.col("block") % PAGE).cast("int").alias("place")), "tree-pages")
        yield pages
        nodes = pages.where("parent is not null").select(
            "page.tree", F.col("page.block").alias("position"), F.ceil(F.col("size") / PAGE).alias("size"), F.col("top").alias("leaf"))
        most, height = (-(-most // PAGE) if most > PAGE else 0), height + 1


@contextmanager
def _no_row_limit(spark: SparkSession) -> Iterator[None]:
    """Recursive queries stop at a million rows unless told otherwise."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def verified_records(records: DataFrame) -> DataFrame:
    """Build the tree over ``records`` and check what is claimed of each of them against its root.

    ``records`` has ``id``, ``part`` (its group), ``leaf`` (its digest, see
    ``record_digest``) and ``claimed``, the digest of the record as somebody
    presents it; other columns are ignored.  Returned are ``id, leaf, subroot``
    (of the group), ``root``, ``proof`` (the digests of all siblings from the leaf to
    the root, as bytes), ``folded_root``, which follows from the claimed digest
    and the proof, and ``verified``, whether that is the root.

    Groups stand in bytewise order, null first.  Records are ordered by id,
    null first; repeated ids by digest, and repeated rows are leaves of their
    own.  A single leaf is its own root, with an empty proof.  No records give
    no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit("-"))
    leaves = _numbered(records.select(tree.alias("tree"), "id", F.unhex("leaf").alias("leaf"),
                                      F.when(F.col("claimed") != F.col("leaf"), F.unhex("claimed")).alias("claimed")), "id", "leaf", "claimed")
    grouped = list(_pages(leaves))
    tops = [p.where("parent is null").select(F.lit("").alias("tree"), F.col("page.tree").alias("part"), F.col("top").alias("leaf"))
            for p in grouped]
    roots = saved(_numbered(reduce(DataFrame.union, tops), "part"), "group-roots") if tops else None
    if roots is None:
        text = F.lit("")
        return leaves.select("id", text.alias("leaf"), text.alias("subroot"), text.alias("root"), F.lit(b"").alias("proof"),
                             text.alias("folded_root"), F.lit(True).alias("verified"))
    above = roots.select(F.col("part").alias("name"), _page(F.lit(""), 0, F.shiftright("position", PAGE_LEVELS)).alias("parent"),
                         (F.col("position") % PAGE).cast("int").alias("place"))

    def joined(pages: DataFrame) -> DataFrame:
        """The last page of every group leads on to the tree of all groups."""
        inner = pages.where("parent is not null").withColumn("subroot", F.lit(None).cast("binary"))
        last = pages.where("parent is null").drop("parent", "place").join(above, F.col("page.tree") == F.col("name"))
        return inner.unionByName(last.withColumn("subroot", F.col("top")).drop("name")).drop("size")

    lowest = joined(grouped[0])
    of_roots = [p.drop("size", "members").withColumn("subroot", F.lit(None).cast("binary")) for p in _pages(roots)]
    upper = saved(reduce(DataFrame.unionByName, [*[joined(p).drop("members") for p in grouped[1:]], *of_roots]), "upper-pages")
    with _no_row_limit(records.sparkSession):
        climbed = saved(records.sparkSession.sql(_CLIMB, lowest=lowest, upper=upper), "climbed")
    each = grouped[0].join(climbed, "page").select("levels", "folded", "proof", "subroot", "root", F.posexplode("members").alias("i", "m"))

    def text(digest: Column | str) -> Column:
        return F.lower(F.hex(digest))

    return each.select(
        "m.id", text("m.leaf").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"),
        F.concat(F.expr(_siblings("levels", "i")), "proof").alias("proof"), text(F.get("folded", F.col("i"))).alias("folded_root"),
        (F.get("folded", F.col("i")) == F.col("root")).alias("verified"))
