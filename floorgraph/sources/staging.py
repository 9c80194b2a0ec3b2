"""Staging of raw CAD features into clean, typed, upload-keyed tables.

Exact repeated rows are dropped, empty attribute strings become NULL and
every feature gets a status: ``ok`` or the first reason it cannot be used.
Staged and quarantined rows are written in ``GROUPS`` partitions of uploads with
dynamic partition overwrite.  Re-running an upload replaces its rows; other
uploads of its partition are written again as they were.  An upload that has
no rows in one of the tables gets one with a null ``gid`` there, so that its
partition is written even if nothing else is left in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgraph.sources.versions import read_if_there

ATTRIBUTES = ("layer", "subclasses", "extendeden", "linetype", "entityhand", "text")


def _finite(p: Column) -> Column:
    return ~(F.isnan(p["x"]) | F.isnan(p["y"]) | (F.abs(p["x"]) == float("inf"))
             | (F.abs(p["y"]) == float("inf")) | p["x"].isNull() | p["y"].isNull())


def line_status(geom: Column) -> Column:
    """``no_geometry``, ``empty_part``, ``non_finite`` or ``ok`` for a multi-line."""
    empty = F.exists(geom, lambda part: F.coalesce(F.size(part), F.lit(0)) < 2)
    bad = F.exists(F.flatten(geom), lambda p: ~_finite(p))
    return (F.when(geom.isNull(), "no_geometry").when(empty, "empty_part")
            .when(bad, "non_finite").otherwise("ok"))


def point_status(geom: Column) -> Column:
    return F.when(geom.isNull(), "no_geometry").when(~_finite(geom), "non_finite").otherwise("ok")


def line_points(geom: Column) -> Column:
    return F.when(geom.isNull(), F.lit(0)).otherwise(
        F.aggregate(geom, F.lit(0), lambda acc, part: acc + F.coalesce(F.size(part), F.lit(0)))).cast("bigint")


def clean_attributes(df: DataFrame) -> DataFrame:
    """Empty strings in the free-text attributes become NULL; layer and text bytes are kept."""
    for c in ("extendeden", "linetype", "text"):
        df = df.withColumn(c, F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)))
    return df


def classify(lines: DataFrame, points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct features of both tables with ``status`` and ``n_points``."""
    l = (clean_attributes(lines.dropDuplicates(["upload_id", "gid"]))
         .withColumn("status", line_status(F.col("geom"))).withColumn("n_points", line_points(F.col("geom"))))
    p = (clean_attributes(points.dropDuplicates(["upload_id", "gid"]))
         .withColumn("status", point_status(F.col("geom")))
         .withColumn("n_points", F.when(F.col("geom").isNull(), 0).otherwise(1).cast("bigint")))
    return l, p


ROWS_PER_FILE = 1_000_000
GROUPS = 64


def write_partitioned(df: DataFrame, path: str, keys: tuple, spread_by: str,
                      rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions it holds.

    Each key is spread over ``ceil(rows / rows_per_file)`` writer tasks by a
    hash of ``spread_by``, so one very large key (a campus drawing can hold
    a tenth of all rows) is written by many tasks while a small one still
    lands in a single file.  The per-key row counts are one small aggregate
    row per key.
    """
    keys = list(keys)
    sizes = df.groupBy(*keys).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).alias("_files"))
    spread = df.join(sizes, keys).withColumn("_file_no", F.pmod(F.xxhash64(spread_by), F.col("_files")))
    (spread.repartition(*keys, "_file_no").drop("_files", "_file_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def write_by_upload(df: DataFrame, path: str, delivered: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the features of the ``delivered`` uploads in place of their earlier ones."""
    group = F.pmod(F.xxhash64("upload_id"), F.lit(GROUPS)).cast("int")
    rows, before = df.withColumn("upload_group", group), read_if_there(df.sparkSession, path)
    if before is not None:
        others = before.join(delivered.select(group.alias("upload_group")).distinct(), "upload_group", "left_semi")
        rows = rows.unionByName(others.join(delivered, "upload_id", "left_anti"))
    write_partitioned(rows, path, ("upload_group",), "gid", rows_per_file)


def stage(lines: DataFrame, points: DataFrame, out_dir: str) -> DataFrame:
    """Write staged and quarantined features under ``out_dir`` and return the status of each feature.

    Returns ``source, upload_id, gid, layer, status, n_points``.
    """
    l, p = classify(lines, points)
    status = (l.select(F.lit("lines").alias("source"), "upload_id", "gid", "layer", "status", "n_points")
              .unionByName(p.select(F.lit("points").alias("source"), "upload_id", "gid", "layer", "status", "n_points")))
    l, p = l.persist(), p.persist()
    delivered = l.select("upload_id").union(p.select("upload_id")).distinct()

    def write(df: DataFrame, name: str) -> None:
        without = delivered.join(df.select("upload_id").distinct(), "upload_id", "left_anti")
        write_by_upload(df.unionByName(without, allowMissingColumns=True), f"{out_dir}/{name}", delivered)

    write(l.where(F.col("status") == "ok").drop("status"), "lines")
    write(p.where(F.col("status") == "ok").drop("status"), "points")
    rejects = (l.where(F.col("status") != "ok").select("upload_id", "gid", F.lit("lines").alias("table_name"),
                                                        F.col("status").alias("reason"))
               .unionByName(p.where(F.col("status") != "ok").select(
                   "upload_id", "gid", F.lit("points").alias("table_name"), F.col("status").alias("reason"))))
    write(rejects, "quarantine")
    l.unpersist()
    p.unpersist()
    return status
