"""Structured Streaming jobs that keep current tables up to date.

Each job reads a folder of Parquet files as a stream and upserts every
micro-batch into a state table with ``foreachBatch``.  State versions are
written per epoch and recorded in a small commit log, and a replayed epoch
rebuilds its version from the one before it, so a restart at any point
(with the same checkpoint location) neither loses nor duplicates rows.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorgraph.operators.occupancy import merge_surveys, of_rooms
from floorgraph.operators.revisions import merge_latest, visible
from floorgraph.sources.staging import line_status
from floorgraph.sources.versions import read_if_there


class EpochVersions:
    """Full-table versions of a state, one per committed epoch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        return read_if_there(self.spark, f"{self.path}/_log")

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest one older than epoch ``before``."""
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("epoch") < before)
        row = log.agg(F.max("epoch").alias("e")).first()
        if row is None or row["e"] is None:
            return None
        return self.spark.read.parquet(f"{self.path}/epoch={row['e']}")

    def commit(self, epoch: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch}")
        self.spark.createDataFrame([(epoch,)], "epoch long").write.mode("append").parquet(f"{self.path}/_log")


def _stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def run_revision_stream(spark: SparkSession, source_dir: str, schema: T.StructType, state_dir: str,
                        checkpoint: str, files_per_batch: int = 1) -> None:
    """Fold upload-log files into the plan-keyed current table until the folder is drained."""
    versions = EpochVersions(spark, state_dir)

    def upsert(batch: DataFrame, epoch: int) -> None:
        versions.commit(epoch, merge_latest(versions.latest(before=epoch), batch))

    q = (_stream(spark, source_dir, schema, files_per_batch).writeStream.foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_revision_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current revision of every plan; no rows before the first upload."""
    state = EpochVersions(spark, state_dir).latest()
    if state is None:
        return spark.createDataFrame([], "plan_id long, upload_id long, revision int, uploaded_at timestamp")
    return visible(state).select("plan_id", "upload_id", "revision",
                                  F.col("uploaded_at").cast("timestamp"))


def run_occupancy_stream(spark: SparkSession, source_dir: str, schema: T.StructType, state_dir: str,
                         checkpoint: str, files_per_batch: int = 1) -> None:
    """Fold survey files into the table of current headcounts."""
    versions = EpochVersions(spark, state_dir)

    def upsert(batch: DataFrame, epoch: int) -> None:
        versions.commit(epoch, merge_surveys(versions.latest(before=epoch), batch))

    q = (_stream(spark, source_dir, schema, files_per_batch).writeStream.foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_occupancy_table(spark: SparkSession, state_dir: str, rooms: DataFrame) -> DataFrame:
    """Current headcount of every stored room; no rows before the first survey."""
    state = EpochVersions(spark, state_dir).latest()
    if state is None:
        return spark.createDataFrame([], "graph_id long, stanza_id long, occupants int, surveyed_at timestamp")
    return of_rooms(state, rooms).select("graph_id", "stanza_id", "occupants", F.col("surveyed_at").cast("timestamp"))


def run_feature_stream(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str,
                       checkpoint: str, files_per_batch: int = 1) -> None:
    """Stage CAD line files exactly once: valid rows to ``staged``, rejects to ``quarantine``.

    Repeats of an (upload_id, gid) are dropped by streaming deduplication,
    whose state lives in the checkpoint; each epoch overwrites only its own
    partition of the two tables, so replays are idempotent.
    """
    deduped = _stream(spark, source_dir, schema, files_per_batch).dropDuplicates(["upload_id", "gid"])

    def write(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumn("status", line_status(F.col("geom"))).withColumn("epoch", F.lit(epoch)).cache()
        for name, cond in (("staged", F.col("status") == "ok"), ("quarantine", F.col("status") != "ok")):
            (rows.where(cond).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("epoch").parquet(f"{out_dir}/{name}"))
        rows.unpersist()

    q = (deduped.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def staged_feature_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Status of every streamed feature; a table without rows so far may not exist yet."""
    found = [df for name in ("staged", "quarantine") if (df := read_if_there(spark, f"{out_dir}/{name}")) is not None]
    if not found:
        return spark.createDataFrame([], "upload_id long, gid long, layer string, status string")
    return functools.reduce(DataFrame.union, [df.select("upload_id", "gid", "layer", "status") for df in found])
