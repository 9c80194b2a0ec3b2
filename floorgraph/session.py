"""Session helpers: the shared work folder and lineage cutting."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on
    the context).  When neither is set, a session with a ``local`` master gets
    a fresh temporary folder; on a cluster that is an error, since executors
    don't see each other's folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="floorgraph-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint, cutting its lineage.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(app: str = "floorgraph", cores: int | None = None) -> SparkSession:
    """A local session configured as the tests and examples use it."""
    master = f"local[{cores}]" if cores else "local[*]"
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", os.environ.get("FLOORGRAPH_SHUFFLE_PARTITIONS", "8"))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def task_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy grouped Python steps.

    Their input is small in bytes, so adaptive execution would coalesce it
    into very few tasks; an explicit count keeps every core busy.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism * 4, shuffle)
