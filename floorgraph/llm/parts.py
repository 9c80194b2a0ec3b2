"""How far corpus jobs spread their rows."""

from __future__ import annotations

from pyspark.sql import SparkSession


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which users set to fit their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
