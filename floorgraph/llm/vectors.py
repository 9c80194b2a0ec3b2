"""Vector columns: which rows count, repeated vectors, and final rankings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An array column without nulls, all of one length, as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, id_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that have an id and only finite components.

    Where lengths differ, vectors of the most frequent length count.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    return rows.join(F.broadcast(length), F.size("vector") == F.col("n")).select("id", "vector")


def first_copies(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of each distinct vector, those with the smallest ids.

    A ranking of ``most`` places that goes by the vector and then by the
    smaller id never has others.
    """
    place = F.row_number().over(W.partitionBy("vector").orderBy("id"))
    return rows.distinct().withColumn("place", place).where(F.col("place") <= most).select("id", "vector")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with ranks from 1; ties go to the smaller id."""
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
