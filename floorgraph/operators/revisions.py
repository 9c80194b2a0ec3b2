"""The drawing upload log: current revision per plan and revision order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATEST_ORDER = ("uploaded_at", "revision", "upload_id")


def latest_rows(log: DataFrame) -> DataFrame:
    """Per plan, the log row with the greatest (uploaded_at, revision, upload_id)."""
    keep = F.struct("upload_id", "revision", "uploaded_at", "action")
    return log.groupBy("plan_id").agg(F.max_by(keep, F.struct(*LATEST_ORDER)).alias("r"),
                                      F.sum((F.col("action") == "load").cast("long")).alias("revisions")
                                      ).select("plan_id", "r.*", "revisions")


def current_revisions(log: DataFrame) -> DataFrame:
    """Current revision of every plan; plans whose latest row is a withdrawal have none.

    ``plan_id, upload_id, revision, uploaded_at, revisions`` where
    ``revisions`` counts the plan's load rows.  Arrival order is irrelevant:
    the result is a function of the set of log rows, so merging the log in
    any split or order gives the same table.
    """
    latest = latest_rows(log)
    return latest.where(F.col("action") != "withdraw").select(
        "plan_id", "upload_id", "revision", F.col("uploaded_at").cast("timestamp"),
        F.col("revisions").cast("bigint"))


def load_order(log: DataFrame) -> DataFrame:
    """Load uploads of each plan in (uploaded_at, revision, upload_id) order with their predecessor."""
    loads = log.where(F.col("action") == "load")
    w = Window.partitionBy("plan_id").orderBy(*LATEST_ORDER)
    return loads.select("plan_id", "upload_id", "revision", "uploaded_at",
                        F.lag("upload_id").over(w).alias("prev_upload"))


def merge_latest(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Fold new log rows into the per-plan state; associative and order-free.

    The state keeps each plan's latest row *including* withdrawals, so an
    older row arriving later can never bring a withdrawn plan back, plus
    the running count of load rows.
    """
    incoming = latest_rows(rows)
    if state is None:
        return incoming
    both = state.unionByName(incoming)
    keep = F.struct("upload_id", "revision", "uploaded_at", "action")
    return both.groupBy("plan_id").agg(F.max_by(keep, F.struct(*LATEST_ORDER)).alias("r"),
                                       F.sum("revisions").alias("revisions")).select("plan_id", "r.*", "revisions")


def visible(state: DataFrame) -> DataFrame:
    """The current-revision view of a merged state: withdrawn plans dropped."""
    return state.where(F.col("action") != "withdraw").select(
        "plan_id", "upload_id", "revision", F.col("uploaded_at").cast("timestamp"),
        F.col("revisions").cast("bigint"))
