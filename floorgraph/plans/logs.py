"""Jobs over the upload log and the occupancy surveys: current tables by upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorgraph.operators.occupancy import merge_surveys, of_rooms
from floorgraph.operators.revisions import merge_latest, visible
from floorgraph.session import work_path
from floorgraph.sources.tables import table
from floorgraph.sources.versions import current, publish


def _merge_new(spark: SparkSession, path: str, rows: DataFrame, key: str, merge) -> DataFrame:
    """Merge the rows whose ``key`` the table at ``path`` hasn't merged before, and return the new state.

    The keys are kept beside the state, so a log may be given again, in whole
    or in part, without being counted twice.
    """
    merged = current(spark, path, "merged")
    if merged is not None:
        rows = rows.join(merged, key, "left_anti")
    keys = rows.select(key)
    publish(spark, path, state=merge(current(spark, path, "state"), rows),
            merged=keys if merged is None else merged.union(keys))
    return current(spark, path, "state")


def current_drawing_revisions(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Merge the upload log into the plan-keyed current table; withdrawn plans are deleted."""
    path = state_dir or work_path(spark, "current-revisions")
    return visible(_merge_new(spark, path, table(spark, folder, "drawings"), "upload_id", merge_latest))


def current_room_occupancy(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Merge the surveys into the room-keyed current headcount table."""
    path = state_dir or work_path(spark, "current-occupancy")
    rooms = table(spark, folder, "graph_rooms")
    state = _merge_new(spark, path, table(spark, folder, "room_occupancy"), "survey_id", merge_surveys)
    return of_rooms(state, rooms).select("graph_id", "stanza_id", "occupants", F.col("surveyed_at").cast("timestamp"),
                      F.col("surveys").cast("bigint"))
