"""Room headcount surveys: the current count per room."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_occupancy(surveys: DataFrame, rooms: DataFrame) -> DataFrame:
    """Latest usable survey per (graph_id, stanza_id) present in ``rooms``.

    Surveys with NULL occupants are ignored; the latest is the greatest
    ``surveyed_at``, ties to the greater ``survey_id``; arrival time does not
    matter.  ``surveys`` counts the usable surveys of the room.
    """
    known = rooms.select("graph_id", "stanza_id").distinct()
    usable = surveys.where(F.col("occupants").isNotNull()).join(known, ["graph_id", "stanza_id"], "left_semi")
    latest = usable.groupBy("graph_id", "stanza_id").agg(
        F.max_by(F.struct("occupants", "surveyed_at"), F.struct("surveyed_at", "survey_id")).alias("s"),
        F.count(F.lit(1)).alias("surveys"))
    return latest.select("graph_id", "stanza_id", "s.occupants", "s.surveyed_at",
                         F.col("surveys").cast("bigint"))


def merge_surveys(state: DataFrame | None, surveys: DataFrame) -> DataFrame:
    """Fold a batch of surveys into the table of current headcounts.

    The state holds ``graph_id, stanza_id, occupants, surveyed_at,
    survey_id, surveys``; a late survey older than the current one never
    replaces it, whatever the arrival order.  Places that aren't stored as
    rooms are kept too, since their rooms may arrive later (see ``of_rooms``).
    """
    incoming = surveys.where(F.col("occupants").isNotNull()).select(
        "graph_id", "stanza_id", "occupants", "surveyed_at", "survey_id", F.lit(1).cast("bigint").alias("surveys"))
    both = incoming if state is None else state.unionByName(incoming)
    keep = F.struct("occupants", "surveyed_at", "survey_id")
    return both.groupBy("graph_id", "stanza_id").agg(
        F.max_by(keep, F.struct("surveyed_at", "survey_id")).alias("s"),
        F.sum("surveys").cast("bigint").alias("surveys")).select("graph_id", "stanza_id", "s.*", "surveys")


def of_rooms(state: DataFrame, rooms: DataFrame) -> DataFrame:
    """The current headcounts of the rooms that are stored now."""
    return state.join(rooms.select("graph_id", "stanza_id").distinct(), ["graph_id", "stanza_id"], "left_semi")
