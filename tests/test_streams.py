"""The upload-log stream against the batch merge, with late rows, a withdrawal and a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from floorgraph.operators.revisions import current_revisions
from floorgraph.plans import logs
from floorgraph.streaming import jobs

SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("plan_id", T.LongType()),
    T.StructField("revision", T.IntegerType()), T.StructField("site_code", T.StringType()),
    T.StructField("building", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("action", T.StringType()), T.StructField("floors_declared", T.IntegerType())])


def row(upload, plan, rev, day, received, action="load"):
    t = dt.datetime(2024, 1, day)
    return (upload, plan, rev, "S1", "B", f"p{plan}/r{rev}.dwg", t, dt.datetime(2024, 2, received), action, None)


# Invented upload log: plan 1 gets revision 2 before its late revision 1 arrives; plan 2 is
# loaded and then withdrawn; plan 3 has two revisions issued at the same instant.
FILES = [
    [row(10, 1, 2, 5, 1), row(20, 2, 1, 3, 1)],
    [row(11, 1, 1, 2, 2), row(30, 3, 1, 4, 2)],
    [row(21, 2, 2, 6, 3, "withdraw"), row(31, 3, 2, 4, 3)],
    [row(32, 3, 1, 4, 4)],
]


def test_revision_stream_matches_batch_across_restart(spark, tmp_path):
    landing, state, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if i in (1, 3):
            jobs.run_revision_stream(spark, landing, SCHEMA, state, ckpt)
    streamed = {tuple(r) for r in jobs.current_revision_table(spark, state).collect()}
    everything = spark.createDataFrame([r for rows in FILES for r in rows], SCHEMA)
    batch = {tuple(r)[:4] for r in current_revisions(everything).collect()}
    assert streamed == batch
    # Plan 3: equal issue times, so the greater revision (upload 31) is current.
    assert {(r[0], r[1]) for r in streamed} == {(1, 10), (3, 31)}


def test_surveys_of_rooms_that_come_and_go(spark, tmp_path):
    """A survey may arrive before its room is stored, and a room may vanish."""
    surveys = spark.createDataFrame([(1, 1, 10, 4, dt.datetime(2024, 1, 1)), (2, 1, 11, 7, dt.datetime(2024, 1, 2)), (3, 1, 11, None, dt.datetime(2024, 1, 3))],
                                    "survey_id long, graph_id long, stanza_id long, occupants int, surveyed_at timestamp")
    rooms = {i: spark.createDataFrame([(1, i), (1, i)], "graph_id long, stanza_id long") for i in (10, 11)}
    folder, state = tmp_path / "tables", str(tmp_path / "kept")
    surveys.write.parquet(f"{folder}/room_occupancy.parquet")
    for room, people in ((10, 4), (11, 7)):
        rooms[room].write.mode("overwrite").parquet(f"{folder}/graph_rooms.parquet")
        assert [(r.stanza_id, r.occupants, r.surveys) for r in logs.current_room_occupancy(spark, str(folder), state).collect()] == [(room, people, 1)]
    jobs.run_occupancy_stream(spark, f"{folder}/room_occupancy.parquet", surveys.schema, str(tmp_path / "state"), str(tmp_path / "ckpt"))
    for room, people in ((10, 4), (11, 7)):
        assert [(r.stanza_id, r.occupants) for r in jobs.current_occupancy_table(spark, str(tmp_path / "state"), rooms[room]).collect()] == [(room, people)]


def test_tables_before_anything_arrived(spark, tmp_path):
    none = str(tmp_path / "none")
    rooms = spark.createDataFrame([(1, 1)], "graph_id long, stanza_id long")
    for df in (jobs.current_revision_table(spark, none), jobs.current_occupancy_table(spark, none, rooms), jobs.staged_feature_status(spark, none)):
        assert df.collect() == []
