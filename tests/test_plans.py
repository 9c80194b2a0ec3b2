"""Physical plans of the main pipelines: no pairing of all rows, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from floorgraph.operators import drawing as dr
from floorgraph.operators import graph as graph_ops
from floorgraph.sources.tables import table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_stored_graph_plan(spark, folder):
    rooms = table(spark, folder, "graph_rooms")
    links = table(spark, folder, "graph_links")
    nodes = graph_ops.graph_nodes(rooms, links)
    numbered = graph_ops.numbered_edges(nodes, graph_ops.graph_edges(links))
    text = plan_text(graph_ops.degrees(nodes, numbered))
    assert not any(f in text for f in FORBIDDEN)
    scan = plan_text(links.select("graph_id", "st_length").where("st_length > 100"))
    assert "PushedFilters: [IsNotNull(st_length), GreaterThan(st_length,100)]" in scan
    assert "ReadSchema: struct<graph_id:bigint,st_length:bigint>" in scan


def test_layer_filters_reach_the_scan(spark, folder):
    """Features of other layers are dropped while reading, before repeated rows are removed."""
    lines = table(spark, folder, "cad_lines")
    for job in (dr.door_leaves, dr.floor_layers, dr.space_polygons, dr.feature_numbering):
        text = job(lines)._jdf.queryExecution().executedPlan().toString()
        for scan in text.split("FileScan parquet")[1:]:
            assert "DataFilters: [" in scan and "layer" in scan.split("DataFilters: ")[1].split("]")[0], text[:3000]
            assert "extendeden" not in scan.split("ReadSchema")[1].split("\n")[0]
