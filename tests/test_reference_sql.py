"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from floorgraph.plans.sql import reference_sql
from tests.compare import differences
from tests.reference_jobs import JOBS

SQL = reference_sql()


def test_every_reference_sql_has_a_job():
    assert set(SQL) <= set(JOBS) | {"total_travel_times"}
    assert "total_travel_times" in JOBS


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = data_dir / folder_name
    if not folder.exists():
        pytest.skip(f"{folder} is missing")
    if folder_name != "sf0.001" and "RECURSIVE" in SQL[name]:
        pytest.skip("the recursive reference SQL is only run on the smallest tables")
    df = JOBS[name](spark, str(folder))
    assert differences(df, folder, SQL[name]) == []
