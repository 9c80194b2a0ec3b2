"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ("drawings", "cad_lines", "cad_points", "graph_rooms", "graph_links", "room_occupancy")


def duck_rows(folder: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalised(columns: list[str], rows: list, wanted: list[str]) -> list[tuple]:
    idx = [columns.index(c) for c in wanted]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def differences(spark_df, folder: Path, sql: str, limit: int = 5) -> list[str]:
    cols = spark_df.columns
    s_rows = normalised(cols, [tuple(r) for r in spark_df.collect()], cols)
    d_cols, d_rows = duck_rows(folder, sql)
    missing = [c for c in cols if c not in d_cols]
    if missing:
        return [f"reference lacks columns {missing}"]
    d_rows = normalised(d_cols, d_rows, cols)
    if s_rows == d_rows:
        return []
    s_set, d_set = set(s_rows), set(d_rows)
    only_s = sorted(s_set - d_set, key=str)[:limit]
    only_d = sorted(d_set - s_set, key=str)[:limit]
    return [f"spark rows {len(s_rows)} reference rows {len(d_rows)}", f"only spark: {only_s}",
            f"only reference: {only_d}"]
