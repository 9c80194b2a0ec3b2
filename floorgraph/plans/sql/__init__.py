"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the result of the job of that name from the
input tables registered as views under their table names.  The test suite
runs them to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
