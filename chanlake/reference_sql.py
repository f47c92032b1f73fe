"""Reference SQL for jobs whose result plain SQL can state.

Each ``<job>.sql`` file lies beside the module that implements the job and
computes the same result in DuckDB over views named after the input tables
(``wh_videos``, ``lake_channels``, ...). Tests compare the Spark jobs with
them.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE.rglob("*.sql"))}
