"""Unoptimized DuckDB SQL reference queries that define each job's expected result.

The queries live in a ``sql`` folder next to the job's module and are named after the job. Tests
compare the Spark results against them. A ``$name`` placeholder expands to ``sources/sql/name.sql``,
which holds common table expressions that parse the JSON documents.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from string import Template


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference query, or ``None`` if its result is approximate or model-based."""
    sql_path = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return expand_sql_fragments(sql_path.read_text()) if sql_path.is_file() else None


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with its shared SQL fragment."""
    template = Template(sql)
    fragments_dir = files("playledger.sources") / "sql"
    fragments = {
        name: expand_sql_fragments((fragments_dir / f"{name}.sql").read_text()).strip()
        for name in template.get_identifiers()
    }
    return template.safe_substitute(fragments)
