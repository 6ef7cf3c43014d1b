"""Reference SQL queries that define the expected output of the jobs.

A job whose result can be expressed in SQL has a ``<job>.sql`` file next to its module. The query runs on
DuckDB over views named after the source tables and is not meant to scale. Tests compare the job's output to it.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def load_reference_sql(job: Callable) -> str | None:
    """Return the reference query for ``job``, or None if it has none."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
