"""Builders of the warehouse tables and reports, and the jobs that run them.

Each area module holds pure builders (``build_*``, DataFrames in and out, no actions except
where a docstring says so) and job functions named after the query they answer, taking
``(spark, source_dir)`` where ``source_dir`` holds one Parquet file per raw table. A query with an
independent SQL statement of its result has a ``<query>.sql`` file beside these modules, written
for DuckDB over views named after the raw tables; :func:`reference_sql` reads it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(query: str) -> str | None:
    """The SQL statement that states ``query``'s result, or None when there is none."""
    path = resources.files(__package__).joinpath(f"{query}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all queries that have a reference SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
