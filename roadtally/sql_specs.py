"""Reference SQL that defines each query's expected result, used to verify the Spark jobs.

The statements are in the ``sql`` directories next to the queries. They use DuckDB's dialect, read views named
after the input tables, and favour clarity over scalability. A statement can select from another by file name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("roadtally.plans", "roadtally.streaming")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in _PACKAGES
        for entry in (files(package) / "sql").iterdir()
        if entry.name.endswith(".sql")
    }


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the statements that ``sql`` transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
        if name in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
        )
    )


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_files())


def complete(sql: str) -> str:
    """Return ``sql`` with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_files()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_statement(name: str) -> str:
    """Build runnable SQL for the statement ``name``, including its dependencies."""
    return complete(_load_sql_files()[name])
