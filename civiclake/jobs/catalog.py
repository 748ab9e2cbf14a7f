"""Job discovery and reference SQL loading."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

_TOPICS = "layers gold dashboard quality incremental streams requests parcels places models".split()
_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_DIRECTIVE = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name and ordered by topic."""
    modules = [import_module(f"{__package__}.{topic}") for topic in _TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_jobs_with_reference_sql() -> list[str]:
    """List the jobs whose exact result is specified by a reference SQL query."""
    return [name for name in get_all_jobs() if (_SQL_FOLDER / f"{name}.sql").is_file()]


def load_reference_sql(name: str) -> str:
    """Load the DuckDB query that produces the same rows as the named job from the input tables.

    The queries are written for clarity rather than scale, and tests validate the jobs against them.
    """
    return resolve_sql_dependencies(
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    )


def resolve_sql_dependencies(sql: str) -> str:
    """Add ``a.sql`` and ``b.sql`` as CTEs to a query that declares ``-- Uses: a, b``."""
    dependencies = [
        table for line in _USES_DIRECTIVE.findall(sql) for table in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{table} AS (\n{load_reference_sql(table)}\n)" for table in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
