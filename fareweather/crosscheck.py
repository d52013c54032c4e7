"""Reference DuckDB SQL for independently verifying the results of Spark jobs.

A job's SQL is stored in ``<job name>.sql`` next to its module. It assumes the default parameters
and queries views named after the source tables. An optional first line ``-- uses: a, b`` declares
the other SQL files it depends on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql(name: str) -> bool:
    """Return whether the job has a reference SQL file."""
    return name in _load_sql_files()


def duckdb_sql(name: str) -> str:
    """Return the job's SQL as a self-contained statement, with dependencies inlined as CTEs."""
    dependencies = dict.fromkeys(_iter_dependencies(name))
    if not dependencies:
        return _load_sql_files()[name]
    ctes = ",\n".join(
        f"{table} AS (\n{_load_sql_files()[table]})" for table in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"


def _iter_dependencies(name: str) -> Iterator[str]:
    header = _load_sql_files()[name].partition("\n")[0]
    if header.startswith(_USES_PREFIX):
        for table in map(str.strip, header.removeprefix(_USES_PREFIX).split(",")):
            yield from _iter_dependencies(table)
            yield table
