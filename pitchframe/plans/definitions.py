"""Reference implementations of the jobs in DuckDB SQL.

Each file in `sql/` defines one table from the input tables and other files' tables. They share no
code with the Spark jobs, and the tests compare the two. A table name suffixed with `_of_all_files`
refers to that table computed over all event files, including complete logs.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_ALL_FILES_SUFFIX = "_of_all_files"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by table name."""
    sql_files = sorted(
        (files(__package__) / "sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def build_standalone_query(query: str) -> str:
    """Inline the dependencies of `query` as CTEs, so it needs only the input tables."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name not in ctes and (dependency_sql := _load_sql(name)):
                add_dependencies(dependency_sql)
                ctes[name] = dependency_sql

    add_dependencies(query)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM ({query})" if ctes else query


def get_job_sql(name: str) -> str:
    """Return the standalone reference query for the job `name`."""
    return build_standalone_query(definitions()[name])


def _load_sql(name: str) -> str | None:
    if not name.endswith(_ALL_FILES_SUFFIX):
        return definitions().get(name)
    sql = definitions()[name.removesuffix(_ALL_FILES_SUFFIX)]
    for table in set(_TABLE_REFERENCE_PATTERN.findall(sql)) & set(definitions()):
        sql = re.sub(rf"\b{table}\b", table + _ALL_FILES_SUFFIX, sql)
    return re.sub(r"\bevent_files\b", "all_event_files", sql)
