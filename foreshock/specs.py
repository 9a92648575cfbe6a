"""Reference SQL queries for job outputs, which the tests run in DuckDB and compare with Spark's results.

Each query is a ``.sql`` file next to its job. A ``-- uses: a, b`` line declares other queries that it reads as CTEs.
"""

import re
from datetime import date
from functools import cache
from pathlib import Path

from foreshock.schemas import ARRIVAL_TIME_COLUMNS


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = ", ".join(
        re.findall(r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE)
    )
    return [
        resolved
        for dep in direct_deps.split(", ")
        if dep
        for resolved in _resolve_dependencies(dep)
    ] + [name]


def build_spec_query(
    name: str, through: date | None = None, **table_queries: str
) -> str:
    """Build a single query that runs ``<name>.sql`` against the landing tables as of the end of ``through``.

    ``table_queries`` are named CTEs that override or supplement the landing tables.
    """
    arrival_cols = ARRIVAL_TIME_COLUMNS if through else {}
    as_of_ctes = {
        feed: f"FROM main.{feed} WHERE ({time_col}::DATE > '{through}') IS NOT true"
        for feed, time_col in arrival_cols.items()
    }
    ctes = (
        as_of_ctes
        | table_queries
        | {
            cte_name: _load_sql_statements()[cte_name]
            for cte_name in _resolve_dependencies(name)
        }
    )
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
