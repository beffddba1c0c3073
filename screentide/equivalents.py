"""DuckDB reference queries for validating job results against a second engine.

Each query is a `.sql` file next to the job's code and can reference another query as a table with
`${name}`. The queries favour readability over performance and are never run by Spark.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_equivalent(job_name: str) -> bool:
    """Return whether the job has a reference SQL query."""
    return job_name in _find_sql_files()


def get_equivalent_sql(query_name: str) -> str:
    """Return a self-contained query that reads from views named after the input tables."""
    return expand_sql_references(
        _find_sql_files()[query_name].read_text(encoding="utf-8")
    )


def expand_sql_references(sql: str) -> str:
    """Inline each `${name}` reference as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_equivalent_sql(match[1])})", sql
    )
