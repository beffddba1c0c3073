"""Helpers for building column expressions as Spark SQL strings.

A SQL string reaches the JVM in one call, whereas the same expression built from `Column` operators
takes dozens. This keeps plan construction fast in micro-batches and loops.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def named(**expressions: str) -> list[Column]:
    """Return an aliased column for each `name="SQL expression"`, for use in `agg` or `select`."""
    return [expr(f"{text} AS {quoted(name)}") for name, text in expressions.items()]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list_sql(columns: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, columns))


def literal(text: str | None) -> str:
    """Convert a Python string or None to an escaped SQL literal."""
    if text is None:
        return "NULL"
    # Spark applies variable substitution to "${name}" even inside string literals.
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def all_not_null_sql(*columns: str) -> str:
    """Build a predicate that all columns are non-null, suitable for Parquet predicate pushdown."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) + ")"


def content_checksum_sql(*columns: str) -> str:
    """Build an order-independent 128-bit checksum aggregate over `columns`, counting duplicates."""
    hash_args = ", ".join(f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns)
    hash_sums = (
        f"sum(cast(xxhash64({seed}, {hash_args}) AS decimal(28)))" for seed in (1, 2)
    )
    return f"concat_ws('/', count(*), {', '.join(hash_sums)})"


def evaluate_once(column: Column) -> Column:
    """Prevent Spark from inlining `column` into downstream filters and recomputing it per use."""
    return explode(array(column))
