"""Helpers for building test DataFrames and comparing them with expected rows or DuckDB results."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from screentide.equivalents import expand_sql_references
from screentide.schemas import ACTIVITY_SCHEMA

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def at(text: str | None) -> datetime | None:
    """Parse an ISO 8601 string representing a UTC timestamp."""
    return text and datetime.fromisoformat(text)


def use(
    when="2023-10-02 10:00", user=1, who="30-F", app="A", time=10, counters=(1, 0, 0)
) -> tuple:
    """Build an activity row with valid defaults for unspecified fields."""
    return (
        at(when) if isinstance(when, str) else when,
        user,
        who,
        app,
        time,
        *counters,
    )


def make_arrow_table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: StructType | str = ACTIVITY_SCHEMA,
):
    """Create a DataFrame from tuples, using the activity schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        make_arrow_table(to_arrow_schema(schema), rows), schema
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str, sql: str, **views: DataFrame | pa.Table) -> list[tuple]:
    """Run SQL in DuckDB over the input tables, registering each keyword argument as a view."""
    with connect_duckdb(data_dir) as connection:
        for name, table in views.items():
            connection.register(
                name, table if isinstance(table, pa.Table) else table.toArrow()
            )
        return connection.sql(expand_sql_references(sql)).fetchall()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 to mask rounding errors."""
    exact_keys, float_keys = [], []
    for column in table.columns:
        if pa.types.is_floating(column.type):
            float_keys.append(column.cast(pa.float32(), safe=False))
        else:
            exact_keys.append(
                pc.binary_join(column, "\n")
                if pa.types.is_list(column.type)
                else column
            )
    keys = pa.table(
        exact_keys + float_keys, names=[str(i) for i in range(table.num_columns)]
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _values_match(got: pa.ChunkedArray, wanted: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(got.type):
        is_close = np.isclose(got.to_numpy(), wanted.to_numpy(), rtol=1e-7, atol=1e-9)
        return is_close | pc.and_(got.is_null(), wanted.is_null()).to_numpy()
    if got.equals(wanted):
        return np.full(len(got), True)
    return np.array(
        [left == right for left, right in zip(got.to_pylist(), wanted.to_pylist())]
    )


def assert_rows(
    actual: DataFrame,
    expected: Iterable[tuple] | DataFrame | pa.Table,
    ordered: bool = False,
) -> None:
    """Assert that `actual` has exactly the expected rows, within floating-point tolerance."""
    got = actual.toArrow()
    schema = pa.schema([field.with_nullable(True) for field in got.schema])
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if not isinstance(expected, pa.Table):
        expected = make_arrow_table(schema, expected)
    wanted = expected.cast(schema)
    if not ordered:
        got, wanted = _sort_for_comparison(got), _sort_for_comparison(wanted)
    min_len = min(len(got), len(wanted))
    matches = np.all(
        [*map(_values_match, got[:min_len].columns, wanted[:min_len].columns)], axis=0
    )
    for i in np.flatnonzero(~matches)[:1]:
        actual_row, expected_row = (
            table.take([i]).to_pylist() for table in (got, wanted)
        )
        raise AssertionError(f"{actual_row} != {expected_row}")
    assert len(got) == len(wanted), f"{len(got)} rows instead of {len(wanted)}"


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that `actual` has the same schema and rows as the result of `sql` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(expand_sql_references(sql))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_rows(actual, expected.to_arrow_table(), ordered)
