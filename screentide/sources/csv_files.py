"""Batch and streaming I/O for CSV files with a header line."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.types import StringType, StructType

from screentide.functions.expressions import evaluate_once, quoted
from screentide.functions.parsing import split_csv_line, unquote_field, parse_as
from screentide.sources.paths import Paths, as_list, scan_all

_FILE_OPTIONS = {"header": True, "recursiveFileLookup": True}

# Use Spark's reader only to skip headers and blank lines. If it also split fields, one malformed
# line with too many would fail the whole job, and results could differ from the strict loader.
# The separator is a line terminator, so it never occurs within a line.
_RAW_LINE_OPTIONS = {**_FILE_OPTIONS, "sep": "\r", "quote": ""}

# Row filter for each parse mode. The `sound` column is true for well-formed lines.
_MODE_FILTERS = {
    "PERMISSIVE": "true",
    "DROPMALFORMED": "sound",
    "FAILFAST": "assert_true(sound, 'Malformed line: ' || line) IS NULL",
}


def split_columns(lines_df: DataFrame, line_col: str, schema: StructType) -> DataFrame:
    """Add a `fields` array and one string column per `schema` field, matched by position."""
    field_exprs = [
        f"get(fields, {index}) AS {quoted(name)}"
        for index, name in enumerate(schema.names)
    ]
    return (
        lines_df.withColumn("fields", split_csv_line(line_col))
        .selectExpr("*", *field_exprs)
        .withColumns({name: unquote_field(name) for name in schema.names})
    )


def parse_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the `schema` columns and parse them to their types. Invalid values become null."""
    non_string_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    parsed_cols = {
        field.name: parse_as(field.name, field.dataType) for field in non_string_fields
    }
    return df.selectExpr(*map(quoted, schema.names)).withColumns(parsed_cols)


def _is_well_formed(schema: StructType) -> Column:
    """Check that a split line has the expected field count and each field is null or parseable."""
    field_checks = (
        col(quoted(field.name)).isNull()
        | parse_as(field.name, field.dataType).isNotNull()
        for field in schema
    )
    return reduce(and_, field_checks, size("fields") == len(schema))


def read_csv(
    spark: SparkSession, paths: Paths, schema: StructType, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read CSV files or folders, mapping fields to `schema` by position and ignoring header names.

    By default, unparseable fields become null, short lines are padded with nulls, and extra fields
    are dropped. `DROPMALFORMED` skips all such lines and `FAILFAST` raises an error on them.
    """
    if mode not in _MODE_FILTERS:
        raise ValueError(
            f"The mode is one of {', '.join(_MODE_FILTERS)}, not {mode!r}."
        )
    lines_df = scan_all(
        paths, spark.read.schema("line string").options(**_RAW_LINE_OPTIONS).csv
    )
    split_df = split_columns(lines_df, "line", schema)
    if mode != "PERMISSIVE":
        split_df = split_df.withColumn(
            "sound", evaluate_once(_is_well_formed(schema))
        ).where(_MODE_FILTERS[mode])
    return parse_columns(split_df, schema)


def stream_csv(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream CSV files from a landing folder, parsing them the same way as `read_csv`."""
    lines_df = (
        spark.readStream.schema("line string")
        .options(**_RAW_LINE_OPTIONS, **options)
        .csv(folder)
    )
    return parse_columns(split_columns(lines_df, "line", schema), schema)


def read_csv_inferred(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read CSV files and infer their shared schema, which takes an extra pass over the data."""
    return spark.read.option("timeZone", "UTC").csv(
        as_list(paths), inferSchema=True, **_FILE_OPTIONS
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with a header, preserving whitespace. Fails if `folder` exists."""
    df.write.csv(
        folder,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
