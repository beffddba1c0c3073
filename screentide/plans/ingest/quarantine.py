"""Strict loading: a line is accepted only if every field parses, and quarantined otherwise."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType, StructType, TimestampNTZType

from screentide import schemas
from screentide.catalog import job
from screentide.functions.expressions import evaluate_once
from screentide.functions.parsing import matches_type_sql
from screentide.sources.csv_files import parse_columns, split_columns
from screentide.sources.csv_lines import IS_DATA
from screentide.sources.parquet import save_parquet
from screentide.sources.tables import read_table
from screentide.workspace import new_scratch_path


class LineCountMismatchError(RuntimeError):
    """Raised when the accepted and quarantined counts do not sum to the input data line count."""


def _rejection_reason(schema: StructType) -> Column:
    """Return the first validation error in a line's string columns, or null. Empty fields are valid."""
    checks = [
        (f"size(fields) < {len(schema)}", "too_few_fields"),
        (f"size(fields) > {len(schema)}", "too_many_fields"),
    ]
    for type_class, reason in (
        (TimestampNTZType, "bad_timestamp"),
        (IntegralType, "bad_number"),
    ):
        checks += [
            (f"NOT {matches_type_sql(field.name, field.dataType)}", reason)
            for field in schema
            if isinstance(field.dataType, type_class)
        ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in checks
    )
    return expr(f"CASE {when_clauses} END")


def validate_lines(
    lines: DataFrame, schema: StructType = schemas.ACTIVITY_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Split data lines into parsed valid rows and rejected lines with a rejection reason."""
    validated = split_columns(lines.where(IS_DATA), "raw_line", schema).withColumn(
        "reason", evaluate_once(_rejection_reason(schema))
    )
    accepted = parse_columns(validated.where("reason IS NULL"), schema)
    rejected = validated.where("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "raw_line"
    )
    return accepted, rejected


def load_with_quarantine(
    lines: DataFrame, target: str, schema: StructType = schemas.ACTIVITY_SCHEMA
) -> DataFrame:
    """Write `accepted` and `quarantine` under `target`, and return the quarantine table.

    Raises `LineCountMismatchError` if their combined row count differs from the data line count.
    """
    accepted, rejected = validate_lines(lines, schema)
    accepted = save_parquet(accepted, f"{target}/accepted")
    rejected = save_parquet(rejected, f"{target}/quarantine")
    input_count = lines.where(IS_DATA).count()
    output_count = accepted.select().union(rejected.select()).count()
    if output_count != input_count:
        raise LineCountMismatchError(
            f"{input_count} data lines came in, but {target} holds {output_count}."
        )
    return rejected


@job
def quarantine_activity_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save valid activity lines, and return malformed lines with their rejection reasons."""
    lines = read_table(spark, data_dir, "activity_csv_lines")
    return load_with_quarantine(lines, target or new_scratch_path(spark, "strict-load"))
