"""Schema inference across many CSV files at once, to detect schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampNTZType

from screentide.catalog import job
from screentide.functions.expressions import named
from screentide.functions.parsing import split_csv_line, unquote_field, matches_type_sql
from screentide.sources.csv_lines import IS_HEADER
from screentide.sources.tables import read_table

# Each value is assigned the first matching type. Numeric types are ordered narrowest to widest.
_CANDIDATE_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
}


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each file and header column.

    Only empty fields are treated as missing; whitespace-only fields count as values. All files are
    processed in a single aggregation, which scales regardless of file count or individual file size.
    """
    type_ranks = {
        name: rank for rank, name in enumerate([*_CANDIDATE_TYPES, "string"], 1)
    }
    when_clauses = " ".join(
        f"WHEN {matches_type_sql('field', data_type)} THEN {type_ranks[name]}"
        for name, data_type in _CANDIDATE_TYPES.items()
    )
    rank_sql = f"CASE WHEN line_no = 1 OR field IS NULL THEN NULL {when_clauses} ELSE {type_ranks['string']} END"
    widest_type = f"elt(widest, {', '.join(map(repr, type_ranks))})"
    return (
        lines.where(f"line_no != 1 OR ({IS_HEADER})")
        .select(
            "file_id",
            "line_no",
            posexplode(split_csv_line("raw_line")).alias("place", "field"),
        )
        .withColumn("field", unquote_field("field"))
        .selectExpr("*", f"{rank_sql} AS rank")
        .groupBy("file_id", "place")
        .agg(
            *named(
                column_name="max(coalesce(field, '')) FILTER (WHERE line_no = 1)",
                narrowest="min(rank)",
                widest="max(rank)",
                filled="count(rank)",
            )
        )
        .where("column_name IS NOT NULL")
        .selectExpr(
            "file_id",
            "place + 1 AS position",
            "column_name",
            f"if(widest <= {type_ranks['double']} OR widest = narrowest, {widest_type}, 'string')"
            " AS data_type",
            "filled",
        )
    )


@job
def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and inferred types of every raw activity file."""
    return infer_column_types(read_table(spark, data_dir, "activity_csv_lines"))
