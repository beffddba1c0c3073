"""Deduplication of overlapping exports by hour, user and application."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.expressions import all_not_null_sql
from screentide.operators.combining import union_by_name
from screentide.operators.ordering import max_row_per_key
from screentide.plans import inputs
from screentide.schemas import ACTIVITY_SCHEMA, ACTIVITY_KEY, COUNTERS
from screentide.sources.parquet import save_parquet
from screentide.workspace import new_scratch_path


def merge_exports(export_dfs: Sequence[DataFrame]) -> DataFrame:
    """Deduplicate rows with non-null keys, recording each key's input row count in `copies`.

    Pass exports oldest first. Keeps the latest export's row, breaking ties by highest counters.
    """
    combined_df = union_by_name(
        df.selectExpr("*", f"{idx} AS export") for idx, df in enumerate(export_dfs)
    )
    deduplicated_df = max_row_per_key(
        combined_df.where(all_not_null_sql(*ACTIVITY_KEY)),
        ACTIVITY_KEY,
        ["export", *COUNTERS, "age_gender"],
        copies="count(*)",
    )
    return deduplicated_df.selectExpr(*ACTIVITY_SCHEMA.names, "copies")


def get_incomplete_rows(export_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return rows with a null in any key column, which `merge_exports` excludes."""
    return union_by_name(export_dfs).where(f"NOT {all_not_null_sql(*ACTIVITY_KEY)}")


def store_merged(export_dfs: Sequence[DataFrame], target: str) -> DataFrame:
    """Write the `merged` and `incomplete` tables under `target` and return the merged table."""
    merged_df = save_parquet(merge_exports(export_dfs), f"{target}/merged")
    save_parquet(get_incomplete_rows(export_dfs), f"{target}/incomplete")
    return merged_df


@job
def dedupe_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the exports by hour, user and application, and save the result."""
    export_dfs = list(inputs.exports(spark, data_dir).values())
    return store_merged(export_dfs, target or new_scratch_path(spark, "deduped"))
