"""Updates to the category lookup table."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.expressions import named
from screentide.operators.categories import apply_category_updates, with_category
from screentide.plans import inputs
from screentide.schemas import CATEGORIES_SCHEMA
from screentide.sources.tables import read_table
from screentide.sources.versioned import VersionedTable
from screentide.workspace import new_scratch_path


def store_updated_lookup(
    categories_df: DataFrame, updates_df: DataFrame, target: str
) -> DataFrame:
    """Commit the updated lookup table as the current version at `target` and read it back."""
    table = VersionedTable(
        categories_df.sparkSession, target, CATEGORIES_SCHEMA, by_day=False
    )
    table.replace(apply_category_updates(categories_df, updates_df))
    return table.read()


def compute_recategorized_usage(
    raw_df: DataFrame, old_lookup_df: DataFrame, new_lookup_df: DataFrame
) -> DataFrame:
    """Aggregate usage by each application's category in the old and new lookup tables."""
    usage_df = (
        raw_df.where("application IS NOT NULL")
        .groupBy("application")
        .agg(*named(row_count="count(*)", total_time="sum(time_spent)"))
    )
    old_category_df = with_category(usage_df, old_lookup_df).withColumnRenamed(
        "category", "old_category"
    )
    transitions_df = with_category(old_category_df, new_lookup_df).withColumnRenamed(
        "category", "new_category"
    )
    return transitions_df.groupBy("old_category", "new_category").agg(
        *named(
            applications="count(*)",
            row_count="sum(row_count)",
            total_time="sum(total_time)",
        )
    )


@job
def merge_category_updates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save the updated lookup table and report usage by old and new category."""
    old_lookup_df = inputs.categories(spark, data_dir)
    updates_df = read_table(spark, data_dir, "category_updates")
    new_lookup_df = store_updated_lookup(
        old_lookup_df, updates_df, target or new_scratch_path(spark, "lookup")
    )
    return compute_recategorized_usage(
        inputs.read_raw_activity(spark, data_dir), old_lookup_df, new_lookup_df
    )
