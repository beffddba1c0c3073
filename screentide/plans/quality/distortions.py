"""Impact of known data quality issues that the report does not correct."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import time_bucket_index
from screentide.functions.demographics import KNOWN_DEMOGRAPHICS
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.categories import deduplicate_categories
from screentide.operators.combining import union_by_name
from screentide.operators.comparison import aggregate_known_members
from screentide.plans import inputs
from screentide.plans.report.trend import build_enriched_cells
from screentide.plans.upkeep.dedupe import get_incomplete_rows, merge_exports


def measure_duplicate_bias(
    exports: Sequence[DataFrame], categories: DataFrame
) -> DataFrame:
    """Compare daily values before and after deduplicating the exports and the category lookup.

    Rows with an incomplete key cannot be deduplicated, so they are included on both sides.
    """
    merged = union_by_name(
        [merge_exports(exports).drop("copies"), get_incomplete_rows(exports)]
    )
    original = aggregate_known_members(
        build_enriched_cells(union_by_name(exports), categories)
    )
    deduplicated = aggregate_known_members(
        build_enriched_cells(merged, deduplicate_categories(categories))
    )
    return original.join(
        deduplicated.withColumnRenamed("value", "unrepeated_value"),
        ["day", "criterion", "variable"],
        "left",
    ).selectExpr("*", "value - unrepeated_value AS bias")


def find_shared_ids(
    activity: DataFrame, min_hours: int = 5, min_percent: int = 5
) -> DataFrame:
    """Find user IDs with conflicting ages or genders within an hour too often to be typos.

    Conflicts must occur in at least `min_hours` hours and `min_percent` percent of active hours.
    """
    return (
        activity.where(
            f"{all_not_null_sql('timestamp', 'user_id')} AND {KNOWN_DEMOGRAPHICS}"
        )
        .groupBy("user_id", time_bucket_index().alias("hour"))
        .agg(*named(people="count(DISTINCT age, gender)"))
        .groupBy("user_id")
        .agg(
            *named(
                hours="count(*)",
                mixed_hours="count_if(people > 1)",
                most_people="max(people)",
            )
        )
        .where(
            f"mixed_hours >= {min_hours} AND 100 * mixed_hours >= {min_percent} * hours"
        )
    )


@job
def report_repeat_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate activity and lookup rows bias each daily comparison."""
    exports = list(inputs.exports(spark, data_dir).values())
    return measure_duplicate_bias(exports, inputs.categories(spark, data_dir))


@job
def shared_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs likely shared by several people, which distort per-user metrics."""
    return find_shared_ids(inputs.activity(spark, data_dir))
