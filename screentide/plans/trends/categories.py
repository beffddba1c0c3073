"""Daily time series per category. Cardinality is bounded by the lookup table, not activity volume."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.categories import build_category_pairs, with_category_as_of
from screentide.plans import inputs
from screentide.sources.tables import read_table


def aggregate_by_historical_category(
    activity_df: DataFrame, categories_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Aggregate daily usage by each application's category as of the activity timestamp."""
    return (
        with_category_as_of(
            activity_df.where("timestamp IS NOT NULL"), categories_df, updates_df
        )
        .groupBy("day", "category")
        .agg(
            *named(
                row_count="count(*)",
                total_time="sum(time_spent)",
                mean_time="avg(time_spent)",
            )
        )
    )


def compute_share_and_index(categorized_df: DataFrame) -> DataFrame:
    """Compute each category's daily share of time, rank and index (first day = 100)."""
    first_total_sql = "first(total_time) OVER (PARTITION BY category ORDER BY day)"
    return (
        categorized_df.where("timestamp IS NOT NULL AND time_spent > 0")
        .groupBy("day", "category")
        .agg(*named(total_time="sum(time_spent)"))
        .selectExpr(
            "*",
            "total_time / sum(total_time) OVER (PARTITION BY day) AS share",
            "rank() OVER (PARTITION BY day ORDER BY total_time DESC) AS day_rank",
            f"100 * (total_time / {first_total_sql}) AS base_100",
        )
    )


def correlate_categories(categorized_df: DataFrame, min_days: int = 14) -> DataFrame:
    """Compute the Pearson correlation of daily time for each category pair over overlapping days."""
    daily_df = (
        categorized_df.where(all_not_null_sql("timestamp", "time_spent", "category"))
        .groupBy("day", "category")
        .agg(*named(time="sum(time_spent)"))
    )
    nonzero_variance_sql = "min(time_a) < max(time_a) AND min(time_b) < max(time_b)"
    pearson_sql = (
        "try_divide(covar_pop(time_a, time_b), stddev_pop(time_a) * stddev_pop(time_b))"
    )
    return (
        build_category_pairs(daily_df, "day", "time")
        .groupBy("category_a", "category_b")
        .agg(
            *named(
                days="int(count(*))",
                correlation=f"if({nonzero_variance_sql}, {pearson_sql}, NULL)",
            )
        )
        .where(f"days >= {min_days}")
    )


@job
def category_trend_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage by point-in-time category, unaffected by later lookup updates."""
    return aggregate_by_historical_category(
        inputs.activity(spark, data_dir),
        inputs.categories(spark, data_dir),
        read_table(spark, data_dir, "category_updates"),
    )


@job
def category_share_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily share of time, rank and growth as a base-100 index."""
    return compute_share_and_index(inputs.categorized_activity(spark, data_dir))


@job
def category_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily time between categories."""
    return correlate_categories(inputs.categorized_activity(spark, data_dir))
