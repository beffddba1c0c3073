"""Approximate aggregations using bounded-size sketches that can be merged across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import week_start
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.categories import build_category_pairs
from screentide.plans import inputs
from screentide.sources.parquet import save_parquet
from screentide.workspace import new_scratch_path

# A sketch of 2^14 entries counts distinct users with a standard error of about 0.8%.
SKETCH_LG_K = 14

# Tracking this many applications bounds the error of each count by 0.04% of all rows.
MAX_TRACKED_APPLICATIONS = 10_000


def build_daily_reach_sketches(
    categorized: DataFrame, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Build a HyperLogLog `sketch` of user ids per category and day."""
    return (
        categorized.where(all_not_null_sql("timestamp", "user_id"))
        .groupBy("category", "day")
        .agg(*named(sketch=f"hll_sketch_agg(user_id, {lg_k})"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate daily, weekly and overall distinct users per category."""
    return (
        sketches.withColumn("week", week_start())
        .selectExpr(
            "*",
            "stack(3, 'day', day, 'week', week, 'all', NULL) AS (grain, period_start)",
        )
        .groupBy("category", "grain", "period_start")
        .agg(*named(users="hll_sketch_estimate(hll_union_agg(sketch))"))
    )


def estimate_quantiles(
    raw_activity: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate `time_spent` quantiles per application, with relative rank error up to `rank_error`."""
    probabilities = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    quantiles_sql = f"approx_percentile(time_spent, array({probabilities}), {math.ceil(1 / rank_error)})"
    return (
        raw_activity.where(all_not_null_sql("application", "time_spent"))
        .groupBy("application")
        .agg(*named(row_count="count(*)", quantiles=quantiles_sql))
        .selectExpr(
            "application",
            "row_count",
            *(
                f"quantiles[{index}] AS p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_heavy_applications(
    activity: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: applications that account for at least `min_share` of a week's rows.

    The threshold is 10% below `min_share`, so sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold)
    max_items_tracked = max(MAX_TRACKED_APPLICATIONS, 50 * top_k)
    return (
        activity.where(all_not_null_sql("timestamp", "application"))
        .groupBy("week")
        .agg(
            *named(
                week_rows="count(*)",
                top=f"approx_top_k(application, {top_k}, {max_items_tracked})",
            )
        )
        .selectExpr("week", "inline(top) AS (application, estimated_rows)", "week_rows")
        .where(f"estimated_rows >= double({threshold}) * week_rows")
    )


def estimate_overlaps(categorized: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimate weekly user union and intersection sizes per category pair with Theta sketches."""
    sketches = (
        categorized.where(all_not_null_sql("timestamp", "user_id", "category"))
        .groupBy("week", "category")
        .agg(*named(users=f"theta_sketch_agg(user_id, {lg_k})"))
    )
    key_cols = ["week", "category_a", "category_b"]
    return (
        build_category_pairs(sketches, "week", "users")
        .selectExpr(
            *key_cols,
            f"theta_sketch_estimate(theta_union(users_a, users_b, {lg_k})) AS either_users",
            "theta_sketch_estimate(theta_intersection(users_a, users_b)) AS in_both",
        )
        .selectExpr(
            *key_cols, "either_users", "least(in_both, either_users) AS shared_users"
        )
    )


@job
def approx_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save daily user sketches per category, and use them to estimate reach over longer periods."""
    sketches = build_daily_reach_sketches(inputs.categorized_activity(spark, data_dir))
    return estimate_reach(
        save_parquet(sketches, target or new_scratch_path(spark, "reach"))
    )


@job
def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of hourly time spent per application."""
    return estimate_quantiles(inputs.read_raw_activity(spark, data_dir))


@job
def approx_heavy_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications that account for at least 1% of a week's rows, with estimated counts."""
    return estimate_heavy_applications(inputs.activity(spark, data_dir))


@job
def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly audience overlap and combined reach for each category pair."""
    return estimate_overlaps(inputs.categorized_activity(spark, data_dir))
