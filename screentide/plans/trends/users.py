"""Daily screen time per user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import week_start
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.ordering import cumulative_counts
from screentide.operators.series import with_index, with_smoothed_index
from screentide.plans import inputs


def build_user_series(activity_df: DataFrame) -> DataFrame:
    """Compute daily time per user, with index, smoothed index and consecutive-day streak length."""
    partition_cols, order_cols = ["user_id"], ["day"]
    daily_df = (
        activity_df.where(all_not_null_sql("user_id", "timestamp"))
        .groupBy("user_id", "day")
        .agg(*named(total_time="sum(time_spent)"))
    )
    # Gaps and islands: the day minus its row number is constant across consecutive days.
    return (
        with_smoothed_index(
            with_index(daily_df, partition_cols, order_cols, "total_time"),
            partition_cols,
            order_cols,
        )
        .selectExpr(
            "*", "day - row_number() OVER (PARTITION BY user_id ORDER BY day) AS run"
        )
        .selectExpr(
            "* EXCEPT (run)",
            "row_number() OVER (PARTITION BY user_id, run ORDER BY day) AS streak_days",
        )
    )


def daily_time_percentiles(
    activity_df: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of users' daily time per week and age band."""
    daily_df = (
        activity_df.where(all_not_null_sql("timestamp", "user_id", "time_spent"))
        .groupBy("user_id", "day", "band")
        .agg(*named(time="sum(time_spent)"))
        .withColumn("week", week_start())
    )
    percentile_exprs = {
        f"p{percent}": f"min(time) FILTER (WHERE 100 * up_to >= {percent} * out_of)"
        for percent in percents
    }
    return (
        cumulative_counts(daily_df, "time", ["week", "band"])
        .groupBy("week", "band")
        .agg(*named(user_days="sum(ties)", **percentile_exprs, max_time="max(time)"))
    )


@job
def trend_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily screen time per user, with previous value, smoothed index and current streak."""
    return build_user_series(inputs.activity(spark, data_dir))


@job
def screen_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles showing the spread of users' daily screen time per week and age band."""
    return daily_time_percentiles(inputs.activity(spark, data_dir))
