"""Engagement metrics: sessions, user totals, usage concentration and notification open rates."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import time_bucket_index, time_bucket_start
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.combining import join_lookup
from screentide.operators.ordering import cumulative_counts
from screentide.operators.skew import apply_with_skew_handling
from screentide.operators.users import usual_demographics
from screentide.plans import inputs
from screentide.workspace import materialize

# Matches rows with notifications and an open count between zero and the number received.
HAS_VALID_NOTIFICATIONS = (
    "notifications_received > 0 "
    "AND times_opened_after_notification BETWEEN 0 AND notifications_received"
)


def _assign_runs_by_window(usage: DataFrame) -> DataFrame:
    """Add `run` using gaps and islands: hour minus rank is constant over consecutive hours."""
    return usage.selectExpr(
        "*", "hour - dense_rank() OVER (PARTITION BY user_id ORDER BY hour) AS run"
    )


def _assign_runs_by_join(usage: DataFrame) -> DataFrame:
    """Add `run` for hot user IDs, windowing over distinct hours to bound the partition size."""
    hourly_usage = materialize(
        usage.groupBy("user_id", "hour", "application").agg(*named(time="sum(time)"))
    )
    runs = _assign_runs_by_window(hourly_usage.select("user_id", "hour").distinct())
    return hourly_usage.join(runs, ["user_id", "hour"])


def _aggregate_runs(runs: DataFrame) -> DataFrame:
    return runs.groupBy("user_id", "run").agg(
        *named(
            first_hour="min(hour)",
            end_hour="max(hour) + 1",
            applications="count(DISTINCT application)",
            total_time="sum(time)",
        )
    )


def hourly_sessions(raw: DataFrame) -> DataFrame:
    """Sessionize each user's activity into consecutive UTC hours with usage in any application.

    The partition count scales with the row count to bound the sort memory per task.
    """
    user_activity = raw.where("user_id IS NOT NULL")
    usage = (
        user_activity.where("timestamp IS NOT NULL AND time_spent > 0")
        .withColumn("hour", time_bucket_index())
        .selectExpr("user_id", "hour", "application", "time_spent AS time")
    )
    sessions = apply_with_skew_handling(
        usage,
        "user_id",
        ordinary=lambda rows: _aggregate_runs(_assign_runs_by_window(rows)),
        hot=lambda rows: _aggregate_runs(_assign_runs_by_join(rows)),
        unfiltered=user_activity,
    )
    session_bounds = {
        "session_start": time_bucket_start("first_hour"),
        "session_end": time_bucket_start("end_hour"),
    }
    return sessions.withColumns(session_bounds).selectExpr(
        "user_id",
        *session_bounds,
        "int(end_hour - first_hour) AS hours",
        "applications",
        "total_time",
    )


def profile_users(activity: DataFrame) -> DataFrame:
    """Summarize each user's demographics, active period, totals, top application and time rank.

    The three aggregations read different columns, and each reduces to a few rows per user before
    its shuffle. A single combined grouping would be nearly as large as the input.
    """
    user_activity = activity.where("user_id IS NOT NULL")
    active_periods = user_activity.groupBy("user_id").agg(
        *named(
            first_day="min(day)",
            last_day="max(day)",
            active_days="int(count(DISTINCT day))",
        )
    )
    top_app_expr = f"min(struct(-time, application)) FILTER (WHERE {all_not_null_sql('time', 'application')})"
    usage = (
        user_activity.groupBy("user_id", "application")
        .agg(*named(time="sum(time_spent)"))
        .groupBy("user_id")
        .agg(
            *named(
                applications="count(application)",
                total_time="sum(time)",
                top_application=f"({top_app_expr}).application",
            )
        )
    )
    profiles = materialize(
        usual_demographics(activity)
        .join(active_periods, "user_id")
        .join(usage, "user_id")
    )
    ranks = cumulative_counts(
        profiles.where("total_time IS NOT NULL"), "total_time"
    ).selectExpr("total_time", "out_of - up_to + 1 AS time_rank")
    return join_lookup(profiles, materialize(ranks), ["total_time"])


def measure_concentration(raw: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and top-decile share of per-user time for each application.

    Both are derived from ranks. For Gini, each value is weighted by the number of lower values
    minus the number of higher values.
    """
    user_times = (
        raw.where(f"{all_not_null_sql('user_id', 'application')} AND time_spent > 0")
        .groupBy("application", "user_id")
        .agg(*named(time="sum(time_spent)"))
    )
    return (
        cumulative_counts(user_times, "time", ["application"])
        .selectExpr("*", "up_to - ties AS below", "out_of - up_to AS above")
        .selectExpr(
            "*", "least(ties, greatest((out_of + 9) DIV 10 - above, 0)) AS in_top"
        )
        .groupBy("application")
        .agg(
            *named(
                users="sum(ties)",
                total_time="sum(ties * time)",
                top_time="sum(in_top * time)",
                differences="sum(double(ties * time) * (below - above))",
            )
        )
        .selectExpr(
            "application",
            "users",
            "total_time",
            "top_time / total_time AS top_decile_share",
            "differences / users / total_time AS gini",
        )
    )


def compute_open_rates(raw: DataFrame, volume_cap: int = 5) -> DataFrame:
    """Compute open rates by application and hourly notification volume (capped at `volume_cap`)."""
    app_window = "OVER (PARTITION BY application)"
    baseline_rate = f"sum(opens) {app_window} / sum(notifications) {app_window}"
    return (
        raw.where(f"application IS NOT NULL AND {HAS_VALID_NOTIFICATIONS}")
        .groupBy(
            "application", *named(volume=f"least(notifications_received, {volume_cap})")
        )
        .agg(
            *named(
                row_count="count(*)",
                notifications="sum(notifications_received)",
                opens="sum(times_opened_after_notification)",
            )
        )
        .selectExpr("*", "opens / notifications AS open_rate")
        .selectExpr("*", f"try_divide(open_rate, {baseline_rate}) AS relative_rate")
    )


@job
def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's consecutive active hours into sessions."""
    return hourly_sessions(inputs.read_raw_activity(spark, data_dir))


@job
def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per user."""
    return profile_users(inputs.activity(spark, data_dir))


@job
def usage_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each application's usage time is among heavy users."""
    return measure_concentration(inputs.read_raw_activity(spark, data_dir))


@job
def notification_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each application's open rate varies with notification volume."""
    return compute_open_rates(inputs.read_raw_activity(spark, data_dir))
