"""User retention metrics.

Each job first deduplicates a user's activity to distinct days or weeks, so window partitions are
bounded by the date range regardless of how many rows the user has.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from screentide.catalog import job
from screentide.functions.expressions import column_list_sql, named, all_not_null_sql
from screentide.operators.combining import union_by_name
from screentide.plans import inputs
from screentide.workspace import materialize

# Window length in days for each rolling active user metric.
ACTIVE_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 28}

_HAS_TIMESTAMP_AND_USER = all_not_null_sql("timestamp", "user_id")


def _get_active_periods(activity: DataFrame, keys: list[str], period: str) -> DataFrame:
    """Return each key's distinct periods with the `earliest`, `previous` and `following` period."""
    window = f"OVER (PARTITION BY {column_list_sql(keys)} ORDER BY {period})"
    return (
        activity.select(*keys, period)
        .distinct()
        .selectExpr(
            "*",
            f"first({period}) {window} AS earliest",
            f"lag({period}) {window} AS previous",
            f"lead({period}) {window} AS following",
        )
    )


def rolling_active_users(categorized: DataFrame) -> DataFrame:
    """Count exact distinct users per category and day over the last 1, 7 and 28 days.

    Each active day emits an entry event, plus an exit when the window expires or the user is next
    active, whichever comes first. Running sums of these events avoid replicating rows per day.
    """
    exit_events = [
        f"struct(least(day + {window_days}, following) AS day, '{name}' AS leaves)"
        for name, window_days in ACTIVE_WINDOW_DAYS.items()
    ]
    entry_event = "struct(day, string(NULL) AS leaves)"
    net_change_exprs = {
        name: f"count_if(leaves IS NULL) - count_if(leaves = '{name}')"
        for name in ACTIVE_WINDOW_DAYS
    }
    daily_changes = materialize(
        _get_active_periods(
            categorized.where(_HAS_TIMESTAMP_AND_USER), ["category", "user_id"], "day"
        )
        .selectExpr(
            "category", f"inline(array({entry_event}, {', '.join(exit_events)}))"
        )
        .groupBy("category", "day")
        .agg(*named(in_period="any(leaves IS NULL)", **net_change_exprs))
    )
    date_range = (
        daily_changes.where("in_period")
        .selectExpr("sequence(min(day), max(day))")
        .scalar()
    )
    date_spine = (
        daily_changes.select("category")
        .distinct()
        .withColumn("day", explode(date_range))
        .select(
            "*", *named(in_period="true", **dict.fromkeys(ACTIVE_WINDOW_DAYS, "0L"))
        )
    )
    running_window = "OVER (PARTITION BY category ORDER BY day)"
    running_totals = [
        f"sum({name}) {running_window} AS {name}" for name in ACTIVE_WINDOW_DAYS
    ]
    return (
        union_by_name([daily_changes, date_spine])
        .groupBy("category", "day")
        .agg(
            *named(
                in_period="any(in_period)",
                **{name: f"sum({name})" for name in ACTIVE_WINDOW_DAYS},
            )
        )
        .where("in_period")
        .selectExpr("category", "day", *running_totals)
        .selectExpr("*", "try_divide(dau, mau) AS stickiness")
    )


def retention_by_cohort(activity: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    active_counts = materialize(
        _get_active_periods(
            activity.where(_HAS_TIMESTAMP_AND_USER), ["user_id"], "week"
        )
        .groupBy(*named(cohort_week="earliest"), "week")
        .agg(*named(users="count(*)"))
    )
    cohort_weeks = (
        active_counts.where("week = cohort_week")
        .withColumn("last_week", active_counts.selectExpr("max(week)").scalar())
        .selectExpr(
            "cohort_week",
            "users AS cohort_users",
            "posexplode(sequence(cohort_week, last_week, INTERVAL 7 DAYS)) AS (weeks_since, week)",
        )
    )
    return (
        cohort_weeks.join(active_counts, ["cohort_week", "week"], "left")
        .selectExpr(
            "cohort_week",
            "weeks_since",
            "cohort_users",
            "coalesce(users, 0) AS active_users",
        )
        .selectExpr("*", "active_users / cohort_users AS retention")
    )


def compute_growth_accounting(activity: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned users per application and week."""
    statuses = ("new", "retained", "returning", "lost")
    active_status = """CASE
        WHEN previous IS NULL THEN 'new'
        WHEN previous = week - 7 THEN 'retained'
        ELSE 'returning'
    END"""
    churn_status = "if(following <=> week + 7, NULL, 'lost')"
    valid_activity = activity.where(
        f"{_HAS_TIMESTAMP_AND_USER} AND application IS NOT NULL"
    )
    weekly_counts = materialize(
        _get_active_periods(valid_activity, ["application", "user_id"], "week")
        .selectExpr(
            "application",
            f"stack(2, week, {active_status}, week + 7, {churn_status}) AS (week, kind)",
        )
        .where("kind IS NOT NULL")
        .groupBy("application", "week")
        .agg(
            *named(
                **{
                    f"{status}_users": f"count_if(kind = '{status}')"
                    for status in statuses
                }
            )
        )
    )
    # Exclude the week after the data ends, when every user would appear to have churned.
    return weekly_counts.where(
        col("week") < weekly_counts.selectExpr("max(week)").scalar()
    )


@job
def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts per category."""
    return rolling_active_users(inputs.categorized_activity(spark, data_dir))


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort that is active in each subsequent week."""
    return retention_by_cohort(inputs.activity(spark, data_dir))


@job
def app_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly user acquisition, retention, reactivation and churn per application."""
    return compute_growth_accounting(inputs.activity(spark, data_dir))
