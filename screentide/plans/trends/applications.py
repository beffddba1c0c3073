"""Daily and weekly time series per application."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from screentide.catalog import job
from screentide.functions.expressions import evaluate_once, named, all_not_null_sql
from screentide.operators.combining import join_lookup
from screentide.operators.ordering import top_n_per_group
from screentide.plans import inputs
from screentide.workspace import materialize

_DAILY_WINDOW = "PARTITION BY application ORDER BY day"

# Relative tolerance within which the costs of candidate change points are treated as tied.
_COST_TOLERANCE = 1e-9


def _filter_complete_rows(activity_df: DataFrame) -> DataFrame:
    return activity_df.where(all_not_null_sql("timestamp", "application", "time_spent"))


def aggregate_daily_usage(activity_df: DataFrame) -> DataFrame:
    """Compute `total_time` and `mean_time` per application for each day with activity."""
    return (
        _filter_complete_rows(activity_df)
        .groupBy("application", "day")
        .agg(*named(total_time="sum(time_spent)", mean_time="avg(time_spent)"))
    )


def fill_calendar(activity_df: DataFrame) -> DataFrame:
    """Fill date gaps in each application's series so that lags are measured in calendar days.

    Missing days get a `total_time` of zero and a forward-filled `mean_time`.
    """
    return (
        aggregate_daily_usage(activity_df)
        .selectExpr(
            "*", f"coalesce(lead(day) OVER ({_DAILY_WINDOW}) - 1, day) AS until"
        )
        .selectExpr("*", "explode(sequence(0, datediff(until, day))) AS later")
        .selectExpr(
            "application",
            "day + later AS day",
            "later = 0 AS observed",
            "if(later = 0, total_time, 0) AS total_time",
            "mean_time",
        )
        .selectExpr(
            "*",
            f"lag(total_time, 7) OVER ({_DAILY_WINDOW}) AS week_ago",
            f"avg(total_time) OVER ({_DAILY_WINDOW} ROWS 6 PRECEDING) AS avg_7d",
        )
    )


def remove_weekday_effect(activity_df: DataFrame) -> DataFrame:
    """Adjust daily time by each weekday's mean deviation from a centred seven-day trend."""
    centred_window = f"OVER ({_DAILY_WINDOW} RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)"
    weekday_window = "OVER (PARTITION BY application, weekday(day))"
    return (
        aggregate_daily_usage(activity_df)
        .drop("mean_time")
        .selectExpr(
            "*",
            f"if(count(*) {centred_window} = 7, avg(total_time) {centred_window}, NULL) AS trend",
        )
        .selectExpr("*", f"avg(total_time - trend) {weekday_window} AS weekday_effect")
        .selectExpr("*", "total_time - weekday_effect AS adjusted")
    )


def _median(sorted_array: str) -> str:
    lower_idx = f"int((size({sorted_array}) - 1) / 2)"
    upper_idx = f"int(size({sorted_array}) / 2)"
    return f"(get({sorted_array}, {lower_idx}) + get({sorted_array}, {upper_idx})) / 2"


def flag_anomalies(
    activity_df: DataFrame,
    history_days: int = 28,
    min_history: int = 14,
    threshold: float = 5,
) -> DataFrame:
    """Return days more than `threshold` median absolute deviations from the trailing median.

    Medians are robust to outliers. With a mean and standard deviation, one spike could mask the next.
    """
    history_window = (
        f"OVER ({_DAILY_WINDOW} RANGE BETWEEN {history_days} PRECEDING AND 1 PRECEDING)"
    )
    return (
        aggregate_daily_usage(activity_df)
        .selectExpr(
            "*", f"sort_array(collect_list(total_time) {history_window}) AS history"
        )
        .where(f"size(history) >= {min_history}")
        .selectExpr("*", f"{_median('history')} AS baseline")
        .selectExpr(
            "*",
            "sort_array(transform(history, total -> abs(total - baseline))) AS gaps",
        )
        .withColumn("spread", evaluate_once(expr(_median("gaps"))))
        .where(f"spread > 0 AND abs(total_time - baseline) > {threshold} * spread")
        .selectExpr(
            "application",
            "day",
            "total_time",
            "baseline",
            "spread",
            "(total_time - baseline) / spread AS score",
        )
    )


def find_level_shifts(activity_df: DataFrame, min_stretch: int = 7) -> DataFrame:
    """Find each daily series' change point by least-squares fit of two constant segments."""
    before_window = (
        f"OVER ({_DAILY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    # Descending order makes the second segment an expanding window too, so it runs in linear time.
    after_window = f"OVER ({_DAILY_WINDOW} DESC ROWS UNBOUNDED PRECEDING)"
    return (
        aggregate_daily_usage(activity_df)
        .selectExpr(
            "application",
            "day AS shift_day",
            f"count(*) {before_window} AS days_before",
            f"avg(mean_time) {before_window} AS mean_before",
            f"var_pop(mean_time) {before_window} AS variance_before",
            f"count(*) {after_window} AS days_after",
            f"avg(mean_time) {after_window} AS mean_after",
            f"var_pop(mean_time) {after_window} AS variance_after",
        )
        .where(f"least(days_before, days_after) >= {min_stretch}")
        .selectExpr(
            "*", "days_before * variance_before + days_after * variance_after AS cost"
        )
        .selectExpr("*", "min(cost) OVER (PARTITION BY application) AS lowest")
        .where(f"cost - lowest <= {_COST_TOLERANCE} * lowest")
        .groupBy("application")
        .agg(
            *named(
                days="int(max(days_before + days_after))",
                cut="min(struct(shift_day, mean_before, mean_after))",
            )
        )
        .selectExpr("application", "days", "cut.*")
    )


def smooth_exponentially(
    activity_df: DataFrame, level_gain: float = 0.3, slope_gain: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing to the daily mean, including one-step-ahead forecasts.

    The recurrence is evaluated with SQL `aggregate` over an array with one entry per observed day.
    """
    level_sql = "element_at(steps, -1).level"
    slope_sql = "element_at(steps, -1).slope"
    forecast_sql = f"({level_sql} + {slope_sql})"
    correction_sql = f"double({level_gain}) * (point.mean_time - {forecast_sql})"
    smoothing_sql = f"""aggregate(
        slice(points, 2, size(points)),
        array(struct(
            points[0].day AS day,
            points[0].mean_time AS value,
            double(NULL) AS forecast,
            points[0].mean_time AS level,
            double(0) AS slope)),
        (steps, point) -> concat(steps, array(struct(
            point.day AS day,
            point.mean_time AS value,
            {forecast_sql} AS forecast,
            {forecast_sql} + {correction_sql} AS level,
            {slope_sql} + double({slope_gain}) * {correction_sql} AS slope))))"""
    return (
        aggregate_daily_usage(activity_df)
        .groupBy("application")
        .agg(*named(points="sort_array(collect_list(struct(day, mean_time)))"))
        .selectExpr("application", f"inline({smoothing_sql})")
    )


def rank_weekly_movers(activity_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the applications with the largest week-over-week increases and decreases in time."""
    weekly_df = materialize(
        _filter_complete_rows(activity_df)
        .groupBy("week", "application")
        .agg(*named(time="sum(time_spent)"))
    )
    stacked_df = weekly_df.selectExpr(
        "application",
        "stack(2, week, time, NULL, week + 7, NULL, time) AS (week, this_week, last_week)",
    )
    comparable_weeks_df = (
        stacked_df.groupBy("week")
        .agg(*named(comparable="count(this_week) > 0 AND count(last_week) > 0"))
        .where("comparable")
    )
    changes_df = (
        join_lookup(stacked_df, comparable_weeks_df, ["week"], "semi")
        .groupBy("week", "application")
        .agg(
            *named(
                total_time="coalesce(sum(this_week), 0)",
                previous_time="coalesce(sum(last_week), 0)",
            )
        )
        .selectExpr("*", "total_time - previous_time AS change")
        .where("change != 0")
        .selectExpr("*", "if(change > 0, 'up', 'down') AS direction")
    )
    top_movers_df = top_n_per_group(
        changes_df, ["week", "direction"], "abs(change) DESC, application", top_n
    )
    return top_movers_df.selectExpr(
        "week",
        "direction",
        "position",
        "application",
        "total_time",
        "previous_time",
        "change",
    )


@job
def calendar_filled_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily time per application, with a seven-day lag and moving average."""
    return fill_calendar(inputs.activity(spark, data_dir))


@job
def weekday_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time per application, adjusted for day-of-week seasonality."""
    return remove_weekday_effect(inputs.activity(spark, data_dir))


@job
def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each application's daily time relative to the previous four weeks."""
    return flag_anomalies(inputs.activity(spark, data_dir))


@job
def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-fitting change point in each application's daily mean time."""
    return find_level_shifts(inputs.activity(spark, data_dir))


@job
def exponential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed level, slope and one-step forecast of daily mean time per application."""
    return smooth_exponentially(inputs.activity(spark, data_dir))


@job
def weekly_app_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's ten largest increases and ten largest decreases in application time."""
    return rank_weekly_movers(inputs.activity(spark, data_dir))
