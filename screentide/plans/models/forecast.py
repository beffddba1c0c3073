"""Forecasts of daily mean time spent per category."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.expressions import named, all_not_null_sql
from screentide.plans import inputs
from screentide.plans.models.holdout import last_training_day
from screentide.workspace import materialize

# Prior weight, in rows, that shrinks a weekday's effect towards its day type (weekend or workday).
_WEEKDAY_PRIOR_ROWS = 2000
# Prior weight, in rows, that shrinks each day type's effect towards zero.
_DAY_KIND_PRIOR_ROWS = 30


def _estimate_weekday_effects(history: DataFrame) -> DataFrame:
    """Estimate the offset from the category mean for each category and all seven weekdays."""
    category_window = "OVER (PARTITION BY category)"
    day_type_window = "OVER (PARTITION BY category, weekday >= 5)"
    return (
        history.selectExpr("*", "explode(sequence(0, 6)) AS weekday")
        .groupBy("category", "weekday")
        .agg(
            *named(
                rows="sum(if(weekday(day) = weekday, row_count, 0))",
                time="sum(if(weekday(day) = weekday, total_time, 0))",
            )
        )
        .selectExpr(
            "*",
            f"time - rows * (sum(time) {category_window} / sum(rows) {category_window}) AS excess",
        )
        .selectExpr(
            "*",
            f"sum(excess) {day_type_window} / (sum(rows) {day_type_window} + {_DAY_KIND_PRIOR_ROWS}) AS of_kind",
        )
        .selectExpr(
            "category",
            "weekday",
            f"(excess + {_WEEKDAY_PRIOR_ROWS} * of_kind) / (rows + {_WEEKDAY_PRIOR_ROWS})"
            " AS effect",
        )
    )


def backtest_forecast(
    categorized: DataFrame, horizon: int = 7, half_life: float = 14
) -> DataFrame:
    """Backtest on the last `horizon` days, returning forecasts, actuals and a naive baseline.

    The forecast is a level plus a weekday effect. The level is the deseasonalized mean of the
    training days, weighted by row count and decayed with a half-life of `half_life` days.
    """
    daily = materialize(
        categorized.where(all_not_null_sql("timestamp", "time_spent", "category"))
        .groupBy("category", "day")
        .agg(
            *named(
                row_count="count(*)",
                total_time="sum(time_spent)",
                actual="avg(time_spent)",
            )
        )
    )
    cutoff = last_training_day(daily, horizon)
    history = daily.where(f"day <= {cutoff}")
    weekday_effects = _estimate_weekday_effects(history)

    def with_weekday_effect(df: DataFrame) -> DataFrame:
        with_weekday = df.selectExpr("*", "weekday(day) AS weekday")
        return with_weekday.join(weekday_effects, ["category", "weekday"])

    age_days = "datediff(max(day) OVER (PARTITION BY category), day)"
    forecast_days = (
        with_weekday_effect(history)
        .selectExpr(
            "*", f"row_count * pow(0.5, {age_days} / double({half_life})) AS weight"
        )
        .groupBy("category")
        .agg(
            *named(
                level="sum(weight * (actual - effect)) / sum(weight)",
                naive="max_by(actual, day)",
            )
        )
        .selectExpr(
            "*", f"explode(sequence({cutoff} + 1, {cutoff} + {horizon})) AS day"
        )
    )
    return (
        with_weekday_effect(forecast_days)
        .join(daily, ["category", "day"], "left")
        .selectExpr(
            "category",
            "day",
            "coalesce(row_count, 0) AS row_count",
            "actual",
            "naive",
            "level + effect AS forecast",
        )
    )


@job
def forecast_category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily mean time one week ahead, backtested on the last week."""
    return backtest_forecast(inputs.categorized_activity(spark, data_dir))
