"""Group comparisons and effect estimates for time spent, with the user as the unit of analysis."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.demographics import KNOWN_GENDER
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.regression import fixed_effects_slope
from screentide.plans import inputs
from screentide.schemas import ACTIVITY_KEY

# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def compare_genders(categorized: DataFrame) -> DataFrame:
    """Compute Welch's t statistic per category, comparing per-user mean time for women and men."""
    gender_aggs = {}
    for group, gender_code in (("women", "F"), ("men", "M")):
        time_sql = f"if(gender = '{gender_code}', time, NULL)"
        gender_aggs[group] = f"count({time_sql})"
        gender_aggs[f"mean_{group}"] = f"avg({time_sql})"
        # Force zero variance for constant values, since rounding error can make it nonzero.
        gender_aggs[f"variance_{group}"] = (
            f"var_samp({time_sql}) * int(min({time_sql}) < max({time_sql}))"
        )
    std_error = (
        "sqrt(try_divide(variance_women, women) + try_divide(variance_men, men))"
    )
    return (
        categorized.where(
            f"{all_not_null_sql('user_id', 'time_spent')} AND {KNOWN_GENDER}"
        )
        .groupBy("category", "gender", "user_id")
        .agg(*named(time="avg(time_spent)"))
        .groupBy("category")
        .agg(*named(**gender_aggs))
        .selectExpr(
            "category",
            "women",
            "men",
            "mean_women",
            "mean_men",
            f"try_divide(mean_women - mean_men, {std_error}) AS t_value",
        )
    )


def estimate_notification_effect(categorized: DataFrame) -> DataFrame:
    """Estimate the marginal effect of a notification on hourly time spent, per category.

    `effect` controls for user-application and hour-of-day fixed effects; `naive_effect` controls
    for neither. Hours with no usage are excluded: they are recorded only when a notification
    arrives, so including them would bias the estimate downwards.

    The effect is causal only if there are no confounders within a user, application and hour. For
    example, an active chat increases both notifications and time spent, and would inflate it.
    """
    usage = categorized.where(
        f"{all_not_null_sql(*ACTIVITY_KEY)} AND time_spent > 0 AND notifications_received >= 0"
    )
    slopes = fixed_effects_slope(
        usage,
        x="notifications_received",
        y="time_spent",
        group="category",
        cluster="user_id",
        unit="application",
        period="local_hour",
        periods=24,
    )
    return slopes.selectExpr(
        "category",
        "row_count",
        "clusters AS users",
        "naive_slope AS naive_effect",
        "slope AS effect",
        "std_error",
        f"slope - {_Z_95} * std_error AS low",
        f"slope + {_Z_95} * std_error AS high",
    )


@job
def gender_gap_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a gender difference in time spent per category, with one observation per user."""
    return compare_genders(inputs.categorized_activity(spark, data_dir))


@job
def notification_time_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the extra time spent per notification, controlling for user, application and hour."""
    return estimate_notification_effect(inputs.categorized_activity(spark, data_dir))
