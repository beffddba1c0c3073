"""SCD Type 2 user table derived from the demographics in activity rows."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.demographics import KNOWN_DEMOGRAPHICS
from screentide.functions.expressions import named, all_not_null_sql
from screentide.plans import inputs
from screentide.sources.parquet import save_parquet
from screentide.workspace import new_scratch_path


def build_demographic_periods(activity_df: DataFrame) -> DataFrame:
    """Return one row per period in which a user's most frequent daily (age, gender) is unchanged.

    Ties within a day go to the lower age, then to F. Days without valid rows do not end a period.
    """
    daily_demographics_df = (
        activity_df.where(
            f"{all_not_null_sql('user_id', 'timestamp')} AND {KNOWN_DEMOGRAPHICS}"
        )
        .groupBy("user_id", "day", "age", "gender")
        .count()
        .groupBy("user_id", "day")
        .agg(*named(state="min_by(struct(age, gender), struct(-count, age, gender))"))
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY day)"
    period_starts_df = daily_demographics_df.selectExpr(
        "*",
        f"lag(state) {user_window} AS previous",
        f"row_number() {user_window} AS place",
        "count(*) OVER (PARTITION BY user_id) AS places",
    ).where("NOT state <=> previous")
    return period_starts_df.selectExpr(
        "user_id",
        "day AS valid_from",
        f"lead(day) {user_window} AS valid_to",
        "state.*",
        f"int(coalesce(lead(place) {user_window}, places + 1) - place) AS observed_days",
    )


@job
def demographic_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save each user's age and gender history with validity periods."""
    periods_df = build_demographic_periods(inputs.activity(spark, data_dir))
    return save_parquet(
        periods_df, target or new_scratch_path(spark, "demographic-history")
    )
