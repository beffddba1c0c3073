"""Usage by age band, gender and category."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.demographics import KNOWN_DEMOGRAPHICS
from screentide.functions.expressions import named
from screentide.operators.ordering import top_n_per_group
from screentide.operators.skew import apply_with_skew_handling
from screentide.plans import inputs
from screentide.workspace import materialize


def build_weekly_cube(categorized: DataFrame) -> DataFrame:
    """Aggregate weekly usage for every grouping set of band, gender and category.

    `level` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. Rows are partitioned
    by user and pre-aggregated before being expanded into the eight grouping sets. Each task then
    deduplicates users over a bounded number of rows, and only the counts are shuffled again.
    """
    dimension_bits = {"band": 4, "gender": 2, "category": 1}
    grouping_exprs = {
        name: f"if(level & {bit} = 0, {name}, NULL)"
        for name, bit in dimension_bits.items()
    }

    def compute_subtotals(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("week", "user_id", *dimension_bits)
            .agg(
                *named(
                    rows="count(*)",
                    time="sum(time_spent)",
                    timed_rows="count(time_spent)",
                )
            )
            .selectExpr(
                "*", f"explode(sequence(0, {sum(dimension_bits.values())})) AS level"
            )
            .groupBy("week", "user_id", "level", *named(**grouping_exprs))
            .agg(
                *named(rows="sum(rows)", time="sum(time)", timed_rows="sum(timed_rows)")
            )
        )

    timestamped = categorized.where("timestamp IS NOT NULL")
    usage = timestamped.select("week", "user_id", *dimension_bits, "time_spent")
    return (
        apply_with_skew_handling(
            usage,
            "user_id",
            ordinary=compute_subtotals,
            hot=compute_subtotals,
            unfiltered=categorized,
        )
        .groupBy("week", "level", *dimension_bits)
        .agg(
            *named(
                row_count="sum(rows)",
                users="count(user_id)",
                mean_time="try_divide(sum(time), sum(timed_rows))",
            )
        )
    )


def aggregate_by_hour_of_week(activity: DataFrame) -> DataFrame:
    """Sum time by age band, weekday (1 is Monday) and local hour, with its share of the band."""
    return (
        activity.where("timestamp IS NOT NULL AND time_spent > 0")
        .groupBy("band", *named(weekday="weekday(day) + 1"), "local_hour")
        .agg(*named(users="count(DISTINCT user_id)", total_time="sum(time_spent)"))
        .selectExpr(
            "*", "total_time / sum(total_time) OVER (PARTITION BY band) AS share"
        )
    )


def rank_applications_by_segment(activity: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top applications by time per age band and gender, with their share of the time."""
    segment_keys = ["band", "gender"]
    usage = materialize(
        activity.where(
            f"application IS NOT NULL AND time_spent > 0 AND {KNOWN_DEMOGRAPHICS}"
        )
        .groupBy(*segment_keys, "application")
        .agg(*named(total_time="sum(time_spent)", users="count(DISTINCT user_id)"))
    )
    totals = usage.groupBy(*segment_keys).agg(*named(segment_time="sum(total_time)"))
    return (
        top_n_per_group(usage, segment_keys, "total_time DESC, application", limit)
        .join(totals, segment_keys)
        .selectExpr(
            *segment_keys,
            "position",
            "application",
            "total_time",
            "users",
            "total_time / segment_time AS share",
        )
    )


@job
def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly cube of row count, users and mean time by age band, gender and category."""
    return build_weekly_cube(inputs.categorized_activity(spark, data_dir))


@job
def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each age band's usage by weekday and hour."""
    return aggregate_by_hour_of_week(inputs.activity(spark, data_dir))


@job
def top_apps_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten applications by time spent for each age band and gender."""
    return rank_applications_by_segment(inputs.activity(spark, data_dir))
