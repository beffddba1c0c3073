"""Hour-to-hour transitions between applications."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import time_bucket_index
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.combining import join_lookup
from screentide.operators.graph import page_rank
from screentide.operators.skew import apply_with_skew_handling
from screentide.plans import inputs
from screentide.schemas import ACTIVITY_KEY
from screentide.workspace import materialize


def _build_hourly_transitions(usage: DataFrame) -> DataFrame:
    user_window = "OVER (PARTITION BY user_id ORDER BY hour)"
    return (
        usage.groupBy("user_id", "hour", "application")
        .agg(*named(time="sum(time_spent)"))
        .groupBy("user_id", "hour")
        .agg(*named(main="min(struct(-time, application)).application"))
        .selectExpr(
            "user_id",
            "main AS from_application",
            f"if(lead(hour) {user_window} = hour + 1, lead(main) {user_window}, NULL) AS to_application",
        )
        .where("to_application IS NOT NULL")
    )


def hourly_transitions(raw: DataFrame) -> DataFrame:
    """Return one row per user and pair of consecutive hours, with each hour's main application.

    The main application is the one with the most time spent. Ties are broken by name, ascending.
    """
    user_activity = raw.where("user_id IS NOT NULL")
    usage = user_activity.where(
        f"{all_not_null_sql(*ACTIVITY_KEY)} AND time_spent > 0"
    ).withColumn("hour", time_bucket_index())
    return apply_with_skew_handling(
        usage,
        "user_id",
        ordinary=_build_hourly_transitions,
        hot=_build_hourly_transitions,
        unfiltered=user_activity,
    )


def compute_transition_probabilities(raw: DataFrame) -> DataFrame:
    """Compute transition probabilities between applications, including self-transitions."""
    transition_counts = materialize(
        hourly_transitions(raw)
        .groupBy("from_application", "to_application")
        .agg(*named(transitions="count(*)", users="count(DISTINCT user_id)"))
    )
    outgoing_totals = transition_counts.groupBy("from_application").agg(
        *named(leaving="sum(transitions)")
    )
    return join_lookup(
        transition_counts, outgoing_totals, ["from_application"]
    ).selectExpr(*transition_counts.columns, "transitions / leaving AS probability")


def rank_by_switches(raw: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute application PageRank, with edges weighted by the number of main application switches."""
    edges = (
        hourly_transitions(raw)
        .where("from_application != to_application")
        .groupBy(*named(source="from_application", target="to_application"))
        .agg(*named(weight="count(*)"))
    )
    return page_rank(edges, damping).withColumnRenamed("node", "application")


@job
def app_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each main application given that of the previous hour."""
    return compute_transition_probabilities(inputs.read_raw_activity(spark, data_dir))


@job
def app_switch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score applications by PageRank on the application switch graph."""
    return rank_by_switches(inputs.read_raw_activity(spark, data_dir))
