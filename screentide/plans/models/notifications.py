"""Notification open probability model."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.combining import join_lookup
from screentide.plans import inputs
from screentide.plans.audience.engagement import HAS_VALID_NOTIFICATIONS
from screentide.plans.models.holdout import last_training_day
from screentide.schemas import ACTIVITY_KEY
from screentide.workspace import materialize

# Prior weights, in notifications, that shrink each level towards its parent level's estimate.
_APPLICATION_PRIOR = 10
_USER_PRIOR = 20
_PAIR_PRIOR = 100

_MIN_PROBABILITY = 1e-4


def _shift_by_log_odds(probability: str, log_odds: str) -> str:
    return f"1 / (1 + exp(-{log_odds}) * (1 - {probability}) / {probability})"


def predict_opens(activity: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Predict `p_open` for each user-application pair notified in the last `holdout_days`.

    Fits a hierarchical model on earlier rows: a global open rate, a per-application rate, a
    per-user log-odds offset across all applications, and finally a per-pair rate. The less data a
    level has, the more it is shrunk towards the previous level.
    """
    notification_activity = activity.where(
        f"{all_not_null_sql(*ACTIVITY_KEY)} AND {HAS_VALID_NOTIFICATIONS}"
    )
    is_training = f"day <= {last_training_day(notification_activity, holdout_days)}"
    pair_counts = materialize(
        notification_activity.groupBy("user_id", "application").agg(
            *named(
                sent=f"sum(if({is_training}, notifications_received, 0))",
                opened=f"sum(if({is_training}, times_opened_after_notification, 0))",
                notifications=f"sum(if({is_training}, 0, notifications_received))",
                opens=f"sum(if({is_training}, 0, times_opened_after_notification))",
            )
        )
    )
    global_rate = pair_counts.selectExpr("(sum(opened) + 1) / (sum(sent) + 2)").scalar()
    app_rates = materialize(
        pair_counts.groupBy("application")
        .agg(*named(sent="sum(sent)", opened="sum(opened)"))
        .withColumn("overall", global_rate)
        .selectExpr(
            "application",
            f"(opened + {_APPLICATION_PRIOR} * overall) / (sent + {_APPLICATION_PRIOR}) AS rate",
        )
    )
    pairs_with_rates = join_lookup(pair_counts, app_rates, ["application"])
    # One Newton step on the log-odds; 1/4 is the Bernoulli variance of one notification at p = 0.5.
    information = f"sum(sent * rate * (1 - rate)) + {_USER_PRIOR} / 4"
    user_offset_sql = f"sum(opened - sent * rate) / ({information})"
    user_offsets = materialize(
        pairs_with_rates.groupBy("user_id").agg(*named(readiness=user_offset_sql))
    )
    probability = f"(opened + {_PAIR_PRIOR} * {_shift_by_log_odds('rate', 'readiness')}) / (sent + {_PAIR_PRIOR})"
    return (
        pairs_with_rates.where("notifications > 0")
        .join(user_offsets, "user_id")
        .selectExpr(
            "user_id",
            "application",
            "notifications",
            "opens",
            f"least(greatest({probability}, {_MIN_PROBABILITY}), 1 - {_MIN_PROBABILITY}) AS p_open",
        )
    )


@job
def notification_open_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict notification open probability per user and application, on a two-week holdout."""
    return predict_opens(inputs.activity(spark, data_dir))
