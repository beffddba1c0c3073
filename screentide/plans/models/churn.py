"""Churn prediction for recently active users."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.learning import with_features
from screentide.plans import inputs
from screentide.plans.models.holdout import last_training_day
from screentide.workspace import materialize

# Inactivity is a stronger signal for daily users than occasional ones, hence the interaction term.
_FEATURES = (
    "silence",
    "ln(1 + silence)",
    "ln(recent_days)",
    "regularity",
    "silence * regularity",
)


def _build_user_snapshots(users: DataFrame, horizon: int) -> DataFrame:
    """Build point-in-time features and churn labels for users active in the `horizon` days up to `as_of`."""
    return with_features(
        users.selectExpr(
            "user_id",
            "as_of",
            "filter(days, day -> day <= as_of) AS past",
            f"NOT exists(days, day -> day > as_of AND day <= as_of + {horizon}) AS churned",
        )
        .selectExpr(
            "user_id",
            "churned",
            "array_max(past) AS last_day",
            "datediff(as_of, array_max(past)) AS silence",
            f"size(filter(past, day -> day > as_of - {horizon})) AS recent_days",
            "size(past) / (datediff(array_max(past), array_min(past)) + 3) AS regularity",
        )
        .where(f"silence < {horizon}"),
        _FEATURES,
    )


def predict_churn(
    activity: DataFrame, horizon: int = 14, num_snapshots: int = 3
) -> DataFrame:
    """Predict the `risk` of no activity in the last `horizon` days, alongside the actual outcome.

    Trains a logistic regression on `num_snapshots` weekly snapshots whose labels were all known by
    the cutoff. If there is not enough history for any snapshot, the risk defaults to 0.5.
    """
    users = materialize(
        activity.where(all_not_null_sql("timestamp", "user_id"))
        .select("user_id", "day")
        .distinct()
        .groupBy("user_id")
        .agg(*named(days="collect_list(day)"))
    )
    cutoff = last_training_day(users, horizon, day="array_max(days)")
    snapshot_dates = ", ".join(
        f"{cutoff} - {horizon + 7 * weeks}" for weeks in range(num_snapshots)
    )
    training_data = _build_user_snapshots(
        users.selectExpr("*", f"explode(array({snapshot_dates})) AS as_of"), horizon
    )
    test_data = _build_user_snapshots(
        users.selectExpr("*", f"{cutoff} AS as_of"), horizon
    )
    output_cols = ["user_id", "last_day", "churned"]
    if training_data.isEmpty():
        return test_data.selectExpr(*output_cols, "0.5D AS risk")
    model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(
        training_data.selectExpr("features", "double(churned) AS label")
    )
    return model.transform(test_data).select(
        *output_cols, vector_to_array("probability")[1].alias("risk")
    )


@job
def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active user's probability of being inactive for two weeks."""
    return predict_churn(inputs.activity(spark, data_dir))
