"""Age and gender imputation from usage, for users with missing or invalid values."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.demographics import OLDEST, PLAUSIBLE_AGE, YOUNGEST
from screentide.functions.expressions import named
from screentide.operators.categories import with_category
from screentide.operators.combining import join_lookup
from screentide.operators.learning import (
    cross_fit,
    index_categories,
    with_sparse_features,
)
from screentide.operators.users import usual_demographics
from screentide.plans import inputs
from screentide.workspace import materialize

# Fallback estimate when no other user has a valid age to train on.
DEFAULT_AGE = 35.0

_DAY_PARTS = 8
_SHRINKAGE = 0.05


def _build_user_features(activity: DataFrame, categories: DataFrame) -> DataFrame:
    """Build per-user labels and features: category shares, time-of-day shares and typical usage."""
    user_activity = activity.where("user_id IS NOT NULL")
    day_part_aggs = {
        f"day_part_{part}": f"avg(int(local_hour DIV {24 // _DAY_PARTS} = {part}))"
        for part in range(_DAY_PARTS)
    }
    time_features = user_activity.groupBy("user_id").agg(
        *named(log_time="avg(ln(time_spent))", **day_part_aggs)
    )
    app_counts = materialize(
        with_category(
            user_activity.select("user_id", "application").distinct(), categories
        )
        .groupBy("user_id", "category")
        .agg(*named(used="count(*)"))
    )
    category_index = index_categories(app_counts)
    categorized_filter = "FILTER (WHERE number IS NOT NULL)"
    category_features = (
        join_lookup(app_counts, category_index, ["category"])
        .groupBy("user_id")
        .agg(
            *named(
                log_applications="ln(sum(used))",
                categorized=f"sum(used) {categorized_filter}",
                mix=f"sort_array(collect_list(struct(number, used)) {categorized_filter})",
            )
        )
    )
    dense_cols = ["log_time", "log_applications", *day_part_aggs]
    dense_entries = ", ".join(
        f"named_struct('number', {index}, 'value', coalesce({col_name}, 0))"
        for index, col_name in enumerate(dense_cols)
    )
    category_entry = f"named_struct('number', {len(dense_cols)} + own.number, 'value', own.used / categorized)"
    feature_entries = time_features.join(category_features, "user_id").selectExpr(
        "user_id",
        f"array({dense_entries}) || transform(mix, own -> {category_entry}) AS entries",
    )
    user_features = with_sparse_features(
        feature_entries, "entries", len(dense_cols) + category_index.count()
    )
    labels = usual_demographics(activity, usable_age=PLAUSIBLE_AGE)
    return labels.join(user_features.select("user_id", "features"), "user_id")


def _fit_predict_age(labelled: DataFrame, users: DataFrame) -> DataFrame:
    model = LinearRegression(labelCol="age", regParam=1.0).fit(labelled)
    clamped_age = f"least(greatest(prediction, {YOUNGEST}), {OLDEST})"
    return model.transform(users).selectExpr(
        *users.columns, f"{clamped_age} AS estimated_age"
    )


def _fit_predict_gender(labelled: DataFrame, users: DataFrame) -> DataFrame:
    model = LogisticRegression(regParam=_SHRINKAGE, maxIter=20, tol=1e-3).fit(
        labelled.selectExpr("features", "double(gender = 'F') AS label")
    )
    p_female = vector_to_array("probability")[1].alias("p_female")
    return model.transform(users).select(*users.columns, p_female)


def estimate_demographics(activity: DataFrame, categories: DataFrame) -> DataFrame:
    """Predict `estimated_age` and `p_female` for each user, alongside their self-reported values.

    Predictions are out-of-fold, so the self-reported values can be used to evaluate the models.
    """
    users = materialize(_build_user_features(activity, categories))
    age_predictions = cross_fit(
        users,
        "user_id",
        "age",
        _fit_predict_age,
        lambda df: df.selectExpr("*", f"double({DEFAULT_AGE}) AS estimated_age"),
    )
    predictions = cross_fit(
        materialize(age_predictions),
        "user_id",
        "gender",
        _fit_predict_gender,
        lambda df: df.selectExpr("*", "0.5D AS p_female"),
    )
    return predictions.drop("features")


@job
def impute_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's age and gender from usage, with models trained on other users."""
    activity = inputs.activity(spark, data_dir)
    return estimate_demographics(activity, inputs.categories(spark, data_dir))
