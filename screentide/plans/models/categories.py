"""Category prediction from application usage, to fill gaps in the lookup table and audit it."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.demographics import KNOWN_GENDER, PLAUSIBLE_AGE
from screentide.functions.expressions import named
from screentide.operators.categories import with_category
from screentide.operators.combining import join_lookup
from screentide.operators.learning import cross_fit, index_categories, with_features
from screentide.plans import inputs
from screentide.plans.audience.engagement import HAS_VALID_NOTIFICATIONS
from screentide.workspace import materialize

# Features are per-application means of these expressions. Log transforms dampen outlier counts.
FEATURE_EXPRESSIONS = {
    "log_time": "ln(time_spent)",
    "log_openings": "ln(times_opened)",
    "log_notifications": "log1p(notifications_received)",
    "open_rate": f"if({HAS_VALID_NOTIFICATIONS}, times_opened_after_notification / notifications_received, NULL)",
    "hour_sine": "sin(local_hour * pi() / 12)",
    "hour_cosine": "cos(local_hour * pi() / 12)",
    "weekend": "int(weekday(day) >= 5)",
    "audience_age": f"if({PLAUSIBLE_AGE}, age, NULL)",
    "audience_women": f"if({KNOWN_GENDER}, int(gender = 'F'), NULL)",
}

# Row count at which an application gets half the maximum training weight.
_HALF_WEIGHT_ROWS = 50
# The model does not account for the extra noise in features computed from few rows. At this row
# count, confidence is shrunk halfway from the model's probability towards the uniform baseline.
_HALF_CONFIDENCE_ROWS = 5


def _fit_predict_category(labelled: DataFrame, applications: DataFrame) -> DataFrame:
    category_index = index_categories(labelled)
    training_data = join_lookup(
        labelled, category_index, ["category"], "inner"
    ).selectExpr(
        "features",
        "number AS label",
        f"row_count / (row_count + {_HALF_WEIGHT_ROWS}) AS weight",
    )
    model = NaiveBayes(modelType="gaussian", weightCol="weight").fit(training_data)
    model_weight = f"row_count / (row_count + {_HALF_CONFIDENCE_ROWS})"
    uniform_prob = f"1 / {category_index.count()}"
    confidence = f"{uniform_prob} + {model_weight} * nanvl(array_max(chances) - {uniform_prob}, 0)"
    predictions = (
        model.transform(applications)
        .withColumn("chances", vector_to_array("probability"))
        .selectExpr(
            *applications.columns,
            "int(prediction) AS number",
            f"{confidence} AS belief",
        )
    )
    return join_lookup(
        predictions, category_index.toDF("suggested", "number"), ["number"]
    ).selectExpr(*applications.columns, "suggested", "round(belief, 6) AS confidence")


def classify_applications(activity: DataFrame, categories: DataFrame) -> DataFrame:
    """Predict a `suggested` category and its `confidence` for each application with naive Bayes.

    Predictions are out-of-fold and never use the application's own label, so a high-confidence
    mismatch flags a lookup entry for review.
    """
    feature_aggs = {name: f"avg({expr})" for name, expr in FEATURE_EXPRESSIONS.items()}
    app_features = materialize(
        activity.where("application IS NOT NULL")
        .groupBy("application")
        .agg(*named(row_count="count(*)", **feature_aggs))
    )
    # Impute missing features with the mean across the other applications.
    feature_means = app_features.agg(
        *named(
            **{name: f"nvl(round(avg({name}), 6), 0)" for name in FEATURE_EXPRESSIONS}
        )
    )
    imputed = app_features.fillna(feature_means.first().asDict())
    applications = materialize(
        with_features(
            with_category(imputed, categories), list(FEATURE_EXPRESSIONS)
        ).drop(*FEATURE_EXPRESSIONS)
    )
    return cross_fit(
        applications,
        "application",
        "category",
        _fit_predict_category,
        lambda df: df.select(
            "*", *named(suggested="string(NULL)", confidence="double(NULL)")
        ),
    ).drop("features")


@job
def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's category predicted from usage, alongside its lookup category."""
    activity = inputs.activity(spark, data_dir)
    return classify_applications(activity, inputs.categories(spark, data_dir))
