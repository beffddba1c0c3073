"""Test the ML jobs for holdout accuracy and absence of data leakage."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from screentide.operators.categories import with_category
from screentide.operators.cleaning import prepare_activity
from screentide.operators.combining import HOT_KEY_SETTING
from screentide.plans import inputs
from screentide.plans.models.categories import classify_applications, suggest_categories
from screentide.plans.models.churn import churn_risk, predict_churn
from screentide.plans.models.demographics import (
    estimate_demographics,
    impute_demographics,
)
from screentide.plans.models.effects import estimate_notification_effect
from screentide.plans.models.forecast import backtest_forecast, forecast_category_usage
from screentide.plans.models.notifications import notification_open_model, predict_opens
from screentide.plans.models.recommendations import (
    app_recommendations,
    recommend_applications,
)
from screentide.plans.models.segments import segment_users, user_segments
from screentide.schemas import CATEGORIES_SCHEMA
from tests.comparing import query_duckdb, assert_rows, make_df, use


@pytest.fixture(scope="module")
def last_day(medium_dir) -> str:
    [(day,)] = query_duckdb(medium_dir, "SELECT max(day) FROM ${prepared_activity}")
    return f"DATE'{day}'"


@pytest.fixture
def activity(spark, medium_dir):
    return inputs.activity(spark, medium_dir)


@pytest.fixture
def categories(spark, medium_dir):
    return inputs.categories(spark, medium_dir)


def _to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _replace_where(df, column: str, condition: str, value: str):
    return df.selectExpr(
        f"* EXCEPT ({column})", f"if({condition}, {value}, {column}) AS {column}"
    )


def _area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_segments_are_compact_and_deterministic(
    spark, medium_dir, activity, categories
):
    segments_df = user_segments(spark, medium_dir)
    result = _to_pandas(segments_df).set_index("user_id").sort_index()
    time_spent_sql = """
        SELECT user_id, category, sum(time_spent)::DOUBLE FROM ${categorized_activity}
        WHERE time_spent > 0 AND user_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""
    profiles = (
        pd.DataFrame(query_duckdb(medium_dir, time_spent_sql))
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
    )
    profiles = profiles.div(profiles.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.segment).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert np.allclose(
        result.distance, squared_distances[np.arange(len(result)), result.segment]
    )
    assert (
        result.distance.sum()
        <= 0.7 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.9
    assert_rows(
        segment_users(with_category(activity.repartition(5), categories)), segments_df
    )


def test_recommendations_beat_popularity_baseline(spark, medium_dir, last_day):
    hits_sql = f"""
        WITH pairs AS (
            SELECT user_id, application, min(day) <= {last_day} - 14 AS trained
            FROM ${{prepared_activity}}
            WHERE user_id IS NOT NULL AND application IS NOT NULL GROUP BY 1, 2),
        training AS (SELECT * FROM pairs WHERE trained),
        popular AS (
            SELECT user_id, application
            FROM (SELECT DISTINCT user_id FROM training)
            CROSS JOIN (SELECT application, count(*) AS users FROM training GROUP BY 1)
            ANTI JOIN training USING (user_id, application)
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY users DESC, application) <= 10)
        SELECT count(*), count(*) FILTER (trained), count(*) FILTER (NOT trained)
        FROM (SELECT user_id, application, 1 AS list FROM result UNION ALL SELECT *, 2 FROM popular)
        LEFT JOIN pairs USING (user_id, application) GROUP BY list ORDER BY list"""
    model_counts, baseline_counts = query_duckdb(
        medium_dir, hits_sql, result=app_recommendations(spark, medium_dir)
    )
    assert model_counts[:2] == (baseline_counts[0], 0)
    assert model_counts[2] >= 1.2 * baseline_counts[2]


def test_recommendations_match_brute_force_scoring(spark, configure):
    configure(HOT_KEY_SETTING, "10")
    interactions = np.random.default_rng(5).random((150, 40)) < np.linspace(
        0.3, 0.02, 40
    )
    interactions[0, :30], interactions[1:, 0] = True, True
    user_counts = interactions.sum(axis=0)
    cooccurrence = interactions.T.astype(int) @ interactions
    similarity = np.where(
        cooccurrence >= 3,
        cooccurrence / np.sqrt(np.outer(user_counts, user_counts).clip(1)),
        0,
    )
    scores = interactions @ np.where(
        similarity >= 0.21, similarity, 0
    ) + 0.1 * user_counts / len(interactions)
    expected = [
        (user, rank, score)
        for user in range(len(interactions))
        for rank, score in enumerate(
            sorted(scores[user, ~interactions[user] & (user_counts > 0)])[:-6:-1], 1
        )
    ]
    rows = [
        use(user=user, app=str(app)) for user, app in np.argwhere(interactions).tolist()
    ]
    recommendations_df = recommend_applications(
        make_df(spark, rows), count=5, min_cosine=0.21
    )
    assert_rows(recommendations_df.drop("application"), expected)


def test_recommends_all_unused_applications_when_fewer_than_limit(spark):
    baskets = {
        1: "AB",
        2: "AB",
        3: "AB",
        4: "A",
        5: "ABCD",
        6: "C",
        7: "C",
        8: "C",
        9: "C",
    }
    rows = [
        use(user=user, app=app) for user, basket in baskets.items() for app in basket
    ]
    recommendations_df = (
        recommend_applications(make_df(spark, rows))
        .where("user_id IN (4, 5)")
        .drop("score")
    )
    assert_rows(recommendations_df, [(4, 1, "B"), (4, 2, "C"), (4, 3, "D")])


def test_churn_risk_is_predictive_without_leakage(
    spark, medium_dir, activity, last_day
):
    risk_df = churn_risk(spark, medium_dir)
    expected_sql = f"""
        SELECT user_id, max(day) FILTER (day <= {last_day} - 14) AS seen, max(day) = seen
        FROM ${{prepared_activity}} WHERE user_id IS NOT NULL
        GROUP BY user_id HAVING seen > {last_day} - 28"""
    assert_rows(risk_df.drop("risk"), query_duckdb(medium_dir, expected_sql))
    result = _to_pandas(risk_df)
    assert _area_under_roc(result.risk, result.churned) >= 0.75
    assert result.risk.mean() == pytest.approx(result.churned.mean(), abs=0.05)
    perturbed_df = activity.where(f"day <= {last_day} - 14 OR day = {last_day}")
    assert_rows(predict_churn(perturbed_df).drop("churned"), risk_df.drop("churned"))


def test_churn_risk_is_zero_without_churn_in_training_data(spark):
    days = [datetime(2023, 9, 1) + timedelta(day) for day in range(50)]
    rows = [use(day, user) for day in days for user in (1, 2)] + [use(days[35], 3)]
    risk_df = predict_churn(prepare_activity(make_df(spark, rows))).drop("last_day")
    assert_rows(risk_df, [(1, False, 0), (2, False, 0), (3, True, 0)])


def test_identical_users_are_imputed_with_shared_demographics(spark):
    rows = [use(user=user) for user in range(9)] + [use(user=9, who=None)]
    estimates_df = estimate_demographics(
        prepare_activity(make_df(spark, rows)), make_df(spark, [], CATEGORIES_SCHEMA)
    )
    assert_rows(estimates_df.select("estimated_age", "p_female"), [(30, 1)] * 10)


def test_demographic_estimates_are_accurate_without_leakage(
    spark, medium_dir, activity, categories
):
    estimates_df = impute_demographics(spark, medium_dir)
    reported_sql = "SELECT user_id, plausible_age, gender FROM ${usual_demographics}"
    assert_rows(
        estimates_df.select("user_id", "age", "gender"),
        query_duckdb(medium_dir, reported_sql),
    )
    result = _to_pandas(estimates_df).dropna(subset=["age", "gender"])
    assert _area_under_roc(result.p_female, result.gender == "F") >= 0.8
    baseline_mae = (result.age - result.age.median()).abs().mean()
    assert (result.age - result.estimated_age).abs().mean() < 0.8 * baseline_mae

    user_filter = f"user_id = {result[result.gender == 'F'].user_id.max()}"
    perturbed_df = _replace_where(
        _replace_where(activity, "gender", user_filter, "'M'"),
        "age",
        user_filter,
        "119",
    )
    rerun_df = estimate_demographics(perturbed_df, categories)
    assert_rows(
        *(
            df.where(user_filter).drop("age", "gender")
            for df in (rerun_df, estimates_df)
        )
    )


def test_category_suggestions_are_accurate_without_leakage(
    spark, medium_dir, activity, categories
):
    result = _to_pandas(suggest_categories(spark, medium_dir))
    frequent_apps = result[result.category.notna() & (result.row_count >= 50)]
    assert (frequent_apps.suggested == frequent_apps.category).mean() >= 0.7
    assert result.suggested.isin(result.category.dropna()).all()
    assert result.confidence.between(0, 1).all()

    top_app = frequent_apps.nlargest(1, "row_count").iloc[0]
    remaining_labels_df = categories.where(
        categories.application != top_app.application
    )
    rerun_df = classify_applications(activity, remaining_labels_df)
    top_app_df = rerun_df.where(rerun_df.application == top_app.application)
    assert_rows(
        top_app_df.select("suggested", "confidence"),
        [(top_app.suggested, top_app.confidence)],
    )


def test_single_label_is_suggested_only_for_other_applications(spark):
    activity_df = prepare_activity(make_df(spark, [use(app=app) for app in "ABCDEFGH"]))
    suggestions_df = classify_applications(
        activity_df, make_df(spark, [("A", "jeux")], CATEGORIES_SCHEMA)
    )
    expected = [("A", None, None), *((app, "jeux", 1) for app in "BCDEFGH")]
    assert_rows(
        suggestions_df.select("application", "suggested", "confidence"), expected
    )


def test_forecast_beats_naive_baseline_without_leakage(
    spark, medium_dir, activity, categories, last_day
):
    forecast_df = forecast_category_usage(spark, medium_dir)
    result = _to_pandas(forecast_df)
    errors = result[["forecast", "naive"]].sub(result.actual, axis=0).abs()
    weighted_errors = errors.mul(result.row_count, axis=0).sum()
    assert weighted_errors.forecast <= 0.9 * weighted_errors.naive
    expected_sql = f"""
        WITH daily AS (
            SELECT category, day, count(*) AS n, avg(time_spent) AS mean
            FROM ${{categorized_activity}}
            WHERE time_spent IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
        SELECT category, day, coalesce(n, 0), mean, naive
        FROM (SELECT category, naive, {last_day} - unnest(range(7))::INT AS day
              FROM (SELECT category, arg_max(mean, day) AS naive FROM daily
                    WHERE day <= {last_day} - 7 GROUP BY category))
        LEFT JOIN daily USING (category, day)"""
    assert_rows(forecast_df.drop("forecast"), query_duckdb(medium_dir, expected_sql))
    perturbed_df = _replace_where(
        activity, "time_spent", f"day > {last_day} - 7", "time_spent + 500"
    )
    rerun_df = backtest_forecast(with_category(perturbed_df, categories))
    assert_rows(rerun_df.drop("actual"), forecast_df.drop("actual"))


def test_open_probabilities_beat_base_rate_without_leakage(
    spark, medium_dir, activity, last_day
):
    predictions_df = notification_open_model(spark, medium_dir)
    expected_sql = f"""
        SELECT user_id, application,
               sum(notifications_received), sum(times_opened_after_notification)
        FROM ${{prepared_activity}}
        WHERE day > {last_day} - 14 AND user_id IS NOT NULL AND application IS NOT NULL
          AND notifications_received > 0
          AND times_opened_after_notification BETWEEN 0 AND notifications_received
        GROUP BY ALL"""
    assert_rows(predictions_df.drop("p_open"), query_duckdb(medium_dir, expected_sql))
    result = _to_pandas(predictions_df)

    def log_loss(probability) -> float:
        unopened = result.notifications - result.opens
        return -(
            result.opens * np.log(probability) + unopened * np.log(1 - probability)
        ).sum()

    assert result.p_open.between(0, 1, inclusive="neither").all()
    base_rate = result.opens.sum() / result.notifications.sum()
    assert log_loss(result.p_open) <= 0.97 * log_loss(base_rate)
    perturbed_df = _replace_where(
        activity, "times_opened_after_notification", f"day > {last_day} - 14", "0"
    )
    rerun_df = predict_opens(perturbed_df).join(
        predictions_df, ["user_id", "application"], "semi"
    )
    assert_rows(
        *(df.drop("notifications", "opens") for df in (rerun_df, predictions_df))
    )


def test_recovers_synthetic_notification_effect(activity, categories):
    baseline_expr = "100 + user_id % 500 + 30 * local_hour + length(application)"
    outcome_expr = f"{baseline_expr} + 20 * notifications_received"
    synthetic_df = _replace_where(
        with_category(activity, categories),
        "time_spent",
        "time_spent > 0",
        outcome_expr,
    )
    effects = _to_pandas(estimate_notification_effect(synthetic_df)).query(
        "row_count > 500"
    )
    assert len(effects) >= 20
    assert np.allclose(effects.effect, 20)
    assert not np.allclose(effects.naive_effect, 20, atol=1)


def test_models_handle_high_cardinality_categories(spark):
    rows = [
        use(user=i % 60, who=f"{20 + i % 30}-{'FM'[i % 2]}", app=str(i))
        for i in range(1500)
    ]
    activity_df = prepare_activity(make_df(spark, rows))
    lookup_df = make_df(
        spark, [(str(i), f"kind {i}") for i in range(1500)], CATEGORIES_SCHEMA
    )
    assert segment_users(with_category(activity_df, lookup_df)).dropna().count() == 60
    assert estimate_demographics(activity_df, lookup_df).dropna().count() == 60
    assert classify_applications(activity_df, lookup_df).dropna().count() == 1500
