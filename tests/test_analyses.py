"""Tests for the analyses using small, hand-computed examples and non-default parameters."""

from datetime import date, datetime, timedelta

from screentide.operators.cleaning import prepare_activity
from screentide.plans.audience.affinity import (
    find_similar_audiences,
    find_frequent_application_sets,
    find_communities,
)
from screentide.plans.audience.engagement import hourly_sessions, measure_concentration
from screentide.plans.audience.retention import compute_growth_accounting
from screentide.plans.quality.distortions import find_shared_ids
from screentide.plans.quality.exports import check_rules, compute_hourly_coverage
from screentide.plans.trends.applications import (
    find_level_shifts,
    flag_anomalies,
    smooth_exponentially,
)
from screentide.plans.trends.users import daily_time_percentiles
from screentide.plans.trends.weighting import rake_weeks, decompose_weekly_change
from tests.comparing import assert_rows, at, make_df, use

MONDAY = datetime(2023, 10, 2, 10)


def _day(offset: int) -> date:
    return (MONDAY + timedelta(offset)).date()


def _make_series(spark, durations: list[int]):
    rows = [
        use(MONDAY + timedelta(day), time=duration)
        for day, duration in enumerate(durations)
    ]
    return prepare_activity(make_df(spark, rows))


def _make_audiences(spark, **users_by_app: range):
    return make_df(
        spark,
        [use(user=user, app=app) for app in users_by_app for user in users_by_app[app]],
    )


def test_flags_spike_but_not_value_at_threshold(spark):
    series_df = _make_series(spark, [10, 12, 14, 18, 100])
    anomalies_df = flag_anomalies(series_df, history_days=3, min_history=3, threshold=3)
    assert_rows(anomalies_df, [("A", _day(4), 100, 14, 2, 43)])


def test_detects_level_shift_and_breaks_ties_by_earliest_change_point(spark):
    step_df = find_level_shifts(_make_series(spark, [1, 1, 1, 9, 9]), min_stretch=2)
    assert_rows(step_df, [("A", 5, _day(3), 1, 9)])
    tie_df = find_level_shifts(_make_series(spark, [1, 1, 7, 1, 1]), min_stretch=2)
    assert_rows(tie_df, [("A", 5, _day(2), 1, 3)])


def test_exponential_smoothing_step_by_step(spark):
    smoothed_df = smooth_exponentially(
        _make_series(spark, [10, 20, 20]), level_gain=0.5, slope_gain=0.5
    )
    expected = [(10, None, 10, 0), (20, 10, 15, 2.5), (20, 17.5, 18.75, 3.125)]
    assert_rows(smoothed_df.drop("application", "day"), expected)


def test_percentiles_use_nearest_rank_method(spark):
    activity_df = prepare_activity(
        make_df(spark, [use(user=user, time=5000 * user) for user in range(1, 9)])
    )
    percentiles_df = daily_time_percentiles(activity_df, percents=(25, 26, 100))
    assert_rows(
        percentiles_df.drop("week", "band"), [(8, 10_000, 15_000, 40_000, 40_000)]
    )


def test_audience_shift_is_pure_mix_effect_and_removed_by_raking(spark):
    def make_week_rows(week_offset: int, num_young: int, num_old: int) -> list[tuple]:
        timestamp = MONDAY + timedelta(weeks=week_offset)
        return [use(timestamp, who="20-F", time=100)] * num_young + [
            use(timestamp, who="50-F", time=20)
        ] * num_old

    activity_df = prepare_activity(
        make_df(spark, make_week_rows(0, 1, 3) + make_week_rows(1, 3, 1))
    )
    expected_effects = [("15-25 ans", 50, 0), ("plus de 45 ans", -10, 0)]
    assert_rows(decompose_weekly_change(activity_df).drop("week"), expected_effects)
    assert_rows(rake_weeks(activity_df, passes=1).select("adjusted_mean"), [(60,)] * 4)


def test_growth_accounting_tracks_churned_and_resurrected_user(spark):
    activity_df = prepare_activity(
        make_df(spark, [use(MONDAY + timedelta(weeks=week)) for week in (0, 1, 3)])
    )
    expected = [(0, 1, 0, 0, 0), (7, 0, 1, 0, 0), (14, 0, 0, 0, 1), (21, 0, 0, 1, 0)]
    assert_rows(
        compute_growth_accounting(activity_df),
        [("A", _day(day), *counts) for day, *counts in expected],
    )


def test_sessions_split_on_inactive_hour_but_not_at_midnight(spark):
    rows = [
        use("2023-10-02 23:59", app="A"),
        use("2023-10-03 00:00", app="B"),
        use("2023-10-03 01:00", time=0),
        use("2023-10-03 02:00", app=None),
    ]
    expected = [
        (1, at("2023-10-02 23:00"), at("2023-10-03 01:00"), 2, 2, 20),
        (1, at("2023-10-03 02:00"), at("2023-10-03 03:00"), 1, 0, 10),
    ]
    assert_rows(hourly_sessions(make_df(spark, rows)), expected)


def test_gini_matches_pairwise_formula(spark):
    durations = [1, 1, 1, 5, 5, 40, 4096, 4097, 9000, 9000, 9000]
    activity_df = make_df(
        spark,
        [use(user=user, time=duration) for user, duration in enumerate(durations)],
    )
    total = sum(durations)
    gini = (
        sum(abs(x - y) for x in durations for y in durations)
        / 2
        / len(durations)
        / total
    )
    assert_rows(
        measure_concentration(activity_df), [("A", 11, total, 18_000 / total, gini)]
    )


def test_overlapping_audiences(spark):
    activity_df = _make_audiences(
        spark, A=range(4), B=range(2, 6), C=range(4, 9), D=range(8, 10)
    )
    similar_df = find_similar_audiences(activity_df, count=1, min_shared=2).where(
        "application = 'B'"
    )
    assert_rows(similar_df, [("B", 1, "A", 2, 2 / 6, 2 * 10 / 16)])
    communities_df = find_communities(activity_df, min_shared=1, min_percent=25).drop(
        "users"
    )
    assert_rows(
        communities_df, [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]
    )
    itemsets_df = find_frequent_application_sets(
        activity_df, min_support=0.2, min_users=1
    )
    assert_rows(itemsets_df, [(["A", "B"], 2, 2, 0.2), (["B", "C"], 2, 2, 0.2)])


def test_hourly_coverage_lists_every_hour_of_multi_year_outage(spark):
    coverage_df = compute_hourly_coverage(
        make_df(spark, [use(MONDAY), use(MONDAY + timedelta(hours=25_001))])
    )
    summary_df = coverage_df.selectExpr(
        "count(*)", "count(DISTINCT hour)", "count_if(gap_hours = 25000)"
    )
    assert_rows(summary_df, [(25_002, 25_002, 25_000)])


def test_check_rules_accepts_custom_rules(spark):
    result_df = check_rules(
        make_df(spark, [use(time=4000), use()]), {"too_long": "time_spent > 3600"}
    )
    assert_rows(result_df, [("too_long", 1, 2), ("repeated_key", 1, 2)])


def test_flags_shared_id_for_conflicting_demographics_in_same_hour_but_not_birthday(
    spark,
):
    shared_rows = [use(user=1, who="30-F"), use(user=1, who="12-M")]
    birthday_rows = [
        use(user=2, who="30-F"),
        use("2023-10-03 10:00", user=2, who="31-f"),
    ]
    shared_ids_df = find_shared_ids(
        prepare_activity(make_df(spark, shared_rows + birthday_rows)), min_hours=1
    )
    assert_rows(shared_ids_df, [(1, 1, 1, 2)])
