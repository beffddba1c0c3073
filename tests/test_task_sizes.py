"""Tests that shuffle partitions scale with row count, keeping per-task memory bounded."""

import re

import pytest

from screentide.operators.cleaning import prepare_activity
from screentide.operators.combining import HOT_KEY_SETTING
from screentide.plans.audience.engagement import hourly_sessions
from screentide.plans.audience.segments import build_weekly_cube
from screentide.plans.audience.switching import hourly_transitions
from screentide.plans.models import recommendations
from screentide.plans.quality.exports import check_rules
from screentide.workspace import materialize
from tests.comparing import assert_rows, make_df, use

ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure("spark.screentide.taskRows", str(ROWS_PER_TASK))


def _max_shuffle_partitions(df, capsys, keys: str = "user_id") -> int:
    """Return the largest partition count of any shuffle on exactly `keys` in the plan of `df`."""
    capsys.readouterr()
    df.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    return max(
        map(int, re.findall(rf"hashpartitioning\({keys}, (\d+)\)", plan)), default=0
    )


def test_recommendation_partitions_scale_with_candidate_fanout(
    spark, capsys, monkeypatch
):
    partition_counts = []

    def materialize_spy(df):
        partition_counts.append(
            (
                _max_shuffle_partitions(df, capsys),
                _max_shuffle_partitions(df, capsys, "user_id, place"),
            )
        )
        return materialize(df)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    # Each user has used all but one of ten mutually similar applications.
    pairs = [(user, app) for user in range(50) for app in range(10) if app != user % 10]
    raw_df = make_df(spark, [use(user=user, app=str(app)) for user, app in pairs])
    recommended_df = recommendations.recommend_applications(raw_df).drop("score")
    assert_rows(recommended_df, [(user, 1, str(user % 10)) for user in range(50)])
    user_partitions, candidate_partitions = map(max, zip(*partition_counts))
    assert user_partitions >= len(pairs) * 10 / ROWS_PER_TASK
    assert candidate_partitions >= (2 * len(pairs) + 50) / ROWS_PER_TASK


@pytest.fixture
def panel(spark, configure):
    """Build two consecutive hours for 1500 users, plus 40 identical rows each for a hot and a null user."""
    configure(HOT_KEY_SETTING, "30")
    rows = [
        use(f"2023-10-02 {hour}:00", user) for user in range(1500) for hour in (10, 11)
    ]
    return make_df(spark, rows + [use(user=-1), use(user=None)] * 40)


def test_cube_partitions_scale_with_row_count(panel, capsys):
    cube_df = build_weekly_cube(
        prepare_activity(panel).selectExpr("*", "'Games' AS category")
    )
    assert _max_shuffle_partitions(cube_df, capsys) >= 3000 / ROWS_PER_TASK
    totals_df = cube_df.select("level", "row_count", "users", "mean_time")
    assert_rows(totals_df, [(level, 3080, 1501, 10) for level in range(8)])


def test_duplicate_key_check_partitions_scale_with_row_count(panel, capsys):
    result_df = check_rules(panel)
    assert _max_shuffle_partitions(result_df, capsys) >= 3000 / ROWS_PER_TASK
    failed_rules_df = result_df.where("failed_rows > 0")
    assert_rows(failed_rules_df, [("null_key", 40, 3080), ("repeated_key", 39, 3080)])


@pytest.mark.parametrize(
    ("follow", "first_user"), [(hourly_sessions, -1), (hourly_transitions, 0)]
)
def test_session_and_transition_partitions_scale_with_row_count(
    panel, capsys, follow, first_user
):
    result_df = follow(panel)
    assert _max_shuffle_partitions(result_df, capsys) >= 3000 / ROWS_PER_TASK
    assert_rows(
        result_df.select("user_id"), [(user,) for user in range(first_user, 1500)]
    )
