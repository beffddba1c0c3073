"""End-to-end job tests on small datasets with manually calculated expected results."""

from datetime import date, timedelta

import pytest

from tests.comparing import at, use
from tests.worked import submit_scenario_checks

LAST_WEEK = date(2023, 9, 25)
SUN, MON, TUE, WED = (date(2023, 10, day) for day in (1, 2, 3, 4))
YOUNG = "15-25 ans"
MIDDLE = "26-35 ans"
OLDER = "35-45 ans"
MIDNIGHT = "2023-10-01 22:00"
MORNING = at("2023-10-02 06:00")
NEXT_MORNING = at("2023-10-03 06:00")


def _nulls(count: int) -> tuple:
    return (None,) * count


def _delivery(delivery_id: int, **activity_fields) -> tuple:
    return (delivery_id, at("2023-10-03 12:00"), *use(**activity_fields))


# Two deliveries share a key and timestamp, and an app open follows exactly 24 hours later.
FEED_ROWS = [
    _delivery(1, when=MORNING, counters=(0, 1, 0)),
    _delivery(2, when=MORNING, time=None, counters=(0, 1, 0)),
    _delivery(3, when=NEXT_MORNING, time=0),
    _delivery(4, when=MORNING, who=None, app="B", counters=(0, 2, 0)),
    _delivery(5, when=None),
]

# At midnight in Paris, a new day and week start, user 1 changes age band and A changes category.
# In that hour, A and B tie for user 1. Both users have the same total time, and user 2 has
# ties between age values and between gender values.
ONE_WEEK_INPUTS = {
    "activity_1": [
        use("2023-10-01 21:00", 1, "25-H", "A", 10, (1, 5, 1)),
        use(MIDNIGHT, 1, "26-m", "A", 30, (1, 7, 2)),
        use(MIDNIGHT, 1, "26-m", "B", 15, (1, 1, 0)),
    ],
    "activity_2": [
        use(MIDNIGHT, 1, "26-m", "B", 15, (1, 1, 0)),
        use(MIDNIGHT, 2, "26-M", "A", 50, (1, 1, 2)),
        use("2023-10-04 10:00", 2, "36-f", "a ", 20, (1, None, 0)),
        _nulls(8),
    ],
    "activity_feed": [*FEED_ROWS, FEED_ROWS[0]],
    "app_categories": [("A", "x"), ("B", "y"), ("B", "z"), ("C", "x")],
    "category_updates": [
        ("A", "w", at(MIDNIGHT)),
        ("A", None, at(MIDNIGHT)),
        ("B", None, None),
    ],
    "activity_csv_lines": [
        (1, 1, 'a,b,"c,d",e,f'),
        (1, 2, "2147483647,2147483648,1,2023-10-02T10:00:00Z,"),
        (1, 3, "-1,,0.5"),
        (2, 2, "no,header"),
    ],
}

# Expected one-week report, latest day first. B has two category mappings, so its rows count
# twice: 70 / 3 is (40 + 15 + 15) / 3.
EXPECTED_REPORT = [
    (WED, "age", OLDER, 20, None, 10),
    (WED, "gender", "F", 20, None, 10),
    (WED, None, None, 20, None, None),
    (MON, "age", MIDDLE, 70 / 3, None, None),
    (MON, "gender", "M", 70 / 3, 10, 10),
    (MON, "category", "x", 40, 10, 10),
    (MON, "category", "y", 15, None, 10),
    (MON, "category", "z", 15, None, 10),
    (SUN, "age", YOUNG, 10, None, None),
    (SUN, "gender", "M", 10, None, None),
    (SUN, "category", "x", 10, None, None),
    *[_nulls(6)] * 3,
]

# Expected rows, keyed by job name with an optional where clause that filters the output.
ONE_WEEK_EXPECTED = {
    "active_users": [
        *[("x", SUN, 1, 1, 1, 1), ("x", MON, 2, 2, 2, 1)],
        *[("x", TUE, 0, 2, 2, 0), ("x", WED, 0, 2, 2, 0)],
        *[("y", SUN, 0, 0, 0, None), ("y", MON, 1, 1, 1, 1)],
        *[("y", TUE, 0, 1, 1, 0), ("y", WED, 0, 1, 1, 0)],
        *[(None, day, 0, 0, 0, None) for day in (SUN, MON, TUE)],
        (None, WED, 1, 1, 1, 1),
    ],
    "cohort_retention": [
        (LAST_WEEK, 0, 1, 1, 1),
        (LAST_WEEK, 1, 1, 1, 1),
        (MON, 0, 1, 1, 1),
    ],
    "user_profiles": [
        (1, 26, "M", SUN, MON, 2, 2, 70, "A", 1),
        (2, 26, "F", MON, WED, 2, 2, 70, "A", 1),
    ],
    "usage_cube where level IN (3, 6, 7) AND week = '2023-10-02'": [
        (MON, 3, MIDDLE, None, None, 4, 2, 27.5),
        (MON, 3, OLDER, None, None, 1, 1, 20),
        (MON, 6, None, None, "x", 2, 2, 40),
        (MON, 6, None, None, "y", 2, 1, 15),
        (MON, 6, None, None, None, 1, 1, 20),
        (MON, 7, None, None, None, 5, 2, 26),
    ],
    "hour_weekday_profile": [
        (YOUNG, 7, 23, 1, 10, 1),
        (MIDDLE, 1, 0, 2, 110, 1),
        (OLDER, 3, 12, 1, 20, 1),
    ],
    "app_switching": [("A", "A", 1, 1, 1)],
    "notification_response": [("A", 5, 2, 12, 3, 0.25, 1), ("B", 1, 2, 2, 0, 0, None)],
    "category_trend_as_of": [
        (SUN, "x", 1, 10, 10),
        (MON, "w", 2, 80, 40),
        (MON, "y", 2, 30, 15),
        (WED, None, 1, 20, 20),
    ],
    "trend_by_user": [
        (1, SUN, 10, None, None, 1),
        (1, MON, 60, 10, 10, 2),
        (2, MON, 50, None, None, 1),
        (2, WED, 20, 50, 50, 1),
    ],
    "mean_weighting_gap": [
        (SUN, "M", 10, 10, 10, 1, 1, 1),
        (MON, "M", 27.5, 27.5, 35, 4, 2, 2),
        (WED, "F", 20, 20, 20, 1, 1, 1),
    ],
    "period_change where variable IN ('M', 'x') OR variable IS NULL": [
        (SUN, "gender", "M", 10, *_nulls(3)),
        (SUN, "category", "x", 10, *_nulls(3)),
        (MON, "gender", "M", 70 / 3, 10, 40 / 3, 7 / 3),
        (MON, "category", "x", 40, 10, 30, 4),
        (WED, None, None, 20, *_nulls(3)),
        *[_nulls(7)] * 3,
    ],
    "compare_by_age_band": [
        _nulls(4),
        (SUN, "age", YOUNG, 10),
        (MON, "age", MIDDLE, 70 / 3),
        (WED, "age", OLDER, 20),
    ],
    "report_latest_rows": [
        (position, *row) for position, row in enumerate(EXPECTED_REPORT, 1)
    ],
    "trend_by_application": [
        _nulls(6),
        (SUN, "A", 10, None, None, None),
        (MON, "A", 40, 10, 10, 10),
        (MON, "B", 15, None, 10, None),
        (WED, "a ", 20, None, 10, None),
    ],
    "trend_all_measures where criterion = 'gender' AND measure = 'notifications_received'": [
        (SUN, "gender", "M", "notifications_received", 5, None, None),
        (MON, "gender", "M", "notifications_received", 2, 5, 5),
        (WED, "gender", "F", "notifications_received", None, None, None),
    ],
    "report_repeat_bias where day = '2023-10-02' AND criterion != 'age'": [
        (MON, "gender", "M", 70 / 3, 27.5, -25 / 6),
        (MON, "category", "x", 40, 40, 0),
        (MON, "category", "y", 15, 15, 0),
        (MON, "category", "z", 15, None, None),
    ],
    "reconcile_exports": [(SUN, 1, 0, 0, 0), (MON, 1, 1, 1, 0), (WED, 0, 1, 0, 0)],
    "lookup_coverage": [
        ("A", "ok", 3, 1, None),
        ("B", "ambiguous", 2, 2, None),
        ("C", "unused", 0, 1, None),
        ("a ", "unlisted", 1, 0, "A"),
    ],
    "gender_code_census": [
        *[("H", "M", 1, 1), ("m", "M", 3, 1), ("M", "M", 1, 1)],
        *[("f", "F", 1, 1), (None, None, 1, 0)],
    ],
    "demographic_history": [
        (1, SUN, MON, 25, "M", 1),
        (1, MON, None, 26, "M", 1),
        (2, MON, WED, 26, "M", 1),
        (2, WED, None, 36, "F", 1),
    ],
    "infer_csv_schema": [
        (1, 1, "a", "int", 2),
        (1, 2, "b", "bigint", 1),
        (1, 3, "c,d", "double", 2),
        (1, 4, "e", "timestamp", 1),
        (1, 5, "f", "string", 0),
    ],
    "stream_top_apps": [
        (MORNING - timedelta(hours=hours), rank, application, 10, 1)
        for hours in (0, 6, 12, 18)
        for rank, application in ((1, "A"), (2, "B"))
    ],
    "stream_current_activity": [
        (*FEED_ROWS[1], 2),
        (*FEED_ROWS[2], 1),
        (*FEED_ROWS[3], 1),
    ],
    "stream_daily_comparison": [
        *[(MON, "age", MIDDLE, 10), (MON, "gender", "F", 10)],
        *[(MON, "category", category, 10) for category in "xyz"],
        *[(TUE, "age", MIDDLE, 0), (TUE, "gender", "F", 0), (TUE, "category", "x", 0)],
    ],
    "stream_notification_followups": [
        (1, 1, "A", MORNING, NEXT_MORNING),
        (2, 1, "A", MORNING, NEXT_MORNING),
        (4, 1, "B", MORNING, None),
    ],
}

# Over two weeks, A increases, B decreases, C is constant, D has a gap and E lacks the last day.
DAILY_TIMES = {
    "A": range(1, 15),
    "B": range(14, 0, -1),
    "C": [5] * 14,
    "D": [7, *_nulls(6), 21],
    "E": [1] * 13,
}
TWO_WEEK_INPUTS = {
    "activity_1": [
        use(MORNING + timedelta(day), app=application, time=time)
        for application, times in DAILY_TIMES.items()
        for day, time in enumerate(times)
    ],
    "activity_2": [
        use(None, 1, "-F", "G", 10),
        use(None, 2, "-f", "G", 30),
        use(None, 2, "-M", "G", 2),
        use(None, 3, "-H", "G", 2),
        use(None, 4, "-h", "G", 9),
    ],
    "app_categories": [("A", "x"), ("B", "y"), ("C", "z"), ("E", "v")],
}
TWO_WEEK_EXPECTED = {
    "category_correlations": [
        ("x", "y", 14, -1),
        ("x", "z", 14, None),
        ("y", "z", 14, None),
    ],
    "calendar_filled_trend where application = 'D'": [
        ("D", MON, True, 7, 7, None, 7),
        *[
            ("D", MON + timedelta(day), False, 0, 7, None, 7 / (day + 1))
            for day in range(1, 7)
        ],
        ("D", MON + timedelta(7), True, 21, 21, 7, 3),
    ],
    "weekday_adjusted_trend where application IN ('A', 'D') AND total_time IN (3, 4, 7)": [
        ("A", WED, 3, None, 0, 3),
        ("A", WED + timedelta(1), 4, 4, 0, 4),
        ("A", WED + timedelta(4), 7, 7, 0, 7),
        ("D", MON, 7, None, None, None),
    ],
    "weekly_app_movers": [
        (MON + timedelta(7), "up", 1, "A", 77, 28, 49),
        (MON + timedelta(7), "up", 2, "D", 21, 7, 14),
        (MON + timedelta(7), "down", 1, "B", 28, 77, -49),
        (MON + timedelta(7), "down", 2, "E", 6, 7, -1),
    ],
    "category_share_index where day = '2023-10-06'": [
        (date(2023, 10, 6), "y", 10, 10 / 21, 1, 1000 / 14),
        (date(2023, 10, 6), "x", 5, 5 / 21, 2, 500),
        (date(2023, 10, 6), "z", 5, 5 / 21, 2, 100),
        (date(2023, 10, 6), "v", 1, 1 / 21, 4, 100),
    ],
    "top_apps_per_segment": [
        (MIDDLE, "F", rank, application, time, 1, time / 321)
        for rank, (application, time) in enumerate(
            zip("ABCDE", (105, 105, 70, 28, 13)), 1
        )
    ],
    # User 1's mean is (7 + 21 + 10) / 3. Only the female group has nonzero variance: each
    # user's mean is 26 / 3 from the group mean.
    "gender_gap_by_category where category IS NULL OR category = 'z'": [
        (None, 2, 2, 64 / 3, 2, 58 / 26),
        ("z", 1, 0, 5, None, None),
    ],
}


@pytest.fixture(scope="module")
def checks(spark, tmp_path_factory):
    scenarios = (ONE_WEEK_INPUTS, ONE_WEEK_EXPECTED), (
        TWO_WEEK_INPUTS,
        TWO_WEEK_EXPECTED,
    )
    yield from submit_scenario_checks(spark, tmp_path_factory, scenarios)


@pytest.mark.parametrize("case", [*ONE_WEEK_EXPECTED, *TWO_WEEK_EXPECTED])
def test_job_returns_expected_rows(checks, case):
    checks[case].result()
