"""Tests of boundary conditions, ties and null handling against hand-computed job results."""

from datetime import date, timedelta

import pytest

from tests.comparing import at, use
from tests.worked import Scenario, submit_scenario_checks

CHILD = "moins de 15 ans"
YOUNG = "15-25 ans"
MIDDLE = "26-35 ans"
OLDER, OLDEST = "35-45 ans", "plus de 45 ans"

# Day 0 is a Monday. Day 27 has 25 hours in Paris because DST ends.
DATES = [date(2023, 10, 2) + timedelta(day) for day in range(31)]
NOON_TIMESTAMPS = [at("2023-10-02 10:00") + timedelta(day) for day in range(31)]
HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)

# One app over the top-10 limit. Lowercase "a" sorts last by code point, so it loses the tie-break.
ELEVEN_APPS = "aJIHGFEDCBA"
TOP_TEN_RANKED_APPS = list(enumerate("ABCDEFGHIJ", 1))

# (day offset, time spent, previous row's time spent, five-row moving average of the lagged values)
SERIES = [
    (0, 10, None, None),
    (1, None, 10, 10),
    (2, 30, None, 10),
    (3, -10, 30, 20),
    (4, 20, -10, 10),
    (5, 60, 20, 12.5),
    (7, 60, 60, 25),
]


def _build_batch_inputs(
    *rows: tuple, **other_tables: list[tuple]
) -> dict[str, list[tuple]]:
    return {"activity_1": list(rows), **other_tables}


def _build_feed_inputs(*rows: tuple) -> dict[str, list[tuple]]:
    return {
        "activity_feed": [
            (delivery_id, NOON_TIMESTAMPS[30], *row)
            for delivery_id, row in enumerate(rows, 1)
        ]
    }


AUDIENCE_SCENARIOS: list[Scenario] = [
    # The weekly and monthly windows span 7 and 28 days. Null user IDs do not extend the date range.
    (
        _build_batch_inputs(
            use(),
            use(),
            use(NOON_TIMESTAMPS[28], 2),
            use(NOON_TIMESTAMPS[30], None),
            use(None, 3),
        ),
        {
            "active_users where day IN ('2023-10-08', '2023-10-09') OR day >= '2023-10-29'": [
                (None, DATES[6], 0, 1, 1, 0),
                (None, DATES[7], 0, 0, 1, 0),
                (None, DATES[27], 0, 0, 1, 0),
                (None, DATES[28], 1, 1, 1, 1),
            ]
        },
    ),
    # The first week ends on Sunday. No users are active in the second, and one returns in the third.
    (
        _build_batch_inputs(
            use(NOON_TIMESTAMPS[6]),
            use(NOON_TIMESTAMPS[14]),
            use(user=2),
            use(NOON_TIMESTAMPS[21], None),
            use(None, 3),
        ),
        {
            "cohort_retention": [
                (DATES[0], 0, 2, 2, 1),
                (DATES[0], 1, 2, 0, 0),
                (DATES[0], 2, 2, 1, 0.5),
            ]
        },
    ),
    # Two users tie for rank 1, so the next rank is 3. Only the ID is known for the last user.
    (
        _build_batch_inputs(
            *(
                use(app="a"),
                use(app="B"),
                use(user=2, app=None, time=20),
                use(user=3, time=19),
            ),
            use(None, 4, None, None, None),
        ),
        {
            "user_profiles": [
                (1, 30, "F", DATES[0], DATES[0], 1, 2, 20, "B", 1),
                (2, 30, "F", DATES[0], DATES[0], 1, 0, 20, None, 1),
                (3, 30, "F", DATES[0], DATES[0], 1, 1, 19, "A", 3),
                (4, None, None, None, None, 0, 0, None, None, None),
            ]
        },
    ),
    # Ages on band boundaries. A band's mean is computed over its cells, not over per-age means.
    (
        _build_batch_inputs(
            *(use(who=f"{age}-F") for age in (14, 15, 35, 45, 46)),
            *(use(who="15-F", app="B"), use(who="25.9-F", time=40)),
            use(user=None, who=None, time=None),
        ),
        {
            "usage_cube where level = 3": [
                *[
                    (DATES[0], 3, band, None, None, 1, 1, 10)
                    for band in (CHILD, MIDDLE, OLDER, OLDEST)
                ],
                (DATES[0], 3, YOUNG, None, None, 3, 1, 20),
                (DATES[0], 3, None, None, None, 1, 0, None),
            ],
            "compare_by_age_band": [
                *[
                    (DATES[0], "age", band, 10)
                    for band in (CHILD, MIDDLE, OLDER, OLDEST)
                ],
                (DATES[0], "age", YOUNG, 20),
                (DATES[0], None, None, None),
            ],
        },
    ),
    # DST ends, so 02:00 local time occurs twice.
    (
        _build_batch_inputs(
            *(use("2023-10-29 00:00"), use("2023-10-29 01:00", None)),
            *(use("2023-10-29 02:00", time=20), use("2023-10-29 03:00", time=0)),
            use("2023-10-29 00:00", who=None, time=1),
        ),
        {
            "hour_weekday_profile": [
                (MIDDLE, 7, 2, 1, 20, 0.5),
                (MIDDLE, 7, 3, 1, 20, 0.5),
                (None, 7, 2, 1, 1, 1),
            ]
        },
    ),
    # The eleventh application is excluded from the top 10 but counts towards the total.
    (
        _build_batch_inputs(
            *(use(app=app) for app in ELEVEN_APPS),
            use(app=None),
            use(who="30-h"),
            use(time=-5),
        ),
        {
            "top_apps_per_segment": [
                (MIDDLE, "F", *ranked_app, 10, 1, 1 / 11)
                for ranked_app in TOP_TEN_RANKED_APPS
            ]
        },
    ),
    # Events a minute apart can fall in consecutive hours. An hour with no known app usage breaks the sequence.
    (
        _build_batch_inputs(
            *(
                use("2023-10-02 10:59"),
                *(use(NOON_TIMESTAMPS[0] + HOUR, app=app) for app in "aB"),
            ),
            *(
                use(NOON_TIMESTAMPS[0] + 2 * HOUR, app=None),
                use(NOON_TIMESTAMPS[0] + 3 * HOUR),
            ),
            *(
                use(NOON_TIMESTAMPS[0] + hour * HOUR, 2, time=2 - hour)
                for hour in range(3)
            ),
            *(use(user=None), use(NOON_TIMESTAMPS[0] + HOUR, None)),
        ),
        {"app_switching": [("A", "A", 1, 1, 0.5), ("A", "B", 1, 1, 0.5)]},
    ),
    # Counts of 5 and 6 share a volume bucket. Valid opens range from 0 to the notification count.
    (
        _build_batch_inputs(
            *(use(counters=(1, 4, opens)) for opens in (None, -1, 4, 5)),
            *(
                use(counters=(1, 5, 0)),
                use(counters=(1, 6, 1)),
                use(counters=(1, 0, 0)),
            ),
        ),
        {
            "notification_response": [
                ("A", 4, 1, 4, 4, 1, 3),
                ("A", 5, 2, 11, 1, 1 / 11, 3 / 11),
            ]
        },
    ),
]

TREND_SCENARIOS: list[Scenario] = [
    # Z is unchanged, Y drops to zero, and X appears after a week with no rows.
    (
        _build_batch_inputs(
            *(
                use(app="Z"),
                use(NOON_TIMESTAMPS[6], app="Y", time=5),
                use(NOON_TIMESTAMPS[7], app="Y", time=None),
            ),
            *(use(NOON_TIMESTAMPS[7], app=app) for app in [*ELEVEN_APPS, "Z", None]),
            use(NOON_TIMESTAMPS[21], app="X"),
        ),
        {
            "weekly_app_movers": [
                *[
                    (DATES[7], "up", *ranked_app, 10, 0, 10)
                    for ranked_app in TOP_TEN_RANKED_APPS
                ],
                (DATES[7], "down", 1, "Y", 0, 5, -5),
            ]
        },
    ),
    # The null category ties for first. A day with zero time spent cannot be the index baseline.
    (
        _build_batch_inputs(
            *(use(), use(app="B"), use(app="C", time=0)),
            *(
                use(NOON_TIMESTAMPS[1], time=15),
                use(NOON_TIMESTAMPS[1], app="C", time=5),
            ),
            app_categories=[("A", "x"), ("C", "y"), ("C", None)],
        ),
        {
            "category_share_index": [
                *[(DATES[0], "x", 10, 0.5, 1, 100), (DATES[0], None, 10, 0.5, 1, 100)],
                *[(DATES[1], "x", 15, 0.75, 1, 150), (DATES[1], "y", 5, 0.25, 2, 100)],
            ]
        },
    ),
    # Nulls count towards the five-row window; missing days do not. The report is one row over the limit of 20.
    (
        _build_batch_inputs(
            *(
                use(NOON_TIMESTAMPS[day], time=time_spent)
                for day, time_spent, *_ in SERIES
            )
        ),
        {
            "trend_by_user": [
                (1, DATES[day], *values, streak)
                for (day, *values), streak in zip(SERIES, (1, 2, 3, 4, 5, 6, 1))
            ],
            "trend_by_application": [
                (DATES[day], "A", *values, values[-1]) for day, *values in SERIES
            ],
            "trend_all_measures where criterion = 'gender' AND measure = 'time_spent'": [
                (DATES[day], "gender", "F", "time_spent", *values)
                for day, *values in SERIES
            ],
            "report_latest_rows where position >= 19": [
                (19, DATES[0], "age", MIDDLE, 10, None, None),
                (20, DATES[0], "gender", "F", 10, None, None),
            ],
        },
    ),
    # The ratio is null if the previous value is zero. The change is null if either value is null.
    (
        _build_batch_inputs(
            *(
                use(NOON_TIMESTAMPS[day], time=time_spent)
                for day, time_spent in enumerate((0, 10, 10, None, 5))
            )
        ),
        {
            "period_change where criterion = 'gender'": [
                (DATES[0], "gender", "F", 0, None, None, None),
                (DATES[1], "gender", "F", 10, 0, 10, None),
                (DATES[2], "gender", "F", 10, 10, 0, 1),
                (DATES[3], "gender", "F", None, 10, None, None),
                (DATES[4], "gender", "F", 5, None, None, None),
            ]
        },
    ),
    # Only the first Thursday has a full centered 7-day window. The second reuses its weekday effect.
    (
        _build_batch_inputs(
            *(use(NOON_TIMESTAMPS[day]) for day in (0, 1, 2, 4, 5, 6)),
            *(
                use(NOON_TIMESTAMPS[3], time=17),
                use(NOON_TIMESTAMPS[7], time=None),
                use(NOON_TIMESTAMPS[10], time=5),
            ),
        ),
        {
            "weekday_adjusted_trend where weekday_effect IS NOT NULL": [
                ("A", DATES[3], 17, 11, 6, 11),
                ("A", DATES[10], 5, None, 6, -1),
            ]
        },
    ),
    # Null user IDs are included in the row and cell counts, but not in the user count.
    (
        _build_batch_inputs(
            *(use(), use(time=30), use(time=None), use(user=None, app=None, time=80)),
            use(user=None, who=None, time=7),
        ),
        {
            "mean_weighting_gap": [
                (DATES[0], "F", 40, 50, 20, 3, 2, 1),
                (DATES[0], None, 7, 7, None, 1, 1, 0),
            ]
        },
    ),
    # Two users per gender are enough for a test statistic, unless both groups have zero variance.
    (
        _build_batch_inputs(
            *(use(user=user) for user in (1, 2, None)),
            *(use(user=user, who="30-M", time=20) for user in (2, 3)),
        ),
        {"gender_gap_by_category": [(None, 2, 2, 10, 20, None)]},
    ),
    # A deletion from the lookup table applies from its effective timestamp, inclusive.
    (
        _build_batch_inputs(
            *(use(NOON_TIMESTAMPS[0] - SECOND), use(time=None)),
            app_categories=[("A", "y"), ("A", "x")],
            category_updates=[
                ("A", None, NOON_TIMESTAMPS[0]),
                (None, "z", NOON_TIMESTAMPS[0]),
            ],
        ),
        {
            "category_trend_as_of": [
                (DATES[0], "x", 1, 10, 10),
                (DATES[0], None, 1, None, None),
            ]
        },
    ),
]

AUDIT_SCENARIOS: list[Scenario] = [
    # Comparison is null-safe and ignores duplicates. A key differs if one export has an extra distinct row.
    (
        _build_batch_inputs(
            *(use(time=None), use(time=None), use(user=2), use(user=2, time=20)),
            activity_2=[
                use(time=None),
                use(user=2),
                use(user=None),
                use(NOON_TIMESTAMPS[0] + SECOND),
            ],
        ),
        {"reconcile_exports": [(DATES[0], 0, 1, 1, 1)]},
    ),
    # Two lookup names tie as the closest match for a name with a combining accent.
    (
        _build_batch_inputs(
            *(use(app=app) for app in (" É", "N", "R", None)),
            app_categories=[
                ("é", "x"),
                ("É", "x"),
                ("N", None),
                ("R", "x"),
                ("R", None),
            ],
        ),
        {
            "lookup_coverage": [
                (" É", "unlisted", 1, 0, "É"),
                *[("é", "unused", 0, 1, None), ("É", "unused", 0, 1, None)],
                *[("N", "no_category", 1, 1, None), ("R", "repeated", 1, 2, None)],
            ]
        },
    ),
    # An empty code is distinct from null, and codes are neither trimmed nor case-normalized.
    (
        _build_batch_inputs(
            *(
                use(who=age_gender)
                for age_gender in ("30-", "30", "30-h", "30-m ", "30-f-x")
            ),
            use(user=None, who="30-f"),
        ),
        {
            "gender_code_census": [
                *[(code, code, 1, 1) for code in ("", None, "h", "m ")],
                ("f", "F", 2, 1),
            ]
        },
    ),
    # Three states tie on the first day. Null demographics do not end a validity interval, and a state can recur.
    (
        _build_batch_inputs(
            *(use(who="31-F"), use(who="30-M"), use()),
            *(
                use(NOON_TIMESTAMPS[1], who=None),
                use(NOON_TIMESTAMPS[2]),
                use(NOON_TIMESTAMPS[3], who="31-F"),
                use(NOON_TIMESTAMPS[4]),
            ),
        ),
        {
            "demographic_history": [
                (1, DATES[0], DATES[3], 30, "F", 2),
                (1, DATES[3], DATES[4], 31, "F", 1),
                (1, DATES[4], None, 30, "F", 1),
            ]
        },
    ),
]

STREAMING_SCENARIOS: list[Scenario] = [
    # A window includes its last second, but its end timestamp is exclusive.
    (
        _build_feed_inputs(
            *(use("2023-10-02 05:59:59", app=app) for app in [*ELEVEN_APPS, None]),
            use("2023-10-02 06:00", app="a"),
        ),
        {
            "stream_top_apps where window_start <= '2023-10-01 06:00'": [
                (at("2023-10-01 06:00"), *ranked_app, 10, 1)
                for ranked_app in TOP_TEN_RANKED_APPS
            ]
        },
    ),
    # The latest record is selected by arrival time, then by ID, and its nulls are preserved.
    (
        {
            "activity_feed": [
                *[
                    (1, NOON_TIMESTAMPS[1], *use()),
                    (2, NOON_TIMESTAMPS[1], *use(time=None)),
                ],
                *[
                    (3, NOON_TIMESTAMPS[1] - SECOND, *use()),
                    (4, NOON_TIMESTAMPS[2], *use(user=None)),
                ],
            ]
        },
        {"stream_current_activity": [(2, NOON_TIMESTAMPS[1], *use(time=None), 3)]},
    ),
    # An app open does not match a notification at the same timestamp or one second past the follow-up window.
    (
        _build_feed_inputs(
            *(
                use(counters=(0, 1, 0)),
                use(),
                use(NOON_TIMESTAMPS[1] + SECOND),
                use(NOON_TIMESTAMPS[1] + SECOND),
            ),
            *(
                use(NOON_TIMESTAMPS[0] + HOUR, counters=counters)
                for counters in ((None, 1, 0), (0, 1, 0))
            ),
        ),
        {
            "stream_notification_followups": [
                (1, 1, "A", NOON_TIMESTAMPS[0], None),
                (6, 1, "A", NOON_TIMESTAMPS[0] + HOUR, NOON_TIMESTAMPS[1] + SECOND),
            ]
        },
    ),
    # The 25-hour DST day ends at 23:00 UTC. A day with only null values still produces a row.
    (
        _build_feed_inputs(
            *(
                use("2023-10-29 22:59:59", who="45", time=time_spent)
                for time_spent in (10, 30)
            ),
            use("2023-10-29 23:00", who="46", time=None),
        ),
        {
            "stream_daily_comparison": [
                (DATES[27], "age", OLDER, 20),
                (DATES[28], "age", OLDEST, None),
            ]
        },
    ),
]

SCENARIOS = [
    *AUDIENCE_SCENARIOS,
    *TREND_SCENARIOS,
    *AUDIT_SCENARIOS,
    *STREAMING_SCENARIOS,
]


@pytest.fixture(scope="module")
def checks(spark, tmp_path_factory):
    yield from submit_scenario_checks(spark, tmp_path_factory, SCENARIOS)


@pytest.mark.parametrize("case", [case for _, cases in SCENARIOS for case in cases])
def test_job_output_matches_expected_rows(checks, case):
    checks[case].result()
