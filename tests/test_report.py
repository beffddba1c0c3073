"""Test the trend report and its incremental refresh against hand-computed examples."""

from dataclasses import replace
from datetime import date

import pytest

from screentide.operators.categories import with_all_categories
from screentide.operators.cleaning import recode_gender, unpack_demographics
from screentide.operators.comparison import GENDER, Dimension, average_cells
from screentide.operators.series import with_index, with_smoothed_index
from screentide.plans.report.analysis import get_male_series
from screentide.plans.report.refresh import RefreshableReport
from screentide.plans.report.trend import (
    ENGLISH_SETTINGS,
    FRENCH_SETTINGS,
    build_report,
    compute_daily_points,
    to_report_schema,
)
from screentide.schemas import CATEGORIES_SCHEMA, COUNTERS
from tests.comparing import assert_rows, make_df, use
from tests.stopping import stopped_at_change

FIRST, SECOND = date(2021, 1, 1), date(2021, 1, 2)

ACTIVITY = [
    use("2021-01-01 10:00", 1, "20-M", "A", 10),
    use("2021-01-01 10:00", 2, "20-H", "A", 30),
    use("2021-01-01 11:00", 1, "20-M", "A", 80),
    use("2021-01-01 11:00", 3, "22-f", "B", 20),
    use("2021-01-01 23:00", 3, "22-f", "C", 60),
    use("2021-01-02 09:00", 1, "20-m", "A", 40),
]

# The six report columns, followed by the per-series moving average of the index.
EXPECTED = [
    (FIRST, "age", "15-25 ans", 50, None, None, None),
    (FIRST, "age", "15-25 ans", 20, 50, 50, 50),
    (FIRST, "gender", "F", 20, None, 50, None),
    (FIRST, "gender", "M", 50, None, 50, None),
    (FIRST, "category", "social", 40, None, 50, None),
    (SECOND, "age", "15-25 ans", 40, 20, 35, 35),
    (SECOND, "age", "15-25 ans", 60, 40, 30, 110 / 3),
    (SECOND, "gender", "F", 60, 20, 80 / 3, 20),
    (SECOND, "gender", "M", 40, 50, 32.5, 50),
    (SECOND, None, None, 60, None, 32.5, None),
    (SECOND, "category", "social", 40, 40, 37.5, 40),
]


@pytest.fixture
def categories(spark):
    return make_df(spark, [("A", "social"), ("B", "social")], CATEGORIES_SCHEMA)


@pytest.mark.parametrize("partitions", [1, 5])
def test_report_matches_expected_rows(spark, categories, partitions):
    report_df = build_report(
        make_df(spark, ACTIVITY).repartition(partitions), categories
    )
    assert_rows(report_df, [row[:6] for row in EXPECTED])


def test_smoothing_within_each_series(spark, categories):
    points_df = with_smoothed_index(
        with_index(compute_daily_points(make_df(spark, ACTIVITY), categories))
    )
    assert_rows(to_report_schema(points_df), [(*row[:5], row[6]) for row in EXPECTED])


def test_average_cells_aggregates_all_counters_with_nonstandard_types(spark):
    male_key = ("2021-01-01 00:00:00", "M", 25, "App1")
    female_key = ("2021-01-01 00:00:00", "F", 30, "App2")
    rows = [
        (*male_key, 30, 2, 1, 1),
        (*male_key, 40, 3, 2, 2),
        (*female_key, 20, 1, 1, 0),
        (*female_key, 25, 2, 1, 1),
    ]
    key_schema = "timestamp string, gender string, age bigint, application string, "
    cells_df = average_cells(
        make_df(spark, rows, key_schema + ", ".join(f"{c} bigint" for c in COUNTERS))
    )
    assert_rows(
        cells_df, [(*male_key, 35, 2.5, 1.5, 1.5), (*female_key, 22.5, 1.5, 1, 0.5)]
    )


def test_average_cells_supports_custom_column_names(spark):
    raw_df = make_df(spark, [use(who="30-H")]).withColumnRenamed(
        "age_gender", "age_sexe"
    )
    cleaned_df = recode_gender(unpack_demographics(raw_df, "age_sexe", "sexe"), "sexe")
    cells_df = average_cells(
        cleaned_df, ["sexe", "age"], {"time_spent": "mean-time-spent"}
    )
    assert cells_df.first().asDict() == {"sexe": "M", "age": 30, "mean-time-spent": 10}


def test_persist_option_caches_report(spark, categories):
    report_df = build_report(make_df(spark, ACTIVITY), categories, persist=True)
    assert report_df.is_cached
    assert_rows(report_df, [row[:6] for row in EXPECTED])
    report_df.unpersist()


def test_category_join_keeps_unmatched_applications(spark, categories):
    df = make_df(
        spark,
        [("A", 30), ("C", 50), (None, 60)],
        "application string, time_spent bigint",
    )
    expected = [("A", 30, "social"), ("C", 50, None), (None, 60, None)]
    assert_rows(with_all_categories(df, categories), expected)


def test_index_lags_by_one_row_regardless_of_date_gaps(spark):
    expected = [
        ("2021-01-01", "c", "v", 10.0, None),
        ("2021-01-05", "c", "v", 20.0, 10.0),
        ("2021-01-02", "c", "w", 60.0, None),
        ("2021-01-03", "c", "w", 70.0, 60.0),
    ]
    schema = "timestamp string, criterion string, variable string, value double"
    points_df = make_df(spark, [row[:4] for row in expected], schema)
    assert_rows(with_index(points_df, order=["timestamp"]), expected)


def test_application_with_two_categories_is_counted_twice(spark):
    activity_df = make_df(spark, [use(app="A", time=10), use(app="B", time=40)])
    lookup_df = make_df(spark, [("A", "x"), ("A", "y")], CATEGORIES_SCHEMA)
    points_df = compute_daily_points(
        activity_df, lookup_df, replace(ENGLISH_SETTINGS, dimensions=[GENDER])
    )
    assert_rows(points_df.select("variable", "value"), [("F", 20)])


def test_null_values_of_all_dimensions_form_one_series(spark, categories):
    report_df = build_report(make_df(spark, [use(who=None, app=None)]), categories)
    expected = [(None, None, None), (None, None, 10), (None, None, 10)]
    assert_rows(report_df.select("criterion", "variable", "index"), expected)


def test_settings_override_dimension_counter_time_zone_and_window_size(
    spark, categories
):
    rows = [use(f"2021-01-0{day} 02:00", counters=(day, 0, 0)) for day in (2, 3, 4, 5)]
    settings = replace(
        ENGLISH_SETTINGS,
        dimensions=[Dimension("app", "application")],
        counter="times_opened",
        zone="America/New_York",
        width=2,
    )
    report_df = build_report(make_df(spark, rows), categories, settings)
    assert_rows(
        report_df.where("value = 5"), [(date(2021, 1, 4), "app", "A", 5, 4, 3.5)]
    )


@pytest.mark.parametrize("stop_at", [1, 2])
def test_interrupted_refresh_resumes_without_double_counting(
    spark, categories, tmp_path, stop_at
):
    old_df = make_df(spark, [ACTIVITY[0], ACTIVITY[2]])
    late_df = make_df(spark, [ACTIVITY[1], *ACTIVITY[3:]])
    RefreshableReport(spark, str(tmp_path)).apply("old", old_df, categories)
    with stopped_at_change(stop_at):
        RefreshableReport(spark, str(tmp_path)).apply("late", late_df, categories)
    report = RefreshableReport(spark, str(tmp_path))
    for name, export_df in [("old", old_df), ("late", late_df), ("late", late_df)]:
        report.apply(name, export_df, categories)
    assert report.applied_exports() == ["old", "late"]
    status_by_day = {FIRST: "revised", SECOND: "new"}
    assert_rows(report.read(), [(*row[:6], status_by_day[row[0]]) for row in EXPECTED])


def test_recategorize_updates_report_without_reapplying_exports(
    spark, categories, tmp_path
):
    report = RefreshableReport(spark, str(tmp_path))
    report.apply(
        "all",
        make_df(spark, ACTIVITY),
        make_df(spark, [("C", "jeux")], CATEGORIES_SCHEMA),
    )
    report.recategorize(categories)
    assert_rows(report.read(), [(*row[:6], "revised") for row in EXPECTED])


@pytest.mark.parametrize("next_export", ["all", "later"])
def test_refresh_with_changed_lookup_matches_full_rebuild(
    spark, categories, tmp_path, next_export
):
    report = RefreshableReport(spark, str(tmp_path))
    report.apply(
        "all",
        make_df(spark, ACTIVITY),
        make_df(spark, [("C", "jeux")], CATEGORIES_SCHEMA),
    )
    report.apply(next_export, make_df(spark, []), categories)
    assert_rows(report.read(), [(*row[:6], "revised") for row in EXPECTED])


def test_male_series_selects_only_french_rows_from_combined_reports(spark, categories):
    activity_df = make_df(spark, ACTIVITY)
    english_df, french_df = (
        build_report(activity_df, categories, settings)
        for settings in (ENGLISH_SETTINGS, FRENCH_SETTINGS)
    )
    series_df = get_male_series(english_df.union(french_df)).select(
        "timestamp", "criterion"
    )
    assert_rows(series_df, [(FIRST, "sexe"), (SECOND, "sexe")])
