"""Queries over a trend report, either saved or lazily computed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from screentide.catalog import job
from screentide.functions.expressions import literal
from screentide.operators.comparison import AGE, SEXE
from screentide.plans.report.trend import (
    FRENCH_SETTINGS,
    REPORT_SCHEMA,
    load_daily_points,
    to_report_schema,
    trend_report_fr,
    with_trend,
)
from screentide.sources.parquet import read_parquet_tree
from screentide.workspace import new_scratch_path

LATEST_ROWS = 20


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all saved report rows under `folder`."""
    return read_parquet_tree(spark, folder, schema=REPORT_SCHEMA)


def filter_by_criteria(report: DataFrame, *criteria: str) -> DataFrame:
    """Filter the report to the given dimensions."""
    return report.where(f"criterion IN ({', '.join(map(literal, criteria))})")


def get_series(report: DataFrame, variable: str, *criteria: str) -> DataFrame:
    """Return one series in date order, keeping the `moving_avg` computed over the full report."""
    return (
        filter_by_criteria(report, *criteria)
        .where(f"variable = {literal(variable)}")
        .orderBy("timestamp")
    )


def get_male_series(report: DataFrame, criterion: str = SEXE.criterion) -> DataFrame:
    """Return the male series for the given gender criterion label, by default the French one."""
    return get_series(report, "M", criterion)


def count_rows_per_member(
    report: DataFrame, criterion: str = AGE.criterion
) -> DataFrame:
    """Count report rows per dimension member. An age band has one row per day and exact age."""
    return filter_by_criteria(report, criterion).groupBy("variable").count()


def newest_first(points: DataFrame) -> DataFrame:
    """Sort points by day in descending order, nulls last."""
    return points.orderBy(desc("day"), "tiebreak")


def get_latest_points(points: DataFrame, count: int = LATEST_ROWS) -> DataFrame:
    """Return the first `count` rows of `newest_first`, with their row number in `position`."""
    position = row_number().over(Window.orderBy(desc("day"), "tiebreak"))
    return newest_first(points).limit(count).select(position.alias("position"), "*")


@job
def saved_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save the French report in a subfolder, then read the parent folder recursively."""
    folder = target or new_scratch_path(spark, "reports")
    trend_report_fr(spark, data_dir, f"{folder}/fr")
    return read_report(spark, folder)


@job
def saved_report_age_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved report's rows for the age dimension."""
    return filter_by_criteria(saved_report(spark, data_dir), AGE.criterion)


@job
def saved_report_age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per age band in the saved report."""
    return count_rows_per_member(saved_report(spark, data_dir))


@job
def saved_report_men_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series for men from the saved report."""
    return get_male_series(saved_report(spark, data_dir))


@job
def count_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report rows per age band without saving a report."""
    return count_rows_per_member(load_daily_points(spark, data_dir, AGE))


@job
def men_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series for men without saving a report."""
    return get_male_series(
        to_report_schema(
            with_trend(load_daily_points(spark, data_dir, *FRENCH_SETTINGS.dimensions))
        )
    )


@job
def sort_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report, most recent day first."""
    return to_report_schema(
        newest_first(with_trend(load_daily_points(spark, data_dir)))
    )


@job
def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the report's 20 most recent rows."""
    return sort_latest_first(spark, data_dir).limit(LATEST_ROWS)


@job
def report_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest report rows, numbered so their order can be restored after a write."""
    return to_report_schema(
        get_latest_points(with_trend(load_daily_points(spark, data_dir)))
    )
