"""Trend report variants that aggregate the same cells in different ways."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import PARIS
from screentide.functions.demographics import AGE_BANDS, Bands, age_band
from screentide.functions.expressions import named
from screentide.operators.cleaning import clean, with_local_day
from screentide.operators.comparison import (
    AGE_BAND,
    GENDER,
    MEAN_NAMES,
    average_cells,
    aggregate_by_dimensions,
    aggregate_known_members,
)
from screentide.operators.ordering import with_running_total, with_range_blocks
from screentide.operators.series import (
    POINT_ORDER,
    SERIES_KEY,
    with_change,
    with_index,
    with_moving_avg,
    with_smoothed_index,
)
from screentide.plans import inputs
from screentide.plans.report.trend import (
    load_enriched_cells,
    load_daily_points,
    to_report_schema,
)
from screentide.workspace import materialize


def with_position(points_df: DataFrame) -> DataFrame:
    """Add a `position` column with each daily point's row number in report order."""
    return with_running_total(
        materialize(points_df), "1", "position", order=POINT_ORDER, block="day"
    )


def aggregate_by_age_band(cells_df: DataFrame, bands: Bands = AGE_BANDS) -> DataFrame:
    """Average all cells in each age band, returning one row per day and band."""
    return aggregate_by_dimensions(
        cells_df.withColumn("band", age_band(bands=bands)), [AGE_BAND]
    )


def build_all_measure_series(
    cells_df: DataFrame, bands: Bands = AGE_BANDS
) -> DataFrame:
    """Build a daily series per counter for each known age band, gender and category."""
    points_df = aggregate_known_members(cells_df, MEAN_NAMES, bands).unpivot(
        ["day", *SERIES_KEY], list(MEAN_NAMES), "measure", "value"
    )
    partition_cols = [*SERIES_KEY, "measure"]
    return with_smoothed_index(
        with_index(points_df, partition_cols, ["day"]), partition_cols, ["day"]
    )


def build_application_series(raw_df: DataFrame, zone: str = PARIS) -> DataFrame:
    """Compute the report metrics with one series per application.

    The number of applications per day is unbounded, so the cross-series moving average is
    range-partitioned by (day, application) instead of partitioned by day.
    """
    partition_cols = ["application"]
    order_cols = ["day", "application"]
    points_df = (
        with_local_day(average_cells(clean(raw_df)), zone)
        .groupBy(*order_cols)
        .agg(*named(value="avg(mean_time_spent)"))
    )
    smoothed_df = with_smoothed_index(
        with_index(points_df, partition_cols, ["day"]), partition_cols, ["day"]
    )
    moving_avg_df = with_moving_avg(
        with_range_blocks(smoothed_df, order_cols), order_cols, block="block"
    )
    return moving_avg_df.selectExpr(
        *order_cols, "value", "index", "moving_avg", "smoothed_index"
    )


@job
def compare_by_gender_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean time per gender, with rows numbered and sorted by day and gender."""
    return (
        with_position(load_daily_points(spark, data_dir, GENDER))
        .selectExpr("position", "day AS timestamp", "variable AS gender", "value")
        .orderBy("position")
    )


@job
def compare_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean time grouped by age band instead of exact age."""
    return to_report_schema(aggregate_by_age_band(load_enriched_cells(spark, data_dir)))


@job
def smoothed_index_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with a five-row moving average of the index, partitioned by series."""
    return to_report_schema(
        with_smoothed_index(with_index(load_daily_points(spark, data_dir)))
    )


@job
def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference and ratio between each report point and the previous one."""
    return to_report_schema(with_change(with_index(load_daily_points(spark, data_dir))))


@job
def trend_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily series of all four counters by age band, gender and category."""
    return build_all_measure_series(load_enriched_cells(spark, data_dir))


@job
def trend_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean time, index and both moving averages for each application."""
    return build_application_series(inputs.read_raw_activity(spark, data_dir))
