"""Daily trend report of mean time spent by age, gender and category."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from screentide import schemas
from screentide.catalog import job
from screentide.functions.calendar import PARIS
from screentide.functions.demographics import GENDER_CODES
from screentide.operators.categories import with_all_categories
from screentide.operators.cleaning import clean, with_local_day
from screentide.operators.comparison import (
    AGE,
    CATEGORY,
    GENDER,
    MEAN_NAMES,
    SEXE,
    Dimension,
    average_cells,
    aggregate_by_dimensions,
)
from screentide.operators.series import SMOOTHING_WIDTH, with_index, with_moving_avg
from screentide.plans import inputs
from screentide.sources.parquet import save_parquet
from screentide.sources.paths import Paths
from screentide.sources.tables import EXPORTS, read_files, table_path
from screentide.workspace import new_scratch_path

REPORT_SCHEMA = (
    "timestamp date, criterion string, variable string, "
    "value double, index double, moving_avg double"
)


@dataclass(frozen=True)
class ReportSettings:
    """Report configuration: dimensions, metric, time zone, smoothing window and gender codes."""

    dimensions: Sequence[Dimension] = (AGE, GENDER, CATEGORY)
    counter: str = "time_spent"
    zone: str = PARIS
    width: int = SMOOTHING_WIDTH
    gender_codes: Mapping[str, str] = field(default_factory=GENDER_CODES.copy)


ENGLISH_SETTINGS = ReportSettings()
FRENCH_SETTINGS = ReportSettings(dimensions=(AGE, SEXE, CATEGORY))


def build_enriched_cells(
    raw_df: DataFrame,
    categories_df: DataFrame,
    settings: ReportSettings = ENGLISH_SETTINGS,
) -> DataFrame:
    """Average the counters present in `raw_df` per cell, then add `category` and `day`.

    Aggregating first reduces the join input. Cells are grouped by the full timestamp, so
    truncating it to the day beforehand would change the results.
    """
    cells_df = average_cells(clean(raw_df, settings.gender_codes))
    return with_local_day(with_all_categories(cells_df, categories_df), settings.zone)


def compute_daily_points(
    raw_df: DataFrame,
    categories_df: DataFrame,
    settings: ReportSettings = ENGLISH_SETTINGS,
) -> DataFrame:
    """Compute the daily value of the configured metric for each dimension member."""
    cells_df = build_enriched_cells(raw_df, categories_df, settings)
    return aggregate_by_dimensions(
        cells_df, settings.dimensions, {"value": MEAN_NAMES[settings.counter]}
    )


def with_trend(points_df: DataFrame, width: int = SMOOTHING_WIDTH) -> DataFrame:
    """Add the report's `index` and `moving_avg` columns to daily points."""
    return with_moving_avg(with_index(points_df), width=width)


def to_report_schema(points_df: DataFrame) -> DataFrame:
    """Rename `day` to `timestamp` and drop `tiebreak` to match the report's output schema."""
    return points_df.withColumnRenamed("day", "timestamp").drop("tiebreak")


def build_report(
    raw_df: DataFrame,
    categories_df: DataFrame,
    settings: ReportSettings = ENGLISH_SETTINGS,
    persist: bool = False,
) -> DataFrame:
    """Build the report as a single lazy plan that scans the activity data once.

    Intermediate results do not benefit from caching. Set `persist` to cache the small final result
    when running multiple actions on it.
    """
    report_df = to_report_schema(
        with_trend(
            compute_daily_points(raw_df, categories_df, settings), settings.width
        )
    )
    return report_df.persist() if persist else report_df


def save_report(
    spark: SparkSession,
    activity_paths: Paths,
    category_paths: Paths,
    target: str,
    settings: ReportSettings = ENGLISH_SETTINGS,
) -> DataFrame:
    """Build the report from Parquet or CSV inputs, write it to `target`, and read it back.

    Fails without changing anything if `target` exists.
    """
    raw_df = read_files(spark, activity_paths, schemas.ACTIVITY_SCHEMA)
    categories_df = read_files(spark, category_paths, schemas.CATEGORIES_SCHEMA)
    return save_parquet(build_report(raw_df, categories_df, settings), target)


def load_enriched_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables from `data_dir` and apply `build_enriched_cells`."""
    return build_enriched_cells(
        inputs.read_raw_activity(spark, data_dir), inputs.categories(spark, data_dir)
    )


def load_daily_points(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> DataFrame:
    """Compute daily points from the tables in `data_dir`, defaulting to the report's dimensions."""
    return aggregate_by_dimensions(
        load_enriched_cells(spark, data_dir), dimensions or ENGLISH_SETTINGS.dimensions
    )


def _save_folder_report(
    spark: SparkSession, data_dir: str, target: str | None, settings: ReportSettings
) -> DataFrame:
    return save_report(
        spark,
        [table_path(data_dir, table_name) for table_name in EXPORTS],
        table_path(data_dir, "app_categories"),
        target or new_scratch_path(spark, "report"),
        settings,
    )


@job
def trend_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save daily mean time by age, gender and category, with previous value and moving average."""
    return _save_folder_report(spark, data_dir, target, ENGLISH_SETTINGS)


@job
def trend_report_fr(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save the French trend report, which labels the gender criterion `sexe`."""
    return _save_folder_report(spark, data_dir, target, FRENCH_SETTINGS)


@job
def trend_report_from_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and save the trend report from raw CSV input that includes malformed rows."""
    return save_report(
        spark,
        inputs.restore_csv_folder(spark, data_dir, "activity_csv_lines"),
        inputs.restore_csv_folder(spark, data_dir, "category_csv_lines"),
        target or new_scratch_path(spark, "report"),
    )
