"""Jobs that expose each stage of the trend report as a table, for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.demographics import age_band
from screentide.functions.expressions import named
from screentide.operators.categories import with_all_categories
from screentide.operators.cleaning import (
    clean,
    recode_gender,
    unpack_demographics,
    with_local_day,
)
from screentide.operators.comparison import (
    AGE,
    CATEGORY,
    GENDER,
    MEAN_NAMES,
    SEXE,
    average_cells,
    label_members,
)
from screentide.operators.series import with_index
from screentide.plans import inputs
from screentide.plans.report.trend import (
    build_report,
    load_enriched_cells,
    load_daily_points,
    to_report_schema,
)


@job
def union_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all activity exports, keeping duplicates."""
    return inputs.read_raw_activity(spark, data_dir)


@job
def split_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack age and gender into separate columns, keeping the raw gender code."""
    return unpack_demographics(inputs.read_raw_activity(spark, data_dir))


@job
def normalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize gender codes, keeping the original value in `raw_code`."""
    return recode_gender(
        split_demographics(spark, data_dir).selectExpr("*", "gender AS raw_code")
    )


@job
def clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each activity row's packed demographics with age and normalized gender."""
    return clean(inputs.read_raw_activity(spark, data_dir))


@job
def activity_by_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each activity row's UTC timestamp with its local date in Paris."""
    return with_local_day(inputs.read_raw_activity(spark, data_dir), name="timestamp")


@job
def banded_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an age band label to each cleaned activity row."""
    return clean_activity(spark, data_dir).withColumn("band", age_band())


@job
def cell_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each counter by timestamp, gender, age and application."""
    return average_cells(clean_activity(spark, data_dir))


@job
def join_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cell means to the category lookup, producing a row for each matching entry."""
    cells = with_all_categories(
        cell_means(spark, data_dir), inputs.categories(spark, data_dir)
    )
    return _move_application_first(cells)


@job
def enriched_cell_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell means with category and local day, the base table for all comparisons."""
    return _move_application_first(load_enriched_cells(spark, data_dir))


def _move_application_first(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("application", *cells.drop("application").columns)


@job
def label_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by day and gender, then apply the French report's labels."""
    daily_means = (
        load_enriched_cells(spark, data_dir)
        .groupBy("day", SEXE.column)
        .agg(*named(value=f"avg({MEAN_NAMES['time_spent']})", dimension="1"))
    )
    return to_report_schema(
        label_members(daily_means, [SEXE]).select(
            "day", "criterion", "variable", "value"
        )
    )


@job
def compare_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean time spent per exact age, labeled with its age band."""
    return to_report_schema(load_daily_points(spark, data_dir, AGE))


@job
def compare_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean time spent per gender."""
    return to_report_schema(load_daily_points(spark, data_dir, GENDER))


@job
def compare_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean time spent per category."""
    return to_report_schema(load_daily_points(spark, data_dir, CATEGORY))


@job
def sort_day_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the gender comparison by day and gender, nulls first."""
    return compare_by_gender(spark, data_dir).orderBy("timestamp", "variable")


@job
def union_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the age, gender and category comparisons into one long-format table."""
    return to_report_schema(load_daily_points(spark, data_dir))


@job
def lag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous value of each series to the comparisons."""
    return to_report_schema(with_index(load_daily_points(spark, data_dir)))


@job
def moving_average_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full report, including the index and moving average, without saving it."""
    return build_report(
        inputs.read_raw_activity(spark, data_dir), inputs.categories(spark, data_dir)
    )
