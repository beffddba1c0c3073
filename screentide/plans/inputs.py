"""Common job inputs, read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from screentide.operators.categories import with_category
from screentide.operators.cleaning import prepare_activity
from screentide.sources.csv_lines import restore_files
from screentide.sources.tables import EXPORTS, read_table
from screentide.workspace import new_scratch_path


def exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the activity exports keyed by name, oldest first."""
    return {name: read_table(spark, data_dir, name) for name in EXPORTS}


def read_raw_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of all exports, without deduplication."""
    return read_table(spark, data_dir, *EXPORTS)


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw category lookup table."""
    return read_table(spark, data_dir, "app_categories")


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned activity from all exports, with calendar columns added."""
    return prepare_activity(read_raw_activity(spark, data_dir))


def categorized_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `activity` enriched with a single category per application."""
    return with_category(activity(spark, data_dir), categories(spark, data_dir))


def restore_csv_folder(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Put a table of CSV lines back into files, and return the folder that holds them."""
    csv_dir = new_scratch_path(spark, table_name)
    restore_files(read_table(spark, data_dir, table_name), csv_dir)
    return csv_dir
