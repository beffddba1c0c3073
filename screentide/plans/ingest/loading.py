"""Permissive loading: every data line becomes a row, with unparseable fields set to null."""

from pyspark.sql import DataFrame, SparkSession

from screentide import schemas
from screentide.catalog import job
from screentide.plans import inputs
from screentide.sources.csv_files import read_csv


@job
def load_activity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw activity files with the fixed activity schema, keeping malformed rows."""
    csv_dir = inputs.restore_csv_folder(spark, data_dir, "activity_csv_lines")
    return read_csv(spark, csv_dir, schemas.ACTIVITY_SCHEMA)


@job
def load_categories_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw application-to-category lookup files."""
    csv_dir = inputs.restore_csv_folder(spark, data_dir, "category_csv_lines")
    return read_csv(spark, csv_dir, schemas.CATEGORIES_SCHEMA)
