"""Read and write plain Parquet folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screentide.sources.paths import Paths, scan_all


def save_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write unpartitioned Parquet and return a DataFrame that reads the written files.

    If `path` exists, this fails before anything is computed or changed.
    """
    df.write.parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet_tree(
    spark: SparkSession, paths: Paths, schema: StructType | str | None = None
) -> DataFrame:
    """Recursively read all Parquet files under `paths`, without partition discovery."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return scan_all(
        paths, lambda scan_paths: reader.parquet(*scan_paths, recursiveFileLookup=True)
    )
