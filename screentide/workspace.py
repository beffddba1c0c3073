"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from screentide.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Makes Spark delete shuffle files when a query ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="screentide-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors.

    Local mode falls back to a temporary folder. On a cluster, the folder must be configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _get_local_temp_folder()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/screentide/{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, scoped to the current Spark application."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and return a DataFrame backed by those files.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the result is compressed,
    supports column pruning and provides size statistics for planning downstream joins.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "step"))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary subfolder of the shared folder and delete it on exit."""
    with Folder(spark, _get_application_folder(spark)).temporary_subfolder() as path:
        yield path


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a scoped version of `materialize`.

    Its output is deleted on exit and must not be read outside the `with` block.
    """
    with scratch_folder(spark) as folder:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{folder}/step-{uuid.uuid4().hex}"
        )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup to free executor disk after each write."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
