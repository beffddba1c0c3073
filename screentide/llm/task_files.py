"""Read and write custom-format files directly from Spark tasks.

    <folder>/files/part-<partition>-<unique>.<suffix>
    <folder>/manifest/*.parquet

Each task attempt writes uniquely named files and returns the names as rows. Spark commits the rows
of one attempt per partition as the manifest, and readers open only the files it lists. A failed or
retried task may therefore leave orphaned files, but cannot corrupt the result.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from screentide.functions.expressions import literal
from screentide.sources.filesystem import Folder

_BUFFER_BYTES = 1 << 20
# Contiguous byte ranges are coalesced into reads of about this size.
_READ_BYTES = 2 << 20


def create_files_folder(spark: SparkSession, folder: str) -> str:
    """Create the subfolder that tasks write to and return its full path. Fails if it exists."""
    return Folder(spark, folder).create("files")


def get_files_folder(spark: SparkSession, folder: str) -> str:
    """Return the full path of the subfolder that holds the data files."""
    return f"{Folder(spark, folder).path}/files"


def write_manifest(files: DataFrame, folder: str) -> None:
    """Commit the manifest. Each row names a data file in its `file` column."""
    files.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed manifest and add each file's full `path`."""
    prefix = literal(f"{get_files_folder(spark, folder)}/")
    return spark.read.parquet(f"{folder}/manifest").selectExpr(
        "*", f"{prefix} || file AS path"
    )


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition by `path`, since row size does not reflect the cost of processing a file."""
    return files.repartitionByRange(max(files.count(), 1), "path")


def new_file_name(suffix: str) -> str:
    """Generate a file name that is unique across tasks and attempts."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def open_for_writing(path: str) -> pa.NativeFile:
    """Open a new file for writing on a mounted disk, HDFS or an object store."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(
        resolved_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_for_reading(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


def _group_contiguous_entries(entries: Iterator[dict]) -> Iterator[list[dict]]:
    group: list[dict] = []
    for entry in entries:
        is_contiguous = (
            group and entry["offset"] == group[-1]["offset"] + group[-1]["length"]
        )
        if group and not (
            is_contiguous and entry["offset"] - group[0]["offset"] < _READ_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    yield group


def fetch(index: pa.RecordBatch) -> Iterator[list[tuple[dict, bytes]]]:
    """Read each (`path`, `offset`, `length`) range, yielding bounded groups of (row, bytes)."""
    for path, entries in groupby(index.to_pylist(), itemgetter("path")):
        with open_for_reading(path) as file:
            for group in _group_contiguous_entries(entries):
                size = sum(entry["length"] for entry in group)
                reader = pa.BufferReader(file.read_at(size, group[0]["offset"]))
                yield [(entry, reader.read(entry["length"])) for entry in group]
