"""Read input tables by path or by name within a data folder."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screentide import schemas
from screentide.operators.combining import union_by_name
from screentide.sources.csv_files import read_csv
from screentide.sources.filesystem import Folder
from screentide.sources.parquet import read_parquet_tree
from screentide.sources.paths import Paths, as_list
from screentide.sources.versioned import VersionedTable

# The activity exports, oldest first.
EXPORTS = ("activity_1", "activity_2")

TABLE_SCHEMAS = {
    **dict.fromkeys(EXPORTS, schemas.ACTIVITY_SCHEMA),
    "activity_feed": schemas.FEED_SCHEMA,
    "activity_csv_lines": schemas.CSV_LINES_SCHEMA,
    "app_categories": schemas.CATEGORIES_SCHEMA,
    "category_csv_lines": schemas.CSV_LINES_SCHEMA,
    "category_updates": schemas.CATEGORY_UPDATES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`. It may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read one or more tables with the same schema in a single scan, preserving duplicates."""
    paths = [table_path(data_dir, name) for name in names]
    return read_parquet_tree(spark, paths, TABLE_SCHEMAS[names[0]])


def _is_parquet(spark: SparkSession, file: str) -> bool:
    if file.endswith((".parquet", ".csv", ".txt")):
        return file.endswith(".parquet")
    parent, _, name = file.rpartition("/")
    return Folder(spark, parent).starts_with(name, b"PAR1")


def _list_current_files(
    spark: SparkSession, folder: str, schema: StructType
) -> list[str]:
    """List the current data files of a versioned table. Fails if they may need merging."""
    table = VersionedTable(spark, folder, schema)
    files = list(map(unquote, table.read().inputFiles()))
    if len({file.rpartition("/")[0] for file in files}) > len(table.days()):
        raise ValueError(f"{folder} has changes that only its own job can merge.")
    return files


def _detect_formats(
    spark: SparkSession, path: str, schema: StructType
) -> list[tuple[str, bool]]:
    """Return (path, is_parquet) pairs for `path` itself or, if needed, for each file under it."""
    if Folder(spark, path).exists("_versions"):
        formats = dict.fromkeys(_list_current_files(spark, path, schema), True)
    elif path.endswith(".parquet"):
        return [(path, True)]
    else:
        files = map(
            unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles()
        )
        formats = {file: _is_parquet(spark, file) for file in files}
        if any(re.search(r"/data/write=\d+-\d+-\w+/", file) for file in formats):
            raise ValueError(
                f"{path} holds maintained tables. Name one of those instead."
            )
        if len(set(formats.values())) < 2:
            return [(path, any(formats.values()))]
    # Escape special characters because Spark treats every path as a glob pattern.
    return [
        (re.sub(r"[][{}*?\\]", r"\\\g<0>", file), is_parquet)
        for file, is_parquet in formats.items()
    ]


def read_files(spark: SparkSession, paths: Paths, schema: StructType) -> DataFrame:
    """Union Parquet and CSV inputs with the same schema, preserving duplicates.

    A folder may mix formats: each file is detected by its extension, falling back to its magic
    bytes. For a versioned table, such as the archive, only the current version's files are read.
    """
    path_formats = [
        entry
        for path in as_list(paths)
        for entry in _detect_formats(spark, path, schema)
    ]
    parquet_paths = [path for path, is_parquet in path_formats if is_parquet]
    csv_paths = [path for path, is_parquet in path_formats if not is_parquet]
    dfs = []
    if parquet_paths:
        dfs.append(read_parquet_tree(spark, parquet_paths, schema))
    if csv_paths:
        dfs.append(read_csv(spark, csv_paths, schema))
    return union_by_name(dfs) if dfs else spark.createDataFrame([], schema)
