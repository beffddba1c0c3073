"""Helpers for running this package's Arrow functions on executors."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

import screentide
from screentide.functions.expressions import quoted
from screentide.llm.arrays import slice_batch
from screentide.sources.filesystem import Folder
from screentide.workspace import new_scratch_path

# Bytes of text a task processes at a time, regardless of the input batch size.
SLICE_BYTES = 2 << 20

# Spark defaults to 64 MB per batch, and each task holds several times that off-heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * SLICE_BYTES

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors, unless it was already submitted as a zip."""
    package_dir = Path(screentide.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    parent, _, name = new_scratch_path(spark, "code").rpartition("/")
    folder = Folder(spark, parent)
    folder.publish(f"{name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}.zip")
    _shipped_contexts.add(spark.sparkContext)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package, and lower the Arrow batch size unless it is explicitly configured."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this package available on the executors first."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def arrow_column(
    func: Callable[..., pa.Array], return_type: str, *columns: str
) -> Column:
    """Apply a function from this package to `columns` as an Arrow UDF."""
    _prepare_session(SparkSession.active())
    udf = arrow_udf(lambda *arrays: func(*arrays), return_type)
    return udf(*(col(quoted(name)) for name in columns))


def add_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    columns_ddl: str,
) -> DataFrame:
    """Add the columns declared in `columns_ddl` by applying `compute` to slices of `column`.

    Unlike `arrow_column`, this yields each slice's result immediately, so it suits large outputs.
    """
    new_fields = StructType.fromDDL(columns_ddl)
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in new_fields.names
    ]
    schema = StructType([*passthrough_fields, *new_fields])

    def append_columns(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_batch(batch, column, SLICE_BYTES):
                arrays = [
                    *(chunk[field.name] for field in passthrough_fields),
                    *compute(chunk[column]),
                ]
                yield pa.record_batch(arrays, names=schema.names)

    return map_batches(df, append_columns, schema)


def unwrap_row_struct(df: DataFrame, **extra_columns: str) -> DataFrame:
    """Flatten the `row` struct and append the SQL expressions in `extra_columns`.

    Extra columns replace fields of the same name. Operators wrap their input in this struct to
    avoid name collisions with their internal columns.
    """
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.selectExpr(
        *(f"row.{quoted(name)}" for name in field_names),
        *(f"{expression} AS {name}" for name, expression in extra_columns.items()),
    )
