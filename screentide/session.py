"""SparkSession setup for running jobs directly. The library itself accepts any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Capturing Python call sites triples the cost of building each column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With the default of 100, micro-batches and loops repeatedly recompile the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "screentide",
    master: str | None = None,
    spark_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(spark_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
