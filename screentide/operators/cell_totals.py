"""Per-cell sums and counts that can be updated incrementally as more rows arrive."""

from pyspark.sql import DataFrame, SparkSession

from screentide.functions.calendar import PARIS, local_day
from screentide.functions.expressions import named
from screentide.operators.categories import with_all_categories
from screentide.operators.cleaning import clean
from screentide.operators.comparison import CELL_KEY
from screentide.sources.versioned import VersionedTable

_SCHEMA = (
    "timestamp timestamp_ntz, gender string, age int, application string, "
    "total_time bigint, timed_rows bigint, day date"
)


def aggregate_cell_totals(activity: DataFrame, time_zone: str = PARIS) -> DataFrame:
    """Clean raw activity and compute the sum and count of `time_spent` per cell."""
    return (
        clean(activity)
        .groupBy(*CELL_KEY)
        .agg(*named(total_time="sum(time_spent)", timed_rows="count(time_spent)"))
        .withColumn("day", local_day(zone=time_zone))
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*CELL_KEY, "day").agg(
        *named(total_time="sum(total_time)", timed_rows="sum(timed_rows)")
    )


def cell_totals_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a versioned table that merges appended totals by summing them per cell."""
    return VersionedTable(spark, path, _SCHEMA, merge=_merge_totals)


def cells_from_totals(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute each cell's mean time spent and join its categories, for use in comparisons."""
    means = totals.selectExpr(
        "*", "try_divide(total_time, timed_rows) AS mean_time_spent"
    )
    return with_all_categories(means, categories)
