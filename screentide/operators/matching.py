"""Forward as-of join that avoids a Cartesian product of rows and events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from screentide.functions.calendar import time_bucket_index
from screentide.functions.expressions import column_list_sql, named, quoted
from screentide.operators.combining import union_by_name


def with_next_event(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    within_seconds: int,
    name: str,
) -> DataFrame:
    """Add the `timestamp` of the next event with the same key, if it is within `within_seconds`.

    Timestamps are bucketed by `within_seconds`, so a match is in the row's bucket or the next one.
    The distinct timestamps of each key and bucket are scanned once, in descending order.
    """
    time_bucket = time_bucket_index(seconds=within_seconds).alias("slot")
    row_times = rows.select(*keys, "timestamp", time_bucket).selectExpr(
        "*", "true AS asked", "false AS event"
    )
    event_times = events.select(*keys, "timestamp", time_bucket).selectExpr(
        *keys,
        "timestamp",
        "explode(array(slot - 1, slot)) AS slot",
        "false AS asked",
        "true AS event",
    )
    lookahead_window = (
        f"PARTITION BY {column_list_sql(keys)}, slot ORDER BY timestamp DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    matches = (
        union_by_name([row_times, event_times])
        .groupBy(*keys, "slot", "timestamp")
        .agg(*named(asked="any(asked)", event="any(event)"))
        .selectExpr(
            "*",
            f"min(if(event, timestamp, NULL)) OVER ({lookahead_window}) AS {quoted(name)}",
        )
        .where(
            f"asked AND {quoted(name)} <= timestamp + INTERVAL {within_seconds} SECONDS"
        )
        .select(*keys, "timestamp", name)
    )
    return rows.join(matches, [*keys, "timestamp"], "left")
