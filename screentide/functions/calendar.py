"""Day, week and hour expressions for UTC timestamps.

Calculations use Unix epoch seconds, so results are the same for TIMESTAMP and TIMESTAMP_NTZ
columns and do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from screentide.functions.expressions import literal, quoted

PARIS = "Europe/Paris"

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _epoch_seconds_sql(timestamp_col: str) -> str:
    """Build SQL for epoch seconds, rounded down. Spark would otherwise round pre-1970 times up."""
    col_sql = quoted(timestamp_col)
    truncated = f"{col_sql} - extract(SECOND FROM {col_sql}) % 1 * INTERVAL '1' SECOND"
    return f"to_unix_timestamp(if(to_unix_timestamp({col_sql}) > 0, {col_sql}, {truncated}))"


def _local_epoch_seconds_sql(timestamp_col: str, zone: str) -> str:
    # Unlike convert_timezone, from_utc_timestamp resolves the zone once per task, not per row.
    instant = f"timestamp_seconds({_epoch_seconds_sql(timestamp_col)})"
    return f"unix_seconds(from_utc_timestamp({instant}, {literal(zone)}))"


def local_day(timestamp_col: str = "timestamp", zone: str = PARIS) -> Column:
    """Return the calendar date in `zone`, accounting for daylight saving time."""
    epoch_days = (
        f"floor({_local_epoch_seconds_sql(timestamp_col, zone)} / {DAY_SECONDS})"
    )
    return expr(f"date_from_unix_date(int({epoch_days}))")


def local_hour(timestamp_col: str = "timestamp", zone: str = PARIS) -> Column:
    """Return the hour of day (0-23) in `zone`."""
    seconds_since_midnight = (
        f"pmod({_local_epoch_seconds_sql(timestamp_col, zone)}, {DAY_SECONDS})"
    )
    return expr(f"int({seconds_since_midnight} DIV {HOUR_SECONDS})")


def week_start(date_col: str = "day") -> Column:
    """Return the Monday on or before the date."""
    return expr(f"date_sub({quoted(date_col)}, weekday({quoted(date_col)}))")


def time_bucket_index(
    timestamp_col: str = "timestamp", seconds: int = HOUR_SECONDS
) -> Column:
    """Return the bucket index. Buckets are `seconds` wide, numbered consecutively from the epoch."""
    return expr(f"floor({_epoch_seconds_sql(timestamp_col)} / {seconds})")


def time_bucket_start(index_col: str, seconds: int = HOUR_SECONDS) -> Column:
    """Return the UTC start time of a bucket, given its `time_bucket_index`."""
    return expr(f"{EPOCH} + {quoted(index_col)} * INTERVAL '{seconds}' SECOND")
