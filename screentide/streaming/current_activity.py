"""Maintain the latest record from the feed for each hour, user and application."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType

from screentide.catalog import job
from screentide.functions.expressions import all_not_null_sql
from screentide.operators.ordering import max_row_per_key
from screentide.schemas import (
    ACTIVITY_SCHEMA,
    ACTIVITY_KEY,
    FEED_SCHEMA,
    FEED_PRECEDENCE,
    extend_schema,
)
from screentide.sources.versioned import TransactionId, VersionedTable
from screentide.streaming.live import LiveJob, read_folder_feed
from screentide.workspace import new_scratch_path


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return max_row_per_key(
        rows, [*ACTIVITY_KEY, "day"], FEED_PRECEDENCE, versions="sum(versions)"
    )


class CurrentActivity(LiveJob):
    """Upserts the latest delivery per key, based on `received_at` rather than processing order."""

    condition = all_not_null_sql(*ACTIVITY_KEY)
    columns = tuple(ACTIVITY_SCHEMA.names)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = extend_schema(FEED_SCHEMA, versions=LongType(), day=DateType())
        self._rows = VersionedTable(
            spark, f"{folder}/activity", schema, merge=_get_latest_records
        )

    def update(self, deliveries: DataFrame, txn_id: TransactionId) -> None:
        versions_df = deliveries.selectExpr(
            "*", "1L AS versions", "date(timestamp) AS day"
        )
        self._rows.append(_get_latest_records(versions_df), txn_id)

    def read(self) -> DataFrame:
        return self._rows.read().drop("day")


@job
def stream_current_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed into a table with the latest record for each hour, user and application."""
    live_job = CurrentActivity(
        spark, target or new_scratch_path(spark, "live-activity")
    )
    return live_job.catch_up(read_folder_feed(spark, data_dir))
