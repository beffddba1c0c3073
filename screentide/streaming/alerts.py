"""One alert per user and day whose screen time reaches a limit."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import PARIS, local_day
from screentide.functions.expressions import named, all_not_null_sql
from screentide.sources.versioned import TransactionId, VersionedTable
from screentide.streaming.live import LiveJob, read_folder_feed
from screentide.workspace import new_scratch_path

_USER_DAY_KEY = ["user_id", "day"]


def _aggregate_usage(usage: DataFrame) -> DataFrame:
    return usage.groupBy(*_USER_DAY_KEY, "timestamp").agg(
        *named(time_spent="sum(time_spent)")
    )


def _get_latest_revision(alerts: DataFrame) -> DataFrame:
    """Merge alert revisions. New rows can only raise `total_time` or move `reached_at` earlier."""
    return alerts.groupBy(*_USER_DAY_KEY).agg(
        *named(reached_at="min(reached_at)", total_time="max(total_time)")
    )


class ScreenTimeAlerts(LiveJob):
    """Writes an alert when a user's daily total reaches `limit`, and updates it in later batches.

    Time is summed per user and timestamp, so an ID shared by many devices adds no extra rows.
    """

    condition = f"{all_not_null_sql('timestamp', 'user_id')} AND time_spent > 0"
    columns = ("timestamp", "user_id", "time_spent")

    def __init__(
        self, spark: SparkSession, folder: str, limit: int = 7200, zone: str = PARIS
    ):
        super().__init__(spark, folder)
        self._limit = limit
        self._zone = zone
        self._usage = VersionedTable(
            spark,
            f"{folder}/usage",
            "user_id bigint, day date, timestamp timestamp_ntz, time_spent bigint",
            merge=_aggregate_usage,
        )
        self._alerts = VersionedTable(
            spark,
            f"{folder}/alerts",
            "user_id bigint, day date, reached_at timestamp_ntz, total_time bigint",
            merge=_get_latest_revision,
        )

    def update(self, deliveries: DataFrame, txn_id: TransactionId) -> None:
        dated_df = deliveries.withColumn("day", local_day(zone=self._zone))
        self._usage.append(_aggregate_usage(dated_df), txn_id)
        affected_days = self._usage.last_changed_days()
        user_days_df = dated_df.select(*_USER_DAY_KEY).distinct()
        running_total = (
            "sum(time_spent) OVER (PARTITION BY user_id, day ORDER BY timestamp)"
        )
        over_limit_df = (
            self._usage.read(
                affected_days, lambda df: df.join(user_days_df, _USER_DAY_KEY, "semi")
            )
            .selectExpr(
                *_USER_DAY_KEY,
                "timestamp AS reached_at",
                f"{running_total} AS total_time",
            )
            .where(f"total_time >= {self._limit}")
        )
        self._alerts.append(_get_latest_revision(over_limit_df), txn_id)

    def read(self) -> DataFrame:
        return self._alerts.read()


@job
def stream_screen_time_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed into one alert per user and day with a total time of at least 7200."""
    live_job = ScreenTimeAlerts(spark, target or new_scratch_path(spark, "live-alerts"))
    return live_job.catch_up(read_folder_feed(spark, data_dir))
