"""Streaming sessionization by user and application. Late events may extend or merge sessions."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import time_bucket_index
from screentide.functions.expressions import column_list_sql, named, all_not_null_sql
from screentide.operators.combining import join_on
from screentide.schemas import ACTIVITY_KEY
from screentide.sources.versioned import TransactionId, VersionedTable
from screentide.streaming.live import LiveJob, read_folder_feed
from screentide.workspace import new_scratch_path, scratch

_USER_APP_KEY = ("user_id", "application")
_BOUNDARY_COLUMNS = ("first_timestamp", "last_timestamp")
_AGGREGATIONS = {"deliveries": "sum(deliveries)", "total_time": "sum(total_time)"}
_SCHEMA = (
    "user_id bigint, application string, first_timestamp timestamp_ntz, "
    "last_timestamp timestamp_ntz, deliveries bigint, total_time bigint, day date"
)
_STARTS_SCHEMA = "day date, first_timestamp timestamp_ntz"


def _get_earliest_starts(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("day").agg(*named(first_timestamp="min(first_timestamp)"))


def _apply_retractions(sessions: DataFrame) -> DataFrame:
    """Drop sessions cancelled by a retraction, which is the same row with negated metrics."""
    totals = sessions.groupBy(*_USER_APP_KEY, *_BOUNDARY_COLUMNS, "day").agg(
        *named(**_AGGREGATIONS)
    )
    return totals.where("deliveries != 0")


class LiveSessions(LiveJob):
    """Merges each micro-batch with the stored sessions it may affect and appends the changes.

    Sessions are partitioned by end date, and each partition's earliest start time is tracked.
    This lets a batch prune partitions whose sessions cannot fall within the gap of its events.
    """

    condition = f"{all_not_null_sql(*ACTIVITY_KEY)} AND time_spent > 0"
    columns = (*ACTIVITY_KEY, "time_spent")

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 90):
        super().__init__(spark, folder)
        self._gap_seconds = 60 * gap_minutes
        self._gap = f"INTERVAL {gap_minutes} MINUTES"
        self._sessions = VersionedTable(
            spark, f"{folder}/sessions", _SCHEMA, merge=_apply_retractions
        )
        self._starts = VersionedTable(
            spark,
            f"{folder}/starts",
            _STARTS_SCHEMA,
            by_day=False,
            merge=_get_earliest_starts,
        )

    def update(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        with scratch(batch_df.sparkSession) as materialize:
            changes = materialize(self._changes(batch_df))
            self._starts.append(_get_earliest_starts(changes), txn_id)
            self._sessions.append(changes, txn_id)

    def read(self) -> DataFrame:
        return self._sessions.read().drop("day")

    def days_within_reach(self, batch_df: DataFrame) -> list[str]:
        """Return the day partitions that may contain a session within the gap of a batch event."""
        event_ranges = batch_df.selectExpr(
            f"unix_date(date(timestamp - {self._gap}))",
            f"unix_date(date(timestamp + {self._gap}))",
        )
        batch_ranges = event_ranges.distinct().collect()
        partition_ranges = self._starts.read().selectExpr(
            "string(day)", "unix_date(date(first_timestamp))", "unix_date(day)"
        )
        pruned_days = {
            day
            for day, min_day, max_day in partition_ranges.collect()
            if all(max_day < start or end < min_day for start, end in batch_ranges)
        }
        return [day for day in self._sessions.days() if day not in pruned_days]

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        partial_sessions = self._pieces(batch_df)
        if not self._sessions.days():
            return self._joined(partial_sessions)
        candidates = self._within_reach(batch_df)
        retractions = candidates.selectExpr(
            *_USER_APP_KEY,
            *_BOUNDARY_COLUMNS,
            "day",
            *(f"-{metric} AS {metric}" for metric in _AGGREGATIONS),
        )
        merged_sessions = self._joined(
            partial_sessions.unionByName(candidates.drop("day"))
        )
        return _apply_retractions(merged_sessions.unionByName(retractions))

    def _pieces(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate events into gap-sized time buckets to reduce skew from hot keys.

        Events with the same key and bucket always belong to the same session.
        """
        return (
            batch_df.groupBy(
                *_USER_APP_KEY,
                time_bucket_index(seconds=self._gap_seconds).alias("slot"),
            )
            .agg(
                *named(
                    first_timestamp="min(timestamp)",
                    last_timestamp="max(timestamp)",
                    deliveries="count(*)",
                    total_time="sum(time_spent)",
                )
            )
            .drop("slot")
        )

    def _within_reach(self, batch_df: DataFrame) -> DataFrame:
        cutoffs = batch_df.groupBy(*_USER_APP_KEY).agg(
            *named(reach=f"min(timestamp) - {self._gap}")
        )
        return self._sessions.read(
            self.days_within_reach(batch_df),
            lambda df: join_on(
                df, cutoffs, _USER_APP_KEY, "semi", condition="last_timestamp >= reach"
            ),
        )

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions that overlap or are separated by at most the session gap."""
        window_spec = f"PARTITION BY {column_list_sql(_USER_APP_KEY)} ORDER BY {column_list_sql(_BOUNDARY_COLUMNS)}"
        preceding = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return (
            partial_sessions.selectExpr(
                "*",
                f"first_timestamp > max(last_timestamp) OVER ({preceding}) + {self._gap} AS opens",
            )
            .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS session")
            .groupBy(*_USER_APP_KEY, "session")
            .agg(
                *named(
                    first_timestamp="min(first_timestamp)",
                    last_timestamp="max(last_timestamp)",
                    day="date(max(last_timestamp))",
                    **_AGGREGATIONS,
                )
            )
            .drop("session")
        )


@job
def stream_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize the activity feed by user and application with a 90-minute inactivity gap."""
    streaming_job = LiveSessions(
        spark, target or new_scratch_path(spark, "live-sessions")
    )
    return streaming_job.catch_up(read_folder_feed(spark, data_dir))
