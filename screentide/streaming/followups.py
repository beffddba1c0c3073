"""Match ignored notifications to the next open event for the same user and application."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import DAY_SECONDS
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.matching import with_next_event
from screentide.schemas import ACTIVITY_KEY
from screentide.sources.days import expand_days, collect_distinct_days
from screentide.sources.versioned import TransactionId, VersionedTable
from screentide.streaming.live import LiveJob, read_folder_feed
from screentide.workspace import new_scratch_path

_USER_APP_KEY = ["user_id", "application"]
_IGNORED = "notifications_received > 0 AND times_opened = 0"
_OPENED = "times_opened > 0"
_EVENT_SCHEMA = "user_id bigint, application string, timestamp timestamp_ntz"


def _get_earliest_open(followups: DataFrame) -> DataFrame:
    return followups.groupBy("delivery_id", *ACTIVITY_KEY, "day").agg(
        *named(opened_at="min(opened_at)")
    )


class NotificationFollowups(LiveJob):
    """Stores each ignored notification immediately and upserts it when an earlier match arrives.

    Either side of the join may arrive first, so open events are stored too. A match spans at most
    one day, so each batch looks back one day for notifications and ahead one day for open events.
    """

    condition = f"{all_not_null_sql(*ACTIVITY_KEY)} AND (({_IGNORED}) OR {_OPENED})"
    columns = (*ACTIVITY_KEY, "times_opened", "notifications_received")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._openings = VersionedTable(
            spark,
            f"{folder}/openings",
            f"{_EVENT_SCHEMA}, day date",
            merge=lambda df: df.distinct(),
        )
        self._followups = VersionedTable(
            spark,
            f"{folder}/followups",
            f"delivery_id bigint, {_EVENT_SCHEMA}, opened_at timestamp_ntz, day date",
            merge=_get_earliest_open,
        )

    def update(self, deliveries: DataFrame, txn_id: TransactionId) -> None:
        dated_df = deliveries.selectExpr("*", "date(timestamp) AS day")
        days = collect_distinct_days(dated_df)
        batch_keys_df = dated_df.select(*_USER_APP_KEY).distinct()

        def filter_to_batch_keys(df: DataFrame) -> DataFrame:
            return df.join(batch_keys_df, _USER_APP_KEY, "semi")

        new_opens_df = dated_df.where(_OPENED).select(*ACTIVITY_KEY, "day")
        stored_opens_df = self._openings.read(
            expand_days(days, after=1), filter_to_batch_keys
        )
        stored_followups_df = self._followups.read(
            expand_days(days, before=1), filter_to_batch_keys
        ).withColumnRenamed("opened_at", "answered_at")
        ignored_df = dated_df.where(_IGNORED).selectExpr("*", "true AS is_new")
        matched_df = with_next_event(
            stored_followups_df.unionByName(ignored_df, allowMissingColumns=True),
            stored_opens_df.unionByName(new_opens_df),
            _USER_APP_KEY,
            DAY_SECONDS,
            "opened_at",
        )
        has_earlier_open = "NOT least(opened_at, answered_at) <=> answered_at"
        self._followups.append(
            matched_df.where(f"is_new OR {has_earlier_open}"), txn_id
        )
        self._openings.append(new_opens_df.distinct(), txn_id)

    def read(self) -> DataFrame:
        return self._followups.read().drop("day")


@job
def stream_notification_followups(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed and match each ignored notification to the next open event within a day."""
    live_job = NotificationFollowups(
        spark, target or new_scratch_path(spark, "live-followups")
    )
    return live_job.catch_up(read_folder_feed(spark, data_dir))
