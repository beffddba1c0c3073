"""Streaming ranking of the most used applications over sliding windows."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import (
    HOUR_SECONDS,
    time_bucket_index,
    time_bucket_start,
)
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.ordering import top_n_per_group
from screentide.sources.days import expand_days, build_day_filter
from screentide.sources.versioned import TransactionId, VersionedTable
from screentide.streaming.live import LiveJob, read_folder_feed
from screentide.workspace import new_scratch_path

_AGGREGATIONS = {"total_time": "sum(total_time)", "deliveries": "sum(deliveries)"}
_USAGE_SCHEMA = "application string, total_time bigint, deliveries bigint, day date"


def _aggregate_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy("slot", "application", "day").agg(*named(**_AGGREGATIONS))


class LiveRanking(LiveJob):
    """Ranks applications in 24-hour windows that start every `slide_hours` from midnight UTC.

    Usage is pre-aggregated and stored once per slide interval, so only the aggregates are
    exploded into the overlapping windows.
    """

    condition = f"{all_not_null_sql('timestamp', 'application')} AND time_spent > 0"
    columns = ("timestamp", "application", "time_spent")

    def __init__(
        self, spark: SparkSession, folder: str, count: int = 10, slide_hours: int = 6
    ):
        if 24 % slide_hours:
            raise ValueError("The slide must divide a day evenly.")
        super().__init__(spark, folder)
        self._count = count
        self._slide_seconds = slide_hours * HOUR_SECONDS
        self._slides = 24 // slide_hours
        self._slots = VersionedTable(
            spark,
            f"{folder}/slots",
            f"slot bigint, {_USAGE_SCHEMA}",
            merge=_aggregate_slots,
        )
        self._ranking = VersionedTable(
            spark,
            f"{folder}/ranking",
            f"window_start timestamp_ntz, position int, {_USAGE_SCHEMA}",
            by_day=False,
        )

    def update(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        usage = batch_df.withColumn(
            "slot", time_bucket_index(seconds=self._slide_seconds)
        ).selectExpr(
            "*", "date(timestamp) AS day", "time_spent AS total_time", "1 AS deliveries"
        )
        self._slots.append(_aggregate_slots(usage), txn_id)
        changed_days = self._slots.last_changed_days()
        start_days = expand_days(changed_days, before=1)
        unchanged_df = self._ranking.read().where(f"NOT {build_day_filter(start_days)}")
        self._ranking.replace(unchanged_df.unionByName(self._rank(start_days)), txn_id)

    def read(self) -> DataFrame:
        return self._ranking.read().drop("day")

    def _rank(self, start_days: list[str]) -> DataFrame:
        totals = (
            self._slots.read(expand_days(start_days, after=1))
            .selectExpr(
                "*", f"explode(sequence(slot - {self._slides - 1}, slot)) AS first_slot"
            )
            .withColumn(
                "window_start", time_bucket_start("first_slot", self._slide_seconds)
            )
            .groupBy("window_start", "application")
            .agg(*named(**_AGGREGATIONS))
            .selectExpr("*", "date(window_start) AS day")
            .where(build_day_filter(start_days))
        )
        return top_n_per_group(
            totals, ["window_start"], "total_time DESC, application", self._count
        )


@job
def stream_top_apps(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the activity feed and rank the ten most used apps per sliding 24-hour window."""
    streaming_job = LiveRanking(
        spark, target or new_scratch_path(spark, "live-ranking")
    )
    return streaming_job.catch_up(read_folder_feed(spark, data_dir))
