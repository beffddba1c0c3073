"""Track late deliveries and their effect on each day's mean time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from screentide.catalog import job
from screentide.functions.calendar import PARIS, local_day
from screentide.functions.expressions import named
from screentide.schemas import ACTIVITY_SCHEMA, FEED_SCHEMA, extend_schema
from screentide.sources.versioned import TransactionId, VersionedTable
from screentide.streaming.live import LiveJob, read_folder_feed
from screentide.workspace import new_scratch_path

_STATS_SCHEMA = (
    "day date, is_late boolean, deliveries bigint, timed_rows bigint, total_time bigint, "
    "delay_seconds bigint"
)


def _aggregate_stats(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("day", "is_late").agg(
        *named(
            deliveries="sum(deliveries)",
            timed_rows="sum(timed_rows)",
            total_time="sum(total_time)",
            delay_seconds="max(delay_seconds)",
        )
    )


class LateDeliveries(LiveJob):
    """Tracks stats for all deliveries and copies those past `allowed_hours` to a side table."""

    condition = "timestamp IS NOT NULL"
    columns = tuple(ACTIVITY_SCHEMA.names)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_hours: int = 24,
        zone: str = PARIS,
    ):
        super().__init__(spark, folder)
        self._is_late = f"received_at > timestamp + INTERVAL {allowed_hours} HOURS"
        self._zone = zone
        self._late = VersionedTable(
            spark, f"{folder}/late", extend_schema(FEED_SCHEMA, day=DateType())
        )
        self._tallies = VersionedTable(
            spark,
            f"{folder}/tallies",
            _STATS_SCHEMA,
            by_day=False,
            merge=_aggregate_stats,
        )

    def update(self, deliveries: DataFrame, txn_id: TransactionId) -> None:
        dated_df = deliveries.withColumn("day", local_day(zone=self._zone))
        self._late.append(dated_df.where(self._is_late), txn_id)
        stats_df = dated_df.selectExpr(
            "day",
            f"{self._is_late} AS is_late",
            "1 AS deliveries",
            "int(time_spent IS NOT NULL) AS timed_rows",
            "time_spent AS total_time",
            "bigint(floor(CAST(received_at - timestamp AS DECIMAL(18, 6)))) AS delay_seconds",
        )
        self._tallies.append(_aggregate_stats(stats_df), txn_id)

    def read(self) -> DataFrame:
        on_time_filter = "FILTER (WHERE NOT is_late)"
        return (
            self._tallies.read()
            .groupBy("day")
            .agg(
                *named(
                    on_time="sum(if(is_late, 0, deliveries))",
                    late="sum(if(is_late, deliveries, 0))",
                    on_time_mean=f"try_divide(sum(total_time) {on_time_filter}, sum(timed_rows) {on_time_filter})",
                    final_mean="try_divide(sum(total_time), sum(timed_rows))",
                    max_delay_seconds="max(delay_seconds)",
                )
            )
        )

    def side_table(self) -> DataFrame:
        """Return the deduplicated late deliveries, each with its local event day."""
        return self._late.read()


@job
def stream_late_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream late deliveries to a side table and return each day's mean with and without them."""
    live_job = LateDeliveries(spark, target or new_scratch_path(spark, "live-lateness"))
    return live_job.catch_up(read_folder_feed(spark, data_dir))
