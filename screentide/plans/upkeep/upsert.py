"""Upserts of new, late-arriving and corrected feed records into the activity table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType

from screentide.catalog import job
from screentide.functions.calendar import PARIS
from screentide.functions.expressions import named, all_not_null_sql
from screentide.operators.cleaning import with_local_day
from screentide.operators.ordering import max_row_per_key
from screentide.plans import inputs
from screentide.schemas import (
    ACTIVITY_SCHEMA,
    ACTIVITY_KEY,
    FEED_SCHEMA,
    FEED_PRECEDENCE,
    extend_schema,
)
from screentide.sources.days import collect_distinct_days
from screentide.sources.tables import read_table
from screentide.sources.versioned import TransactionId, VersionedTable
from screentide.workspace import new_scratch_path, scratch


def _changes(latest_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return feed records that are new or supersede the stored rows, labelled with `action`.

    Uses a single left join that reads only the stored rows' keys and metadata. Exported rows have
    no delivery metadata, so any feed record supersedes them.
    """
    existing_versions_df = (
        existing_df.where(all_not_null_sql(*ACTIVITY_KEY)).groupBy(*ACTIVITY_KEY)
        # A key has either exported rows or one feed record, so both maxima come from the same row.
        .agg(
            *named(
                held_at="max(received_at)",
                held_id="max(delivery_id)",
                exported="any(action != 'inserted')",
            )
        )
    )
    is_newer_sql = (
        "received_at > held_at OR received_at = held_at AND delivery_id > held_id"
    )
    return (
        latest_df.join(existing_versions_df, list(ACTIVITY_KEY), "left")
        .where(f"held_id IS NULL OR {is_newer_sql}")
        .selectExpr(*latest_df.columns, "if(exported, 'updated', 'inserted') AS action")
    )


class ActivityTable:
    """Activity table partitioned by day, loaded from the exports and upserted from the feed.

    Merged rows retain their delivery metadata, so merges are idempotent and order-independent.
    `action` is a row's status relative to the exports: `kept`, `updated` or `inserted`.
    """

    def __init__(self, spark: SparkSession, folder: str, zone: str = PARIS):
        self._zone = zone
        schema = extend_schema(FEED_SCHEMA, action=StringType(), day=DateType())
        self._rows = VersionedTable(spark, f"{folder}/activity", schema)
        self._rejected = VersionedTable(
            spark,
            f"{folder}/rejected",
            FEED_SCHEMA,
            by_day=False,
            merge=lambda df: df.distinct(),
        )

    def load(self, raw_df: DataFrame) -> None:
        """Run the initial load from the exports, unless it has already been committed."""
        initial_df = with_local_day(raw_df, self._zone).selectExpr(
            "*",
            "bigint(NULL) AS delivery_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
            "'kept' AS action",
        )
        self._rows.append(initial_df, TransactionId("exports"))

    def merge(self, feed_df: DataFrame) -> None:
        """Upsert the latest feed record per key, rewriting only the affected day partitions."""
        self._rejected.append(
            feed_df.where(f"NOT {all_not_null_sql(*ACTIVITY_KEY)}").distinct()
        )
        valid_df = with_local_day(
            feed_df.where(all_not_null_sql(*ACTIVITY_KEY)), self._zone
        )
        latest_df = max_row_per_key(valid_df, [*ACTIVITY_KEY, "day"], FEED_PRECEDENCE)
        with scratch(feed_df.sparkSession) as materialize:
            changes_df = materialize(
                _changes(latest_df, self._rows.read(collect_distinct_days(valid_df)))
            )
            if changed_days := collect_distinct_days(changes_df):
                unchanged_df = self._rows.read(changed_days).join(
                    changes_df, list(ACTIVITY_KEY), "anti"
                )
                self._rows.replace(unchanged_df.unionByName(changes_df))

    def read(self) -> DataFrame:
        """Return the current activity rows with their `action`."""
        return self._rows.read().selectExpr(*ACTIVITY_SCHEMA.names, "action")

    def rejected(self) -> DataFrame:
        """Return the feed records rejected because a key column is null."""
        return self._rejected.read()


@job
def upsert_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the exports, upsert the feed, and return the resulting table."""
    table = ActivityTable(spark, target or new_scratch_path(spark, "activity-table"))
    table.load(inputs.read_raw_activity(spark, data_dir))
    table.merge(read_table(spark, data_dir, "activity_feed"))
    return table.read()
