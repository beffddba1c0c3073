"""Archive of all exported activity rows, partitioned by local day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from screentide import schemas
from screentide.catalog import job
from screentide.functions.calendar import PARIS
from screentide.functions.expressions import content_checksum_sql, named
from screentide.operators.cleaning import with_local_day
from screentide.plans import inputs
from screentide.sources.days import Day, build_day_filter
from screentide.sources.versioned import VersionedTable
from screentide.workspace import new_scratch_path


def _compute_daily_checksums(df: DataFrame) -> dict[str | None, str]:
    grouped_by_day = df.groupBy(*named(day="string(day)"))
    return dict(
        grouped_by_day.agg(
            *named(mark=content_checksum_sql(*schemas.ACTIVITY_SCHEMA.names))
        ).collect()
    )


class ActivityArchive:
    """Activity table partitioned by day. Each run replaces its partitions in one atomic commit."""

    def __init__(self, spark: SparkSession, folder: str, zone: str = PARIS):
        self._zone = zone
        schema = schemas.extend_schema(schemas.ACTIVITY_SCHEMA, day=DateType())
        self.table = VersionedTable(spark, folder, schema)

    def store(self, raw_df: DataFrame, days: Sequence[Day] | None = None) -> None:
        """Replace only the day partitions present in `raw_df`, or exactly `days` if given.

        Partitions with unchanged checksums are skipped, so a rerun writes no new files.
        """
        incoming_df = with_local_day(raw_df, self._zone)
        incoming_df = (
            incoming_df if days is None else incoming_df.where(build_day_filter(days))
        )
        if not self.table.days():
            self.table.replace(incoming_df)
            return
        new_checksums = _compute_daily_checksums(incoming_df)
        old_checksums = _compute_daily_checksums(
            self.table.read(new_checksums if days is None else days)
        )
        if changed_days := [
            day
            for day in new_checksums | old_checksums
            if new_checksums.get(day) != old_checksums.get(day)
        ]:
            self.table.replace(
                incoming_df.where(build_day_filter(changed_days)), days=changed_days
            )

    def manifest(self) -> DataFrame:
        """Return summary statistics for each day partition."""
        return (
            self.table.read()
            .groupBy("day")
            .agg(
                *named(
                    row_count="count(*)",
                    users="count(DISTINCT user_id)",
                    total_time="sum(time_spent)",
                    first_timestamp="min(timestamp)",
                    last_timestamp="max(timestamp)",
                )
            )
        )


@job
def archive_activity_by_day(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the exports partitioned by day and return the archive manifest."""
    archive = ActivityArchive(spark, target or new_scratch_path(spark, "archive"))
    archive.store(inputs.read_raw_activity(spark, data_dir))
    return archive.manifest()
