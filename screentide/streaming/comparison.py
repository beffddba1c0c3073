"""The daily comparison by age band, gender and category, updated incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import PARIS
from screentide.operators.cell_totals import (
    cell_totals_table,
    cells_from_totals,
    aggregate_cell_totals,
)
from screentide.operators.comparison import aggregate_known_members
from screentide.plans import inputs
from screentide.sources.days import build_day_filter
from screentide.sources.versioned import TransactionId, VersionedTable
from screentide.streaming.live import LiveJob, read_folder_feed
from screentide.workspace import new_scratch_path


class LiveComparison(LiveJob):
    """Adds deliveries to the cell totals, then recomputes the comparison for the affected days.

    Each day reflects the category lookup that was in use when a delivery last updated that day.
    """

    condition = "timestamp IS NOT NULL"
    columns = ("timestamp", "age_gender", "application", "time_spent")

    def __init__(
        self, spark: SparkSession, folder: str, categories: DataFrame, zone: str = PARIS
    ):
        super().__init__(spark, folder)
        self._categories = categories
        self._zone = zone
        self._cells = cell_totals_table(spark, f"{folder}/cells")
        self._points = VersionedTable(
            spark,
            f"{folder}/comparison",
            "day date, criterion string, variable string, value double",
            by_day=False,
        )

    def update(self, deliveries: DataFrame, txn_id: TransactionId) -> None:
        self._cells.append(aggregate_cell_totals(deliveries, self._zone), txn_id)
        affected_days = self._cells.last_changed_days()
        cells_df = cells_from_totals(self._cells.read(affected_days), self._categories)
        unchanged_df = self._points.read().where(
            f"NOT {build_day_filter(affected_days)}"
        )
        self._points.replace(
            unchanged_df.unionByName(aggregate_known_members(cells_df)), txn_id
        )

    def read(self) -> DataFrame:
        return self._points.read()


@job
def stream_daily_comparison(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed and compute daily mean time by age band, gender and category."""
    folder = target or new_scratch_path(spark, "live-comparison")
    live_job = LiveComparison(spark, folder, inputs.categories(spark, data_dir))
    return live_job.catch_up(read_folder_feed(spark, data_dir))
