"""Incremental refresh of a saved trend report, without rereading earlier exports."""

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import PARIS
from screentide.functions.expressions import content_checksum_sql, literal
from screentide.operators.cell_totals import (
    cell_totals_table,
    cells_from_totals,
    aggregate_cell_totals,
)
from screentide.operators.comparison import aggregate_by_dimensions
from screentide.plans import inputs
from screentide.plans.report.trend import ENGLISH_SETTINGS, to_report_schema, with_trend
from screentide.sources.days import collect_distinct_days, build_day_filter
from screentide.sources.versioned import TransactionId, VersionedTable
from screentide.workspace import new_scratch_path

_STORED_REPORT_SCHEMA = (
    "day date, criterion string, variable string, value double, index double, moving_avg double, "
    "day_status string, lookup_mark string, "
    "tiebreak struct<dimension: int, age: int, gender: string, category: string>"
)


def _compute_lookup_checksum(categories: DataFrame) -> str:
    """Return a checksum of the lookup's rows as a SQL literal, for change detection."""
    return literal(
        categories.selectExpr(content_checksum_sql("application", "category")).first()[
            0
        ]
    )


class RefreshableReport:
    """An incrementally refreshed report, stored alongside its per-cell sums and counts.

    Each export is added to the cell totals, and only the affected days are reaggregated. Changes
    propagate to the index and moving average of later days, so those are recomputed over all
    points, which is a small dataset.

    `day_status` records the latest refresh's effect on each day: `new`, `revised` or `kept`.
    """

    def __init__(self, spark: SparkSession, folder: str, zone: str = PARIS):
        self._zone = zone
        self._cells = cell_totals_table(spark, f"{folder}/cells")
        self._report = VersionedTable(
            spark, f"{folder}/report", _STORED_REPORT_SCHEMA, by_day=False
        )

    def applied_exports(self) -> list[str]:
        """Return the names of the exports already ingested."""
        return list(self._cells.steps)

    def apply(self, export_name: str, raw: DataFrame, categories: DataFrame) -> None:
        """Ingest an export unless its name was already applied, and resume any interrupted refresh.

        If the lookup has changed since the report was built, all days are recomputed.
        """
        self._cells.append(
            aggregate_cell_totals(raw, self._zone), TransactionId(export_name)
        )
        checksum = _compute_lookup_checksum(categories)
        processed_version = self._report.steps.get("cells", 0)
        current_version = self._cells.version
        lookup_changed = (
            processed_version
            and not self._report.read()
            .where(f"NOT lookup_mark <=> {checksum}")
            .isEmpty()
        )
        if lookup_changed or processed_version < current_version:
            affected_days = self._cells.days(
                changed_after=0 if lookup_changed else processed_version
            )
            transaction_id = (
                TransactionId("cells", current_version)
                if processed_version < current_version
                else None
            )
            self._save(
                self._points(affected_days, categories), checksum, transaction_id
            )

    def recategorize(self, categories: DataFrame) -> None:
        """Recompute all days from the stored cells and the given lookup, without a new export."""
        self._save(
            self._points(self._cells.days(), categories),
            _compute_lookup_checksum(categories),
        )

    def read(self) -> DataFrame:
        """Read the saved report."""
        return to_report_schema(self._report.read().drop("lookup_mark"))

    def _save(
        self,
        points: DataFrame,
        checksum: str,
        transaction_id: TransactionId | None = None,
    ) -> None:
        self._report.replace(
            with_trend(points).selectExpr("*", f"{checksum} AS lookup_mark"),
            transaction_id,
        )

    def _points(
        self, affected_days: list[str | None], categories: DataFrame
    ) -> DataFrame:
        existing = self._report.read().drop(
            "index", "moving_avg", "day_status", "lookup_mark"
        )
        unchanged = existing.where(f"NOT {build_day_filter(affected_days)}").selectExpr(
            "*", "'kept' AS day_status"
        )
        existing_days = collect_distinct_days(existing) if self._report.version else []
        cells = cells_from_totals(self._cells.read(affected_days), categories)
        recomputed = aggregate_by_dimensions(
            cells, ENGLISH_SETTINGS.dimensions
        ).selectExpr(
            "*",
            f"if({build_day_filter(existing_days)}, 'revised', 'new') AS day_status",
        )
        return unchanged.unionByName(recomputed)


@job
def refresh_trend_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh a saved report one export at a time, revising days with late-arriving rows."""
    report = RefreshableReport(
        spark, target or new_scratch_path(spark, "refreshed-report")
    )
    categories = inputs.categories(spark, data_dir)
    for name, export in inputs.exports(spark, data_dir).items():
        report.apply(name, export, categories)
    return report.read()
