"""A persisted activity table with a retention policy that erases inactive users.

    <table>/copies/<name>/*.parquet
    <table>/_erasures/<number>.json

An erasure writes the remaining rows to a new snapshot, then publishes a small commit record that
points to it. A job interrupted between these steps leaves the table unchanged. Only one writer at
a time is supported.

A run deletes only the snapshots it created. Snapshots from earlier runs may still contain erased
rows, so every erasure warns about them until the directory's owner deletes them.
"""

import json
import uuid
import warnings
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from screentide.catalog import job
from screentide.functions.calendar import PARIS
from screentide.functions.expressions import named
from screentide.operators.cleaning import with_local_day
from screentide.operators.combining import join_lookup
from screentide.plans import inputs
from screentide.schemas import ACTIVITY_SCHEMA
from screentide.sources.filesystem import Folder
from screentide.sources.parquet import save_parquet
from screentide.workspace import new_scratch_path, scratch

CUTOFF = date(2023, 10, 9)


class ErasureResult(NamedTuple):
    """Audit record of an erasure and its resulting snapshot (`copy`). Contains no user IDs."""

    cutoff: str
    erased_users: int
    erased_rows: int
    remaining_rows: int
    copy: str


class IncompleteErasureError(UserWarning):
    """The table is correct, but snapshots from earlier runs may still contain erased rows."""


def get_last_seen(activity: DataFrame, zone: str = PARIS) -> DataFrame:
    """Return each user's row count (`rows`) and `last_day`, null if no row has a timestamp."""
    by_user = with_local_day(activity, zone).groupBy("user_id")
    return by_user.agg(*named(rows="count(*)", last_day="max(day)"))


class RetainedActivity:
    """An activity table retaining users active on or after a cutoff date and rows with no user ID.

    Any row with a timestamp counts as activity. Retained users keep their full history, including
    duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, zone: str = PARIS):
        self._spark = spark
        self._zone = zone
        self._folder = Folder(spark, folder)
        self._copies = Folder(spark, f"{folder}/copies")

    def erasures(self) -> list[ErasureResult]:
        """Return the erasure history, oldest first."""
        names = (
            name for name in self._folder.entries("_erasures") if name.endswith(".json")
        )
        texts = (self._folder.read_text(f"_erasures/{name}") for name in names)
        return [ErasureResult(**json.loads(text)) for text in texts]

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame is valid until the next erasure."""
        if not (history := self.erasures()):
            raise FileNotFoundError(f"{self._folder.path} holds no table yet.")
        return self._spark.read.schema(ACTIVITY_SCHEMA).parquet(
            f"{self._copies.path}/{history[-1].copy}"
        )

    def leftovers(self) -> list[str]:
        """Return the paths of orphaned snapshots, which the table's owner must delete."""
        current = [erasure.copy for erasure in self.erasures()[-1:]]
        names = self._folder.entries("copies")
        return [f"{self._copies.path}/{name}" for name in names if name not in current]

    def create(self, raw: DataFrame, cutoff: date) -> None:
        """Create the table from raw exports, erasing inactive users.

        The full staging copy is deleted even if the erasure fails.
        """
        if self.erasures():
            raise FileExistsError(f"{self._folder.path} holds a table already.")
        with self._copies.temporary_subfolder() as path:
            self._erase_from(
                save_parquet(raw.select(ACTIVITY_SCHEMA.names), f"{path}/exports"),
                cutoff,
            )
        self._warn_of_leftovers()

    def erase(self, cutoff: date) -> None:
        """Erase users with no activity on or after `cutoff`. Idempotent for a given cutoff."""
        activity = self.read()
        last_erasure = self.erasures()[-1]
        if cutoff > date.fromisoformat(last_erasure.cutoff):
            if (
                self._erase_from(activity, cutoff, last_erasure.copy).copy
                != last_erasure.copy
            ):
                self._copies.remove_if_made_here(last_erasure.copy)
        self._warn_of_leftovers()

    def _erase_from(
        self, activity: DataFrame, cutoff: date, snapshot: str | None = None
    ) -> ErasureResult:
        """Erase inactive users and commit the result, reusing `snapshot` if none are erased."""
        inactive_sql = (
            f"user_id IS NOT NULL AND coalesce(last_day < DATE '{cutoff}', true)"
        )
        with scratch(self._spark) as store:
            users = store(
                get_last_seen(activity, self._zone).selectExpr(
                    "*", f"{inactive_sql} AS lapsed"
                )
            )
            erased_users, erased_rows, remaining_rows = users.selectExpr(
                "count_if(lapsed)",
                "coalesce(sum(if(lapsed, rows, 0)), 0)",
                "coalesce(sum(if(lapsed, 0, rows)), 0)",
            ).first()
            if erased_users or snapshot is None:
                inactive_users = users.where("lapsed").select("user_id")
                snapshot = self._write(
                    join_lookup(activity, inactive_users, ["user_id"], "anti"),
                    remaining_rows,
                )
        record = ErasureResult(
            cutoff.isoformat(), erased_users, erased_rows, remaining_rows, snapshot
        )
        record_path = f"_erasures/{len(self.erasures()) + 1:012d}.json"
        self._folder.publish(record_path, json.dumps(record._asdict()).encode())
        return record

    def _write(self, df: DataFrame, expected_rows: int) -> str:
        snapshot = uuid.uuid4().hex
        path = self._copies.create(snapshot)
        df.write.parquet(path, mode="append")
        if (
            written_rows := self._spark.read.schema(ACTIVITY_SCHEMA)
            .parquet(path)
            .count()
        ) != expected_rows:
            raise RuntimeError(
                f"{path} holds {written_rows} rows instead of {expected_rows}."
            )
        return snapshot

    def _warn_of_leftovers(self) -> None:
        if orphaned_paths := self.leftovers():
            message = f"The erasure is complete only once these are deleted: {', '.join(orphaned_paths)}"
            warnings.warn(message, IncompleteErasureError, stacklevel=3)


@job
def erase_lapsed_users(
    spark: SparkSession, data_dir: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Store the exports, erase users inactive since the cutoff, and return the retained rows."""
    table = RetainedActivity(
        spark, target or new_scratch_path(spark, "retained-activity")
    )
    if table.erasures():
        table.erase(cutoff)
    else:
        table.create(inputs.read_raw_activity(spark, data_dir), cutoff)
    return table.read()
