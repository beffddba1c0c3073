"""Versioned Parquet tables that jobs update by day partition and can safely retry after a failure.

    <table>/data/write=<name>/day=<date>/*.parquet
    <table>/_versions/<version>.json

Each commit writes a new folder with Spark's standard writer, then publishes a small manifest that
lists the current folders of each partition. A job interrupted in between leaves the table
unchanged. Files are never modified or deleted, so a job can read the partitions it is overwriting.
A table supports only one writer at a time.
"""

import copy
import itertools
import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screentide.operators.combining import Transform
from screentide.sources.days import Day
from screentide.sources.filesystem import Folder

WRITES_PER_COMPACTION = 8

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TransactionId(NamedTuple):
    """Idempotency key for a commit. Numbers increase monotonically within a source."""

    source: str
    number: int = 0


class _Write(NamedTuple):
    """A data folder. Its tier is the number of times its rows have been compacted."""

    version: int
    tier: int
    token: str

    @classmethod
    def named(cls, name: str) -> "_Write":
        version, tier, token = name.removeprefix("write=").split("-")
        return cls(int(version), int(tier), token)

    @property
    def name(self) -> str:
        return f"write={self.version}-{self.tier}-{self.token}"


@dataclass
class _Version:
    number: int = 0
    # Maps each partition to the names of the writes that contain its rows, oldest first.
    writes: dict[str, list[str]] = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)

    def has_taken(self, txn_id: TransactionId | None) -> bool:
        return txn_id is not None and self.steps.get(txn_id.source, -1) >= txn_id.number


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _version_file(number: int) -> str:
    return f"_versions/{number:012d}.json"


def _day_to_partition(day: Day) -> str:
    return f"day={_NULL_PARTITION if day is None else day}"


def _partition_to_day(folder: str) -> str | None:
    return None if folder == _day_to_partition(None) else folder.removeprefix("day=")


class VersionedTable:
    """A table partitioned by its `day` column, or unpartitioned if `by_day` is false.

    `merge` turns appends into upserts (merge-on-read): it is an aggregation that reduces the rows
    to one per key. All rows with the same key must have the same day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        by_day: bool = True,
        merge: Transform | None = None,
        writes_per_fold: int = WRITES_PER_COMPACTION,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._by_day = by_day
        self._merge = merge
        self._writes_per_fold = writes_per_fold
        self._known = _Version()

    @property
    def version(self) -> int:
        """The current version number, equal to the number of commits."""
        return self._current().number

    @property
    def steps(self) -> dict[str, int]:
        """The last committed transaction number for each source."""
        return dict(self._current().steps)

    def days(self, changed_after: int = 0) -> list[str | None]:
        """Return the stored days, optionally only those written after version `changed_after`."""
        return [
            _partition_to_day(partition)
            for partition, names in self._current().writes.items()
            if _Write.named(names[-1]).version > changed_after
        ]

    def last_changed_days(self) -> list[str | None]:
        """Return the days written by the latest commit."""
        return self.days(changed_after=self.version - 1)

    def read(
        self, days: Iterable[Day] | None = None, key_filter: Transform = _identity
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to `days`. Later commits do not affect it.

        `key_filter` is applied before merging, so excluded keys are never shuffled.
        """
        writes = self._current().writes
        partitions = (
            writes.keys()
            if days is None
            else writes.keys() & map(_day_to_partition, days)
        )
        return self._read(
            {partition: writes[partition] for partition in partitions}, key_filter
        )

    def append(self, rows: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Append `rows`, which must contain at most one row per key.

        Once a partition has `writes_per_fold` writes in one tier, they are compacted into a single
        write in the next tier. This keeps file counts low and write amplification logarithmic.
        """
        version = copy.deepcopy(self._current())
        if version.has_taken(txn_id):
            return
        for tier in itertools.count():
            partitions = self._write(rows, version, tier)
            to_compact = {}
            for partition in partitions:
                names = version.writes[partition]
                if (
                    sum(_Write.named(name).tier == tier for name in names)
                    == self._writes_per_fold
                ):
                    to_compact[partition] = [
                        names.pop() for _ in range(self._writes_per_fold)
                    ]
            if not to_compact:
                break
            rows = self._read(to_compact)
        self._publish(version, txn_id)

    def replace(
        self,
        rows: DataFrame,
        txn_id: TransactionId | None = None,
        days: Iterable[Day] = (),
    ) -> None:
        """Overwrite the partitions present in `rows`, and clear any others listed in `days`."""
        version = copy.deepcopy(self._current())
        if version.has_taken(txn_id):
            return
        for day in days:
            version.writes[_day_to_partition(day)] = []
        for partition in self._write(rows, version):
            del version.writes[partition][:-1]
        self._publish(version, txn_id)

    def unused_folders(self) -> list[str]:
        """List folders the current version does not reference, for use by a retention policy."""
        version = self._current()
        referenced = {name for names in version.writes.values() for name in names}
        return [
            f"{self._folder.path}/data/{name}"
            for name in self._folder.entries("data")
            if name not in referenced and _Write.named(name).version <= version.number
        ]

    def _current(self) -> _Version:
        """Find the latest version by exponential search. Gapless numbering avoids a listing."""
        number, stride = self._known.number, 1
        while stride:
            if self._folder.exists(_version_file(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number != self._known.number:
            self._known = _Version(
                **json.loads(self._folder.read_text(_version_file(number)))
            )
        return self._known

    def _publish(self, version: _Version, txn_id: TransactionId | None) -> None:
        new_version = _Version(
            version.number + 1,
            {partition: names for partition, names in version.writes.items() if names},
            version.steps | ({txn_id.source: txn_id.number} if txn_id else {}),
        )
        content = json.dumps(asdict(new_version)).encode()
        self._folder.publish(_version_file(new_version.number), content)
        self._known = new_version

    def _write(self, rows: DataFrame, version: _Version, tier: int = 0) -> list[str]:
        """Write a new data folder, register it in `version`, and return the partitions written."""
        name = _Write(version.number + 1, tier, uuid.uuid4().hex).name
        path = f"{self._folder.path}/data/{name}"
        rows = rows.selectExpr(*self._schema.names)
        if self._by_day:
            # Rebalance to write small partitions as one file and split large ones across tasks.
            rows.hint("rebalance", "day").write.partitionBy("day").parquet(path)
            entries = self._folder.entries(f"data/{name}")
            partitions = [entry for entry in entries if entry.startswith("day=")]
        else:
            rows.write.parquet(path)
            partitions = [""]
        for partition in partitions:
            version.writes.setdefault(partition, []).append(name)
        return partitions

    def _read(
        self, writes: dict[str, list[str]], key_filter: Transform = _identity
    ) -> DataFrame:
        merged, unmerged = {}, {}
        for partition, names in writes.items():
            (unmerged if self._merge and len(names) > 1 else merged)[partition] = names
        rows = key_filter(self._scan(merged))
        return (
            rows.unionByName(self._merge(key_filter(self._scan(unmerged))))
            if unmerged
            else rows
        )

    def _scan(self, writes: dict[str, list[str]]) -> DataFrame:
        base_path = f"{self._folder.path}/data"
        paths = sorted(
            f"{base_path}/{name}/{partition}"
            for partition in writes
            for name in writes[partition]
        )
        reader = self._spark.read.schema(self._schema)
        if not paths:
            return reader.parquet().limit(0)
        return (
            reader.option("basePath", base_path)
            .parquet(*paths)
            .selectExpr(*self._schema.names)
        )
