"""Shared feed readers and exactly-once processing for streaming jobs.

The queue delivers at least once, out of order and possibly weeks late, and no row may be dropped.
That rules out a watermark, and without one Spark's state store would grow unbounded. Jobs therefore
keep their state in day-partitioned tables instead of on executors, and each micro-batch reads only
the partitions it affects.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from screentide.functions.expressions import named
from screentide.schemas import FEED_SCHEMA
from screentide.sources.filesystem import Folder
from screentide.sources.tables import table_path
from screentide.sources.versioned import TransactionId, VersionedTable

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = str(64 * 1024**3)

# By default, Spark ignores files with a modification time over a week older than the newest file.
MAX_FILE_AGE = "36500d"

_LEDGER_SCHEMA = "delivery_id bigint, received_at timestamp_ntz, day date"


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from a Parquet file or from a folder that receives new files."""
    reader = spark.readStream.options(maxFileAge=MAX_FILE_AGE, recursiveFileLookup=True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # The file source accepts a single file only as a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.schema(FEED_SCHEMA).parquet(f"{parent}{separator}{{{name}}}")


def read_folder_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity feed in `data_dir` as a stream."""
    return read_feed(spark, table_path(data_dir, "activity_feed"))


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as `5 minutes`, or `availableNow` without an interval."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


class LiveJob(ABC):
    """Base class for jobs that incrementally update the tables under `folder` from the feed.

    Each micro-batch's new deliveries are staged as a numbered write-ahead log entry, which is
    applied to each table exactly once. Their IDs are then recorded in the ledger and the staged
    rows are deleted. An entry left pending by an interrupted run is replayed first. Entry numbers
    come from the ledger, not Spark's batch IDs, so the job can also restart with a new checkpoint.
    """

    # SQL predicate that selects the job's deliveries, and the activity columns it requires.
    condition: str
    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._delivery = StructType(
            [FEED_SCHEMA[name] for name in (*FEED_SCHEMA.names[:2], *self.columns)]
        )
        self._entries = Folder(spark, f"{folder}/entries")
        self._ledger = VersionedTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    @abstractmethod
    def update(self, deliveries: DataFrame, txn_id: TransactionId) -> None:
        """Apply new, deduplicated deliveries to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's stored result."""

    def start(
        self,
        feed_df: DataFrame,
        interval: str | None = None,
        checkpoint: str | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming the last run. Pass a new `checkpoint` to reread the feed."""
        writer = feed_df.writeStream.foreachBatch(
            lambda batch_df, _: self.take_batch(batch_df)
        ).option("checkpointLocation", checkpoint or f"{self._folder}/checkpoint")
        return with_trigger(writer, interval).start()

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all currently available feed data and return the result."""
        self.start(feed_df).awaitTermination()
        return self.read()

    def take_batch(self, batch_df: DataFrame) -> None:
        """Process one micro-batch of the feed idempotently."""
        self._finish_open_entry()
        unseen_df = self._unseen(
            batch_df.where(self.condition).selectExpr(*self._delivery.names)
        )
        with self._entries.temporary_subfolder(keep_on_failure=True) as staging_path:
            unseen_df.write.parquet(staging_path, mode="append")
            self._entries.publish(
                self._next_entry(), staging_path.rpartition("/")[2].encode()
            )
            self._finish_open_entry()

    def _next_entry(self) -> str:
        return f"{self._ledger.version + 1:012d}.txt"

    def _finish_open_entry(self) -> None:
        if self._entries.exists(entry := self._next_entry()):
            staging_path = f"{self._entries.path}/{self._entries.read_text(entry)}"
            deliveries = self._spark.read.schema(self._delivery).parquet(staging_path)
            self.update(deliveries, TransactionId("feed", self._ledger.version + 1))
            self._ledger.append(deliveries.selectExpr("*", "date(received_at) AS day"))

    def _unseen(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate against the ledger, pruning by `received_at` as redeliveries preserve it."""
        if not self._ledger.version:
            return batch_df.distinct()
        earliest_per_day = (
            batch_df.groupBy(*named(day="date(received_at)"))
            .agg(*named(first="string(min(received_at))"))
            .collect()
        )
        if not earliest_per_day:
            return batch_df
        min_received_at = min(row.first for row in earliest_per_day)
        ledger_df = self._ledger.read(row.day for row in earliest_per_day)
        recent_df = ledger_df.where(f"received_at >= TIMESTAMP_NTZ'{min_received_at}'")
        return batch_df.distinct().join(recent_df, "delivery_id", "anti")
