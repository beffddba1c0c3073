"""Clean activity CSV files from a landing folder and append them to a Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from screentide import schemas
from screentide.catalog import job
from screentide.functions.calendar import PARIS
from screentide.operators.cleaning import clean, with_local_day
from screentide.plans import inputs
from screentide.sources.csv_files import stream_csv
from screentide.streaming.live import MAX_FILE_AGE, BYTES_PER_BATCH, with_trigger
from screentide.workspace import new_scratch_path


class CsvIngest:
    """Ingests each file in `landing` exactly once into the table under `folder`.

    Spark's checkpoint tracks the processed files, and its file sink exposes only committed batches.
    """

    def __init__(
        self, spark: SparkSession, landing: str, folder: str, zone: str = PARIS
    ):
        self._spark = spark
        self._folder = folder
        source_options = {
            "maxBytesPerTrigger": BYTES_PER_BATCH,
            "maxFileAge": MAX_FILE_AGE,
        }
        raw_df = stream_csv(spark, landing, schemas.ACTIVITY_SCHEMA, **source_options)
        self._rows = with_local_day(clean(raw_df), zone)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        writer = self._rows.writeStream.format("parquet").option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        return with_trigger(writer, interval).start(f"{self._folder}/activity")

    def catch_up(self) -> DataFrame:
        """Ingest all currently available files and return the table."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the cleaned rows ingested so far."""
        return self._spark.read.schema(self._rows.schema).parquet(
            f"{self._folder}/activity"
        )


@job
def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw activity files into a table of cleaned rows, and return that table."""
    landing = inputs.restore_csv_folder(spark, data_dir, "activity_csv_lines")
    return CsvIngest(spark, landing, new_scratch_path(spark, "ingested")).catch_up()
