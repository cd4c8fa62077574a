"""Run a feed job as a streaming query over a landing folder.

Corrections can arrive months late, so no watermark could safely evict state. Jobs therefore persist their
state in tables rather than in executor memory. Batches are applied idempotently, which together with the
stream's checkpoint gives exactly-once results across restarts and executor loss.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators.cleaning import cast_demand_columns
from panelcast.schema import FEED_DDL
from panelcast.sources.csv_files import append_raw_csv, escape_glob_path, read_csv
from panelcast.sources.exports import LINES_DDL, split_feed_into_batches
from panelcast.sources.folders import Folder
from panelcast.sources.runs import FileFormat

# Maximum number of files per micro-batch when no byte limit is set.
MAX_FILES_PER_BATCH = 10_000


class FeedJob(ABC):
    """Base class for jobs that store their tables and checkpoint in one folder. Reusing the path resumes the job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of typed feed rows into the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def reload(self) -> None:
        """Recompute stored state derived from tables other than the feed. A no-op for most jobs."""


def start(
    job: FeedJob,
    landing_path: str,
    file_format: FileFormat = "parquet",
    interval: str | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Stream unprocessed files in `landing_path` to a job, in micro-batches of up to roughly `batch_bytes`.

    With a trigger `interval`, such as "5 minutes", the query keeps running; otherwise it stops once it has
    caught up. CSV files are parsed as in the batch jobs and must also include a `received_at` column.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.apply(cast_demand_columns(batch_df), batch_id)

    def process_csv_files(files_df: DataFrame, batch_id: int) -> None:
        if paths := [
            escape_glob_path(file_path) for (file_path,) in files_df.collect()
        ]:
            process_batch(
                read_csv(job.spark, paths, f"received_at timestamp, {LINES_DDL}"),
                batch_id,
            )

    rate_limit = (
        {"maxBytesPerTrigger": batch_bytes}
        if batch_bytes
        else {"maxFilesPerTrigger": MAX_FILES_PER_BATCH}
    )
    # Raise maxFileAge: by default, the file source skips files over a week older than the newest one it has seen.
    reader = job.spark.readStream.options(
        maxFileAge="36500d", recursiveFileLookup=True, **rate_limit
    )
    if file_format == "csv":
        # Each file has its own header, so the stream is used only to discover new files.
        file_schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        files_df = (
            reader.format("binaryFile")
            .schema(file_schema)
            .load(landing_path)
            .select("_metadata.file_path")
        )
        writer = files_df.writeStream.foreachBatch(process_csv_files)
    else:
        writer = (
            reader.schema(FEED_DDL)
            .parquet(landing_path)
            .writeStream.foreachBatch(process_batch)
        )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", (job.folder / "progress").path).start()


def replay(
    job: FeedJob,
    feed_df: DataFrame,
    batches: int = 3,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Backfill a job from a stored feed and return its result.

    Batches are written to the landing folder in arrival order. After each one, the stream resumes from its
    checkpoint, catches up and stops, as it would in a scheduled run.
    """
    landing_path = (job.folder / "landing").path
    for batch_df in split_feed_into_batches(feed_df, batches):
        if file_format == "csv":
            append_raw_csv(batch_df, landing_path)
        else:
            batch_df.write.mode("append").parquet(landing_path)
        start(job, landing_path, file_format).awaitTermination()
    return job.result()
