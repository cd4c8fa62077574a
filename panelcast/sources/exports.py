"""Read the weekly export, and replay a stored feed in the same format for backfills.

An input folder contains CSV files in `demand_feed/` and, optionally, `listed_boxes/`. A single-market
export can instead be a plain file or folder with only the seven demand columns.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
)

from panelcast.operators.skew import with_row_number
from panelcast.schema import DEMAND_COLUMNS, MARKET_KEY
from panelcast.sources.csv_files import append_raw_csv, read_csv
from panelcast.sources.folders import Folder, create_scratch_folder
from panelcast.sources.tables import TABLE_SCHEMAS

FEED_FOLDER = "demand_feed"
LISTED_FOLDER = "listed_boxes"
DEFAULT_MARKET_ID = 1

# Read demand columns as strings so that the library's own strict parsing rules apply.
_RAW_DEMAND_DDL = ", ".join(f"{name} string" for name in DEMAND_COLUMNS)
LINES_DDL = f"line_id bigint, market_id bigint, {_RAW_DEMAND_DDL}"


@dataclass(frozen=True)
class Export:
    """An input folder whose tables are loaded lazily on first access."""

    spark: SparkSession
    path: str

    @cached_property
    def has_line_ids(self) -> bool:
        """Whether this is a multi-market feed with line IDs rather than plain single-market files."""
        return Folder(self.spark, self.path).holds(FEED_FOLDER)

    @cached_property
    def feed(self) -> DataFrame:
        """The raw demand rows. Single-market rows get line IDs ordered by file name, then position in the file.

        Later rows therefore override earlier ones, and each file overrides those whose names sort before it.
        """
        if self.has_line_ids:
            return read_csv(self.spark, f"{self.path}/{FEED_FOLDER}", LINES_DDL)
        raw_df = read_csv(self.spark, self.path, _RAW_DEMAND_DDL, position="position")
        raw_df = raw_df.withColumn("market_id", lit(DEFAULT_MARKET_ID).cast("bigint"))
        numbered_df = with_row_number(raw_df, MARKET_KEY, ["position"], "number")
        return numbered_df.select(
            (col("number") - 1).alias("line_id"), *MARKET_KEY, *DEMAND_COLUMNS
        )

    @cached_property
    def listed_boxes(self) -> DataFrame | None:
        """The box types to forecast for each market, or None if the export does not include them."""
        folder = Folder(self.spark, self.path) / LISTED_FOLDER
        return (
            read_csv(self.spark, folder.path, TABLE_SCHEMAS["listed_boxes"])
            if folder.exists()
            else None
        )

    def fingerprint(self) -> str:
        """Return a digest of the file paths, sizes and modification times, for change detection."""
        files_df = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        count, digest = files_df.agg(
            F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{count} files, {digest}"


def _ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores; otherwise avoid the shuffle."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def stage_export(
    feed_df: DataFrame, listed_boxes_df: DataFrame | None = None
) -> Export:
    """Stage a stored feed as an input folder of compressed files in the shared scratch directory."""
    folder = create_scratch_folder(feed_df.sparkSession, "export")
    append_raw_csv(
        _ensure_min_parallelism(feed_df), (folder / FEED_FOLDER).path, gzip=True
    )
    if listed_boxes_df is not None:
        append_raw_csv(listed_boxes_df, (folder / LISTED_FOLDER).path)
    return Export(feed_df.sparkSession, folder.path)


def split_feed_into_batches(feed_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a stored feed by `received_at` into `num_batches` batches of roughly equal size, oldest first."""
    if num_batches == 1:
        return [feed_df]
    received_at = col("received_at")
    quantiles = [index / num_batches for index in range(1, num_batches)]
    cutoffs = feed_df.select(unix_seconds(received_at).alias("second")).approxQuantile(
        "second", quantiles, 0.01
    )
    below_cutoff = [
        received_at < timestamp_seconds(lit(int(cutoff)))
        for cutoff in cutoffs or [0] * len(quantiles)
    ]
    conditions = [lit(False), *below_cutoff, lit(True)]
    return [
        feed_df.where(~before_start & before_end)
        for before_start, before_end in pairwise(conditions)
    ]
