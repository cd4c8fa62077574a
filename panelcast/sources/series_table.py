"""A hash-bucketed table layout for loading a single series without a full scan.

Partitioning by series would create millions of small files. Series are instead hashed into buckets and sorted
within each one, so a lookup reads a single bucket and uses Parquet statistics to skip other series.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from panelcast.schema import SERIES_KEY
from panelcast.sources.folders import Folder

_BUCKET_COLUMN = "bucket"
_LAYOUT_FILE = "_layout.json"


def _bucket_id(market_id: Column, box_type: Column, num_buckets: int) -> Column:
    return pmod(F.hash(market_id.cast("bigint"), box_type), lit(num_buckets))


def save_by_series(df: DataFrame, path: str, num_buckets: int | None = None) -> None:
    """Write a table to a new folder, bucketed by series. Defaults to one bucket per shuffle partition.

    Bucketing uses the same hash as Spark's hash partitioning, so each task writes a single file.
    """
    spark = df.sparkSession
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartition(num_buckets, *SERIES_KEY)
        .withColumn(_BUCKET_COLUMN, _bucket_id(*map(col, SERIES_KEY), num_buckets))
        .sortWithinPartitions(_BUCKET_COLUMN, *SERIES_KEY, "week")
        .write.partitionBy(_BUCKET_COLUMN)
        .parquet(path)
    )
    Folder(spark, path).write_note(
        _LAYOUT_FILE,
        json.dumps({"buckets": num_buckets, "schema": df.schema.jsonValue()}),
    )


def load_series(
    spark: SparkSession, path: str, series_key: tuple[int, str] | None = None
) -> DataFrame:
    """Load the rows for one `(market_id, box_type)`, or for all series if `series_key` is None."""
    layout = json.loads(Folder(spark, path).read_note(_LAYOUT_FILE))
    df = spark.read.schema(
        StructType.fromJson(layout["schema"]).add(_BUCKET_COLUMN, "integer")
    ).parquet(path)
    if series_key is not None:
        market_id, box_type = map(lit, series_key)
        in_bucket = col(_BUCKET_COLUMN) == _bucket_id(
            market_id, box_type, layout["buckets"]
        )
        df = df.where(
            in_bucket & (col("market_id") == market_id) & (col("box_type") == box_type)
        )
    return df.drop(_BUCKET_COLUMN)
