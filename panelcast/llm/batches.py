"""Run NumPy code over a DataFrame in size-bounded Arrow batches. A text is never split across batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.arrays import split_by_size
from panelcast.llm.columns import unique_column_name, flatten_struct

# An operator's intermediate arrays use 20 to 70 times as much memory as the input batch.
BATCH_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]
ComputeFn = Callable[..., Columns]
TransformFn = Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]]


def bounded_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the first column holds about `batch_bytes` bytes of text or list elements."""
    for batch in batches:
        first_col = batch.column(0)
        sizes = (
            pc.list_value_length(first_col)
            if pa.types.is_list(first_col.type)
            else pc.binary_length(first_col)
        )
        for start, stop in split_by_size(sizes.fill_null(0).to_numpy(), batch_bytes):
            yield batch.slice(start, stop - start)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Spark's Arrow batch size at just under twice `BATCH_BYTES`, unless the session already sets a limit.

    By default, Spark sends batches of tens of megabytes and holds several off-heap copies per task.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES * 15 // 8)


def spark_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _make_partition_mapper(
    transform: TransformFn, schema: str
) -> Callable[..., Iterator[pa.RecordBatch]]:
    arrow_schema = spark_to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            del columns
        pa.default_memory_pool().release_unused()

    return map_partition


def _make_batch_mapper(
    compute: ComputeFn, schema: str, batch_bytes: int
) -> Callable[..., Iterator[pa.RecordBatch]]:
    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            compute(*batch.columns) for batch in bounded_batches(batches, batch_bytes)
        )

    return _make_partition_mapper(transform, schema)


def map_partitions(df: DataFrame, transform: TransformFn, schema: str) -> DataFrame:
    """Apply `transform` to each partition's iterator of Arrow batches."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(_make_partition_mapper(transform, schema), schema)


def map_batches(
    df: DataFrame, compute: ComputeFn, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply `compute` to each batch's columns, producing any number of rows. The text column must come first."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(_make_batch_mapper(compute, schema, batch_bytes), schema)


def with_computed_columns(
    df: DataFrame, compute: ComputeFn, schema: str, *input_cols: Column
) -> DataFrame:
    """Add columns computed from `input_cols`, with one output row per input row. Other columns stay in the JVM."""
    _limit_arrow_batch_size(df.sparkSession)
    batch_mapper = _make_batch_mapper(compute, schema, BATCH_BYTES)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batch_mapper(map(pa.RecordBatch.from_struct_array, batches)):
            yield batch.to_struct_array()

    struct_col = unique_column_name(df, "results")
    # Mark the UDF nondeterministic; otherwise Spark would push down filters on its result and evaluate it twice.
    return flatten_struct(
        df.withColumn(
            struct_col, compute_udf.asNondeterministic()(struct(*input_cols))
        ),
        struct_col,
    )
