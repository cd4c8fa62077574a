"""Utilities for passing batches of complete series to NumPy.

Each series is packed into one row of arrays, so a task receives thousands of series per Arrow batch.
This avoids the overhead of a grouped map, which needs one function call and one DataFrame per series.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

# Rows per NumPy chunk: large enough to amortise call overhead, small enough to fit in the CPU cache.
CHUNK_ROWS = 16_000
# Rows per fit call, which sorts its series into blocks of similar length.
FIT_ROWS = 400_000


def repartition_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition by key into a fixed number of partitions.

    Adaptive query execution sizes partitions by bytes, which would leave most cores idle when fitting a small table.
    Spark skips the repartition if an earlier window already partitioned the same way, so call this before that window.
    """
    spark = df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *key_cols)


def collect_rows_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, with the other columns collected into a `rows` array sorted by week.

    The key must identify a series or a market's weekly table, so that the number of weeks bounds the array size.
    """
    row_struct = struct(
        "week", *(name for name in df.columns if name not in (*key_cols, "week"))
    )
    return (
        repartition_by_key(df, key_cols)
        .groupBy(*key_cols)
        .agg(sort_array(collect_list(row_struct)).alias("rows"))
    )


def as_matrix(array_col: str, fields: Sequence[str]) -> Column:
    """Convert an array of structs to a struct with one array of doubles for each of `fields`."""
    return struct(
        *(col(array_col)[name].cast("array<double>").alias(name) for name in fields)
    )


def lengths(list_array: pa.Array) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(list_array.offsets.to_numpy()).astype(np.intp)


def values(list_array: pa.Array) -> np.ndarray:
    """Flatten a list array into a NumPy array, converting null values to NaN."""
    return list_array.flatten().to_numpy(zero_copy_only=False)


def matrix_to_numpy(matrix: pa.Array) -> np.ndarray:
    """Convert an `as_matrix` column to a 2D array with one row per field and all series concatenated."""
    return np.stack([values(field) for field in matrix.flatten()])


def to_lists(flat_values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a flat array into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), flat_values
    )


def iter_chunk_slices(
    sizes: np.ndarray, target_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Iterate over slices that group complete series into chunks of about `target_rows` rows.

    An unusually long series gets its own chunk, so that no others are padded to its length.
    """
    ends = np.cumsum(sizes)
    chunk_ids = (ends - sizes) // (ends[-1] / max(1, round(ends[-1] / target_rows)))
    is_long = sizes > CHUNK_ROWS // 8
    boundaries = (
        1
        + np.flatnonzero((chunk_ids[1:] != chunk_ids[:-1]) | is_long[1:] | is_long[:-1])
    ).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(sizes)])
