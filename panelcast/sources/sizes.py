"""Size estimates for deciding whether a table is small enough to broadcast."""

from pyspark.sql import DataFrame

# Per-row broadcast overhead: the row header plus its hash table entry.
_ROW_OVERHEAD_BYTES = 48


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a stored table's rows times their width are within `spark.sql.autoBroadcastJoinThreshold`.

    File sizes would mislead, since keys compress many times over. Counting Parquet rows reads only footers.
    """
    return df.count() * (
        df._jdf.schema().defaultSize() + _ROW_OVERHEAD_BYTES
    ) <= _get_broadcast_threshold(df)


def will_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will auto-broadcast `df` based on its plan statistics. Does not trigger a job."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(df)
    )


def apply_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a stored table `fits_broadcast`, else a sort-merge join, regardless of file size."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")
