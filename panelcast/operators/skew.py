"""Skew-resistant joins, running totals and row replication.

A window or a plain join sends all rows of a key to one task. Use these helpers instead when the key is a
market, a market-week or a group of duplicates, any of which can account for a large share of a table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from panelcast.schema import MARKET_WEEK_KEY
from panelcast.sources.folders import materialize
from panelcast.sources.sizes import will_auto_broadcast

_SALT_COLUMN = "_salt"
_RANGE_PARTITION_COLUMN = "_slice"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str = "box_type",
    salts: int = 16,
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup` table with one or very few rows per join key.

    Each key's rows are hashed into `salts` buckets by `spread_by`, and `lookup` is replicated once per salt.
    Salting also gives both sides a dedicated shuffle, which adaptive query execution (AQE) requires to split
    a skewed partition further. `how` must be inner, left, left_semi or left_anti.

    A lookup table that is small enough to broadcast needs no salt and must not be replicated: Spark's size
    estimate would ignore the replicas and allow a broadcast many times larger than the threshold.
    """
    if salts > 1 and will_auto_broadcast(lookup):
        return df.join(lookup, list(on), how)
    # A non-nullable salt avoids an inferred null filter on `df`, which keeps its shuffles reusable.
    salted = df.withColumn(
        _SALT_COLUMN, coalesce(pmod(F.hash(spread_by), lit(salts)), lit(0))
    )
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted.join(replicated_lookup, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def salted_join_weekly(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] = MARKET_WEEK_KEY,
    how: str = "inner",
) -> DataFrame:
    """Apply `salted_join` with a single salt, for join keys that include the week.

    The week already distributes a market over a hundred tasks or more, and a weekly table is too large to
    replicate. AQE splits any partition that is still skewed and replicates only the matching lookup partition.
    """
    return salted_join(df, lookup, on, how, spread_by="week", salts=1)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum `<col>_so_far` and a group total `<col>_total` for each of `value_cols`.

    Rows are evenly range-partitioned, so a large group can span many tasks. Sums are computed per partition,
    then combined with the group's subtotals from other partitions. The partitioned data is materialized
    because range boundaries are sampled and must be the same for both steps.
    `group_cols` must not contain nulls, and `order_cols` must not produce ties.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        _RANGE_PARTITION_COLUMN, spark_partition_id()
    )
    partitioned = materialize(partitioned, "slices")
    partition_cols = [*group_cols, _RANGE_PARTITION_COLUMN]
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing

    group_window = Window.partitionBy(*group_cols).orderBy(_RANGE_PARTITION_COLUMN)
    partition_offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *partition_cols,
            F.count("*")
            .over(group_window.rowsBetween(frame_start, frame_end))
            .alias("_slices"),
            *(
                F.sum(name)
                .over(group_window.rowsBetween(frame_start, -1))
                .alias(f"_{name}_before")
                for name in value_cols
            ),
            *(
                F.sum(name)
                .over(group_window.rowsBetween(frame_start, frame_end))
                .alias(f"_{name}_all")
                for name in value_cols
            ),
        )
        .where(col("_slices") > 1)
    )

    partition_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    sum_cols = []
    for name in value_cols:
        running_total = F.sum(name).over(
            partition_window.rowsBetween(frame_start, 0)
        ) + zeroifnull(f"_{name}_before")
        group_total = coalesce(
            f"_{name}_all",
            F.sum(name).over(partition_window.rowsBetween(frame_start, frame_end)),
        )
        sum_cols += [
            running_total.alias(f"{name}_so_far"),
            group_total.alias(f"{name}_total"),
        ]
    # The broadcast holds at most two rows per partition, as only its first and last group can cross a boundary.
    return partitioned.join(
        broadcast(partition_offsets), partition_cols, "left"
    ).select(*df.columns, *sum_cols)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, like `row_number`, without shuffling a whole group to one task."""
    numbered = with_running_totals(
        df.withColumn("_rows", lit(1)), group_cols, order_cols, ["_rows"]
    )
    return numbered.select(*df.columns, col("_rows_so_far").alias(output_col))


def replicate_rows(df: DataFrame, count_col: str, batch: int = 100_000) -> DataFrame:
    """Replicate each row by its `count_col` value, distributing large counts across tasks in batches."""
    count = col(count_col)
    batches = df.where(count > 0).withColumn(
        "_done", explode(sequence(lit(0), count - 1, lit(batch)))
    )
    replica_index = explode(sequence(lit(1), least(count - col("_done"), lit(batch))))
    return (
        batches.repartition(*batches.columns)
        .withColumn("_copy", replica_index)
        .drop(count_col, "_done", "_copy")
    )
