"""Exact quantiles of groups too large for one task.

Values are pre-aggregated into counts before any shuffle, then ranked across range partitions. For a single
series, which has few weeks, Spark's `percentile` gives the same result more cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from panelcast.operators.skew import with_running_totals

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Return the frequency `n` of each non-null `value` of `column` per group."""
    non_null_rows = df.where(col(column).isNotNull())
    return non_null_rows.groupBy(*group_cols, col(column).alias("value")).agg(
        count("*").alias("n")
    )


def rank_values(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's cumulative count `n_so_far`, ordered by value, and its total count `n_total`."""
    return with_running_totals(counts, group_cols, ["value"], ["n"])


def quantile(probability: float) -> Column:
    """Aggregate `rank_values` output to the linearly interpolated value at position `probability * (n_total - 1)`."""
    position = probability * (col("n_total") - 1)

    def value_at(index: Column) -> Column:
        return F.min(when(col("n_so_far") > index, col("value")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def quartiles() -> list[Column]:
    """Return the `q1`, `q2` and `q3` aggregate expressions for `rank_values` output."""
    return [
        quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
