"""Split weeks into a `train` set and a trailing `test` holdout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, when

from panelcast.functions.windows import is_in_last_n_rows

TRAIN = "train"
TEST = "test"


def is_train() -> Column:
    """Return whether the row's `split` is the training set."""
    return col("split") == TRAIN


def is_test() -> Column:
    """Return whether the row's `split` is the holdout set."""
    return col("split") == TEST


def split_label(is_holdout: Column) -> Column:
    """Return 'test' where `is_holdout` is true, otherwise 'train'."""
    return when(is_holdout, TEST).otherwise(TRAIN)


def tail_split(key_cols: Sequence[str], horizon: int) -> Column:
    """Label the last `horizon` rows per key (a series or a market) as 'test' and the rest as 'train'."""
    return split_label(is_in_last_n_rows(key_cols, horizon))


def holdout_weeks(df: DataFrame, group_cols: Sequence[str], horizon: int) -> DataFrame:
    """Return each group's last `horizon` distinct weeks as `holdout_weeks`, in descending order.

    Partial aggregation reduces each task's rows to a set of weeks, so this scales to groups of any size.
    """
    weeks_desc = sort_array(collect_set("week"), asc=False)
    return df.groupBy(*group_cols).agg(
        F.slice(weeks_desc, 1, horizon).alias("holdout_weeks")
    )
