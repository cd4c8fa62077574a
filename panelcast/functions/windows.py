"""Window expressions over weekly data, partitioned by series or market.

Offsets are row-based, not date-based. All windows use the same ascending order, so any number of them
requires only one shuffle and sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import coalesce, first, lag, last, lead


def week_ordered_window(key_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `key_cols` and ordered by week. Together they must uniquely identify a row."""
    return Window.partitionBy(*key_cols).orderBy("week")


def unbounded_window(key_cols: Sequence[str]) -> WindowSpec:
    """Return a window spanning the entire partition."""
    return week_ordered_window(key_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def expanding_window(key_cols: Sequence[str]) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    return week_ordered_window(key_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def lagged_values(
    col: Column, key_cols: Sequence[str], num_lags: int, skip: int = 0
) -> list[Column]:
    """Return `num_lags` consecutive lags of `col`, most recent first, starting at lag `skip` (0 is the current row)."""
    window = week_ordered_window(key_cols)
    return [
        lag(col, offset).over(window) if offset else col
        for offset in range(skip, skip + num_lags)
    ]


def forward_fill(col: Column, key_cols: Sequence[str]) -> Column:
    """Fill nulls with the last preceding non-null value."""
    return last(col, ignorenulls=True).over(expanding_window(key_cols))


def forward_backward_fill(col: Column, key_cols: Sequence[str]) -> Column:
    """Forward-fill nulls, then backward-fill leading nulls with the first non-null value."""
    return coalesce(
        forward_fill(col, key_cols),
        first(col, ignorenulls=True).over(unbounded_window(key_cols)),
    )


def is_in_last_n_rows(key_cols: Sequence[str], n: int) -> Column:
    """Return whether the row is among the last `n` rows of its partition."""
    return lead("week", n).over(week_ordered_window(key_cols)).isNull()
