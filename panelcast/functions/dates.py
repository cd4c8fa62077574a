"""Date arithmetic that is independent of the session time zone."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    expr,
    floor,
    get,
    trunc,
    unix_seconds,
)

from panelcast.settings import WEEKS_PER_YEAR

DAYS_PER_WEEK = 7
_SECONDS_PER_DAY = 86_400


def truncate_to_week(date: Column) -> Column:
    """Return the Monday on or before a date or timezone-naive timestamp."""
    return trunc(date.cast("date"), "week")


def add_weeks(date: Column, weeks: Column | int) -> Column:
    """Add a whole number of weeks to a date. `weeks` may be negative."""
    return date_add(date, weeks * DAYS_PER_WEEK)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def yearly_fourier_term(
    week_number: Column, trig_fn: Callable[[float], float]
) -> Column:
    """Return the sine or cosine term of a week number with a 52-week period; week 53 wraps to week 1.

    The 52 values are precomputed and looked up per row. They are rounded so that symmetric weeks are
    exactly equal, which prevents tree models from splitting on floating-point noise.
    """
    angles = (math.tau * week / WEEKS_PER_YEAR for week in range(WEEKS_PER_YEAR))
    literals = ", ".join(f"{round(trig_fn(angle), 13) + 0.0}D" for angle in angles)
    return get(expr(f"array({literals})"), week_number % WEEKS_PER_YEAR)
