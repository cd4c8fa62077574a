"""Forecast error metrics against `box_orders`. Aggregates skip rows with a null forecast or actual."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide

# Error metrics that differ by less than this are treated as tied.
ERROR_TOLERANCE = 1e-9


def error(forecast_col: str) -> Column:
    """Return the forecast minus actual orders."""
    return col(forecast_col) - col("box_orders")


def error_terms(forecast_col: str, prefix: str = "") -> dict[str, Column]:
    """Return the `abs_error` and `squared_error` columns, with `prefix` prepended to their names."""
    return {
        f"{prefix}abs_error": F.abs(error(forecast_col)),
        f"{prefix}squared_error": error(forecast_col) ** 2,
    }


def rmse(forecast_col: str) -> Column:
    """Aggregate: root mean squared error."""
    return sqrt(avg(error(forecast_col) ** 2))


def mae(forecast_col: str) -> Column:
    """Aggregate: mean absolute error."""
    return avg(F.abs(error(forecast_col)))


def mape(forecast_col: str) -> Column:
    """Aggregate: mean absolute error as a percentage of mean orders.

    Unlike a mean of weekly percentage errors, this remains defined when individual weeks have zero orders.
    """
    return try_divide(100 * mae(forecast_col), avg("box_orders"))
