"""Lag, rolling, calendar and event features for a panel. Together they require a single shuffle by series."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, weekofyear

from panelcast.functions.dates import yearly_fourier_term
from panelcast.functions.statistics import sum_across, mean_across, std_across
from panelcast.functions.windows import (
    unbounded_window,
    week_ordered_window,
    lagged_values,
)
from panelcast.schema import (
    FLAG_COLUMNS,
    PANEL_KEY,
    SERIES_KEY,
    SUBSCRIBER_COLUMNS,
    require_columns,
)
from panelcast.settings import DEFAULT_SETTINGS, Settings

LAGGED_COLUMNS = ["weekly_subscribers", "box_orders"]

# Maps each interaction column to (separator between box type and flag value, flag column).
INTERACTIONS = {
    "marketing_x_box": ("_MKT_", "is_marketing_week"),
    "holiday_x_box": ("_HOL_", "holiday_week"),
}


def lag_name(column: str, lag: int) -> str:
    """Return the name of a lagged column."""
    return f"{column}_lag_{lag}"


def with_lags(
    panel: DataFrame,
    columns: Sequence[str],
    lags: Sequence[int],
    key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add `<column>_lag_<n>`, the value n rows earlier in the series."""
    window = week_ordered_window(key)
    return panel.withColumns(
        {
            lag_name(column, lag): F.lag(column, lag).over(window)
            for column in columns
            for lag in lags
        }
    )


def with_rolling_stats(
    panel: DataFrame, column: str, window: int, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add `<column>_rollmean` and `<column>_rollstd`, null unless the window contains `window` non-null values.

    The window includes the current row, so using these columns to predict `column` would leak the target.
    """
    values = lagged_values(col(column), key, window)
    return panel.withColumns(
        {
            f"{column}_rollmean": mean_across(values),
            f"{column}_rollstd": std_across(values),
        }
    )


def with_event_flags(panel: DataFrame) -> DataFrame:
    """Cast the flags to 0 or 1 and add `is_event_week`, the number of events in the week."""
    int_flags = {flag: col(flag).cast("int") for flag in FLAG_COLUMNS}
    return panel.withColumns(
        {**int_flags, "is_event_week": sum_across(int_flags.values())}
    )


def with_calendar_features(panel: DataFrame) -> DataFrame:
    """Add the ISO week number and its cyclical sine/cosine encoding, which keeps December adjacent to January."""
    week_number = weekofyear("week")
    return panel.withColumns(
        {
            "weekofyear": week_number,
            "week_sin": yearly_fourier_term(week_number, math.sin),
            "week_cos": yearly_fourier_term(week_number, math.cos),
        }
    )


def with_event_interactions(panel: DataFrame) -> DataFrame:
    """Add categorical interaction features that combine box type and flag value, such as 'SOUP_MKT_1'."""
    return panel.withColumns(
        {
            name: concat(
                "box_type", lit(separator), col(flag).cast("int").cast("string")
            )
            for name, (separator, flag) in INTERACTIONS.items()
        }
    )


def with_features(panel: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add all derived columns to a panel that has one row per market, week and box type."""
    return (
        panel.transform(with_lags, LAGGED_COLUMNS, settings.lags)
        .transform(with_rolling_stats, "box_orders", settings.window)
        .transform(with_event_flags)
        .transform(with_calendar_features)
        .transform(with_event_interactions)
        .withColumn("box_orders_volatility", col("box_orders_rollstd"))
    )


def get_max_feature_lookback(settings: Settings = DEFAULT_SETTINGS) -> int:
    """Return the maximum feature lookback in rows, which is also how many later rows a given row can affect."""
    return max(*settings.lags, settings.window - 1)


def get_model_feature_names(settings: Settings = DEFAULT_SETTINGS) -> list[str]:
    """Return the feature table columns that are available as model inputs."""
    return [
        *SUBSCRIBER_COLUMNS,
        *FLAG_COLUMNS,
        *(lag_name(column, lag) for column in LAGGED_COLUMNS for lag in settings.lags),
        "box_orders_rollmean",
        "box_orders_rollstd",
        "is_event_week",
        "week_sin",
        "week_cos",
        *INTERACTIONS,
        "box_orders_volatility",
    ]


def build_training_matrix(
    df: DataFrame, feature_columns: Sequence[str], target: str = "box_orders"
) -> DataFrame:
    """Select the key, target and features of complete rows, with their count per series as `series_rows`.

    Raises an error listing any missing columns.
    """
    columns = [target, *feature_columns]
    require_columns(df.columns, columns, "the feature table")
    complete_df = df.dropna(subset=columns)
    return complete_df.select(
        *PANEL_KEY,
        *columns,
        count("*").over(unbounded_window(SERIES_KEY)).alias("series_rows"),
    )
