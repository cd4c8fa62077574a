"""Score forecasts issued by a planning system against actual orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    inline,
    map_from_entries,
    struct,
)

from panelcast.functions.accuracy import error_terms
from panelcast.operators.baselines import trailing_mean
from panelcast.operators.hierarchy import filter_listed_series
from panelcast.operators.holdout import holdout_weeks, split_label
from panelcast.operators.skew import salted_join, salted_join_weekly
from panelcast.schema import (
    FLAG_COLUMNS,
    MARKET_KEY,
    RUN_MARKET_KEY,
    RUN_MARKET_WEEK_KEY,
    SERIES_KEY,
)
from panelcast.settings import DEFAULT_SETTINGS, Settings

# Maps each forecast column to the prefix of its error columns.
ERROR_COLUMN_PREFIXES = {
    "predicted_box_orders": "",
    "rolling_baseline": "baseline_",
    "adjusted_prediction": "adjusted_",
}


def _join_total_forecasts(shares: DataFrame, totals: DataFrame) -> DataFrame:
    non_null_shares = shares.where(col("issued_share").isNotNull())
    joined = salted_join_weekly(
        non_null_shares,
        totals.where(col("issued_total").isNotNull()),
        RUN_MARKET_WEEK_KEY,
    )
    return joined.withColumn(
        "predicted_box_orders", col("issued_share") * col("issued_total")
    )


def compute_box_forecasts(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """Deduplicate shares and compute `predicted_box_orders` as share times total wherever both were issued."""
    return _join_total_forecasts(shares.distinct(), totals)


def filter_since_first_forecast(history: DataFrame, totals: DataFrame) -> DataFrame:
    """Filter history to the first forecast week onward. Predicate pushdown avoids scanning earlier years."""
    return history.where(col("week") >= totals.select(F.min("week")).scalar())


def join_forecasts_with_actuals(
    shares: DataFrame, totals: DataFrame, history: DataFrame, listed_series: DataFrame
) -> DataFrame:
    """Join the box forecasts of listed series with their non-null actual orders and weekly event flags.

    Shares are joined with totals, then grouped by series, deduplicated and matched to actuals by week. The
    result is partitioned by series, as all downstream windows require.
    """
    # Collecting rows into arrays prevents consumer-specific pruning, so all consumers reuse the same shuffles.
    box_forecasts = _join_total_forecasts(shares, totals)
    forecast_struct = struct(
        *(name for name in box_forecasts.columns if name not in SERIES_KEY)
    )
    forecasts = box_forecasts.groupBy(*SERIES_KEY).agg(
        collect_set(forecast_struct).alias("forecasts")
    )

    non_null_history = filter_since_first_forecast(history, totals).where(
        col("box_orders").isNotNull()
    )
    actuals_by_week = map_from_entries(
        collect_list(struct("week", struct("box_orders", *FLAG_COLUMNS)))
    )
    actuals = (
        non_null_history.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(actuals_by_week.alias("actuals"))
    )

    # Force a sort-merge join: the history compresses so well that Spark could otherwise broadcast millions of rows.
    series = filter_listed_series(
        forecasts.join(actuals.hint("merge"), SERIES_KEY), listed_series
    )
    exploded = series.select(*SERIES_KEY, "actuals", inline("forecasts"))
    exploded = exploded.withColumn("actual", col("actuals")[col("week")])
    return exploded.where(col("actual").isNotNull()).select(
        *exploded.drop("actuals", "actual").columns, "actual.*"
    )


def with_run_holdout(
    scored: DataFrame, listed_series: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `holdout_start` and `split`, holding out the last `horizon` scored weeks of each run and market.

    Each market's start dates are expanded to its listed series and joined on the series key, which avoids
    reshuffling the scored rows.
    """
    start_entry = struct("run_name", array_min("holdout_weeks"))
    holdout_starts = (
        holdout_weeks(scored, RUN_MARKET_KEY, settings.horizon)
        .groupBy(*MARKET_KEY)
        .agg(map_from_entries(collect_list(start_entry)).alias("starts"))
    )
    return (
        scored.join(
            salted_join(listed_series, holdout_starts, MARKET_KEY).dropDuplicates(
                SERIES_KEY
            ),
            SERIES_KEY,
            "left",
        )
        .withColumn("holdout_start", col("starts")[col("run_name")])
        .withColumn("split", split_label(col("week") >= col("holdout_start")))
        .drop("starts")
    )


def with_rolling_baseline(
    forecasts: DataFrame, key_cols: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `rolling_baseline`: the mean orders of the series' previous `window` forecast rows."""
    return forecasts.withColumn(
        "rolling_baseline", trailing_mean(key_cols, settings.window)
    )


def with_error_terms(forecasts: DataFrame) -> DataFrame:
    """Add absolute and squared error columns for each forecast column present."""
    error_cols = {}
    for forecast_col, prefix in ERROR_COLUMN_PREFIXES.items():
        if forecast_col in forecasts.columns:
            error_cols.update(error_terms(forecast_col, prefix))
    return forecasts.withColumns(error_cols)
