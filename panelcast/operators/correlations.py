"""Same-week and lagged correlations between demand and its predictors."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from panelcast.functions.statistics import correlation, fit_simple_ols, pair_count
from panelcast.functions.windows import lagged_values
from panelcast.operators.trends import SUBSCRIBER_MEANS
from panelcast.schema import MARKET_KEY

# Regressions fitted to each market's weekly trends, mapped to their (y, x) columns.
DEMAND_RELATIONS = {
    "orders_on_weekly": ("total_orders", "weekly_mean"),
    "volatility_on_fortnightly": ("orders_std_3w", "fortnightly_mean"),
}


def compute_lagged_correlations(
    df: DataFrame, key: Sequence[str], target: str, lags: Mapping[str, Iterable[int]]
) -> DataFrame:
    """Compute the correlation between `target` and each lagged predictor, per key, predictor and lag.

    `lags` maps each predictor column to its row offsets. Pairs with a null value are excluded.
    """

    def build_lag_struct(predictor: str, lag: int) -> Column:
        (value,) = lagged_values(col(predictor).cast("double"), key, 1, skip=lag)
        return struct(
            lit(predictor).alias("predictor"),
            lit(lag).alias("lag_rows"),
            value.alias("x"),
        )

    lag_structs = array(
        *(
            build_lag_struct(predictor, lag)
            for predictor, offsets in lags.items()
            for lag in offsets
        )
    )
    y, x = col(target), col("x")
    return (
        df.select(*key, target, lag_structs.alias("shifts"))
        .select(*key, target, inline("shifts"))
        .groupBy(*key, "predictor", "lag_rows")
        .agg(pair_count(y, x).alias("n_pairs"), correlation(y, x).alias("correlation"))
    )


def compute_subscriber_correlations(summary: DataFrame, max_lag: int = 2) -> DataFrame:
    """Correlate each market's total orders with its subscriber counts at lags of 0 to `max_lag` weeks."""
    renamed_df = summary.withColumnsRenamed(
        {
            mean_column: count_column
            for count_column, mean_column in SUBSCRIBER_MEANS.items()
        }
    )
    return compute_lagged_correlations(
        renamed_df,
        MARKET_KEY,
        "total_orders",
        dict.fromkeys(SUBSCRIBER_MEANS, range(max_lag + 1)),
    )


def fit_regression_lines(
    df: DataFrame,
    key: Sequence[str] = MARKET_KEY,
    relations: Mapping[str, tuple[str, str]] = DEMAND_RELATIONS,
) -> DataFrame:
    """Fit a least-squares line and compute the correlation for each key and named (y, x) column pair."""
    points = array(
        *(
            struct(lit(name).alias("relation"), col(y).alias("y"), col(x).alias("x"))
            for name, (y, x) in relations.items()
        )
    )
    y, x = col("y"), col("x")
    slope, intercept = fit_simple_ols(y, x)
    return (
        df.select(*key, inline(points))
        .groupBy(*key, "relation")
        .agg(
            pair_count(y, x).alias("n_pairs"),
            slope.alias("slope"),
            intercept.alias("intercept"),
            correlation(y, x).alias("correlation"),
        )
    )
