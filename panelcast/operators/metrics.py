"""Accuracy metrics and chart data for both internally fitted and externally issued forecasts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
)

from panelcast.functions.accuracy import ERROR_TOLERANCE, mae, mape, rmse
from panelcast.operators.holdout import is_test
from panelcast.schema import RUN_MARKET_KEY, RUN_SERIES_KEY, SERIES_KEY

# Maps each comparison chart curve to its source column.
CURVES = {
    "actual": "box_orders",
    "forecast": "predicted_box_orders",
    "adjusted": "adjusted_prediction",
    "baseline": "rolling_baseline",
}


def _error_metrics(forecast_col: str, suffix: str = "") -> list[Column]:
    return [
        rmse(forecast_col).alias(f"rmse{suffix}"),
        mae(forecast_col).alias(f"mae{suffix}"),
    ]


def compute_accuracy(forecasts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute error metrics per group for the forecast and the rolling baseline."""
    return forecasts.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        *_error_metrics("predicted_box_orders"),
        *_error_metrics("rolling_baseline", "_baseline"),
        avg("box_orders").alias("mean_actual"),
        mape("predicted_box_orders").alias("mape"),
    )


def compute_accuracy_by_split(
    forecasts: DataFrame, key_cols: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Apply `compute_accuracy` to each series' training and holdout weeks separately."""
    return compute_accuracy(forecasts, [*key_cols, "split"])


def compute_adjusted_accuracy(
    forecasts: DataFrame, key_cols: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute holdout error metrics for the raw forecast, the baseline and the event-adjusted forecast."""
    return (
        forecasts.where(is_test())
        .groupBy(*key_cols)
        .agg(
            lit("test_adjusted").alias("split"),
            count("*").alias("n_rows"),
            *_error_metrics("predicted_box_orders", "_model"),
            *_error_metrics("rolling_baseline", "_baseline"),
            *_error_metrics("adjusted_prediction", "_adjusted"),
            avg("box_orders").alias("mean_actual"),
            mape("predicted_box_orders").alias("mape_model"),
            mape("adjusted_prediction").alias("mape_adjusted"),
        )
    )


def compute_adjustment_gain(forecasts: DataFrame) -> DataFrame:
    """Count series whose holdout RMSE improves or worsens after adjustment, with pooled MAE, per run and market."""
    rmse_reduction = col("rmse_model") - col("rmse_adjusted")

    def weighted_mean(metric_col: str) -> Column:
        return (F.sum(col(metric_col) * col("n_rows")) / F.sum("n_rows")).alias(
            metric_col
        )

    return (
        forecasts.where(is_test())
        .groupBy(*RUN_SERIES_KEY)
        .agg(
            count("*").alias("n_rows"),
            *_error_metrics("predicted_box_orders", "_model"),
            *_error_metrics("adjusted_prediction", "_adjusted"),
        )
        .groupBy(*RUN_MARKET_KEY)
        .agg(
            count("*").alias("n_series"),
            count_if(rmse_reduction > ERROR_TOLERANCE).alias("n_improved"),
            count_if(rmse_reduction < -ERROR_TOLERANCE).alias("n_worsened"),
            weighted_mean("mae_model"),
            weighted_mean("mae_adjusted"),
        )
    )


def rank_methods(
    forecasts: DataFrame, group_cols: Sequence[str], methods: Mapping[str, str]
) -> DataFrame:
    """Compute each method's errors and `mae` rank per group, using only rows that all methods forecast.

    `methods` maps each method's name to its forecast column.
    """
    method_metrics = (
        struct(
            mae(column).alias("mae"),
            lit(method).alias("method"),
            rmse(column).alias("rmse"),
        )
        for method, column in methods.items()
    )
    return (
        forecasts.dropna(subset=list(methods.values()))
        .groupBy(*group_cols)
        .agg(count("*").alias("n_rows"), array(*method_metrics).alias("entries"))
        .select(
            *group_cols,
            "n_rows",
            posexplode(sort_array("entries")).alias("position", "entry"),
        )
        .withColumn("method_rank", col("position") + 1)
        .select(
            *group_cols,
            "entry.method",
            "n_rows",
            "entry.rmse",
            "entry.mae",
            "method_rank",
        )
    )


def build_comparison_curves(forecasts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Unpivot forecasts to long format for a comparison chart, with one row per forecast row and curve."""
    wide = forecasts.select(
        *key_cols,
        "holdout_start",
        *(col(column).alias(curve) for curve, column in CURVES.items()),
    )
    curves = wide.unpivot([*key_cols, "holdout_start"], list(CURVES), "curve", "amount")
    return curves.select(*key_cols, "curve", "amount", "holdout_start")


def compute_weekly_errors(
    forecasts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute MAE before and after adjustment per week and box type, pooled across markets."""
    return forecasts.groupBy(*group_cols, "week", "box_type").agg(
        count("*").alias("n_markets"),
        mae("predicted_box_orders").alias("raw_error"),
        mae("adjusted_prediction").alias("adjusted_error"),
    )
