"""Pooled regression across all markets and box types, including series too short for a per-series model.

Every term is measured in boxes: a recent average of the series, or its level times an event flag,
a subscriber change or a yearly Fourier term. One small set of coefficients therefore fits series of any
scale. Forecasts are one week ahead, and no term uses orders from the target week.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    posexplode,
    weekofyear,
    zeroifnull,
)

from panelcast.functions.dates import yearly_fourier_term
from panelcast.functions.statistics import sum_across, mean_across, relative_change
from panelcast.functions.windows import week_ordered_window
from panelcast.models.intervals import usual_noise
from panelcast.operators.features import lag_name, with_lags
from panelcast.operators.holdout import holdout_weeks, is_test, is_train, split_label
from panelcast.operators.skew import salted_join
from panelcast.schema import (
    EVENT_FLAGS,
    FLAG_COLUMNS,
    MARKET_KEY,
    PANEL_KEY,
    SERIES_KEY,
)
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.folders import materialize

LEVEL_WEEKS = 8
BAND_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# Weight of the global error quantiles, in training rows, when blended with those of a size class.
POOLED_WEIGHT = 100

_TERM_PREFIX = "term_"


def _clip(value: Column, bound: Column) -> Column:
    return greatest(least(value, bound), -bound)


def _lag_columns(column: str, lags: range) -> list[Column]:
    return [col(lag_name(column, lag)) for lag in lags]


def _regression_terms(lags: range) -> dict[str, Column]:
    """Return the predictors of a week's deviation from the rolling baseline, measured in boxes."""
    level = col("level")
    baseline = col("rolling_baseline")
    lagged_orders = _lag_columns("box_orders", lags)

    def subscriber_change(previous: Column) -> Column:
        return level * _clip(
            zeroifnull(relative_change(col("weekly_subscribers"), previous)), lit(0.5)
        )

    terms = {
        "level": level,
        "level_gap": level - baseline,
        "last_gap": lagged_orders[0] - baseline,
        "highest_gap": greatest(*lagged_orders) - baseline,
        "lowest_gap": least(*lagged_orders) - baseline,
        "recent_subscribers": subscriber_change(
            mean_across(_lag_columns("weekly_subscribers", lags))
        ),
        "level_subscribers": subscriber_change(col("subscriber_level")),
        "sin": level * yearly_fourier_term(weekofyear("week"), math.sin),
        "cos": level * yearly_fourier_term(weekofyear("week"), math.cos),
    }
    for event, flag in EVENT_FLAGS.items():
        current_flag, *lagged_flags = (
            zeroifnull(value.cast("int"))
            for value in (col(flag), *_lag_columns(flag, lags))
        )
        terms[event] = level * current_flag
        terms[f"recent_{event}"] = level * mean_across(lagged_flags)
    return terms


def _build_examples(panel: DataFrame, settings: Settings) -> DataFrame:
    """Return rows with non-null orders, flags and rolling baseline, adding `split` and the regression terms.

    Terms are divided by `noise`, the expected error at the series' level, so that large series do not dominate
    the fit.
    """
    trailing_window = week_ordered_window(SERIES_KEY).rowsBetween(-LEVEL_WEEKS, -1)
    lags = range(1, settings.window + 1)
    features_df = (
        with_lags(panel, ["box_orders", "weekly_subscribers", *FLAG_COLUMNS], lags)
        .withColumn("level", avg("box_orders").over(trailing_window))
        .withColumn("subscriber_level", avg("weekly_subscribers").over(trailing_window))
        .withColumn("rolling_baseline", mean_across(_lag_columns("box_orders", lags)))
    )
    noise = usual_noise(col("level"))
    terms = {
        _TERM_PREFIX + name: (term / noise).cast("float")
        for name, term in _regression_terms(lags).items()
    }
    valid_df = features_df.withColumns({"noise": noise, **terms}).dropna(
        subset=["box_orders", "rolling_baseline", *FLAG_COLUMNS]
    )
    holdout_starts_df = holdout_weeks(panel, MARKET_KEY, settings.horizon).select(
        *MARKET_KEY, array_min("holdout_weeks").alias("start")
    )
    split = split_label(col("week") >= col("start"))
    return salted_join(valid_df, holdout_starts_df, MARKET_KEY, "left").select(
        *PANEL_KEY,
        split.alias("split"),
        "box_orders",
        "rolling_baseline",
        "noise",
        *terms,
    )


def _fit_least_squares(
    df: DataFrame, terms: list[Column], label: Column
) -> list[float]:
    """Regress `label` on `terms` and return the coefficients. Spark aggregates the normal equations in one pass.

    A small ridge penalty keeps the system solvable and gives uninformative terms a coefficient of 0.
    """
    sums_df = (
        df.select("*", posexplode(array(*terms)).alias("equation", "factor"))
        .groupBy("equation")
        .agg(array(*(F.sum(col("factor") * value) for value in (*terms, label))))
    )
    system = np.eye(len(terms), len(terms) + 1)
    for equation, products in sums_df.collect():
        system[equation] += products
    return np.linalg.solve(system[:, :-1], system[:, -1]).tolist()


def pooled_predictions(
    panel: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the model on all training rows and add `predicted_box_orders` to every valid row.

    The label is clipped so that outliers do not distort the coefficients. If there are no training rows, the
    forecast falls back to the rolling baseline.
    """
    examples_df = materialize(_build_examples(panel, settings), "pooled-examples")
    term_names = [name for name in examples_df.columns if name.startswith(_TERM_PREFIX)]
    terms = [lit(1.0), *(col(name).cast("double") for name in term_names)]
    scaled_residual = (col("box_orders") - col("rolling_baseline")) / col("noise")
    recent_range = col(f"{_TERM_PREFIX}highest_gap") - col(f"{_TERM_PREFIX}lowest_gap")
    weights = _fit_least_squares(
        examples_df.where(is_train()), terms, _clip(scaled_residual, 4 + recent_range)
    )
    correction = col("noise") * sum_across(
        term * weight for term, weight in zip(terms, weights)
    )
    return examples_df.withColumn(
        "predicted_box_orders", col("rolling_baseline") + correction
    ).drop(*term_names)


def quantile_bands(predictions_df: DataFrame) -> DataFrame:
    """Return the test rows of `pooled_predictions` with p10, p50 and p90 forecasts and a coverage flag.

    Each forecast is the prediction plus that quantile of the training errors, computed in units of `noise` within
    the series' size class. Size classes with fewer rows are shrunk more strongly towards the global quantiles.
    """
    bucketed_df = predictions_df.withColumn("size_class", floor(2 * log2("noise")))
    scaled_error = (col("box_orders") - col("predicted_box_orders")) / col("noise")
    offsets = percentile_approx(
        scaled_error, list(BAND_QUANTILES.values()), 1000
    ).alias("offsets")
    quantiles_df = (
        bucketed_df.where(is_train())
        .rollup("size_class")
        .agg(offsets, count("*").alias("class_rows"))
    )
    quantiles_df = materialize(quantiles_df, "band-widths")
    global_row = quantiles_df.where(col("size_class").isNull()).first()

    class_weight = col("class_rows") / (col("class_rows") + POOLED_WEIGHT)
    bounds = {}
    for index, name in enumerate(BAND_QUANTILES):
        global_offset = global_row.offsets[index] if global_row else 0.0
        offset = global_offset + zeroifnull(
            class_weight * (col("offsets")[index] - global_offset)
        )
        bounds[name] = col("predicted_box_orders") + col("noise") * offset
    # Safe to broadcast: size classes are logarithmic buckets, so there are at most about 2,000 for any input.
    bands_df = bucketed_df.where(is_test()).join(
        broadcast(quantiles_df), "size_class", "left"
    )
    bands_df = bands_df.withColumns(bounds).select(*predictions_df.columns, *bounds)
    return bands_df.withColumn(
        "covered", col("box_orders").between(col("p10"), col("p90"))
    )
