"""Estimate campaign and holiday effects on orders, controlling for seasonality, trend and subscriber count.

A simple ratio of means is confounded by anything that coincides with an event: campaigns that run in the
high season look stronger than they are. This module instead fits a log-link Poisson regression per series
on both event flags and the control variables. The estimates are then shrunk towards the market mean,
with noisier estimates shrunk more. Confounders omitted from the model can still bias the estimates.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    explode,
    expm1,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    try_divide,
    unix_date,
    weekofyear,
    when,
    zeroifnull,
)

from panelcast.functions.dates import yearly_fourier_term
from panelcast.functions.windows import unbounded_window, forward_backward_fill
from panelcast.models import batches
from panelcast.operators.adjustment import uplift_table
from panelcast.operators.hierarchy import filter_listed_series
from panelcast.operators.skew import salted_join
from panelcast.schema import (
    EVENT_FLAGS,
    FLAG_COLUMNS,
    MARKET_KEY,
    PANEL_KEY,
    SERIES_KEY,
)
from panelcast.settings import Settings
from panelcast.sources.folders import materialize

_ITERATIONS = 8
# Downweight weeks more than this many robust standard deviations from the fit, such as spikes and outages.
_OUTLIER_DISTANCE = 2.5
_MAD_TO_STD = 1.4826
_Z_95 = 1.96
# Prior between-series effect variance. Keeps a single low-variance series from dominating the market mean.
_PRIOR_EFFECT_VARIANCE = 0.1**2
# Prior residual variance of weekly orders in excess of Poisson noise, and its weight in weeks.
# Acts as a fallback for series too short to have residual degrees of freedom.
_USUAL_NOISE, _USUAL_NOISE_WEEKS = 0.15**2, 2


def _control_variables() -> dict[str, Column]:
    """Return the control variables: a linear trend, two yearly Fourier harmonics and log subscribers."""
    log_subscribers = forward_backward_fill(
        when(col("weekly_subscribers") > 0, log("weekly_subscribers")), SERIES_KEY
    )
    fourier_terms = {
        f"{trig_fn.__name__}_{harmonic}": yearly_fourier_term(
            harmonic * weekofyear("week"), trig_fn
        )
        for harmonic in (1, 2)
        for trig_fn in (math.sin, math.cos)
    }
    return {
        "years": unix_date("week") / 365.25,
        **fourier_terms,
        "log_subscribers": zeroifnull(log_subscribers),
    }


def _fit_quasi_poisson(
    y: np.ndarray, x: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a robust quasi-Poisson regression per series and return coefficients and variances, intercept first.

    Each coefficient has a standard normal prior. It is far wider than any real effect and keeps the fit
    well-defined for constant or collinear columns, which get a large variance instead.
    Dispersion is floored at the Poisson level, even for constant or sparse series.
    """
    row_mask = np.arange(sizes.max()) < sizes[:, None]
    feature_means = np.add.reduceat(x, np.cumsum(sizes) - sizes, axis=1) / sizes
    orders = np.zeros(row_mask.shape)
    design = np.zeros((*row_mask.shape, len(x) + 1))
    orders[row_mask] = y
    design[row_mask] = np.vstack(
        (np.ones(len(y)), x - np.repeat(feature_means, sizes, axis=1))
    ).T
    poisson_dispersion = sizes / orders.sum(axis=1)
    orders *= poisson_dispersion[:, None]

    n_coefficients = design.shape[2]
    coefficients = np.zeros((len(sizes), n_coefficients, 1))
    for _ in range(_ITERATIONS):
        fitted = np.exp(np.clip(design @ coefficients, -20, 20))[..., 0]
        abs_residuals = np.abs(orders - fitted) / np.sqrt(fitted)
        mad = np.sort(np.where(row_mask, abs_residuals, np.inf))[
            np.arange(len(sizes)), sizes // 2
        ]
        threshold = (
            _OUTLIER_DISTANCE
            * np.maximum(_MAD_TO_STD * mad, np.sqrt(poisson_dispersion))[:, None]
        )
        weight = row_mask * threshold / np.maximum(abs_residuals, threshold)
        sum_squares = ((weight * abs_residuals) ** 2).sum(
            axis=1
        ) + _USUAL_NOISE_WEEKS * (poisson_dispersion + _USUAL_NOISE)
        observed_dispersion = sum_squares / (
            np.maximum(sizes - n_coefficients, 0) + _USUAL_NOISE_WEEKS
        )
        dispersion = np.maximum(observed_dispersion, poisson_dispersion) + 1e-9
        weighted_design = (
            design.swapaxes(1, 2) * (weight / dispersion[:, None])[:, None]
        )
        covariance = np.linalg.inv(
            (weighted_design * fitted[:, None]) @ design + np.eye(n_coefficients)
        )
        coefficients += np.clip(
            covariance
            @ (weighted_design @ (orders - fitted)[..., None] - coefficients),
            -1,
            1,
        )
    return coefficients[..., 0], np.diagonal(covariance, axis1=1, axis2=2)


def _estimate_series_effects(df: DataFrame, controls: list[str]) -> DataFrame:
    """Estimate the log-scale `effect` on orders and its `variance` for each series and event type."""
    flag_slice = slice(1, 1 + len(FLAG_COLUMNS))

    @arrow_udf("effect array<double>, variance array<double>")
    def fit_effects(orders: pa.Array, matrix: pa.Array) -> pa.Array:
        sizes = batches.lengths(orders)
        fits = [
            _fit_quasi_poisson(
                batches.values(orders[chunk]),
                batches.matrix_to_numpy(matrix[chunk]),
                sizes[chunk],
            )
            for chunk in batches.iter_chunk_slices(sizes)
        ]
        list_sizes = np.full(len(sizes), len(FLAG_COLUMNS))
        fields = [
            batches.to_lists(np.vstack(chunks)[:, flag_slice].ravel(), list_sizes)
            for chunks in zip(*fits)
        ]
        return pa.StructArray.from_arrays(fields, ["effect", "variance"])

    orders = col("rows.box_orders")
    return (
        batches.collect_rows_by_key(df, SERIES_KEY)
        .where(array_max(orders) > 0)
        .withColumn(
            "fit",
            fit_effects(orders, batches.as_matrix("rows", [*FLAG_COLUMNS, *controls])),
        )
        .select(*SERIES_KEY, lit(list(EVENT_FLAGS)).alias("event_type"), "fit.*")
        .select(*SERIES_KEY, inline(arrays_zip("event_type", "effect", "variance")))
    )


def _shrink_to_market_mean(effects_df: DataFrame) -> DataFrame:
    """Shrink each `effect` towards its market mean and adjust its `variance`. Null effects get the market mean.

    The between-series variance in each market is estimated by the method of moments
    (DerSimonian and Kacker, 2007): the observed variance of the effects minus their sampling variance.
    """
    group_key = [*MARKET_KEY, "event_type"]
    effect = col("effect")
    variance = col("variance")
    weight = 1 / (variance + _PRIOR_EFFECT_VARIANCE)
    total_weight = F.sum(weight)
    mean = F.sum(weight * effect) / total_weight
    concentration = F.sum(weight**2) / total_weight**2
    variance_of_mean = F.sum(weight**2 * variance) / total_weight**2
    excess_variance = (
        F.sum(weight * (effect**2 - variance)) / total_weight
        - mean**2
        + variance_of_mean
    )
    between_variance = when(
        count("*") > 1,
        greatest(try_divide(excess_variance, 1 - concentration), lit(0.0)),
    ).otherwise(0.0)
    market_stats_df = (
        effects_df.where(effect.isNotNull())
        .groupBy(*group_key)
        .agg(
            mean.alias("market_effect"),
            between_variance.alias("between"),
            (variance_of_mean + between_variance * concentration).alias(
                "market_variance"
            ),
            (between_variance + _PRIOR_EFFECT_VARIANCE / count("*")).alias(
                "unseen_variance"
            ),
        )
    )
    series_weight = col("between") / (col("between") + variance)
    market_effect = col("market_effect")
    market_variance = col("market_variance")
    return salted_join(
        effects_df, market_stats_df, group_key, "left", salts=4
    ).withColumns(
        {
            "effect": coalesce(
                series_weight * effect + (1 - series_weight) * market_effect,
                market_effect,
            ),
            "variance": coalesce(
                series_weight * variance + (1 - series_weight) * market_variance,
                market_variance + col("unseen_variance"),
            ),
        }
    )


def _select_training_weeks(panel: DataFrame) -> DataFrame:
    """Select weeks with non-null orders, clipping refunds to zero and imputing null flags with the series mean."""
    weeks_df = batches.repartition_by_key(
        panel.where(col("box_orders").isNotNull()), SERIES_KEY
    )
    controls = _control_variables()
    raw_flags = {flag: col(flag).cast("double") for flag in FLAG_COLUMNS}
    imputed_flags = {
        flag: coalesce(value, avg(value).over(unbounded_window(SERIES_KEY)), lit(0.0))
        for flag, value in raw_flags.items()
    }
    imputed_df = weeks_df.withColumns(
        {"box_orders": greatest("box_orders", lit(0.0)), **imputed_flags, **controls}
    )
    return imputed_df.select(*PANEL_KEY, "box_orders", *FLAG_COLUMNS, *controls)


def estimate_causal_uplift(
    panel: DataFrame, listed_series: DataFrame | None = None
) -> DataFrame:
    """Estimate `uplift` and its 95% interval per listed series and event type, for use with `apply_uplift_table`.

    `plain_uplift` is the ratio of means and `series_uplift` is the regression estimate before pooling. If a
    series has insufficient data, `reason` records why and `uplift` falls back to the market uplift, which is null
    if no series in that market has an estimate.
    """
    join_key = [*SERIES_KEY, "event_type"]
    history_df = filter_listed_series(panel, listed_series)
    series_df = (
        (panel if listed_series is None else listed_series)
        .select(*SERIES_KEY)
        .distinct()
    )
    series_events_df = series_df.withColumn(
        "event_type", explode(lit(list(EVENT_FLAGS)))
    )
    plain_uplift_df = uplift_table(
        history_df.where(col("box_orders").isNotNull()),
        Settings(min_base_rows=0, min_event_rows=0),
    )
    fitted_df = _estimate_series_effects(
        _select_training_weeks(history_df), list(_control_variables())
    )

    reason = (
        when(col("n_event").isNull(), "no_history")
        .when(col("effect").isNull(), "no_orders")
        .when(col("n_event") == 0, "no_event_weeks")
        .when(col("n_base") == 0, "no_ordinary_weeks")
    )
    effect = when(reason.isNull(), col("effect"))
    effects_df = (
        series_events_df.join(plain_uplift_df, join_key, "left")
        .join(fitted_df, join_key, "left")
        .select(
            *join_key,
            *(zeroifnull(name).alias(name) for name in ("n_base", "n_event")),
            col("uplift").alias("plain_uplift"),
            expm1(effect).alias("series_uplift"),
            reason.alias("reason"),
            effect.alias("effect"),
            "variance",
        )
    )
    margin = _Z_95 * sqrt("variance")
    return _shrink_to_market_mean(materialize(effects_df, "effects")).select(
        *effects_df.drop("effect", "variance").columns,
        expm1("effect").alias("uplift"),
        expm1(col("effect") - margin).alias("uplift_low"),
        expm1(col("effect") + margin).alias("uplift_high"),
    )
