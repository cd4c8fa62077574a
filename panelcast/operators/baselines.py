"""Baseline forecasts for benchmarking models: moving average, seasonal naive and exponential smoothing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    collect_list,
    count,
    element_at,
    first,
    get,
    lag,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from panelcast.functions.accuracy import ERROR_TOLERANCE, mae, rmse
from panelcast.functions.statistics import mean_across
from panelcast.functions.windows import (
    unbounded_window,
    week_ordered_window,
    is_in_last_n_rows,
    lagged_values,
)
from panelcast.schema import SERIES_KEY
from panelcast.settings import DEFAULT_SETTINGS, WEEKS_PER_YEAR, Settings

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))


def trailing_mean(key: Sequence[str], window: int, offset: int = 1) -> Column:
    """Return mean `box_orders` over the `window` rows ending `offset` rows back, or null if any value is missing."""
    return mean_across(lagged_values(col("box_orders"), key, window, offset))


def _seasonal_lag(key: Sequence[str], season: int | None) -> Column:
    return (
        lag("box_orders", season).over(week_ordered_window(key))
        if season
        else lit(None).cast("double")
    )


def _baseline_error_metrics() -> list[Column]:
    return [
        rmse("rolling_forecast").alias("rmse_roll"),
        mae("rolling_forecast").alias("mae_roll"),
        rmse("seasonal_naive").alias("rmse_seasonal"),
        mae("seasonal_naive").alias("mae_seasonal"),
    ]


def baseline_scores(
    panel: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    season: int | None = WEEKS_PER_YEAR,
    key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Score the rolling and seasonal naive baselines, holding out the last `horizon` rows of each series.

    The rolling forecast repeats the last moving average before the holdout. The seasonal forecast uses the value
    `season` rows earlier, falling back to the rolling forecast if the series is too short or `season` is None.
    Returns one row per series, with both methods' errors and a `steps` array of holdout weeks, oldest first.
    """
    has_full_season = (
        count("*").over(unbounded_window(key)) >= settings.horizon + season
        if season
        else lit(False)
    )
    holdout_df = panel.select(
        *key,
        "week",
        "box_orders",
        trailing_mean(key, settings.window).alias("trailing"),
        _seasonal_lag(key, season).alias("season_ago"),
        has_full_season.alias("is_seasonal"),
        is_in_last_n_rows(key, settings.horizon).alias("held_out"),
    ).where("held_out")

    seasonal_forecast = when(col("is_seasonal"), col("season_ago")).otherwise(
        col("rolling_forecast")
    )
    step_struct = struct(
        "week", col("box_orders").alias("actual"), "rolling_forecast", "seasonal_naive"
    )
    return (
        holdout_df.withColumn(
            "rolling_forecast", first("trailing").over(unbounded_window(key))
        )
        .withColumn("seasonal_naive", seasonal_forecast)
        .groupBy(*key)
        .agg(
            sort_array(collect_list(step_struct)).alias("steps"),
            *_baseline_error_metrics(),
        )
    )


def explode_baseline_steps(scores: DataFrame) -> DataFrame:
    """Explode the output of `baseline_scores` into one row per holdout week, with a 1-based `step`."""
    other_columns = [name for name in scores.columns if name != "steps"]
    exploded_df = scores.select(
        *other_columns, posexplode("steps").alias("position", "held_out")
    )
    return exploded_df.select(
        *other_columns, (col("position") + 1).alias("step"), "held_out.*"
    )


def baseline_curves(scores: DataFrame) -> DataFrame:
    """Build chart data from `baseline_scores`: actual orders and both forecasts with their errors, per holdout week."""
    stack_expr = """
        stack(3, 'actual', actual, double(NULL), double(NULL),
                 'rolling', rolling_forecast, rmse_roll, mae_roll,
                 'seasonal', seasonal_naive, rmse_seasonal, mae_seasonal) AS (curve, amount, rmse, mae)
    """
    return explode_baseline_steps(scores).selectExpr(
        *SERIES_KEY, "step", "week", stack_expr
    )


def backtest_baselines(
    panel: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    season: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """Run a rolling-origin backtest of both baselines, scored per series and forecast step.

    Each input row is the actual value for one forecast per step. Only cases that both methods cover are counted.
    """
    steps = range(1, settings.horizon + 1)
    forecasts = panel.select(
        *SERIES_KEY,
        "box_orders",
        _seasonal_lag(SERIES_KEY, season).alias("season_ago"),
        (row_number().over(week_ordered_window(SERIES_KEY)) > season).alias(
            "is_seasonal"
        ),
        array(
            *(trailing_mean(SERIES_KEY, settings.window, step) for step in steps)
        ).alias("by_step"),
    )
    seasonal_forecast = when(col("is_seasonal"), col("season_ago")).otherwise(
        col("rolling_forecast")
    )
    is_seasonal_better = col("mae_roll") - col("mae_seasonal") > ERROR_TOLERANCE
    return (
        forecasts.select(
            "*", posexplode("by_step").alias("position", "rolling_forecast")
        )
        .withColumn("seasonal_naive", seasonal_forecast)
        .dropna(subset=["box_orders", "rolling_forecast", "seasonal_naive"])
        .groupBy(*SERIES_KEY, (col("position") + 1).alias("step"))
        .agg(count("*").alias("n_cases"), *_baseline_error_metrics())
        .withColumn(
            "best_method", when(is_seasonal_better, "seasonal").otherwise("rolling")
        )
    )


def _fit_exponential_smoothing(values: Column, alpha: Column) -> Column:
    """Run simple exponential smoothing over an array; return `alpha`, `train_rmse` and the final level as `forecast`."""
    n_updates = size(values) - 1

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        level = state["level"] + alpha * error
        squared_error_sum = state["squares"] + error * error
        return struct(level.alias("level"), squared_error_sum.alias("squares"))

    def finish(state: Column) -> Column:
        train_rmse = sqrt(state["squares"] / n_updates)
        return struct(
            alpha.alias("alpha"),
            train_rmse.alias("train_rmse"),
            state["level"].alias("forecast"),
        )

    initial_state = struct(values[0].alias("level"), lit(0.0).alias("squares"))
    return aggregate(F.slice(values, 2, n_updates), initial_state, update_state, finish)


def score_exponential_smoothing(
    panel: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    alphas: Sequence[float] = SMOOTHING_WEIGHTS,
) -> DataFrame:
    """Score exponential smoothing on each series' holdout, using the smallest alpha that minimizes training RMSE.

    Weeks with null `box_orders` are skipped. A series needs at least `window` training rows plus its holdout.
    """
    orders_by_week = sort_array(collect_list(struct("week", "box_orders")))[
        "box_orders"
    ]
    n_train = size("orders") - settings.horizon
    series = (
        panel.where(col("box_orders").isNotNull())
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(orders_by_week.alias("orders"))
        .where(n_train >= settings.window)
    )
    trials = transform(
        lit(sorted(alphas)),
        lambda alpha: _fit_exponential_smoothing(F.slice("orders", 1, n_train), alpha),
    )
    rmse_threshold = array_min("trials.train_rmse") + ERROR_TOLERANCE
    best_trial = get(
        F.filter("trials", lambda trial: trial["train_rmse"] <= rmse_threshold), 0
    )
    holdout_errors = [
        element_at("orders", -offset) - col("best.forecast")
        for offset in range(settings.horizon, 0, -1)
    ]
    return (
        series.withColumn("trials", trials)
        .withColumn("best", best_trial)
        .select(
            *SERIES_KEY,
            n_train.cast("bigint").alias("n_train"),
            "best.*",
            sqrt(mean_across([error**2 for error in holdout_errors])).alias("rmse"),
            mean_across([F.abs(error) for error in holdout_errors]).alias("mae"),
        )
    )
