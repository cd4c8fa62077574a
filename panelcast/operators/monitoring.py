"""Production monitoring for issued forecasts: error attribution and drift detection.

Every function takes the output of `scoring.join_forecasts_with_actuals`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from panelcast.functions.accuracy import ERROR_TOLERANCE, error, mae
from panelcast.functions.statistics import (
    mean_across,
    fit_two_predictor_ols,
    relative_change,
    varies,
)
from panelcast.functions.windows import lagged_values
from panelcast.operators.hierarchy import (
    compute_market_totals,
    with_shares,
    with_territory,
)
from panelcast.operators.holdout import is_test, is_train
from panelcast.operators.skew import salted_join
from panelcast.schema import (
    EVENT_FLAGS,
    FLAG_COLUMNS,
    MARKET_KEY,
    RUN_MARKET_KEY,
    RUN_PANEL_KEY,
    RUN_SERIES_KEY,
    RUN_MARKET_WEEK_KEY,
    SERIES_KEY,
)
from panelcast.settings import DEFAULT_SETTINGS, Settings

MAPE_ALERT_THRESHOLD = 25.0
DRIFT_SCORE_THRESHOLD = 3.0


def compute_errors_by_stage(scored: DataFrame, history: DataFrame) -> DataFrame:
    """Compute overall and per-stage MAE per run and market, isolating each stage by using actuals for the other."""
    return (
        with_shares(scored, compute_market_totals(history))
        .where(col("total_orders") != 0)
        .withColumn("with_true_share", col("issued_total") * col("box_share"))
        .withColumn("with_true_total", col("issued_share") * col("total_orders"))
        .groupBy(*RUN_MARKET_KEY)
        .agg(
            count("*").alias("n_rows"),
            mae("predicted_box_orders").alias("mae_combined"),
            mae("with_true_share").alias("mae_total_stage"),
            mae("with_true_total").alias("mae_share_stage"),
        )
    )


def estimate_residual_event_effects(scored: DataFrame) -> DataFrame:
    """Regress each series' training residuals on both event flags to estimate the remaining effects, in boxes.

    The effects are null unless at least three of the four flag combinations occur. Requires the `split` column.
    """
    marketing, holiday = (col(flag).cast("double") for flag in FLAG_COLUMNS)
    fit = fit_two_predictor_ols(-error("predicted_box_orders"), marketing, holiday)
    return (
        scored.where(is_train())
        .dropna(subset=FLAG_COLUMNS)
        .groupBy(*RUN_SERIES_KEY)
        .agg(count("*").alias("n_rows"), fit.alias("fit"))
        .select(*RUN_SERIES_KEY, "n_rows", "fit.*")
        .withColumnsRenamed(
            {slope: f"{event}_effect" for slope, event in zip("ab", EVENT_FLAGS)}
        )
    )


def compute_accuracy_by_grain(scored: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute each run's error and bias overall, by territory, by market and by box type.

    Rows are pre-aggregated per series, so the four grains roll up from a much smaller table.
    """
    forecast_error = error("predicted_box_orders")
    measures = {
        "n_rows": lit(1),
        "orders": col("box_orders"),
        "net": forecast_error,
        "size": F.abs(forecast_error),
        "square": forecast_error**2,
    }
    series_totals = scored.groupBy(*RUN_SERIES_KEY).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    totals_with_grains = with_territory(series_totals, markets).withColumns(
        {"all": lit("all"), "market": col("market_id").cast("string")}
    )
    row_count = F.sum("n_rows")
    return (
        totals_with_grains.unpivot(
            ["run_name", *measures],
            ["all", "territory", "market", "box_type"],
            "grain",
            "member",
        )
        .groupBy("run_name", "grain", "member")
        .agg(
            row_count.alias("n_rows"),
            F.sum("orders").alias("actual_orders"),
            sqrt(F.sum("square") / row_count).alias("rmse"),
            (F.sum("size") / row_count).alias("mae"),
            (F.sum("net") / row_count).alias("bias"),
            try_divide(100 * F.sum("size"), F.sum("orders")).alias("mape"),
        )
    )


def compute_rolling_errors(
    scored: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    mape_threshold: float = MAPE_ALERT_THRESHOLD,
) -> DataFrame:
    """Compute each series' rolling errors over `window` scored weeks, setting `alert` above `mape_threshold` percent."""
    windowed = scored.withColumn("miss", error("predicted_box_orders")).select(
        *RUN_PANEL_KEY,
        array(*lagged_values(col("miss"), RUN_SERIES_KEY, settings.window)).alias(
            "misses"
        ),
        mean_across(
            lagged_values(col("box_orders"), RUN_SERIES_KEY, settings.window)
        ).alias("mean_orders"),
    )
    errors = [col("misses")[offset] for offset in reversed(range(settings.window))]
    rolling_mae = mean_across([F.abs(err) for err in errors])
    rolling_mape = try_divide(100 * rolling_mae, "mean_orders")
    return windowed.select(
        *RUN_PANEL_KEY,
        sqrt(mean_across([err**2 for err in errors])).alias("rolling_rmse"),
        rolling_mae.alias("rolling_mae"),
        mean_across(errors).alias("rolling_bias"),
        rolling_mape.alias("rolling_mape"),
        coalesce(rolling_mape > mape_threshold, lit(False)).alias("alert"),
    )


def compute_error_drift(
    scored: DataFrame, threshold: float = DRIFT_SCORE_THRESHOLD
) -> DataFrame:
    """Measure the shift in mean weekly error from the training weeks to the holdout, per run and market.

    A market's box types share a weekly total, so their errors are correlated and each week is one observation.
    `drift_score` is the shift in standard errors, based on the training variance. Requires the `split` column.
    """
    weekly_errors = scored.groupBy(*RUN_MARKET_WEEK_KEY, "split").agg(
        F.sum(error("predicted_box_orders")).alias("miss")
    )
    train_error, test_error = (
        when(in_split, col("miss")) for in_split in (is_train(), is_test())
    )
    std_error_factor = sqrt(
        try_divide(count("*"), count(train_error) * count(test_error))
    )
    drift_score = try_divide(
        avg(test_error) - avg(train_error), stddev_samp(train_error) * std_error_factor
    )
    return (
        weekly_errors.groupBy(*RUN_MARKET_KEY)
        .agg(
            count(train_error).alias("train_weeks"),
            count(test_error).alias("test_weeks"),
            avg(train_error).alias("train_bias"),
            avg(test_error).alias("test_bias"),
            when(varies(train_error), drift_score).alias("drift_score"),
        )
        .withColumn("drifted", coalesce(F.abs("drift_score") > threshold, lit(False)))
    )


def compare_runs(scored: DataFrame) -> DataFrame:
    """Compare each series' MAE between a run and its market's previous run, over the weeks that both cover."""
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("run_name")
    consecutive_runs = (
        scored.select(*RUN_MARKET_KEY)
        .distinct()
        .withColumn("previous_run", lag("run_name").over(market_window))
    )

    # Pair each forecast with the previous one for that week; the semi join below drops non-consecutive runs.
    series_week_window = Window.partitionBy(*SERIES_KEY, "week").orderBy("run_name")
    paired_errors = (
        scored.withColumns(
            {
                "previous_run": lag("run_name").over(series_week_window),
                "previous_forecast": lag("predicted_box_orders").over(
                    series_week_window
                ),
            }
        )
        .groupBy(*RUN_SERIES_KEY, "previous_run")
        .agg(
            count("*").alias("n_weeks"),
            mae("predicted_box_orders").alias("mae"),
            mae("previous_forecast").alias("mae_previous"),
        )
    )
    current_mae = col("mae")
    previous_mae = col("mae_previous")
    return salted_join(
        paired_errors, consecutive_runs, [*RUN_MARKET_KEY, "previous_run"], "left_semi"
    ).select(
        *paired_errors.columns,
        (100 * relative_change(current_mae, previous_mae)).alias("change_pct"),
        (current_mae - previous_mae > ERROR_TOLERANCE).alias("regressed"),
    )
