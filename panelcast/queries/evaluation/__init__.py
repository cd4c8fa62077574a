"""Scoring, adjusting and monitoring the forecasts that a planning system has issued."""

from pyspark.sql import DataFrame, SparkSession
from panelcast.operators import adjustment, hierarchy, metrics, monitoring, scoring
from panelcast.schema import RUN_PANEL_KEY, RUN_SERIES_KEY
from panelcast.settings import Settings
from panelcast.sources.folders import create_scratch_folder
from panelcast.sources.runs import save_partitioned_by_run
from panelcast.sources.tables import Tables

_FORECAST_COLUMNS = [*RUN_PANEL_KEY, "box_orders", "predicted_box_orders"]


def _load_scored_forecasts(
    spark: SparkSession, folder: str, with_holdout: bool = False
) -> DataFrame:
    tables = Tables(spark, folder)
    listed_boxes = tables["listed_boxes"]
    scored = scoring.join_forecasts_with_actuals(
        tables["share_forecasts"],
        tables["total_forecasts"],
        tables["demand_history"],
        listed_boxes,
    )
    return scoring.with_run_holdout(scored, listed_boxes) if with_holdout else scored


def _with_comparison_forecasts(scored: DataFrame) -> DataFrame:
    """Add the baseline and event-adjusted forecasts for comparison with the issued forecast."""
    return adjustment.apply_learned_uplift(
        scoring.with_rolling_baseline(scored, RUN_SERIES_KEY), RUN_SERIES_KEY
    )


def score_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare box forecasts (share times total) with actual orders and a trailing three-week average."""
    scored = scoring.with_rolling_baseline(
        _load_scored_forecasts(spark, folder, with_holdout=True), RUN_SERIES_KEY
    )
    forecast_columns = [
        "issued_total",
        "issued_share",
        "predicted_box_orders",
        "rolling_baseline",
    ]
    return scoring.with_error_terms(
        scored.select(*RUN_PANEL_KEY, "split", "box_orders", *forecast_columns)
    )


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forecast and baseline accuracy per run and series, on training and holdout weeks."""
    scored = scoring.with_rolling_baseline(
        _load_scored_forecasts(spark, folder, with_holdout=True), RUN_SERIES_KEY
    )
    return metrics.compute_accuracy_by_split(scored, RUN_SERIES_KEY)


def adjust_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Scale event-week forecasts by each series' observed event uplift."""
    adjusted = scoring.with_error_terms(
        adjustment.apply_learned_uplift(
            _load_scored_forecasts(spark, folder), RUN_SERIES_KEY
        )
    )
    adjusted_columns = [
        "adjusted_prediction",
        "adjusted_abs_error",
        "adjusted_squared_error",
    ]
    return adjusted.select(
        *_FORECAST_COLUMNS, "applied_event", "uplift", *adjusted_columns
    )


def apply_uplift_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Scale event-week forecasts by the latest matching planner override."""
    adjusted = adjustment.apply_overrides(
        _load_scored_forecasts(spark, folder), Tables(spark, folder)["uplift_overrides"]
    )
    return adjusted.select(
        *_FORECAST_COLUMNS, "override_id", "uplift", "adjusted_prediction"
    )


def adjusted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute raw, baseline and event-adjusted holdout accuracy per run and series."""
    return metrics.compute_adjusted_accuracy(
        _with_comparison_forecasts(
            _load_scored_forecasts(spark, folder, with_holdout=True)
        ),
        RUN_SERIES_KEY,
    )


def adjustment_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the holdout gain from event adjustment, with uplifts learned from training weeks only."""
    scored = _load_scored_forecasts(spark, folder, with_holdout=True)
    adjusted = adjustment.apply_learned_uplift(
        scored, RUN_SERIES_KEY, Settings(uplift_from_train=True)
    )
    return metrics.compute_adjustment_gain(adjusted)


def forecast_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Build each series' actual, forecast, adjusted and baseline curves and save them partitioned by run."""
    curves = metrics.build_comparison_curves(
        _with_comparison_forecasts(
            _load_scored_forecasts(spark, folder, with_holdout=True)
        ),
        RUN_PANEL_KEY,
    )
    return save_partitioned_by_run(
        curves, create_scratch_folder(spark, "comparison").path
    )


def error_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly raw and adjusted errors per box type, aggregated across markets."""
    return metrics.compute_weekly_errors(
        adjustment.apply_learned_uplift(
            _load_scored_forecasts(spark, folder), RUN_SERIES_KEY
        ),
        ["run_name"],
    )


def stage_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each market's forecast error to the total and share stages."""
    tables = Tables(spark, folder)
    history = scoring.filter_since_first_forecast(
        tables["demand_history"], tables["total_forecasts"]
    )
    return monitoring.compute_errors_by_stage(
        _load_scored_forecasts(spark, folder), history
    )


def residual_event_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the marketing and holiday effects remaining in each series' forecast residuals, in boxes."""
    return monitoring.estimate_residual_event_effects(
        _load_scored_forecasts(spark, folder, with_holdout=True)
    )


def accuracy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each run's error and bias for dashboards: overall, by territory, by market and by box type."""
    return monitoring.compute_accuracy_by_grain(
        _load_scored_forecasts(spark, folder), Tables(spark, folder)["markets"]
    )


def rolling_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' rolling three-week error, with an alert when it exceeds 25 percent."""
    return monitoring.compute_rolling_errors(_load_scored_forecasts(spark, folder))


def residual_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect drift toward over- or under-forecasting in each market's last four weeks."""
    return monitoring.compute_error_drift(
        _load_scored_forecasts(spark, folder, with_holdout=True)
    )


def run_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each series' accuracy between consecutive runs on their overlapping weeks."""
    return monitoring.compare_runs(_load_scored_forecasts(spark, folder))


def allocate_total_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate integer counts per box type that sum exactly to each weekly total forecast, for supply planning."""
    tables = Tables(spark, folder)
    return hierarchy.allocate_boxes(
        tables["share_forecasts"], tables["total_forecasts"]
    )
