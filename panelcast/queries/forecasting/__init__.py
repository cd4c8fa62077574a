"""Forecasting queries: simple baselines, the two-stage boosted model, and a model pooled across all series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.models import grouped, pooled, two_stage
from panelcast.operators import baselines, order_lines
from panelcast.operators.holdout import is_test
from panelcast.plans import studies
from panelcast.schema import MARKET_KEY, MARKET_WEEK_KEY, PANEL_KEY, SERIES_KEY
from panelcast.settings import DEFAULT_RUN, DEFAULT_SETTINGS
from panelcast.sources.exports import stage_export
from panelcast.sources.folders import create_scratch_folder
from panelcast.sources.runs import create_scratch_store
from panelcast.sources.tables import Tables

# Name of the second run or version, created after new weeks arrive in the feed.
NEXT_RUN = "002"


def baseline_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and score each series' last four weeks with three-week moving average and seasonal naive baselines."""
    steps = baselines.explode_baseline_steps(
        baselines.baseline_scores(Tables(spark, folder)["demand_history"])
    )
    forecast_columns = ["step", "actual", "rolling_forecast", "seasonal_naive"]
    return steps.select(
        *PANEL_KEY,
        *forecast_columns,
        "rmse_roll",
        "mae_roll",
        "rmse_seasonal",
        "mae_seasonal"
    )


def baseline_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the baseline study on the feed staged as CSV and return the saved curves of actuals and both forecasts."""
    tables = Tables(spark, folder)
    export = stage_export(tables["demand_feed"], tables["listed_boxes"])
    return studies.run_baselines(export, create_scratch_store(spark, "baselines"))


def baseline_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best baseline per series and horizon with a rolling-origin backtest over all past weeks."""
    return baselines.backtest_baselines(Tables(spark, folder)["demand_history"])


def order_line_baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score a three-week moving average forecast on the last four weeks of order lines, per product type."""
    tables = Tables(spark, folder)
    orders, parts = tables["orders"], tables["part"]
    weeks = order_lines.get_latest_weeks(
        orders, DEFAULT_SETTINGS.window + DEFAULT_SETTINGS.horizon
    )
    panel = order_lines.build_weekly_panel(
        orders, tables["lineitem"], parts, {"box_type": "p_type"}, weeks
    )
    scores = baselines.baseline_scores(panel, season=None, key=["box_type"])
    box_types = parts.select(col("p_type").alias("box_type")).dropna().distinct()
    return box_types.join(scores, "box_type", "left").select(
        "box_type",
        col("steps")[0]["rolling_forecast"].alias("rolling_forecast"),
        "rmse_roll",
        "mae_roll",
    )


def smoothing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the holdout with exponential smoothing, using the best smoothing factor for each series."""
    return baselines.score_exponential_smoothing(
        Tables(spark, folder)["demand_history"]
    )


def _build_features(spark: SparkSession, folder: str) -> DataFrame:
    return two_stage.build_training_features(Tables(spark, folder)["demand_history"])


def _predict_totals(spark: SparkSession, folder: str) -> DataFrame:
    return two_stage.predict_totals(
        two_stage.build_total_rows(_build_features(spark, folder))
    )


def total_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict weekly totals with one boosted-tree model per market."""
    return _predict_totals(spark, folder).select(
        *MARKET_WEEK_KEY, "split", "total_orders", "total_pred"
    )


def total_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features of each market's total model by split count."""
    return grouped.rank_features(
        _predict_totals(spark, folder), MARKET_KEY, DEFAULT_SETTINGS.total_features
    )


def share_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features of each series' share model by split count."""
    tables = Tables(spark, folder)
    share_rows = two_stage.build_share_rows_from_panel(
        tables["demand_history"], tables["listed_boxes"]
    )
    return grouped.rank_features(
        two_stage.fit_shares(share_rows, with_trees=False),
        SERIES_KEY,
        DEFAULT_SETTINGS.share_features,
    )


def model_development_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the model study on the latest snapshot and return holdout accuracy before and after adjustment."""
    tables = Tables(spark, folder)
    export = stage_export(tables["demand_feed"], tables["listed_boxes"])
    return studies.run_study_on_latest_snapshot(
        export, create_scratch_store(spark, "study")
    )


def model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each market on three consecutive four-week holdouts, refitting both stages for each fold."""
    scores = two_stage.backtest(
        _build_features(spark, folder), Tables(spark, folder)["listed_boxes"]
    )
    metric_columns = ["rmse", "mae", "rmse_baseline", "mae_baseline"]
    return scores.select(
        *MARKET_KEY, "fold", "holdout_start", "n_rows", "mean_actual", *metric_columns
    )


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the two-stage, adjusted, pooled and moving-average forecasts in each market."""
    tables = Tables(spark, folder)
    return studies.compare_models(tables["demand_history"], tables["listed_boxes"])


def pooled_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every series' holdout one week ahead with a single pooled model."""
    predictions = pooled.pooled_predictions(Tables(spark, folder)["demand_history"])
    return predictions.where(is_test()).select(
        *PANEL_KEY, "box_orders", "rolling_baseline", "predicted_box_orders"
    )


def quantile_forecast_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return lower, middle and upper quantile forecasts per holdout week, and whether the band covers actual orders."""
    bands = pooled.quantile_bands(
        pooled.pooled_predictions(Tables(spark, folder)["demand_history"])
    )
    return bands.select(
        *PANEL_KEY, "box_orders", "rolling_baseline", *pooled.BAND_QUANTILES, "covered"
    )
