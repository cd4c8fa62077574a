"""Exploratory demand analysis: trends, seasonality, correlations, distributions and event effects."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.models import causal
from panelcast.operators import (
    adjustment,
    correlations,
    distributions,
    hierarchy,
    order_lines,
)
from panelcast.plans import exploration
from panelcast.schema import PANEL_KEY, SERIES_KEY
from panelcast.settings import DEFAULT_SETTINGS, WEEKS_PER_YEAR
from panelcast.sources.exports import stage_export
from panelcast.sources.runs import create_scratch_store
from panelcast.sources.tables import Tables


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder)["demand_history"]


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exploration job on the feed staged as CSV, save the report and return key metrics per market."""
    export = stage_export(Tables(spark, folder)["demand_feed"])
    return exploration.explore(export, create_scratch_store(spark, "exploration"))


def exploration_detail_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save the feed's duplicate rows, coverage, event spans, box plots and regression lines, and return a summary."""
    export = stage_export(Tables(spark, folder)["demand_feed"])
    return exploration.explore_details(export, create_scratch_store(spark, "details"))


def series_lagged_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Screen lag features by correlating each series' orders with lagged orders and subscriber counts."""
    lags = {"weekly_subscribers": (0, 1, 2), "box_orders": (1, 2)}
    return correlations.compute_lagged_correlations(
        _history(spark, folder), SERIES_KEY, "box_orders", lags
    )


def volatility_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize orders per series and rank each market's box types from most to least volatile."""
    return distributions.rank_by_volatility(
        distributions.summarize_series(_history(spark, folder))
    )


def series_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for each series' weekly orders."""
    return distributions.compute_series_box_plots(_history(spark, folder))


def event_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for each market's orders in event and non-event weeks."""
    return distributions.compute_event_box_plots(_history(spark, folder))


def event_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the relative change in each listed series' orders in marketing weeks and in holiday weeks."""
    tables = Tables(spark, folder)
    return hierarchy.filter_listed_series(
        adjustment.uplift_table(tables["demand_history"]), tables["listed_boxes"]
    )


def causal_event_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate event uplifts with 95% intervals per listed series, controlling for seasonality, trend and subscribers."""
    tables = Tables(spark, folder)
    return causal.estimate_causal_uplift(
        tables["demand_history"], tables["listed_boxes"]
    )


def segment_box_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute product type preferences per customer segment and check whether they improve holdout forecasts."""
    inputs = (
        Tables(spark, folder)[name]
        for name in ("customer", "orders", "lineitem", "part")
    )
    return order_lines.compute_segment_preferences(*inputs, DEFAULT_SETTINGS.horizon)
