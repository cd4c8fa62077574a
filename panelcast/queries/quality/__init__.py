"""Data quality queries: completeness, consistency and stability of the feed and the history."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import cleaning, distributions, profiling
from panelcast.plans.exploration import TEXT_COLUMNS
from panelcast.schema import COUNT_COLUMNS, PANEL_KEY
from panelcast.sources.folders import materialize
from panelcast.sources.tables import Tables


def _load_typed_feed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cast_demand_columns(Tables(spark, folder)["demand_feed"])


def impute_missing_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest rows that lack a fortnightly subscriber count, with the weekly median imputed for each."""
    latest_rows = cleaning.get_latest_rows(_load_typed_feed(spark, folder)).select(
        *PANEL_KEY, "line_id", "fortnightly_subscribers"
    )
    imputations = cleaning.compute_median_imputations(
        materialize(latest_rows, "current")
    )
    return imputations.select(*PANEL_KEY, "line_id", "n_donors", "imputed_value")


def numeric_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the feed's numeric columns: counts, mean, dispersion, min, max and exact quartiles."""
    return profiling.numeric_profile(_load_typed_feed(spark, folder), COUNT_COLUMNS)


def text_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw feed's text and flag columns: counts, distinct values and the most frequent value."""
    return profiling.text_profile(Tables(spark, folder)["demand_feed"], TEXT_COLUMNS)


def temporal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each market's date range, week and box type counts, and how evenly rows are distributed across weeks."""
    return profiling.compute_coverage(Tables(spark, folder)["demand_history"])


def input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each market's orders and subscriber counts between the history and the feed."""
    latest_rows = cleaning.get_latest_rows(_load_typed_feed(spark, folder))
    return distributions.compute_sample_drift(
        Tables(spark, folder)["demand_history"], latest_rows
    )


def approx_order_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly order quantiles per territory, including the tails, within a rank error of 0.001."""
    tables = Tables(spark, folder)
    return profiling.estimate_territory_quantiles(
        tables["demand_history"], tables["markets"]
    )


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly distinct counts of markets, box types and series, plus the cumulative distinct series count."""
    return profiling.estimate_weekly_cardinality(_load_typed_feed(spark, folder))
