"""Feature engineering queries that build, save and refresh series-level and market-week model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from panelcast.operators import hierarchy, holdout
from panelcast.operators.features import (
    get_model_feature_names,
    build_training_matrix,
    with_features,
)
from panelcast.plans import preparation
from panelcast.schema import MARKET_KEY, PANEL_KEY, SERIES_KEY
from panelcast.settings import DEFAULT_SETTINGS
from panelcast.sources import series_table
from panelcast.sources.exports import stage_export
from panelcast.sources.folders import create_scratch_folder
from panelcast.sources.runs import create_scratch_store
from panelcast.sources.tables import Tables


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add lag, rolling, calendar and event features to the demand history."""
    return with_features(Tables(spark, folder)["demand_history"])


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the preparation job: read the feed as CSV, clean and validate it, and save it with its features."""
    tables = Tables(spark, folder)
    export = stage_export(tables["demand_feed"], tables["listed_boxes"])
    return preparation.prepare(export, create_scratch_store(spark, "prepared"))


def latest_feature_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new store's latest snapshot before and after saving the history as run 002, and union the results.

    The store is empty on the first load, so the feed is prepared as run 001. Rows are tagged with their run name.
    """
    tables = Tables(spark, folder)
    export = stage_export(tables["demand_feed"], tables["listed_boxes"])
    store = create_scratch_store(spark, "snapshots")

    def load_tagged_snapshot() -> DataFrame:
        run_name, features = preparation.load_latest_snapshot(store, export)
        return features.select(lit(run_name).alias("run_name"), "*")

    initial_snapshot = load_tagged_snapshot()
    preparation.save_snapshot(demand_features(spark, folder), store, "002")
    return initial_snapshot.unionByName(load_tagged_snapshot())


def model_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete training rows, saved so that each series can be loaded individually."""
    path = create_scratch_folder(spark, "matrix").path
    series_table.save_by_series(
        build_training_matrix(
            demand_features(spark, folder), get_model_feature_names()
        ),
        path,
    )
    return series_table.load_series(spark, path)


def weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build the total model's input: weekly orders per market with imputed features and the train/test split."""
    return hierarchy.build_total_model_input(demand_features(spark, folder))


def box_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each row's share of its market's weekly total, with market-level and series-level holdout splits."""
    orders = Tables(spark, folder)["demand_history"].select(*PANEL_KEY, "box_orders")
    shares = hierarchy.with_shares(orders, hierarchy.compute_totals_with_split(orders))
    series_split = holdout.tail_split(SERIES_KEY, DEFAULT_SETTINGS.horizon).alias(
        "series_split"
    )
    return shares.select(
        *orders.columns, "total_orders", "box_share", "split", series_split
    )


def holdout_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weeks held out from training for each market."""
    weeks = holdout.holdout_weeks(
        Tables(spark, folder)["demand_history"], MARKET_KEY, DEFAULT_SETTINGS.horizon
    )
    return weeks.select(*MARKET_KEY, explode("holdout_weeks").alias("week"))
