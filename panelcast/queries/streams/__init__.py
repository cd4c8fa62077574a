"""Streaming jobs, each backfilled by replaying the stored feed in three batches with a restart in between."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.folders import create_scratch_folder
from panelcast.sources.tables import Tables
from panelcast.streaming import demand, monitoring
from panelcast.streaming.runner import replay


def stream_ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert CSV exports into the current demand table as they arrive."""
    job = demand.FeedIngest(spark, create_scratch_folder(spark, "ingest").path)
    return replay(job, Tables(spark, folder)["demand_feed"], file_format="csv")


def stream_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Update each market's weekly orders and subscriber level as new rows and corrections arrive."""
    job = demand.WeeklyTotals(spark, create_scratch_folder(spark, "totals").path)
    return replay(job, Tables(spark, folder)["demand_feed"])


def stream_next_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each series' latest lags, volatility and moving-average forecast for the next week."""
    job = demand.NextBaseline(spark, create_scratch_folder(spark, "baseline").path)
    return replay(job, Tables(spark, folder)["demand_feed"])


def stream_week_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Track whether each week has all of its listed box types, and the date it became ready to forecast."""
    tables = Tables(spark, folder)
    job = monitoring.WeekCompletion(
        spark, create_scratch_folder(spark, "completion").path, tables["listed_boxes"]
    )
    return replay(job, tables["demand_feed"])


def stream_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Update accuracy metrics for issued forecasts as actual orders and corrections arrive."""
    tables = Tables(spark, folder)
    path = create_scratch_folder(spark, "accuracy").path
    job = monitoring.ForecastAccuracy(
        spark, path, tables["share_forecasts"], tables["total_forecasts"]
    )
    return replay(job, tables["demand_feed"])


def stream_demand_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on incoming order counts that are outliers relative to their series' history."""
    tables = Tables(spark, folder)
    job = monitoring.DemandAlerts(
        spark, create_scratch_folder(spark, "alerts").path, tables["demand_history"]
    )
    return replay(job, tables["demand_feed"])


def stream_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Track daily feed quality metrics: volume, duplicates, unparseable values and late-arriving rows."""
    job = monitoring.FeedQuality(spark, create_scratch_folder(spark, "health").path)
    return replay(job, Tables(spark, folder)["demand_feed"])
