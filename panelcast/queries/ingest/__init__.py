"""Demand ingestion: CSV exports, manual uploads, feed corrections and order lines."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import cleaning, order_lines
from panelcast.schema import PANEL_COLUMNS
from panelcast.settings import DEFAULT_RUN
from panelcast.sources import exports, uploads
from panelcast.sources.folders import create_scratch_folder
from panelcast.sources.runs import create_scratch_store
from panelcast.sources.tables import Tables


def load_raw_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Read all feed rows from CSV and cast the columns. Unparseable values become null."""
    export = exports.stage_export(Tables(spark, folder)["demand_feed"])
    return cleaning.cast_demand_columns(export.feed).select("line_id", *PANEL_COLUMNS)


def read_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed rows from manual uploads that have the demand columns, and record other uploads as rejected."""
    files = Tables(spark, folder)["demand_uploads"]
    with create_scratch_store(spark, "uploads").begin(DEFAULT_RUN) as draft:
        draft.save_findings(uploads.get_rejected_uploads(files), "rejected_uploads")
    return cleaning.cast_demand_columns(uploads.parse_uploaded_rows(files)).select(
        "upload_id", *PANEL_COLUMNS
    )


def rejected_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected manual uploads with their missing columns."""
    return uploads.get_rejected_uploads(Tables(spark, folder)["demand_uploads"])


def current_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed to the latest row per market, week and box type. Rows with missing keys are quarantined."""
    typed_feed = cleaning.cast_demand_columns(Tables(spark, folder)["demand_feed"])
    with create_scratch_store(spark, "current").begin(DEFAULT_RUN) as draft:
        draft.save_findings(cleaning.get_quarantined_rows(typed_feed), "quarantine")
    return cleaning.get_latest_rows(typed_feed, count_versions=True)


def quarantined_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed rows that lack a valid week or series key, with the quarantine reason for each."""
    return cleaning.get_quarantined_rows(
        cleaning.cast_demand_columns(Tables(spark, folder)["demand_feed"])
    )


def panel_from_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order lines into weekly demand per brand and product type, zero-filling weeks without sales."""
    tables = Tables(spark, folder)
    orders = tables["orders"]
    group_columns = {"brand": "p_brand", "box_type": "p_type"}
    return order_lines.build_weekly_panel(
        orders,
        tables["lineitem"],
        tables["part"],
        group_columns,
        order_lines.get_all_weeks(orders),
    )
