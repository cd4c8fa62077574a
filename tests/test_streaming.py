"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import pytest

from panelcast import cli
from panelcast.operators.cleaning import get_latest_rows, cast_demand_columns
from panelcast.schema import FEED_DDL
from panelcast.sources.csv_files import append_raw_csv
from panelcast.sources.exports import Export
from panelcast.sources.tables import TABLE_SCHEMAS, Tables
from panelcast.streaming import demand, monitoring, runner
from tests.awkward_tables import HEADER, monday
from tests.support import assert_matches_definition, assert_same_rows

DEFINITIONS = {
    "ingest": "stream_ingest_feed",
    "totals": "stream_weekly_totals",
    "baseline": "stream_next_baseline",
    "completion": "stream_week_completion",
    "accuracy": "stream_forecast_accuracy",
    "alerts": "stream_demand_alerts",
    "quality": "stream_feed_quality",
}


def test_file_backlog_is_processed_in_bounded_batches(spark, awkward, tmp_path):
    landing_dir = str(tmp_path / "landing")
    job = demand.FeedIngest(spark, str(tmp_path / "job"))
    append_raw_csv(Tables(spark, awkward)["demand_feed"].repartition(2), landing_dir)
    query = runner.start(job, landing_dir, "csv", batch_bytes=1)
    query.awaitTermination()
    assert len(query.recentProgress) == len(list(tmp_path.glob("landing/*/*.csv"))) == 4

    cli.main(["stream", "ingest", landing_dir, job.folder.path], spark)
    assert len(list(tmp_path.glob("job/current/commit=*"))) == 4
    assert_matches_definition(job.result(), "stream_ingest_feed", awkward)


def test_alert_baselines_persist_across_restarts_until_reloaded(
    spark, awkward, tmp_path
):
    tables = Tables(spark, awkward)
    monitoring.DemandAlerts(spark, str(tmp_path), tables["demand_history"])
    restarted_job = monitoring.DemandAlerts(
        spark, str(tmp_path), tables["demand_history"].limit(0)
    )
    alerts = runner.replay(restarted_job, tables["demand_feed"], batches=1)
    assert_matches_definition(alerts, "stream_demand_alerts", awkward)
    restarted_job.reload()
    assert restarted_job.norms.read().isEmpty()


def test_streaming_and_batch_parse_files_identically(spark, tmp_path):
    landing_dir = tmp_path / "demand_feed"
    header = f"line_id,market_id,received_at,{HEADER}".split(",")
    landing_dir.mkdir()
    for i, column_order in ((1, slice(None)), (2, slice(None, None, -1))):
        fields = f"{i},7,2020-01-07T00:00:00Z,{monday(i)},A,1O0,412.0,Inf,1,0".split(
            ","
        )
        (landing_dir / f"file [{i}].csv").write_text(
            "\n".join(",".join(row[column_order]) for row in (header, fields))
        )
    job = demand.FeedIngest(spark, str(tmp_path / "job"))
    runner.start(job, str(landing_dir), "csv").awaitTermination()

    expected = [(7, monday(i), "A", i, 100.0, 412.0, None, True, False) for i in (1, 2)]
    assert_same_rows(job.result(), expected)
    assert_same_rows(
        get_latest_rows(cast_demand_columns(Export(spark, str(tmp_path)).feed)),
        expected,
    )


def test_reloaded_forecasts_join_existing_orders_and_ignore_stale_records(
    spark, tmp_path
):
    def make_job(run):
        shares = spark.createDataFrame(
            [(1, run, monday(0), "A", 0.5)], TABLE_SCHEMAS["share_forecasts"]
        )
        totals = spark.createDataFrame(
            [(1, run, monday(0), 208.0)], TABLE_SCHEMAS["total_forecasts"]
        )
        return monitoring.ForecastAccuracy(spark, str(tmp_path), shares, totals)

    def make_batch(line_id, orders):
        row = line_id, 1, None, str(monday(0)), "A", orders, None, None, None, None
        return cast_demand_columns(spark.createDataFrame([row], FEED_DDL))

    make_job("withdrawn").apply(make_batch(2, "100"), 0)
    reloaded_job = make_job("new")
    expected = [("new", 1, 1, 4.0, 4.0, 100.0, 4.0)]
    reloaded_job.reload()
    assert_same_rows(reloaded_job.result(), expected)
    reloaded_job.apply(make_batch(1, "7"), 1)
    assert_same_rows(reloaded_job.result(), expected)
