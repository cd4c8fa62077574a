"""Tests that large CSV tables are written with gzip compression and read back unchanged."""

import gzip
from pathlib import Path

from panelcast.plans import preparation
from panelcast.sources.exports import stage_export
from panelcast.sources.runs import RunStore
from tests.support import assert_same_rows, make_panel, series_rows

# Synthetic box types that require CSV quoting.
BOX_TYPES = [" A ", 'B,"b"', "C\nc", ""]


def make_example_panel(spark):
    return make_panel(
        spark, *(series_rows([1, None, 3], box_type) for box_type in BOX_TYPES)
    )


def assert_gzipped_with_header(folder):
    files = list(folder.rglob("part-*"))
    assert files and all(
        b"market_id," in gzip.decompress(file.read_bytes()).partition(b"\n")[0]
        for file in files
    )


def test_compressed_result_is_csv_with_header(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    panel = make_example_panel(spark)
    with store.begin("001") as attempt:
        attempt.save(panel, "panel", gzip=True)
    assert_gzipped_with_header(tmp_path)
    assert_same_rows(store.read("001", "panel"), panel)


def test_snapshots_are_compressed(spark, tmp_path):
    preparation.save_snapshot(
        make_example_panel(spark), RunStore(spark, str(tmp_path)), "001"
    )
    assert_gzipped_with_header(tmp_path)


def test_staged_export_is_compressed(spark):
    feed = (
        make_example_panel(spark)
        .where("box_type != ''")
        .selectExpr("7L AS line_id", "*")
    )
    export = stage_export(feed)
    assert_gzipped_with_header(Path(export.path))
    assert_same_rows(
        export.feed.select("line_id", "box_type"), feed.select("line_id", "box_type")
    )


def test_prepared_features_are_compressed(spark, tmp_path):
    feed = make_panel(spark, series_rows([1, 2, 3])).selectExpr("7L AS line_id", "*")
    assert (
        preparation.prepare(stage_export(feed), RunStore(spark, str(tmp_path))).count()
        == 3
    )
    assert_gzipped_with_header(tmp_path / "run-001/attempt-0001/features")
