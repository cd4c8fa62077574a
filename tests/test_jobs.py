"""End-to-end job tests covering saved outputs, interruptions, reruns and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from panelcast import Boosting, Settings, cli
from panelcast.models import two_stage
from panelcast.plans import exploration, preparation
from panelcast.queries.catalog import QUERIES
from panelcast.sources.exports import Export, split_feed_into_batches, stage_export
from panelcast.sources.runs import RunStore
from panelcast.sources.tables import Tables
from tests.awkward_tables import HEADER, monday
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    stop,
)

FAST_SETTINGS = Settings(boosting=Boosting(trees=6, learning_rate=0.4))
BASELINE_TABLES = ["baseline_curves", "baseline_forecasts", "baseline_scores"]
RUN_TABLES = [
    "adjusted_metrics",
    "error_timeseries",
    "features",
    "forecast_comparison",
    "integrity",
    "predictions",
    "quarantine",
    "raw_metrics",
    "rejected_markets",
    "share_feature_importance",
    "total_feature_importance",
]


@pytest.fixture(scope="module")
def tables(spark, awkward):
    return Tables(spark, awkward)


@pytest.fixture(scope="module")
def export(tables):
    return stage_export(tables["demand_feed"], tables["listed_boxes"])


def test_strict_preparation_fails_on_uneven_week(spark, export, tmp_path):
    store = RunStore(spark, str(tmp_path))
    with pytest.raises(preparation.UnevenWeeksError, match="of market 2"):
        preparation.prepare(export, store, strict=True)
    assert store.tables("001") == []


@pytest.mark.parametrize(
    "name, error", [("model_development_run", "mae_model"), ("model_backtest", "mae")]
)
def test_holdout_mae_is_within_tolerance_of_baseline(spark, medium, name, error):
    scores = QUERIES[name](spark, medium).toPandas().dropna(subset="mae_baseline")
    scores = scores[scores.split == "test"] if "split" in scores else scores
    assert scores.n_rows.sum() >= 1000
    assert scores.n_rows @ scores[error] <= 1.4 * scores.n_rows @ scores.mae_baseline


def test_exploratory_report_saves_all_tables(spark, export, awkward, tmp_path):
    store = RunStore(spark, str(tmp_path))
    exploration.explore(export, store, "report")
    assert len(store.tables("report")) == 16
    assert not any(
        store.read("report", name).isEmpty() for name in store.tables("report")
    )
    assert_matches_definition(
        store.read("report", "numeric_profile"), "numeric_column_profile", awkward
    )
    assert_matches_definition(
        store.read("report", "text_profile"), "text_column_profile", awkward
    )


def test_cli_forecasts_single_market_file(spark, tmp_path, capsys):
    lines = [
        f"{monday(week)},{box_type},{80 + week % 7},{400 + week},150,0,0"
        for week in range(52)
        for box_type in "AB"
    ]
    (tmp_path / "data.csv").write_text("\n".join([HEADER, *lines]))
    (tmp_path / "settings.json").write_text(
        json.dumps({"horizon": 2, "lags": [1, 2], "boosting": {"trees": 3}})
    )
    data_path, output_path, settings_path = (
        str(tmp_path / name) for name in ("data.csv", "out", "settings.json")
    )

    cli.main(
        [
            "forecast",
            data_path,
            output_path,
            "--run",
            "trial",
            "--strict",
            "--settings",
            settings_path,
        ],
        spark,
    )
    assert_same_rows(
        RunStore(spark, output_path)
        .read("trial", "raw_metrics")
        .select("box_type", "split", "n_rows"),
        [
            (box_type, *split_count)
            for box_type in "AB"
            for split_count in (("train", 48), ("test", 2))
        ],
    )
    capsys.readouterr()
    cli.main(["show", output_path, "--run", "trial"], spark)
    assert capsys.readouterr().out.split() == RUN_TABLES
    cli.main(["show", output_path, "predictions", "--run", "trial"], spark)
    assert "adjusted_prediction" in capsys.readouterr().out


def test_cli_saves_query_result(spark, awkward, tmp_path):
    cli.main(
        ["query", "holdout_periods", awkward, "--save", str(tmp_path / "weeks")], spark
    )
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "weeks")), "holdout_periods", awkward
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in query_docs
