"""Tests for scoring and monitoring issued forecasts, with hand-computed expected values."""

import pytest

from panelcast.operators import adjustment, monitoring, scoring
from panelcast.sources.tables import TABLE_SCHEMAS
from tests.awkward_tables import monday
from tests.support import assert_same_rows, column, make_panel, series_rows


def make_scored_forecasts(spark, history, runs):
    """Build scored forecasts for series A with a 50% share. `runs` maps each run to its weekly total forecasts."""
    totals = [
        (1, run, monday(week), float(total))
        for run, weeks in runs.items()
        for week, total in weeks.items()
    ]
    listed_boxes = spark.createDataFrame([(1, "A")], TABLE_SCHEMAS["listed_boxes"])
    scored_df = scoring.join_forecasts_with_actuals(
        spark.createDataFrame(
            [(*row[:3], "A", 0.5) for row in totals * 2],
            TABLE_SCHEMAS["share_forecasts"],
        ),
        spark.createDataFrame(totals, TABLE_SCHEMAS["total_forecasts"]),
        history,
        listed_boxes,
    )
    return scoring.with_run_holdout(scored_df, listed_boxes)


def test_exact_total_forecast_attributes_all_error_to_shares(spark):
    history = make_panel(
        spark, series_rows([30, 60]), series_rows([70, 40], "unlisted")
    )
    errors = monitoring.compute_errors_by_stage(
        make_scored_forecasts(spark, history, {"001": {0: 100, 1: 100}}), history
    )
    assert_same_rows(errors, [("001", 1, 2, 15.0, 0.0, 15.0)])


def test_run_is_compared_only_with_previous_run(spark):
    runs = {"001": {0: 20, 1: 22}, "002": {1: 24, 2: 30}, "010": {0: 99, 2: 22}}
    changes = monitoring.compare_runs(
        make_scored_forecasts(spark, make_panel(spark, series_rows([10] * 3)), runs)
    )
    assert_same_rows(
        changes.drop("market_id", "box_type"),
        [
            ("002", "001", 1, 2.0, 1.0, 100.0, True),
            ("010", "002", 1, 1.0, 5.0, -80.0, False),
        ],
    )


def test_residual_effects_separate_overlapping_events(spark):
    history = make_panel(
        spark,
        series_rows([11, 16, 13, 16, 0, 0, 0, 0], marketing=(1, 2, 3), holidays=(2,)),
    )
    effects = monitoring.estimate_residual_event_effects(
        make_scored_forecasts(spark, history, {"001": dict.fromkeys(range(8), 20)})
    )
    assert effects.first()[-4:] == pytest.approx((4, 1, 5, -3))


@pytest.mark.parametrize("shift, drifted", [(0, False), (5, True)])
def test_recent_level_shift_is_flagged_as_drift(spark, shift, drifted):
    history = make_panel(spark, series_rows([9, 11] * 5 + [9 + shift, 11 + shift] * 2))
    drift = monitoring.compute_error_drift(
        make_scored_forecasts(spark, history, {"001": dict.fromkeys(range(14), 20)})
    ).first()
    assert (drift.train_bias, drift.test_bias, drift.drifted) == (0, -shift, drifted)


def test_latest_matching_override_applies_and_null_clears_uplift(spark):
    history = make_panel(spark, series_rows([1] * 4, marketing=(1, 3), holidays=(2, 3)))
    entries = [
        ("holiday", -0.5),
        ("marketing", 0.5),
        ("marketing", None),
        ("Holiday", 9.0),
    ]
    overrides = [
        (override_id, 1, "A", *entry, None) for override_id, entry in enumerate(entries)
    ]
    adjusted_df = adjustment.apply_overrides(
        make_scored_forecasts(spark, history, {"001": dict.fromkeys(range(4), 20)}),
        spark.createDataFrame(overrides, TABLE_SCHEMAS["uplift_overrides"]),
    )
    assert column(adjusted_df, "adjusted_prediction") == [10, 10, 5, 10]
