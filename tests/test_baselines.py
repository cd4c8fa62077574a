"""Tests for baseline forecasts and exponential smoothing, using hand-computed values."""

import numpy as np
import pytest

from panelcast.operators import baselines
from tests.support import column, make_panel, series_rows


def get_baseline_scores(spark, orders, **options):
    return baselines.baseline_scores(
        make_panel(spark, series_rows(orders)), **options
    ).first()


def test_rolling_and_seasonal_naive_baselines_on_sixty_weeks(spark):
    scores = get_baseline_scores(spark, [80 + 2 * week % 5 for week in range(60)])
    assert [step.actual for step in scores.steps] == [82, 84, 81, 83]
    assert [step.rolling_forecast for step in scores.steps] == pytest.approx(
        [81 + 1 / 3] * 4
    )
    assert [step.seasonal_naive for step in scores.steps] == [83, 80, 82, 84]
    assert scores[-4:] == pytest.approx((1.6159, 1.3333, 2.1794, 1.75), abs=1e-4)


@pytest.mark.parametrize(
    "weeks, season, expected",
    [(55, 52, [49] * 4), (56, 52, [0, 1, 2, 3]), (56, None, [50] * 4)],
)
def test_seasonal_forecast_requires_a_year_of_history_for_every_step(
    spark, weeks, season, expected
):
    assert [
        step.seasonal_naive
        for step in get_baseline_scores(spark, range(weeks), season=season).steps
    ] == expected


def test_short_series_returns_null_forecasts_without_error(spark):
    scores = get_baseline_scores(spark, range(6))
    assert [step.rolling_forecast for step in scores.steps] == [None] * 4
    assert scores.rmse_roll is None


def test_smoothing_selects_high_alpha_for_trend_and_lowest_alpha_on_ties(spark):
    series = {"rising": range(20), "flat": [5] * 7, "short": [5] * 6}
    panel = make_panel(
        spark, *(series_rows(orders, box_type) for box_type, orders in series.items())
    )
    assert dict(
        baselines.score_exponential_smoothing(panel)
        .select("box_type", "alpha")
        .collect()
    ) == {"rising": 0.9, "flat": 0.1}
