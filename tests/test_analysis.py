"""Tests for distributions, drift and correlations, using hand-computed cases."""

import pytest

from panelcast.operators import correlations, distributions
from panelcast.schema import SERIES_KEY
from tests.support import assert_same_rows, column, make_panel, series_rows


def test_box_plot_treats_value_on_iqr_fence_as_whisker_and_beyond_as_outlier(spark):
    box_plots = distributions.compute_series_box_plots(
        make_panel(spark, series_rows([-10, 2, 3, 4, 7, None]))
    )
    assert_same_rows(box_plots, [(1, "A", 5, 2.0, 3.0, 4.0, 2.0, 7.0, 1, 0)])


def test_volatility_rank_breaks_ties_by_box_type_with_nulls_last(spark):
    series = {
        "b": [1, 3],
        "B": [10, 30],
        "wild": [1, 99],
        "zero": [-1, 1],
        "flat": [4, 4],
    }
    summary = distributions.summarize_series(
        make_panel(spark, *map(series_rows, series.values(), series))
    )
    ranked_df = distributions.rank_by_volatility(summary)
    assert column(ranked_df, "box_type", "volatility_rank") == [
        "wild",
        "B",
        "b",
        "flat",
        "zero",
    ]


@pytest.mark.parametrize(
    "recent, gap", [([2, 1, 2, 3], 0.0), ([2, 3], 0.25), ([9], 1.0), ([None], None)]
)
def test_drift_is_kolmogorov_smirnov_statistic(spark, recent, gap):
    samples = (
        make_panel(spark, series_rows(orders)) for orders in ([1, 2, 2, 3], recent)
    )
    assert (
        distributions.compute_sample_drift(*samples, ["box_orders"]).first().max_gap
        == gap
    )


def test_correlation_is_null_for_constant_input(spark):
    panel = make_panel(
        spark, series_rows([1, 5, 1, 5, 1], "seesaw"), series_rows([0.1] * 5, "flat")
    )
    correlations_df = correlations.compute_lagged_correlations(
        panel, SERIES_KEY, "box_orders", {"box_orders": (1, 2, 4)}
    )
    assert column(
        correlations_df.where("box_type = 'seesaw'"), "correlation", "lag_rows"
    ) == pytest.approx([-1, 1, None])
    assert (
        column(correlations_df.where("box_type = 'flat'"), "correlation", "lag_rows")
        == [None] * 3
    )
