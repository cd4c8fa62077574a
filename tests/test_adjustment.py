"""Tests for event uplift estimation, forecast adjustment and accuracy metrics."""

import pytest
from pyspark.sql.functions import col, lit, when

from panelcast import Settings
from panelcast.operators import adjustment, hierarchy, metrics
from panelcast.sources.tables import TABLE_SCHEMAS, Tables
from tests.awkward_tables import monday
from tests.support import assert_same_rows, column, make_panel, series_rows

UPLIFTS_DDL = "market_id bigint, box_type string, event_type string, uplift double"


def test_uplift_is_relative_change_in_mean_orders(spark):
    odd_weeks = range(1, 10, 2)
    panel = make_panel(
        spark,
        series_rows([100, 120] * 5, "A", marketing=odd_weeks),
        series_rows([90, 85] * 5, "B", marketing=odd_weeks, holidays=odd_weeks),
    )
    assert_same_rows(
        adjustment.uplift_table(panel).select("box_type", "event_type", "uplift"),
        [
            ("A", "marketing", 0.2),
            ("B", "marketing", -1 / 18),
            ("B", "holiday", -1 / 18),
        ],
    )


def test_uplift_requires_five_baseline_rows_and_two_event_rows(spark):
    cases = [(4, 2), (5, 1), (5, 2)]
    series = (
        series_rows(
            [1] * (num_base + num_event),
            f"{num_base}+{num_event}",
            marketing=range(num_event),
        )
        for num_base, num_event in cases
    )
    assert_same_rows(
        adjustment.uplift_table(make_panel(spark, *series)).select("box_type"),
        [("5+2",)],
    )


@pytest.mark.parametrize(
    "uplifts, expected",
    [
        ({"marketing": 0.1, "holiday": -0.2}, [100, 110, 80, 80]),
        ({"marketing": 0.1}, [100, 110, 100, 110]),
        ({"marketing": 0.1, "holiday": None}, [100, 110, 100, 110]),
        ({"strike": 0.5}, [100] * 4),
        ({}, [100] * 4),
    ],
)
def test_holiday_uplift_overrides_marketing_without_compounding(
    spark, uplifts, expected
):
    panel = make_panel(spark, series_rows([1] * 4, marketing=(1, 3), holidays=(2, 3)))
    uplifts_df = spark.createDataFrame(
        [(1, "A", *entry) for entry in uplifts.items()], UPLIFTS_DDL
    )
    adjusted_df = adjustment.apply_uplift_table(
        panel.withColumn("predicted_box_orders", lit(100.0)), uplifts_df
    )
    assert column(adjusted_df, "adjusted_prediction") == pytest.approx(expected)


def test_single_pass_uplift_matches_applying_uplift_table(spark, awkward):
    forecasts = Tables(spark, awkward)["demand_history"].withColumn(
        "predicted_box_orders", lit(10.0)
    )
    expected_df = adjustment.apply_uplift_table(
        forecasts, adjustment.uplift_table(forecasts)
    )
    assert_same_rows(
        adjustment.apply_learned_uplift(forecasts).select(expected_df.columns),
        expected_df,
    )


def test_uplifts_from_training_rows_ignore_the_holdout(spark):
    forecasts = make_panel(
        spark, series_rows([10] * 5 + [20, 20, 9000], marketing=(5, 6, 7))
    ).withColumns(
        {
            "predicted_box_orders": lit(10.0),
            "split": when(col("week") == monday(7), "test").otherwise("train"),
        }
    )
    adjusted_df = adjustment.apply_learned_uplift(
        forecasts, settings=Settings(uplift_from_train=True)
    )
    assert column(adjusted_df, "adjusted_prediction")[-1] == 20


def test_accuracy_metrics(spark):
    rows = zip(
        (100.0, 110.0, 105.0, 108.0),
        (98.0, 112.0, 107.0, 109.0),
        (95.0, 107.0, 103.0, 110.0),
    )
    forecasts = spark.createDataFrame(
        list(rows), ["box_orders", "predicted_box_orders", "rolling_baseline"]
    )
    expected = (4, 1.8028, 1.75, 3.2404, 3.0, 105.75, 1.6548)
    assert tuple(metrics.compute_accuracy(forecasts, []).first()) == pytest.approx(
        expected, abs=1e-4
    )


def test_allocates_by_largest_remainder_and_breaks_ties_by_box_type(spark):
    shares = {"d": 0.3, "b": 0.3, "c": 0.3, "a": 0.1, "refund": -0.2}
    share_rows = [
        (1, "001", monday(0), box_type, share) for box_type, share in shares.items()
    ]
    allocated_df = hierarchy.allocate_boxes(
        spark.createDataFrame(share_rows * 2, TABLE_SCHEMAS["share_forecasts"]),
        spark.createDataFrame(
            [(1, "001", monday(0), 11.5)], TABLE_SCHEMAS["total_forecasts"]
        ),
    )
    assert dict(allocated_df.select("box_type", "boxes").collect()) == {
        "a": 1,
        "b": 4,
        "c": 4,
        "d": 3,
    }
