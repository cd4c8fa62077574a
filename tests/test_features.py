"""Tests for series and market-week features, using tables small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql.functions import input_file_name

from panelcast import Settings
from panelcast.operators import features, hierarchy
from panelcast.schema import MissingColumnsError
from panelcast.sources.series_table import load_series, save_by_series
from tests.awkward_tables import monday
from tests.support import assert_same_rows, column, make_panel, series_rows


def test_lags_and_rolling_stats_use_week_order_not_input_order(spark):
    rows = series_rows([10, 20, 30, 40, 50])
    df = features.with_features(make_panel(spark, rows[::-1]).repartition(3))
    assert column(df, "box_orders_lag_1") == [None, 10, 20, 30, 40]
    assert column(df, "weekly_subscribers_lag_2") == [None, None, 100, 101, 102]
    assert column(df, "box_orders_rollmean") == [None, None, 20, 30, 40]
    assert column(df, "box_orders_volatility") == [None, None, 10, 10, 10]


def test_rolling_mean_is_null_when_window_contains_null(spark):
    df = features.with_rolling_stats(
        make_panel(spark, series_rows([10, 20, None, 40, 50, 60])), "box_orders", 3
    )
    assert column(df, "box_orders_rollmean") == [None] * 5 + [50]


def test_rolling_stddev_is_exact_for_large_counts(spark):
    df = features.with_rolling_stats(
        make_panel(spark, series_rows([1e15, 1e15 + 1, 1e15 + 2])), "box_orders", 3
    )
    assert column(df, "box_orders_rollstd")[-1] == 1.0


def test_lags_and_window_are_configurable(spark):
    df = features.with_features(
        make_panel(spark, series_rows([1, 2, 4, 8])), Settings(lags=(3,), window=2)
    )
    assert column(df, "box_orders_lag_3") == [None, None, None, 1]
    assert column(df, "box_orders_rollmean") == [None, 1.5, 3, 6]


def test_event_columns(spark):
    flags_df = spark.createDataFrame(
        [("A", True, False), ("B", True, True), ("C", None, True)],
        "box_type string, is_marketing_week boolean, holiday_week boolean",
    )
    assert_same_rows(
        features.with_event_interactions(features.with_event_flags(flags_df)),
        [
            ("A", 1, 0, 1, "A_MKT_1", "A_HOL_0"),
            ("B", 1, 1, 2, "B_MKT_1", "B_HOL_1"),
            ("C", None, 1, None, None, "C_HOL_1"),
        ],
    )


def test_week_53_is_encoded_exactly_like_week_1(spark):
    dates_df = spark.createDataFrame(
        [(date(2020, 12, 28),), (date(2023, 1, 1),), (date(2024, 12, 30),)], "week date"
    )
    week_53, week_52, week_1 = sorted(
        features.with_calendar_features(dates_df).collect()
    )
    assert (week_53.weekofyear, week_52.weekofyear, week_1.weekofyear) == (53, 52, 1)
    assert (week_53.week_sin, week_53.week_cos) == (week_1.week_sin, week_1.week_cos)
    assert (week_52.week_sin, week_52.week_cos) == (0.0, 1.0)


def test_cyclical_week_encoding_is_exactly_symmetric(spark):
    year_df = features.with_calendar_features(make_panel(spark, series_rows(range(52))))
    assert [
        len(set(column(year_df, col_name))) for col_name in ("week_sin", "week_cos")
    ] == [27, 27]


def test_training_matrix_has_16_features_and_reports_missing_columns(spark):
    df = features.with_features(make_panel(spark, series_rows([70, 75, 85])))
    feature_names = features.get_model_feature_names()
    assert len(feature_names) == 16
    assert_same_rows(
        features.build_training_matrix(df, feature_names).select(
            "box_orders", "series_rows"
        ),
        [(85.0, 1)],
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        features.build_training_matrix(
            df.drop("week_sin", "holiday_x_box"), feature_names
        )
    assert exc_info.value.columns == ["week_sin", "holiday_x_box"]


def test_weekly_features_use_first_non_null_by_box_type_then_fill_gaps(spark):
    rows = [
        (1, monday(0), "A", None, None, None, False, False),
        (1, monday(1), "b", 1.0, 30.0, 7.0, False, False),
        (1, monday(1), "A", 2.0, None, 8.0, False, False),
        (1, monday(1), "Z", 4.0, 20.0, 9.0, False, False),
        (1, monday(2), "A", 5.0, None, None, False, False),
        (1, monday(3), "A", 5.0, 40.0, 1.0, False, False),
    ]
    weekly_df = hierarchy.build_total_model_input(
        features.with_features(make_panel(spark, rows)), Settings(horizon=1)
    )
    assert column(weekly_df, "total_orders") == [0, 7, 5, 5]
    assert column(weekly_df, "weekly_subscribers") == [20, 20, 20, 40]
    assert column(weekly_df, "fortnightly_subscribers") == [8, 8, 8, 1]
    assert column(weekly_df, "split") == ["train", "train", "train", "test"]


def test_loading_single_series_reads_only_its_bucket(spark, tmp_path):
    panel = make_panel(
        spark,
        *(
            series_rows([1, 2, 3], box_type, market)
            for box_type in ("A", 'a,"b"')
            for market in range(9)
        ),
    )
    path = tmp_path / "matrix"
    save_by_series(panel, str(path))
    assert_same_rows(load_series(spark, str(path)), panel)

    def load_target_series():
        return load_series(spark, str(path), (4, 'a,"b"'))

    (target_file,) = {
        row[0] for row in load_target_series().select(input_file_name()).collect()
    }
    other_files = [
        file
        for file in path.glob("*/*.parquet")
        if not target_file.endswith(f"{file.parent.name}/{file.name}")
    ]
    assert other_files
    for file in other_files:
        # Deliberately corrupt the other buckets so that reading any of them fails.
        file.write_text("not Parquet")
    assert_same_rows(load_target_series(), series_rows([1, 2, 3], 'a,"b"', 4))
