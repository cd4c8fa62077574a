"""Tests for feed validation, deduplication and subscriber count imputation."""

from datetime import date, datetime

import pytest

from panelcast.operators import cleaning
from panelcast.schema import FEED_DDL, MissingColumnsError
from tests.awkward_tables import monday
from tests.support import assert_same_rows, column


def make_typed_feed(spark, *records):
    rows = [
        (line_id, 1, datetime(2024, 6, 20), *values, 9, 5.0, False, False)
        for line_id, *values in records
    ]
    return cleaning.cast_demand_columns(spark.createDataFrame(rows, FEED_DDL))


def make_subscriber_panel(spark, *weekly_counts):
    rows = [
        (1, monday(week), f"{week}-{i}", count)
        for week, counts in enumerate(weekly_counts)
        for i, count in enumerate(counts)
    ]
    return spark.createDataFrame(
        rows,
        "market_id bigint, week date, box_type string, fortnightly_subscribers double",
    )


def test_deduplication_keeps_highest_line_id_even_with_unparseable_count(spark):
    typed_df = make_typed_feed(
        spark, (2, "2024-06-10", "A", "void"), *[(1, "2024-06-10", "A", "80")] * 3
    )
    latest_df = cleaning.get_latest_rows(typed_df, count_versions=True).select(
        "week", "line_id", "box_orders", "n_versions"
    )
    assert_same_rows(latest_df, [(date(2024, 6, 10), 2, None, 2)])


def test_quarantine_preserves_raw_week_and_lists_all_reasons(spark):
    typed_df = make_typed_feed(
        spark, (1, "tbc", "A", "1"), (2, "2024-06-10", "", "1"), (3, None, None, "1")
    )
    assert_same_rows(
        cleaning.get_quarantined_rows(typed_df).select("sent_week", "reason"),
        [
            ("tbc", "unreadable_week"),
            ("2024-06-10", "no_box_type"),
            (None, "unreadable_week+no_box_type"),
        ],
    )
    assert cleaning.get_valid_rows(typed_df).isEmpty()


def test_cast_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="box_orders, holiday_week"):
        cleaning.cast_demand_columns(
            spark.createDataFrame([], FEED_DDL).drop("box_orders", "holiday_week")
        )


@pytest.mark.parametrize(
    "scope, expected",
    [
        ("own_period", [10.0, 20.0, 15.0, 100.0, 100.0, None]),
        ("first_period", [10.0, 20.0, 15.0, 100.0, 15.0, 15.0]),
    ],
)
def test_imputes_nulls_with_weekly_median(spark, scope, expected):
    panel = make_subscriber_panel(spark, [10.0, 20.0, None], [100.0, None], [None])
    imputed_df = cleaning.impute_weekly_median(panel, scope=scope)
    assert column(imputed_df, "fortnightly_subscribers", "box_type") == expected


def test_median_imputation_counts_duplicate_values(spark):
    imputations = cleaning.compute_median_imputations(
        make_subscriber_panel(spark, [1.0, 1.0, 1.0, 8.0, 9.0, None])
    )
    assert_same_rows(imputations.select("n_donors", "imputed_value"), [(5, 1.0)])
