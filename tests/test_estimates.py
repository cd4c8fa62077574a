"""Tests for models and approximate aggregations, validated by holdout accuracy or against exact values."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from panelcast.models import causal, pooled
from panelcast.operators import adjustment, profiling
from panelcast.queries import analysis, forecasting, quality
from panelcast.queries.definitions import load_definition
from panelcast.schema import EVENT_FLAGS, PANEL_KEY
from panelcast.sources.tables import Tables
from tests.awkward_tables import monday
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    query_definition_rows,
    make_panel,
    series_rows,
)

USABLE_TEST_ROWS_SQL = f"""
    SELECT market_id, week, box_type, box_orders, avg(box_orders) OVER earlier
    FROM ({load_definition("typed_history")})
    WINDOW earlier AS (PARTITION BY market_id, box_type ORDER BY week ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    QUALIFY count(box_orders) OVER earlier = 3 AND dense_rank() OVER (PARTITION BY market_id ORDER BY week DESC) <= 4
        AND box_orders IS NOT NULL AND is_marketing_week IS NOT NULL AND holiday_week IS NOT NULL
"""


def test_pooled_model_forecasts_every_usable_holdout_row(spark, awkward):
    rows = forecasting.pooled_demand_model(spark, awkward).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        connect_duckdb(awkward).sql(USABLE_TEST_ROWS_SQL).fetchall(),
    )
    assert all(math.isfinite(row.predicted_box_orders) for row in rows)


def test_pooled_forecast_has_no_target_leakage(spark, awkward):
    history = Tables(spark, awkward)["demand_history"]
    is_last_week = (col("week") == monday(109)).cast("int")
    perturbed = history.withColumn(
        "box_orders", col("box_orders") + 1000 * is_last_week
    )
    forecast_cols = [*PANEL_KEY, "predicted_box_orders"]
    assert_same_rows(
        *(
            pooled.pooled_predictions(panel).select(forecast_cols)
            for panel in (perturbed, history)
        )
    )


def test_pooled_forecasts_beat_baseline_with_80_percent_band_coverage(spark, medium):
    bands_pdf = pooled.quantile_bands(
        pooled.pooled_predictions(Tables(spark, medium)["demand_history"])
    ).toPandas()
    mae = (
        bands_pdf[["predicted_box_orders", "p50", "rolling_baseline"]]
        .sub(bands_pdf.box_orders, axis=0)
        .abs()
        .mean()
    )
    assert max(mae.predicted_box_orders, mae.p50) < 0.9 * mae.rolling_baseline
    assert 0.75 <= bands_pdf.covered.mean() <= 0.85


def test_quantile_bands_are_finite_and_ordered(spark, awkward):
    rows = forecasting.quantile_forecast_bands(spark, awkward).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        connect_duckdb(awkward).sql(USABLE_TEST_ROWS_SQL).fetchall(),
    )
    for row in rows:
        assert -math.inf < row.p10 <= row.p50 <= row.p90 < math.inf
        assert row.covered == (row.p10 <= row.box_orders <= row.p90)


def test_size_class_band_shrinkage_varies_smoothly_with_sample_size(spark):
    sample_sizes = {2.0: 0, 4.0: 100, 8.0: 199, 16.0: 200}
    rows = [("train", 1.0, 0.0, 0.0)] * 10_000 + [
        ("test", noise, 0.0, 0.0) for noise in sample_sizes
    ]
    rows += [
        ("train", noise, noise, 0.0)
        for noise, size in sample_sizes.items()
        for _ in range(size)
    ]
    predictions = spark.createDataFrame(
        rows, ["split", "noise", "box_orders", "predicted_box_orders"]
    )
    expected = [
        (noise, noise * size / (size + pooled.POOLED_WEIGHT))
        for noise, size in sample_sizes.items()
    ]
    assert_same_rows(
        pooled.quantile_bands(predictions).select("noise", "p90"), expected
    )


def generate_confounded_series(rng, market, box_type, uplift=0.2, popularity=0.3):
    """Generate a series with campaign `uplift` and a 15% holiday drop; campaigns cluster in peak and later weeks."""
    rows, subscribers = [], 500.0
    for week in range(130):
        season = math.sin(math.tau * monday(week).isocalendar().week / 52)
        subscribers *= rng.normal(1.005, 0.02)
        marketing = rng.random() < 0.05 + 0.5 * (season > 0) * week / 130
        holiday = rng.random() < 0.1
        level = (
            popularity
            * subscribers
            * math.exp(0.4 * season)
            * (1 + uplift) ** marketing
            * 0.85**holiday
        )
        orders = (6.0 if rng.random() < 0.01 else 1.0) * rng.poisson(level)
        rows.append(
            (
                market,
                monday(week),
                box_type,
                orders,
                subscribers,
                1.0,
                marketing,
                holiday,
            )
        )
    return rows


def test_causal_uplift_is_robust_to_seasonality_trend_and_outliers(spark):
    rng = np.random.default_rng(5)
    panel = make_panel(
        spark,
        *(
            generate_confounded_series(rng, market, box_type)
            for market in range(15)
            for box_type in "ABCD"
        ),
    )
    estimates = causal.estimate_causal_uplift(panel).toPandas()
    true_uplift = estimates.event_type.map({"marketing": 0.2, "holiday": -0.15})
    mae = (
        estimates[["plain_uplift", "series_uplift", "uplift"]]
        .sub(true_uplift, axis=0)
        .abs()
        .mean()
    )
    assert len(estimates) == 120
    assert mae.uplift < mae.series_uplift < 0.025 < 0.2 < mae.plain_uplift
    assert (
        true_uplift.between(estimates.uplift_low, estimates.uplift_high).mean() >= 0.85
    )


def test_pooling_preserves_uplift_differences_with_constant_and_sparse_series(spark):
    rng = np.random.default_rng(6)
    true_uplift = pd.Series(np.linspace(0.1, 0.6, 8), index=list("ABCDEFGH"))
    series = [
        generate_confounded_series(rng, 1, box_type, float(uplift))
        for box_type, uplift in true_uplift.items()
    ]
    panel = make_panel(
        spark, *series, series_rows([5] * 130, "flat", marketing=range(0, 130, 5))
    )
    panel = panel.union(
        make_panel(
            spark, generate_confounded_series(rng, 1, "sparse", popularity=0.0003)
        )
    )
    estimates = (
        causal.estimate_causal_uplift(panel)
        .where("event_type = 'marketing'")
        .toPandas()
        .set_index("box_type")
    )
    assert (estimates.uplift[true_uplift.index] - true_uplift).abs().max() < 0.1
    assert estimates.uplift_low["sparse"] < 0.2 < estimates.uplift_high["sparse"] < 1


def test_series_with_insufficient_data_shrink_to_market_uplift(spark):
    rng = np.random.default_rng(7)
    sparse_series = [
        series_rows([50, 61, -3, 50], "short", marketing=[1]),
        series_rows([9] * 30, "quiet"),
    ]
    sparse_series += [
        series_rows([0, 0], "zero", marketing=[0]),
        series_rows([9], "alone", market=2),
    ]
    panel = make_panel(
        spark,
        *(generate_confounded_series(rng, 1, box_type) for box_type in "ABCD"),
        *sparse_series,
    )
    listed_boxes = panel.select("market_id", "box_type").union(
        spark.createDataFrame([(1, "unsold")])
    )
    marketing_df = causal.estimate_causal_uplift(panel, listed_boxes).where(
        "event_type = 'marketing'"
    )
    estimates = {row.box_type: row for row in marketing_df.collect()}
    reasons = {
        "short": None,
        "quiet": "no_event_weeks",
        "zero": "no_orders",
        "unsold": "no_history",
    }
    for box_type, reason in reasons.items():
        assert (estimates[box_type].reason, estimates[box_type].uplift) == (
            reason,
            pytest.approx(0.2, abs=0.03),
        )
    assert estimates["unsold"].uplift_high > estimates["A"].uplift_high
    assert (estimates["alone"].reason, estimates["alone"].uplift) == (
        "no_event_weeks",
        None,
    )


def test_causal_uplift_is_finite_on_edge_cases_and_adjusts_forecasts(spark, awkward):
    uplifts = analysis.causal_event_uplift(spark, awkward)
    rows = uplifts.collect()
    listed_boxes = set(Tables(spark, awkward)["listed_boxes"].collect())
    assert_same_rows(
        [row[:3] for row in rows],
        [(*series, event) for series in listed_boxes for event in EVENT_FLAGS],
    )
    for row in rows:
        assert (
            row.reason
            if row.uplift is None
            else -1 <= row.uplift_low <= row.uplift <= row.uplift_high < math.inf
        )
    forecasts = Tables(spark, awkward)["demand_history"].withColumn(
        "predicted_box_orders", lit(100.0)
    )
    marketing_df = adjustment.apply_uplift_table(forecasts, uplifts).where(
        "market_id = 1 and applied_event = 'marketing'"
    )
    assert marketing_df.first().adjusted_prediction == pytest.approx(120, abs=3)


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_territory_quantiles_are_within_rank_error(spark, request, tables):
    folder = request.getfixturevalue(tables)
    territory_orders_sql = f"""
        SELECT coalesce(territory, 'unknown'), list(box_orders ORDER BY box_orders)
        FROM demand_history LEFT JOIN markets USING (market_id) WHERE NOT isnan(box_orders) GROUP BY ALL
    """
    orders_by_territory = dict(
        connect_duckdb(folder).sql(territory_orders_sql).fetchall()
    )
    for row in quality.approx_order_quantiles(spark, folder).collect():
        values = np.array(orders_by_territory.pop(row.territory))
        assert (row.n_values, row.min_orders, row.max_orders) == (
            len(values),
            values[0],
            values[-1],
        )
        rank_tolerance = 0.001 * len(values) + 1
        for name, probability in profiling.TAIL_QUANTILES.items():
            assert row[name] in values
            lower_rank = (values < row[name]).sum()
            upper_rank = (values <= row[name]).sum()
            assert (
                lower_rank - rank_tolerance
                <= probability * len(values)
                <= upper_rank + rank_tolerance
            )
    assert not orders_by_territory


def assert_cardinality_is_close(estimates, rows):
    seen, estimates = set(), {row.week: row for row in estimates}
    for week, records in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        series = [record[1:] for record in records]
        seen.update(series)
        row = estimates.pop(week)
        exact_counts = [len(set(values)) for values in (*zip(*series), series, seen)]
        assert row.n_rows == len(series)
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.05)
    assert not estimates


def test_approx_feed_coverage_on_edge_cases(spark, awkward):
    keys = [
        (row["week"], row["market_id"], row["box_type"])
        for row in query_definition_rows("load_raw_demand", awkward)
    ]
    non_null_keys = [key for key in keys if None not in key]
    assert_cardinality_is_close(
        quality.approx_feed_coverage(spark, awkward).collect(), non_null_keys
    )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    typed_df = spark.range(0, 90_000, numPartitions=1).selectExpr(
        "date_add(date'2024-01-01', int(id % 3) * 7) as week",
        "id % 7001 as market_id",
        "string(id % 10007) as box_type",
        "id as line_id",
    )
    estimates = profiling.estimate_weekly_cardinality(typed_df)
    assert_cardinality_is_close(estimates.collect(), typed_df.drop("line_id").collect())
    estimates_with_duplicates = profiling.estimate_weekly_cardinality(
        typed_df.union(typed_df).repartition(7)
    )
    assert_same_rows(estimates_with_duplicates.drop("n_rows"), estimates.drop("n_rows"))
