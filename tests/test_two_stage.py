"""Tests for the Spark two-stage model: parity with a brute-force reference, data leakage, and holdout accuracy."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array_contains, col, lit, when

from panelcast import Boosting, Settings
from panelcast.models import pooled, two_stage
from panelcast.operators import metrics
from panelcast.operators.features import with_features
from panelcast.operators.holdout import holdout_weeks, is_test
from panelcast.plans.studies import compare_models
from panelcast.queries import forecasting
from panelcast.schema import MARKET_KEY, PANEL_KEY, SERIES_KEY, MissingColumnsError
from panelcast.sources.tables import Tables
from tests import brute_force
from tests.support import (
    CLUSTER_PLAN_OPTIONS,
    assert_same_rows,
    query_definition_pandas,
    session_options,
)

FAST_SETTINGS = Settings(boosting=Boosting(trees=6, learning_rate=0.4))


@pytest.fixture(scope="module")
def tables(spark, awkward):
    return Tables(spark, awkward)


@pytest.fixture(scope="module")
def result(tables):
    return two_stage.forecast(
        with_features(tables["demand_history"]), tables["listed_boxes"], FAST_SETTINGS
    )


def drop_last_weeks(history_df, num_weeks):
    holdout_weeks_df = holdout_weeks(history_df, MARKET_KEY, num_weeks)
    return (
        history_df.join(holdout_weeks_df, MARKET_KEY)
        .where(~array_contains("holdout_weeks", col("week")))
        .drop("holdout_weeks")
    )


def mean_absolute_error(pdf, actual_col, forecast_col):
    return (pdf[actual_col] - pdf[forecast_col]).abs().mean()


def brute_force_forecast(tables, settings):
    features_pdf, weekly_totals_pdf = (
        query_definition_pandas(name, tables.folder)
        for name in ("demand_features", "weekly_totals")
    )
    return brute_force.forecast_two_stage(
        features_pdf,
        weekly_totals_pdf,
        set(map(tuple, tables["listed_boxes"].collect())),
        settings,
    )


def test_forecast_is_independent_of_partitioning(spark, result, tables):
    with session_options(
        spark, {**CLUSTER_PLAN_OPTIONS, "spark.sql.shuffle.partitions": "11"}
    ):
        history_df = tables["demand_history"].repartition(5)
        repartitioned_result = two_stage.forecast(
            with_features(history_df), tables["listed_boxes"], FAST_SETTINGS
        )
    assert set(repartitioned_result.predictions().collect()) == set(
        result.predictions().collect()
    )


def test_no_leakage_from_holdout_or_other_markets(result, tables):
    holdout_start = result.boxes.where("market_id = 1").first().holdout_start
    perturbed_df = tables["demand_history"].where("market_id = 1")
    perturbed_df = perturbed_df.withColumn(
        "box_orders",
        when(col("week") >= holdout_start, 1e6).otherwise(col("box_orders")),
    )
    perturbed_result = two_stage.forecast(
        with_features(perturbed_df), tables["listed_boxes"], FAST_SETTINGS
    )

    def collect_train_predictions(forecast):
        train_df = forecast.boxes.where("market_id = 1 and split = 'train'")
        return set(
            train_df.select(*PANEL_KEY, "total_pred", "predicted_share").collect()
        )

    assert collect_train_predictions(perturbed_result) == collect_train_predictions(
        result
    )


def test_saved_share_models_reproduce_forecast_predictions(
    spark, result, tables, tmp_path
):
    share_df = two_stage.build_share_rows_from_panel(
        tables["demand_history"], tables["listed_boxes"], FAST_SETTINGS
    )
    two_stage.fit_shares(share_df, FAST_SETTINGS).write.parquet(
        str(tmp_path / "models")
    )
    models_df = spark.read.parquet(str(tmp_path / "models"))

    scored_rows = (
        two_stage.apply_shares(share_df, models_df, FAST_SETTINGS)
        .select(*PANEL_KEY, "predicted_share", "box_orders")
        .collect()
    )
    assert any(row.box_orders is None for row in scored_rows)
    assert {row[:4] for row in scored_rows if row.box_orders is not None} == set(
        result.boxes.select(*PANEL_KEY, "predicted_share").collect()
    )
    with pytest.raises(PySparkException, match="fitted to other features"):
        two_stage.apply_shares(
            share_df,
            models_df,
            replace(FAST_SETTINGS, share_features=FAST_SETTINGS.share_features[::-1]),
        ).collect()


@pytest.mark.parametrize(
    "query, key, features",
    [
        (
            forecasting.total_feature_importance,
            MARKET_KEY,
            FAST_SETTINGS.total_features,
        ),
        (
            forecasting.share_feature_importance,
            SERIES_KEY,
            FAST_SETTINGS.share_features,
        ),
    ],
)
def test_feature_importances_are_ranked_split_counts(
    spark, awkward, query, key, features
):
    importance_pdf = query(spark, awkward).toPandas()
    assert (
        importance_pdf[importance_pdf.market_id == 1]
        .groupby(key)
        .importance.sum()
        .min()
        >= 100
    )
    for _, model_pdf in importance_pdf.groupby(key):
        ranked_pdf = model_pdf.sort_values(
            ["importance", "feature"], ascending=[False, True]
        )
        assert sorted(ranked_pdf.feature) == sorted(features)
        assert ranked_pdf.importance_rank.tolist() == list(range(1, len(features) + 1))
        assert (
            0
            <= model_pdf.importance.sum()
            <= 100 * max(model_pdf.train_rows.iloc[0] // 20 - 1, 0)
        )


def test_each_backtest_fold_matches_forecast_on_truncated_history(result, tables):
    history_df = tables["demand_history"]
    listed_boxes_df = tables["listed_boxes"]
    fold_metrics = two_stage.backtest(
        with_features(history_df), listed_boxes_df, FAST_SETTINGS
    ).collect()
    for fold in range(3):
        truncated_df = with_features(drop_last_weeks(history_df, 4 * fold))
        boxes_df = (
            two_stage.forecast(truncated_df, listed_boxes_df, FAST_SETTINGS)
            if fold
            else result
        ).boxes.withColumn("fold", lit(fold))
        expected_df = metrics.compute_accuracy(
            boxes_df.where(is_test()), [*MARKET_KEY, "fold", "holdout_start"]
        )
        assert_same_rows([row for row in fold_metrics if row.fold == fold], expected_df)


def test_missing_columns_error_lists_missing_features(tables):
    with pytest.raises(MissingColumnsError, match="is_event_week, week_cos"):
        two_stage.forecast(
            with_features(tables["demand_history"]).drop("is_event_week", "week_cos")
        )


def test_total_models_beat_the_training_mean_on_the_holdout(spark, medium):
    weekly_pdf = forecasting.total_demand_model(spark, medium).toPandas()
    weekly_pdf["mean"] = (
        weekly_pdf.total_orders.where(weekly_pdf.split == "train")
        .groupby(weekly_pdf.market_id)
        .transform("mean")
    )
    holdout_pdf = weekly_pdf[weekly_pdf.split == "test"]
    assert mean_absolute_error(
        holdout_pdf, "total_orders", "total_pred"
    ) <= 0.9 * mean_absolute_error(holdout_pdf, "total_orders", "mean")
