"""Two-stage forecast: each market's weekly total multiplied by each box type's share of that total.

Total demand is driven by subscribers and events, while the box mix is driven by seasonality and recent
orders, so the two are modelled separately. Holdout weeks are scored one step ahead: their lag features use
actual orders. To forecast future weeks, see `panelcast.models.future`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from panelcast.functions.windows import unbounded_window, week_ordered_window
from panelcast.models import batches, grouped
from panelcast.operators import hierarchy, metrics
from panelcast.operators.adjustment import (
    uplift_table,
    with_adjusted_prediction,
    with_learned_uplift,
)
from panelcast.operators.features import with_features
from panelcast.operators.holdout import is_test, is_train
from panelcast.operators.scoring import with_error_terms, with_rolling_baseline
from panelcast.schema import (
    FLAG_COLUMNS,
    MARKET_KEY,
    MARKET_WEEK_KEY,
    PANEL_KEY,
    SERIES_KEY,
    require_columns,
)
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.folders import materialize

PREDICTION_COLUMNS = [
    *PANEL_KEY,
    "split",
    "box_orders",
    "total_orders",
    "box_share",
    "total_pred",
    "predicted_share",
    "predicted_box_orders",
    "rolling_baseline",
    "uplift",
    "adjusted_prediction",
]
# Weekly columns that the share stage reads from the total stage.
_PREDICTED_WEEK = [
    *MARKET_WEEK_KEY,
    "split",
    "holdout_start",
    "total_orders",
    "total_pred",
]

# Materializes a DataFrame under the given name and returns the materialized copy.
MaterializeFn = Callable[[DataFrame, str], DataFrame]


def _training_label(column: str) -> Column:
    return when(is_train(), col(column))


def build_training_features(
    panel: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the panel's features, repartitioned by series so that model fitting uses every core."""
    return with_features(batches.repartition_by_key(panel, SERIES_KEY), settings)


def build_total_rows(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the same rows as `build_total_model_input`, repartitioned by market so that fitting uses every core."""
    weeks = batches.repartition_by_key(
        hierarchy.aggregate_weekly_features(features, settings), MARKET_KEY
    )
    return hierarchy.fill_and_split(weeks, MARKET_KEY, settings)


def predict_totals(
    weeks: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    key: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Fit one model per market on the training weeks from `build_total_rows` and add `total_pred`."""
    label = _training_label("total_orders")
    return grouped.fit_and_apply(
        weeks, key, settings.total_features, label, "total_pred", settings.boosting
    )


def _filter_scorable_rows(
    df: DataFrame, weeks: DataFrame, listed_series: DataFrame | None, settings: Settings
) -> DataFrame:
    require_columns(df.columns, settings.share_features, "the feature table")
    columns = dict.fromkeys(
        [
            *PANEL_KEY,
            "box_orders",
            *FLAG_COLUMNS,
            *settings.share_features,
            *weeks.columns,
            "box_share",
        ]
    )
    return (
        hierarchy.filter_listed_series(df, listed_series)
        .select(*columns)
        .dropna(subset=settings.share_features)
    )


def build_share_rows(
    features: DataFrame,
    weeks: DataFrame,
    listed_series: DataFrame | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the rows that share models can score, with `box_share` and the columns of the weekly totals `weeks`.

    Unlisted box types count towards the totals but are filtered out. If `listed_series` is None, all series are kept.
    """
    return _filter_scorable_rows(
        batches.repartition_by_key(hierarchy.with_shares(features, weeks), SERIES_KEY),
        weeks,
        listed_series,
        settings,
    )


def build_share_rows_from_panel(
    panel: DataFrame,
    listed_series: DataFrame | None,
    settings: Settings = DEFAULT_SETTINGS,
    weeks: DataFrame | None = None,
) -> DataFrame:
    """Build the same rows as `build_share_rows` from a panel; `weeks` defaults to its weekly totals with `split`.

    `weeks` is joined first so that features, downstream windows and model fitting share one shuffle by series.
    """
    weeks = (
        hierarchy.compute_totals_with_split(panel, settings) if weeks is None else weeks
    )
    return _filter_scorable_rows(
        build_training_features(hierarchy.with_shares(panel, weeks), settings),
        weeks,
        listed_series,
        settings,
    )


def fit_shares(
    share_rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    extra_df: DataFrame | None = None,
    with_trees: bool = True,
) -> DataFrame:
    """Fit one share model per series on the training split of `build_share_rows` and return the model table."""
    label = _training_label("box_share")
    models = grouped.fit_models(
        share_rows,
        SERIES_KEY,
        settings.share_features,
        label,
        settings.boosting,
        extra_df,
        with_trees,
    )
    return models.withColumnsRenamed(
        {"label_mean": "mean_share", "label_std": "std_share"}
    )


def apply_shares(
    share_rows: DataFrame, models: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `predicted_share` to the output of `build_share_rows`. Shares are neither clipped nor normalized to sum to 1."""
    return grouped.apply_models(
        share_rows, models, SERIES_KEY, settings.share_features, "predicted_share"
    )


def _with_holdout_start(weeks: DataFrame, key: Sequence[str]) -> DataFrame:
    return weeks.withColumn(
        "holdout_start", F.min(when(is_test(), col("week"))).over(unbounded_window(key))
    )


def _prepare_forecast_rows(share_rows: DataFrame, settings: Settings) -> DataFrame:
    """Drop share rows with null `box_orders` and add the rolling baseline.

    Window functions run before model fitting to avoid an extra shuffle: Spark loses partitioning information
    once rows have passed through Python.
    """
    return with_rolling_baseline(
        share_rows.where(col("box_orders").isNotNull()), SERIES_KEY, settings
    )


def _predict_boxes(share_rows: DataFrame, settings: Settings) -> DataFrame:
    label = _training_label("box_share")
    shares = grouped.fit_and_apply(
        share_rows,
        SERIES_KEY,
        settings.share_features,
        label,
        "predicted_share",
        settings.boosting,
    )
    return shares.withColumn(
        "predicted_box_orders", col("predicted_share") * col("total_pred")
    )


@dataclass(frozen=True)
class Forecast:
    """Materialized output of both stages. All methods read from it, so none of them refits a model."""

    totals: DataFrame
    boxes: DataFrame
    settings: Settings

    def predictions(self) -> DataFrame:
        """Return the raw, baseline and event-adjusted forecasts for every scored week, with their errors."""
        return with_error_terms(self.boxes.select(*PREDICTION_COLUMNS))

    def raw_metrics(self) -> DataFrame:
        """Return training and holdout accuracy per series, before adjustment."""
        return metrics.compute_accuracy_by_split(self.boxes)

    def adjusted_metrics(self) -> DataFrame:
        """Return holdout accuracy per series, before and after adjustment."""
        return metrics.compute_adjusted_accuracy(self.boxes)

    def total_importance(self) -> DataFrame:
        """Return the ranked feature importances of each market's total model."""
        return grouped.rank_features(
            self.totals, MARKET_KEY, self.settings.total_features
        )

    def share_importance(self) -> DataFrame:
        """Return the ranked feature importances of each series' share model."""
        return grouped.rank_features(
            self.boxes, SERIES_KEY, self.settings.share_features
        )

    def uplifts(self) -> DataFrame:
        """Return the uplifts used by the adjusted forecasts."""
        estimation_df = (
            self.boxes.where(is_train())
            if self.settings.uplift_from_train
            else self.boxes
        )
        return uplift_table(estimation_df, self.settings)

    def comparison(self) -> DataFrame:
        """Return chart data with each series' actual, forecast, adjusted and baseline curves."""
        return metrics.build_comparison_curves(self.boxes, PANEL_KEY)

    def error_series(self) -> DataFrame:
        """Return chart data with the weekly error of each box type."""
        return metrics.compute_weekly_errors(self.boxes)


def _run_total_stage(features: DataFrame, settings: Settings) -> DataFrame:
    require_columns(
        features.columns,
        [*settings.total_features, *settings.share_features],
        "the feature table",
    )
    return predict_totals(
        _with_holdout_start(build_total_rows(features, settings), MARKET_KEY), settings
    )


def _run_share_stage(share_rows: DataFrame, settings: Settings) -> DataFrame:
    box_forecasts = _predict_boxes(
        with_learned_uplift(
            _prepare_forecast_rows(share_rows, settings), SERIES_KEY, settings
        ),
        settings,
    )
    return with_adjusted_prediction(box_forecasts).select(
        *PREDICTION_COLUMNS, *FLAG_COLUMNS, "holdout_start", "train_rows", "importances"
    )


def forecast(
    features: DataFrame,
    listed_series: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    materialize_fn: MaterializeFn = materialize,
) -> Forecast:
    """Fit both stages on all but each market's last `horizon` weeks, score every week and adjust for events."""
    totals = materialize_fn(_run_total_stage(features, settings), "total_stage")
    share_rows = build_share_rows(
        features, totals.select(*_PREDICTED_WEEK), listed_series, settings
    )
    return Forecast(
        totals,
        materialize_fn(_run_share_stage(share_rows, settings), "share_stage"),
        settings,
    )


def forecast_panel(
    panel: DataFrame,
    listed_series: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    materialize_fn: MaterializeFn = materialize,
) -> Forecast:
    """Forecast a panel without stored features, using one fewer shuffle than building them and calling `forecast`."""
    totals = materialize_fn(
        _run_total_stage(with_features(panel, settings), settings), "total_stage"
    )
    share_rows = build_share_rows_from_panel(
        panel, listed_series, settings, totals.select(*_PREDICTED_WEEK)
    )
    return Forecast(
        totals,
        materialize_fn(_run_share_stage(share_rows, settings), "share_stage"),
        settings,
    )


def backtest(
    features: DataFrame,
    listed_series: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    n_folds: int = 3,
) -> DataFrame:
    """Compute holdout accuracy per market and fold, where fold f ends f horizons before the market's last week.

    Features have no lookahead, so they are reused across folds. Only the weekly totals are replicated per fold;
    each series is sent to its task once and refitted there for every fold.
    """
    fold_key = [*MARKET_KEY, "fold"]
    n_later_weeks = count("*").over(unbounded_window(MARKET_KEY)) - row_number().over(
        week_ordered_window(MARKET_KEY)
    )
    weeks = (
        batches.repartition_by_key(
            hierarchy.aggregate_weekly_features(features, settings), MARKET_KEY
        )
        .withColumn(
            "last_fold",
            least(
                floor(n_later_weeks / settings.horizon).cast("int"), lit(n_folds - 1)
            ),
        )
        .withColumn("fold", explode(sequence(lit(0), "last_fold")))
        .drop("last_fold")
        .transform(hierarchy.fill_and_split, fold_key, settings)
        .transform(_with_holdout_start, fold_key)
    )
    holdout_aggs = (
        F.max(when(is_test(), col(name))).alias(name)
        for name in ("fold", "holdout_start", "total_pred")
    )
    totals = (
        predict_totals(weeks, settings, fold_key)
        .groupBy(*MARKET_WEEK_KEY)
        .agg(
            F.max("total_orders").alias("total_orders"),
            F.max(when(is_train(), col("fold"))).alias("trains_until"),
            *holdout_aggs,
        )
    )
    share_rows = _prepare_forecast_rows(
        build_share_rows(features, totals, listed_series, settings), settings
    )
    label = col("box_share")
    shares = grouped.fit_and_test_folds(
        share_rows,
        SERIES_KEY,
        settings.share_features,
        label,
        "share",
        settings.boosting,
    )
    box_forecasts = shares.withColumn(
        "predicted_box_orders", col("share") * col("total_pred")
    )
    return metrics.compute_accuracy(box_forecasts, [*fold_key, "holdout_start"])
