"""Model selection studies: baselines, a calendar-only variant, and a comparison of all forecast methods."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.models import pooled, two_stage
from panelcast.operators import baselines, metrics
from panelcast.operators.features import get_model_feature_names
from panelcast.operators.holdout import is_test
from panelcast.plans.preparation import build_clean_panel, load_latest_snapshot
from panelcast.schema import MARKET_KEY, PANEL_KEY, SERIES_KEY, require_columns
from panelcast.settings import DEFAULT_RUN, DEFAULT_SETTINGS, Settings
from panelcast.sources.exports import Export
from panelcast.sources.runs import RunDraft, RunStore

CALENDAR_FEATURES = ("week_sin", "week_cos")

# Methods evaluated by `compare_models`, mapped to their forecast columns.
METHODS = {
    "two_stage": "predicted_box_orders",
    "two_stage_adjusted": "adjusted_prediction",
    "pooled": "pooled_prediction",
    "moving_average": "rolling_baseline",
}


def get_calendar_only_settings(settings: Settings) -> Settings:
    """Return settings that add calendar features to total models and limit share models to calendar and event features."""
    return replace(
        settings,
        total_features=tuple(
            dict.fromkeys((*settings.total_features, *CALENDAR_FEATURES))
        ),
        share_features=(*CALENDAR_FEATURES, "is_marketing_week", "holiday_week"),
    )


def _save_baselines(panel: DataFrame, draft: RunDraft, settings: Settings) -> None:
    scores = draft.keep(baselines.baseline_scores(panel, settings), "baselines")
    draft.save(scores.drop("steps"), "baseline_scores")
    draft.save(
        baselines.explode_baseline_steps(scores.select(*SERIES_KEY, "steps")),
        "baseline_forecasts",
    )
    draft.save(baselines.baseline_curves(scores), "baseline_curves")


def run_baselines(
    export: Export,
    store: RunStore,
    run_name: str = DEFAULT_RUN,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Validate a raw export and forecast each series' holdout weeks with both baselines.

    Publishes `baseline_forecasts`, `baseline_scores` and `baseline_curves`. Returns `baseline_curves`.
    """
    with store.begin(run_name) as draft:
        _save_baselines(build_clean_panel(export, draft, strict), draft, settings)
    return store.read(run_name, "baseline_curves")


def run_study(
    features: DataFrame,
    listed_boxes: DataFrame | None,
    store: RunStore,
    run_name: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate the calendar-only model on the feature rows without nulls, alongside the baselines.

    Publishes the `run_baselines` tables plus `raw_metrics`, `uplifts` and `adjusted_metrics`. Returns `adjusted_metrics`.
    """
    require_columns(
        features.columns, get_model_feature_names(settings), "the feature table"
    )
    with store.begin(run_name) as draft:
        snapshot = draft.keep(features, "snapshot")
        _save_baselines(snapshot, draft, settings)
        result = two_stage.forecast(
            snapshot.dropna(),
            listed_boxes,
            get_calendar_only_settings(settings),
            draft.keep,
        )
        draft.save(result.raw_metrics().orderBy("split", *SERIES_KEY), "raw_metrics")
        draft.save(result.uplifts, "uplifts")
        draft.save(result.adjusted_metrics().drop("split"), "adjusted_metrics")
    return store.read(run_name, "adjusted_metrics")


def run_study_on_latest_snapshot(
    export: Export, store: RunStore, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Call `run_study` on the store's latest snapshot and publish the results as `<run_name>-study`."""
    run_name, features = load_latest_snapshot(store, export, settings)
    return run_study(
        features, export.listed_boxes, store, f"{run_name}-study", settings
    )


def compare_models(
    panel: DataFrame,
    listed_boxes: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank the `METHODS` per market using one-week-ahead forecasts on the same holdout rows.

    Uplifts are learned from training weeks only, to avoid leaking holdout data.
    """
    eval_settings = replace(settings, uplift_from_train=True)
    two_stage_holdout = two_stage.forecast_panel(
        panel, listed_boxes, eval_settings
    ).boxes.where(is_test())
    pooled_holdout = pooled.pooled_predictions(panel, eval_settings).where(is_test())
    predictions = two_stage_holdout.join(
        pooled_holdout.select(
            *PANEL_KEY, col("predicted_box_orders").alias("pooled_prediction")
        ),
        PANEL_KEY,
    )
    return metrics.rank_methods(predictions, MARKET_KEY, METHODS)
