"""Clean and validate a raw CSV export, then build and save its feature table."""

import logging

from pyspark.sql import DataFrame

from panelcast.operators import cleaning, quality
from panelcast.operators.features import with_features
from panelcast.operators.profiling import preview_rows
from panelcast.operators.skew import salted_join
from panelcast.schema import MARKET_KEY, MARKET_WEEK_KEY, PANEL_COLUMNS, SERIES_KEY
from panelcast.settings import DEFAULT_RUN, DEFAULT_SETTINGS, Settings
from panelcast.sources.exports import Export
from panelcast.sources.runs import RunDraft, RunStore

log = logging.getLogger(__name__)

FEATURES_TABLE = "features"


class UnevenWeeksError(ValueError):
    """Raised in strict mode when a week does not have one row per listed box type."""


def build_clean_panel(
    export: Export, draft: RunDraft, strict: bool = False
) -> DataFrame:
    """Return the latest rows, imputed, for markets whose weekly row counts all match their listed box type count.

    Other markets are excluded entirely, since an unbalanced week would distort their totals and shares; with
    `strict`, `UnevenWeeksError` is raised instead. If the export has no box list, each market's observed box
    types are used. Saves the `quarantine`, `integrity` and `rejected_markets` tables.
    """
    typed_feed = draft.keep(cleaning.cast_demand_columns(export.feed), "typed")
    draft.save_findings(cleaning.get_quarantined_rows(typed_feed), "quarantine")
    draft.save(quality.integrity_findings(typed_feed), "integrity")

    latest_rows = draft.keep(
        cleaning.get_latest_rows(typed_feed).select(*PANEL_COLUMNS), "current"
    )
    listed_series = (
        latest_rows.select(*SERIES_KEY).distinct()
        if export.listed_boxes is None
        else export.listed_boxes
    )
    unbalanced_weeks = draft.keep(
        quality.uneven_weeks(latest_rows, listed_series), "faults"
    )
    if examples := preview_rows(
        unbalanced_weeks.select(*MARKET_WEEK_KEY), MARKET_WEEK_KEY
    ).collect():
        formatted_examples = ", ".join(
            f"{week} of market {market}" for market, week in examples
        )
        message = (
            f"weeks without one row per listed box type, such as {formatted_examples}"
        )
        if strict:
            raise UnevenWeeksError(message)
        log.warning("rejecting markets for %s", message)
    draft.save(unbalanced_weeks, "rejected_markets")

    rejected_markets = unbalanced_weeks.select(*MARKET_KEY).distinct()
    return salted_join(
        cleaning.impute_weekly_median(latest_rows),
        rejected_markets,
        MARKET_KEY,
        "left_anti",
    )


def prepare(
    export: Export,
    store: RunStore,
    run_name: str = DEFAULT_RUN,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Publish an export's feature table and data quality findings under `run_name`; return the saved features."""
    with store.begin(run_name) as draft:
        draft.save(
            with_features(build_clean_panel(export, draft, strict), settings),
            FEATURES_TABLE,
            gzip=True,
        )
    return store.read(run_name, FEATURES_TABLE)


def save_snapshot(features: DataFrame, store: RunStore, run_name: str) -> None:
    """Publish a precomputed feature table under `run_name`."""
    with store.begin(run_name) as draft:
        draft.save(features, FEATURES_TABLE, gzip=True)


def load_latest_snapshot(
    store: RunStore, export: Export, settings: Settings = DEFAULT_SETTINGS
) -> tuple[str, DataFrame]:
    """Return the name and features of the latest run by sort order, preparing the export only if none exists."""
    run_name = store.latest_run(FEATURES_TABLE)
    if run_name is None:
        return DEFAULT_RUN, prepare(export, store, DEFAULT_RUN, settings)
    return run_name, store.read(run_name, FEATURES_TABLE)
