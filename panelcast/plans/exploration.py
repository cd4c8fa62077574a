"""Exploratory report on a raw export: data quality, trends, events and correlations."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from panelcast.functions.statistics import correlation
from panelcast.operators import (
    cleaning,
    correlations,
    distributions,
    events,
    profiling,
    quality,
    trends,
)
from panelcast.schema import (
    COUNT_COLUMNS,
    EVENT_FLAGS,
    FLAG_COLUMNS,
    MARKET_KEY,
    PANEL_COLUMNS,
)
from panelcast.sources.exports import Export
from panelcast.sources.runs import RunDraft, RunStore

REPORT_RUN = "exploration"
TEXT_COLUMNS = ["week", "box_type", "box_orders", *FLAG_COLUMNS]


def compute_headline_metrics(
    panel: DataFrame, weekly_trends: DataFrame, effects: DataFrame
) -> DataFrame:
    """Compute coverage, demand-subscriber correlations and event effects, with one row per market."""
    panel_counts = panel.groupBy(*MARKET_KEY).agg(
        count("*").alias("n_rows"), count_distinct("box_type").alias("n_box_types")
    )
    total_orders = col("total_orders")
    fortnightly_mean = col("fortnightly_mean")
    trend_metrics = weekly_trends.groupBy(*MARKET_KEY).agg(
        count("*").alias("n_weeks"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        correlation(total_orders, col("weekly_mean")).alias("corr_weekly"),
        correlation(total_orders, fortnightly_mean).alias("corr_fortnightly"),
        correlation(col("orders_std_3w"), fortnightly_mean).alias("corr_volatility"),
    )
    pivoted_effects = effects.groupBy(*MARKET_KEY).agg(
        *(
            F.max(when(col("event_type") == event, col("effect_pct"))).alias(
                f"{event}_effect_pct"
            )
            for event in EVENT_FLAGS
        )
    )
    metrics = panel_counts.join(trend_metrics, MARKET_KEY).join(
        pivoted_effects, MARKET_KEY
    )
    return metrics.select(
        *dict.fromkeys([*MARKET_KEY, "n_rows", "n_weeks", *metrics.columns])
    )


def _save_detail_tables(
    raw_feed: DataFrame,
    latest_rows: DataFrame,
    weekly_trends: DataFrame,
    draft: RunDraft,
) -> None:
    draft.save_findings(
        quality.surplus_copies(cleaning.to_feed_schema(raw_feed)), "duplicate_rows"
    )
    draft.save(profiling.compute_coverage(latest_rows), "coverage")
    draft.save(events.spans_of_events(weekly_trends), "event_spans")
    draft.save(
        distributions.compute_series_box_plots(latest_rows), "series_distribution"
    )
    draft.save(correlations.fit_regression_lines(weekly_trends), "regression_lines")


def _materialize_report_inputs(
    export: Export, draft: RunDraft
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize and return the export's raw feed, latest rows and weekly trends per market."""
    raw_feed = draft.keep(export.feed, "raw")
    latest_rows = draft.keep(
        cleaning.get_latest_rows(cleaning.cast_demand_columns(raw_feed)).select(
            *PANEL_COLUMNS
        ),
        "current",
    )
    summary = trends.weekly_summary(cleaning.impute_weekly_median(latest_rows))
    return raw_feed, latest_rows, draft.keep(trends.weekly_trends(summary), "weekly")


def explore_details(
    export: Export, store: RunStore, run_name: str = REPORT_RUN
) -> DataFrame:
    """Publish only the report's five detail tables and return a per-market summary of them."""
    with store.begin(run_name) as draft:
        raw_feed, latest_rows, weekly_trends = _materialize_report_inputs(export, draft)
        _save_detail_tables(raw_feed, latest_rows, weekly_trends, draft)

    def aggregate_by_market(table_name: str, **aggregations: Column) -> DataFrame:
        return (
            store.read(run_name, table_name)
            .groupBy(*MARKET_KEY)
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )

    regression_aggs = {
        f"{relation.partition('_')[0]}_{term}": F.max(
            when(col("relation") == relation, col(term))
        )
        for relation in correlations.DEMAND_RELATIONS
        for term in ("slope", "intercept")
    }
    span_aggs = {
        "first_span_start": F.min("span_start"),
        "last_span_end": F.max("span_end"),
    }
    table_summaries = [
        aggregate_by_market("duplicate_rows", n_duplicates=count("*")),
        aggregate_by_market(
            "series_distribution",
            n_box_plots=count("*"),
            n_outliers=F.sum(col("n_low") + col("n_high")),
        ),
        store.read(run_name, "coverage").select(
            *MARKET_KEY, "rows_min", "rows_q2", "rows_max", "is_balanced"
        ),
        aggregate_by_market("event_spans", n_spans=count("*"), **span_aggs),
        aggregate_by_market("regression_lines", **regression_aggs),
    ]
    summary = reduce(
        lambda left, right: left.join(right, MARKET_KEY, "left"),
        table_summaries,
        raw_feed.select(*MARKET_KEY).distinct(),
    )
    count_cols = ["n_duplicates", "n_spans", "n_box_plots", "n_outliers"]
    return summary.fillna(0, count_cols).select(
        *dict.fromkeys([*MARKET_KEY, *count_cols, *summary.columns])
    )


def explore(export: Export, store: RunStore, run_name: str = REPORT_RUN) -> DataFrame:
    """Print the export's first rows, publish the report's tables and return the `headlines` table."""
    with store.begin(run_name) as draft:
        raw_feed, latest_rows, weekly_trends = _materialize_report_inputs(export, draft)
        _save_detail_tables(raw_feed, latest_rows, weekly_trends, draft)
        typed_feed = cleaning.cast_demand_columns(raw_feed)
        draft.save(
            lambda: profiling.numeric_profile(typed_feed, COUNT_COLUMNS),
            "numeric_profile",
        )
        draft.save(profiling.text_profile(raw_feed, TEXT_COLUMNS), "text_profile")
        draft.save(quality.integrity_findings(typed_feed), "integrity")
        draft.save_findings(quality.malformed_orders(raw_feed), "malformed_orders")
        profiling.preview_rows(raw_feed, ["line_id"]).show()

        draft.save(
            lambda: distributions.rank_by_volatility(
                distributions.summarize_series(latest_rows)
            ),
            "series_summary",
        )
        draft.save(
            lambda: distributions.compute_event_box_plots(latest_rows),
            "event_distribution",
        )
        effects = draft.keep(events.effects_of_events(latest_rows), "effects")
        draft.save(effects, "event_effects")

        draft.save(
            compute_headline_metrics(latest_rows, weekly_trends, effects), "headlines"
        )
        draft.save(weekly_trends, "subscriber_trends")
        draft.save(
            trends.decompose_subscribers(weekly_trends), "subscriber_decomposition"
        )
        draft.save(
            correlations.compute_subscriber_correlations(weekly_trends),
            "lagged_correlations",
        )
    return store.read(run_name, "headlines")
