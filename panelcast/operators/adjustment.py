"""Event adjustment: scale forecasts for event weeks by each series' uplift.

Uplifts never compound. In a week with both events, the holiday uplift takes precedence if the series has one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from panelcast.functions.statistics import relative_change
from panelcast.functions.windows import unbounded_window
from panelcast.operators.holdout import is_train
from panelcast.schema import EVENT_FLAGS, SERIES_KEY
from panelcast.settings import DEFAULT_SETTINGS, Settings


def _event_flag(event: str) -> Column:
    return col(EVENT_FLAGS[event]).cast("boolean")


def _uplift_stats(
    in_event: Column, wrap_agg: Callable[[Column], Column]
) -> tuple[Column, Column, Column]:
    """Return a series' non-event and event row counts, and the relative change between their mean orders."""
    n_base, n_event = (
        wrap_agg(count_if(condition)) for condition in (~in_event, in_event)
    )
    base_mean, event_mean = (
        wrap_agg(avg(when(condition, col("box_orders"))))
        for condition in (~in_event, in_event)
    )
    return (
        n_base.alias("n_base"),
        n_event.alias("n_event"),
        relative_change(event_mean, base_mean).alias("uplift"),
    )


def _has_min_support(n_base: Column, n_event: Column, settings: Settings) -> Column:
    return (n_base >= settings.min_base_rows) & (n_event >= settings.min_event_rows)


def _choose_by_priority(df: DataFrame, uplift_columns: Mapping[str, str]) -> DataFrame:
    """Replace the per-event `uplift_columns` with the highest-priority `applied_event` and its `uplift`."""
    uplifts_by_priority = [
        (event, when(_event_flag(event), col(uplift_columns[event])))
        for event in reversed(EVENT_FLAGS)
    ]
    output_exprs = {
        "applied_event": coalesce(
            *(when(uplift.isNotNull(), event) for event, uplift in uplifts_by_priority)
        ),
        "uplift": coalesce(*(uplift for _, uplift in uplifts_by_priority)),
    }
    return df.withColumns(output_exprs).drop(*uplift_columns.values())


def with_adjusted_prediction(forecasts: DataFrame) -> DataFrame:
    """Add `adjusted_prediction`: the forecast scaled by the row's `uplift`, or unchanged if `uplift` is null."""
    return forecasts.withColumn(
        "adjusted_prediction", col("predicted_box_orders") * (1 + zeroifnull("uplift"))
    )


def uplift_table(
    df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Estimate the relative uplift in mean orders during event weeks, per series and event type with enough rows."""
    estimates = (
        struct(
            lit(event).alias("event_type"),
            *_uplift_stats(_event_flag(event), lambda aggregate: aggregate),
        )
        for event in EVENT_FLAGS
    )
    return (
        df.groupBy(*key)
        .agg(array(*estimates).alias("estimates"))
        .select(*key, inline("estimates"))
        .where(_has_min_support(col("n_base"), col("n_event"), settings))
    )


def with_uplift(
    df: DataFrame, uplifts: DataFrame, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add `applied_event` and `uplift`, given one uplift per key and event type. Unknown event types are ignored."""
    uplift_columns = {event: f"{event}_uplift" for event in EVENT_FLAGS}
    pivoted_uplifts = uplifts.groupBy(*key).agg(
        *(
            F.max(when(col("event_type") == event, col("uplift"))).alias(name)
            for event, name in uplift_columns.items()
        )
    )
    return _choose_by_priority(
        df.join(pivoted_uplifts, list(key), "left"), uplift_columns
    )


def apply_uplift_table(
    forecasts: DataFrame, uplifts: DataFrame, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add `applied_event`, `uplift` and `adjusted_prediction`, given one uplift per key and event type.

    Unknown event types are ignored, and forecasts without an uplift are left unchanged.
    """
    return with_adjusted_prediction(with_uplift(forecasts, uplifts, key))


def with_learned_uplift(
    df: DataFrame,
    key: Sequence[str] = SERIES_KEY,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add `applied_event` and `uplift`, estimated from `df` in a single pass with the same logic as `uplift_table`."""
    window = unbounded_window(key)
    uplift_exprs = {}
    for event in EVENT_FLAGS:
        in_event = (
            when(is_train(), _event_flag(event))
            if settings.uplift_from_train
            else _event_flag(event)
        )
        n_base, n_event, uplift = _uplift_stats(
            in_event, lambda aggregate: aggregate.over(window)
        )
        uplift_exprs[f"{event}_uplift"] = when(
            _has_min_support(n_base, n_event, settings), uplift
        )
    return _choose_by_priority(
        df.withColumns(uplift_exprs), dict(zip(EVENT_FLAGS, uplift_exprs))
    )


def apply_learned_uplift(
    forecasts: DataFrame,
    key: Sequence[str] = SERIES_KEY,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Adjust forecasts using the uplifts from `with_learned_uplift`."""
    return with_adjusted_prediction(with_learned_uplift(forecasts, key, settings))


def apply_overrides(forecasts: DataFrame, overrides: DataFrame) -> DataFrame:
    """Adjust each forecast using the latest planner override that matches an event in its week.

    Adds `override_id`, `uplift` and `adjusted_prediction`. If the latest override has a null uplift, no adjustment
    is applied. Overrides are deduplicated per series and event before the join to avoid fan-out.
    """
    override_struct = struct("override_id", "uplift")
    latest_overrides = overrides.groupBy(*SERIES_KEY).agg(
        *(
            F.max(when(col("event_type") == event, override_struct)).alias(
                f"{event}_entry"
            )
            for event in EVENT_FLAGS
        )
    )
    applied_override = greatest(
        *(when(_event_flag(event), col(f"{event}_entry")) for event in EVENT_FLAGS)
    )
    joined_df = forecasts.join(latest_overrides, SERIES_KEY, "left").withColumn(
        "winner", applied_override
    )
    return with_adjusted_prediction(joined_df.select(*forecasts.columns, "winner.*"))


def apply_planned_event_uplifts(
    forecasts: DataFrame, overrides: DataFrame, uplifts: DataFrame
) -> DataFrame:
    """Adjust future weeks for planned events, using a matching planner override or falling back to `uplifts`.

    Adds `uplift_source` ('override', 'learned' or null), `uplift` and `adjusted_prediction`.
    """
    planned_df = forecasts.withColumns(
        {flag: col(f"planned_{event}") for event, flag in EVENT_FLAGS.items()}
    )
    learned_uplift_df = apply_uplift_table(planned_df, uplifts).select(
        *planned_df.columns, col("uplift").alias("learned")
    )
    has_override = col("override_id").isNotNull()
    resolved_df = apply_overrides(learned_uplift_df, overrides).select(
        *forecasts.columns,
        when(has_override, "override")
        .when(col("learned").isNotNull(), "learned")
        .alias("uplift_source"),
        when(has_override, col("uplift")).otherwise(col("learned")).alias("uplift"),
    )
    return with_adjusted_prediction(resolved_df)
