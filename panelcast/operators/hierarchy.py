"""Aggregation and allocation across the demand hierarchy: box type, weekly market total and territory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    greatest,
    lit,
    min_by,
    try_divide,
    when,
)

from panelcast.functions.statistics import sum_or_zero
from panelcast.functions.windows import forward_backward_fill
from panelcast.operators.holdout import tail_split
from panelcast.operators.skew import (
    salted_join,
    salted_join_weekly,
    with_running_totals,
)
from panelcast.schema import (
    MARKET_KEY,
    MARKET_WEEK_KEY,
    RUN_PANEL_KEY,
    RUN_MARKET_WEEK_KEY,
    SERIES_KEY,
    require_columns,
)
from panelcast.settings import DEFAULT_SETTINGS, Settings

UNKNOWN_TERRITORY = "unknown"


def filter_listed_series(df: DataFrame, listed_series: DataFrame | None) -> DataFrame:
    """Keep the rows whose series is in `listed_series`, or all rows if it is None."""
    return (
        df if listed_series is None else df.join(listed_series, SERIES_KEY, "left_semi")
    )


def with_territory(
    df: DataFrame, markets: DataFrame, spread_by: str = "box_type"
) -> DataFrame:
    """Add each market's `territory`, defaulting to 'unknown'."""
    joined_df = salted_join(
        df, markets.select(*MARKET_KEY, "territory"), MARKET_KEY, "left", spread_by
    )
    return joined_df.fillna({"territory": UNKNOWN_TERRITORY})


def compute_market_totals(panel: DataFrame) -> DataFrame:
    """Compute `total_orders` per market and week across all box types, or 0 if all order counts are null."""
    return panel.groupBy(*MARKET_WEEK_KEY).agg(
        sum_or_zero("box_orders").alias("total_orders")
    )


def compute_totals_with_split(
    panel: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run `compute_market_totals` and add a `split` column that holds out each market's last `horizon` weeks."""
    return compute_market_totals(panel).withColumn(
        "split", tail_split(MARKET_KEY, settings.horizon)
    )


def build_total_model_input(
    features: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one row per market and week with `total_orders`, the total model's features and `split`.

    These features should be constant within a week. On conflict, the first non-null value in box type order
    is used. Weeks with no value are forward-filled, then backward-filled.
    """
    return fill_and_split(
        aggregate_weekly_features(features, settings), MARKET_KEY, settings
    )


def aggregate_weekly_features(features: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate orders and features for each market and week independently (step 1 of `build_total_model_input`)."""
    require_columns(features.columns, settings.total_features, "the feature table")
    first_non_null_aggs = (
        min_by(name, when(col(name).isNotNull(), col("box_type"))).alias(name)
        for name in settings.total_features
    )
    return features.groupBy(*MARKET_WEEK_KEY).agg(
        sum_or_zero("box_orders").alias("total_orders"), *first_non_null_aggs
    )


def fill_and_split(weeks: DataFrame, key: list[str], settings: Settings) -> DataFrame:
    """Forward- and backward-fill features within each `key` and add `split` (step 2 of `build_total_model_input`)."""
    fill_exprs = {
        name: forward_backward_fill(col(name), key) for name in settings.total_features
    }
    return weeks.withColumns({**fill_exprs, "split": tail_split(key, settings.horizon)})


def with_shares(panel: DataFrame, weeks: DataFrame) -> DataFrame:
    """Join the weekly totals in `weeks` and add `box_share`, each row's fraction of `total_orders`."""
    return salted_join_weekly(panel, weeks, how="left").withColumn(
        "box_share", try_divide("box_orders", "total_orders")
    )


def allocate_boxes(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """Allocate each forecast total to integer counts per box type using the largest remainder method.

    Only positive shares are used, normalized to sum to 1. Each box type gets the floor of its quota, and the
    remaining boxes go to the largest remainders, so that a week's `boxes` sum to `total_boxes`.
    """
    positive_shares = (
        shares.where(col("issued_share") > 0)
        .select(*RUN_PANEL_KEY, "issued_share")
        .distinct()
    )
    rounded_totals = totals.where(col("issued_total").isNotNull()).select(
        *RUN_MARKET_WEEK_KEY,
        F.round(greatest("issued_total", lit(0.0))).cast("bigint").alias("total_boxes"),
    )
    weeks = (
        positive_shares.groupBy(*RUN_MARKET_WEEK_KEY)
        .agg(F.sum("issued_share").alias("share_sum"))
        .join(rounded_totals, RUN_MARKET_WEEK_KEY)
    )

    normalized_share = col("issued_share") / col("share_sum")
    quota = col("total_boxes") * normalized_share
    quotas = salted_join_weekly(positive_shares, weeks, RUN_MARKET_WEEK_KEY).select(
        *RUN_PANEL_KEY,
        "total_boxes",
        normalized_share.alias("normalized_share"),
        floor(quota).alias("whole"),
        # Compare remainders at 9 decimal places so that floating-point error cannot break a tie.
        floor((quota - floor(quota)) * 1e9 + 0.5).alias("fraction"),
        lit(1).alias("claims"),
    )
    ranked_df = with_running_totals(
        quotas, RUN_MARKET_WEEK_KEY, [desc("fraction"), "box_type"], ["claims", "whole"]
    )
    gets_extra_box = col("claims_so_far") <= col("total_boxes") - col("whole_total")
    allocated_boxes = col("whole") + gets_extra_box.cast("int")
    return ranked_df.select(
        *RUN_PANEL_KEY,
        "total_boxes",
        "normalized_share",
        allocated_boxes.alias("boxes"),
    )
