"""Clean the raw feed into a panel: cast columns, deduplicate by key and impute missing values."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    max_by,
    when,
    zeroifnull,
)

from panelcast.functions.parsing import (
    empty_to_null,
    nan_to_null,
    parse_date,
    parse_flag,
    parse_number,
    parse_orders,
)
from panelcast.operators.quantiles import quantile, rank_values, value_counts
from panelcast.operators.skew import salted_join, salted_join_weekly
from panelcast.schema import (
    DEMAND_COLUMNS,
    FLAG_COLUMNS,
    MARKET_KEY,
    MARKET_WEEK_KEY,
    MEASURE_COLUMNS,
    PANEL_KEY,
    SUBSCRIBER_COLUMNS,
    require_columns,
)

# Required columns, mapped to the quarantine reason recorded when the column is null.
QUARANTINE_REASONS = {
    "week": "unreadable_week",
    "box_type": "no_box_type",
    "market_id": "no_market_id",
    "line_id": "no_line_id",
}


def _parse_market_columns(raw_df: DataFrame) -> dict[str, Column]:
    string_columns = {name for name, dtype in raw_df.dtypes if dtype == "string"}
    cast_exprs = {}
    for name in SUBSCRIBER_COLUMNS:
        cast_exprs[name] = (
            parse_number(col(name))
            if name in string_columns
            else nan_to_null(col(name).cast("double"))
        )
    for name in FLAG_COLUMNS:
        cast_exprs[name] = (
            parse_flag(col(name))
            if name in string_columns
            else col(name).cast("boolean")
        )
    return cast_exprs


def cast_demand_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the seven demand columns to their types. Unparseable values become null and no rows are dropped.

    Subscriber counts and flags may arrive typed or as strings. `sent_week` preserves the raw `week` value.
    """
    require_columns(raw_df.columns, DEMAND_COLUMNS, "the demand table")
    cast_exprs = {
        "sent_week": col("week"),
        "week": parse_date(col("week")),
        "box_type": empty_to_null(col("box_type")),
        "box_orders": parse_orders(col("box_orders")),
    }
    return raw_df.withColumns(cast_exprs | _parse_market_columns(raw_df))


def to_feed_schema(raw_df: DataFrame) -> DataFrame:
    """Cast raw rows to the stored feed schema. `week`, `box_type` and `box_orders` stay strings, or null if empty."""
    string_exprs = {
        name: empty_to_null(col(name)) for name in ("week", "box_type", "box_orders")
    }
    return raw_df.withColumns(string_exprs | _parse_market_columns(raw_df))


def get_valid_rows(typed_df: DataFrame) -> DataFrame:
    """Return the typed feed rows with a non-null market, week, box type and line ID."""
    return typed_df.dropna(subset=list(QUARANTINE_REASONS))


def get_quarantined_rows(typed_df: DataFrame) -> DataFrame:
    """Return the rows with a null required column, including the raw week and the reasons joined by '+'."""
    reason_exprs = [
        when(col(name).isNull(), reason) for name, reason in QUARANTINE_REASONS.items()
    ]
    return typed_df.where(coalesce(*reason_exprs).isNotNull()).select(
        "line_id",
        "market_id",
        "sent_week",
        "box_type",
        *MEASURE_COLUMNS,
        concat_ws("+", *reason_exprs).alias("reason"),
    )


def get_latest_rows(typed_df: DataFrame, count_versions: bool = False) -> DataFrame:
    """Deduplicate valid rows by market, week and box type, keeping the highest `line_id` even if its measures are null.

    Rows with the same `line_id` are duplicates, so each column can be aggregated independently. This keeps the
    plan a hash aggregation, whose partial aggregate collapses resent rows before the shuffle.
    """
    latest_aggs = [
        F.max("line_id").alias("line_id"),
        *(max_by(name, "line_id").alias(name) for name in MEASURE_COLUMNS),
    ]
    version_aggs = (
        [count_distinct("line_id").alias("n_versions")] if count_versions else []
    )
    return get_valid_rows(typed_df).groupBy(*PANEL_KEY).agg(*latest_aggs, *version_aggs)


def get_rows_with_missing(panel: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return panel.where(col(column).isNull())


def compute_median_imputations(
    panel: DataFrame,
    column: str = "fortnightly_subscribers",
    scope: Literal["own_period", "first_period"] = "own_period",
) -> DataFrame:
    """Return the rows where `column` is null, with the weekly median `imputed_value` and its sample size `n_donors`.

    By default, each row uses the median of its own market and week. With `scope="first_period"`, all rows in a
    market use the median of its first week with a missing value. The panel is scanned several times.
    """
    missing_df = get_rows_with_missing(panel, column)
    if scope == "own_period":
        weeks = missing_df.select(*MARKET_WEEK_KEY).distinct()
    elif scope == "first_period":
        weeks = missing_df.groupBy(*MARKET_KEY).agg(F.min("week").alias("week"))
    else:
        raise ValueError(f"unknown scope {scope!r}")

    donor_counts = salted_join_weekly(
        value_counts(panel, MARKET_WEEK_KEY, column), weeks, how="left_semi"
    )
    medians = (
        rank_values(donor_counts, MARKET_WEEK_KEY)
        .groupBy(*MARKET_WEEK_KEY)
        .agg(F.sum("n").alias("n_donors"), quantile(0.5).alias("imputed_value"))
    )
    if scope == "own_period":
        imputations = salted_join_weekly(missing_df, medians, how="left")
    else:
        imputations = salted_join(missing_df, medians.drop("week"), MARKET_KEY, "left")
    return imputations.withColumn("n_donors", zeroifnull("n_donors"))


def impute_weekly_median(
    panel: DataFrame,
    column: str = "fortnightly_subscribers",
    scope: Literal["own_period", "first_period"] = "own_period",
) -> DataFrame:
    """Impute nulls in `column` using `compute_median_imputations`. Rows that have a value are not shuffled."""
    imputed_df = compute_median_imputations(panel, column, scope).withColumn(
        column, col("imputed_value")
    )
    return panel.where(col(column).isNotNull()).unionByName(
        imputed_df.select(*panel.columns)
    )
