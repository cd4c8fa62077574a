"""Distribution of weekly orders: summary statistics, box plot statistics and drift between two samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    median,
    percentile,
    stddev_samp,
    try_divide,
    when,
)

from panelcast.operators.events import by_event
from panelcast.operators.quantiles import (
    QUARTILES,
    quartiles,
    rank_values,
    value_counts,
)
from panelcast.operators.skew import salted_join, with_row_number, with_running_totals
from panelcast.schema import COUNT_COLUMNS, MARKET_KEY, SERIES_KEY
from panelcast.sources.folders import materialize

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
WHISKER_IQR_MULTIPLIER = 1.5


def summarize_series(panel: DataFrame) -> DataFrame:
    """Compute summary statistics of each series' orders, including the coefficient of variation `coeff_var`."""
    return (
        panel.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            count("box_orders").alias("n_values"),
            avg("box_orders").alias("mean_orders"),
            median("box_orders").alias("median_orders"),
            stddev_samp("box_orders").alias("std_orders"),
            F.min("box_orders").alias("min_orders"),
            F.max("box_orders").alias("max_orders"),
        )
        .withColumn("range_orders", col("max_orders") - col("min_orders"))
        .withColumn("coeff_var", try_divide("std_orders", "mean_orders"))
    )


def rank_by_volatility(summary: DataFrame) -> DataFrame:
    """Add `volatility_rank` to the output of `summarize_series`; rank 1 is each market's most volatile box type."""
    sort_order = [F.round("coeff_var", 9).desc_nulls_last(), "box_type"]
    # Materialize first: range partitioning samples its input, which would otherwise aggregate the whole panel twice.
    ranked_df = with_row_number(
        materialize(summary, "summary"), MARKET_KEY, sort_order, "volatility_rank"
    )
    return ranked_df.withColumn("volatility_rank", col("volatility_rank").cast("int"))


def _compute_box_plot_stats(values: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Aggregate rows of `value`, its frequency `n` and the group's quartiles into box plot statistics."""
    value = col("value")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_low_outlier = value < col("q1") - max_whisker_length
    is_high_outlier = value > col("q3") + max_whisker_length

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return values.groupBy(*group_key).agg(
        F.sum("n").alias("n_values"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.min(when(~is_low_outlier, value)).alias("whisker_low"),
        F.max(when(~is_high_outlier, value)).alias("whisker_high"),
        count_where(is_low_outlier).alias("n_low"),
        count_where(is_high_outlier).alias("n_high"),
    )


def compute_series_box_plots(panel: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each series' orders."""
    quartile_array = percentile("box_orders", list(QUARTILES.values())).over(
        Window.partitionBy(*SERIES_KEY)
    )
    values = (
        panel.where(col("box_orders").isNotNull())
        .select(
            *SERIES_KEY,
            col("box_orders").alias("value"),
            lit(1).alias("n"),
            quartile_array.alias("spread"),
        )
        .withColumns(
            {name: col("spread")[index] for index, name in enumerate(QUARTILES)}
        )
    )
    return _compute_box_plot_stats(values, SERIES_KEY)


def compute_event_box_plots(panel: DataFrame) -> DataFrame:
    """Compute box plot statistics for each market's event and non-event weeks, pooling all box types."""
    group_key = [*MARKET_KEY, "event_type", "in_event"]
    labeled_df = by_event(panel).where(col("in_event").isNotNull())
    ranked_df = rank_values(
        value_counts(labeled_df, group_key, "box_orders"), group_key
    )
    group_quartiles = ranked_df.groupBy(*group_key).agg(*quartiles())
    return _compute_box_plot_stats(
        salted_join(
            ranked_df.select(*group_key, "value", "n"),
            group_quartiles,
            group_key,
            "left",
            spread_by="value",
        ),
        group_key,
    )


def compute_sample_drift(
    past_df: DataFrame, recent_df: DataFrame, columns: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Compute both samples' size and mean, and their exact Kolmogorov-Smirnov distance, per market and column."""
    group_key = [*MARKET_KEY, "column_name"]
    samples = past_df.select(
        *MARKET_KEY, *columns, lit(False).alias("is_recent")
    ).unionByName(recent_df.select(*MARKET_KEY, *columns, lit(True).alias("is_recent")))
    value = col("value")
    is_recent = col("is_recent")
    counts = (
        samples.unpivot(
            [*MARKET_KEY, "is_recent"], list(columns), "column_name", "value"
        )
        .groupBy(*group_key, "value")
        .agg(
            count(when(~is_recent, value)).alias("past"),
            count(when(is_recent, value)).alias("recent"),
        )
    )
    cdf_diff = try_divide("past_so_far", "past_total") - try_divide(
        "recent_so_far", "recent_total"
    )
    sample_names = ["past", "recent"]
    return (
        with_running_totals(counts, group_key, ["value"], sample_names)
        .groupBy(*group_key)
        .agg(
            *(F.sum(name).alias(f"n_{name}") for name in sample_names),
            *(
                try_divide(F.sum(value * col(name)), F.sum(name)).alias(f"mean_{name}")
                for name in sample_names
            ),
            F.max(F.abs(cdf_diff)).alias("max_gap"),
        )
    )
