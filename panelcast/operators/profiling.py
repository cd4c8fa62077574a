"""Data profiling: column statistics, date coverage, and approximate quantiles and cardinalities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelcast.functions.statistics import sum_or_zero
from panelcast.operators.cleaning import get_valid_rows
from panelcast.operators.hierarchy import with_territory
from panelcast.operators.quantiles import QUARTILES, quartiles
from panelcast.operators.skew import with_running_totals
from panelcast.schema import MARKET_KEY, MARKET_WEEK_KEY, PANEL_KEY, SERIES_KEY

PREVIEW_ROWS = 5
TAIL_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def preview_rows(
    df: DataFrame, order_cols: Sequence[str] = PANEL_KEY, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `n_rows` rows sorted by `order_cols`, since a DataFrame has no inherent order."""
    return df.orderBy(*order_cols).limit(n_rows)


def _count_column_values(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Count `rows` per column and `value`, including nulls. Every column appears, even if `df` is empty."""
    counts = (
        df.select(*(col(name).cast(data_type) for name in columns))
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    placeholders = df.sparkSession.tvf.explode(lit(list(columns))).select(
        col("col").alias("column_name"),
        lit(None).cast(data_type).alias("value"),
        lit(0).alias("rows"),
    )
    non_null_count = when(col("value").isNotNull(), col("rows")).otherwise(0)
    return counts.unionByName(placeholders).withColumn("n", non_null_count)


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's counts, mean, sample standard deviation, min, max and exact quartiles in one scan."""
    value, n = col("value"), col("n")
    counts = _count_column_values(df, columns, "double").withColumn("amount", value * n)
    ranked = with_running_totals(
        counts, ["column_name"], ["value", "rows"], ["n", "amount"]
    )
    mean = try_divide("amount_total", "n_total")
    return ranked.groupBy("column_name").agg(
        F.sum("rows").alias("n_rows"),
        F.sum(n).alias("n_values"),
        F.max(mean).alias("mean_value"),
        sqrt(try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)).alias(
            "std_value"
        ),
        F.min(value).alias("min_value"),
        *quartiles(),
        F.max(value).alias("max_value"),
    )


def text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each column to string and compute its row, non-null and distinct counts and most frequent value."""
    value, n = col("value"), col("n")
    most_frequent = F.min(when(value.isNotNull(), struct((-n).alias("rarity"), value)))
    return (
        _count_column_values(df, columns, "string")
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("n_rows"),
            sum_or_zero(n).alias("n_values"),
            count(value).alias("n_distinct"),
            most_frequent["value"].alias("top_value"),
            F.max(n).alias("top_count"),
        )
    )


def compute_coverage(panel: DataFrame) -> DataFrame:
    """Compute each market's week range, box type count and distribution of rows per week."""
    box_type_counts = panel.groupBy(*MARKET_KEY).agg(
        count_distinct("box_type").alias("n_box_types")
    )
    row_count_quartiles = percentile("rows", list(QUARTILES.values()))
    return (
        panel.groupBy(*MARKET_WEEK_KEY)
        .agg(count("*").alias("rows"))
        .join(box_type_counts, MARKET_KEY)
        .groupBy(*MARKET_KEY)
        .agg(
            count("*").alias("n_weeks"),
            F.max("n_box_types").alias("n_box_types"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            avg("rows").alias("rows_mean"),
            stddev_samp("rows").alias("rows_std"),
            F.min("rows").alias("rows_min"),
            *(
                row_count_quartiles[index].alias(f"rows_{name}")
                for index, name in enumerate(QUARTILES)
            ),
            F.max("rows").alias("rows_max"),
            bool_and(col("rows") == col("n_box_types")).alias("is_balanced"),
        )
    )


def estimate_territory_quantiles(
    panel: DataFrame, markets: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quantiles of weekly orders per territory, with a relative rank error of at most `rank_error`."""
    orders = with_territory(
        panel.where(col("box_orders").isNotNull()), markets, spread_by="week"
    )
    # Merging many partial sketches adds error, so request five times the accuracy to stay within the bound.
    approx_quantiles = percentile_approx(
        "box_orders", list(TAIL_QUANTILES.values()), int(5 / rank_error)
    )
    return orders.groupBy("territory").agg(
        count("*").alias("n_values"),
        F.min("box_orders").alias("min_orders"),
        *(
            approx_quantiles[index].alias(name)
            for index, name in enumerate(TAIL_QUANTILES)
        ),
        F.max("box_orders").alias("max_orders"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself for determinism: an unmerged sketch's estimate depends on input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_weekly_cardinality(
    typed_feed: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate weekly distinct counts of markets, box types and series, plus cumulative distinct series.

    The HyperLogLog sketches have a relative standard error of 1.04 / sqrt(2 ** precision_bits).
    """
    entity_keys = {
        "markets": MARKET_KEY,
        "box_types": ["box_type"],
        "series": SERIES_KEY,
    }
    sketches = (
        get_valid_rows(typed_feed)
        .groupBy("week")
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(xxhash64(*key_cols), precision_bits).alias(name)
                for name, key_cols in entity_keys.items()
            ),
        )
        .select(
            "week",
            "n_rows",
            "series",
            *(
                _estimate_cardinality(col(name)).alias(f"n_{name}")
                for name in entity_keys
            ),
        )
    )
    # An unpartitioned window is safe here: there is one fixed-size sketch per date, regardless of feed size.
    cumulative_window = Window.orderBy("week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sketches.withColumn("series", hll_union_agg("series").over(cumulative_window))
        .withColumn("n_series_to_date", _estimate_cardinality(col("series")))
        .drop("series")
    )
