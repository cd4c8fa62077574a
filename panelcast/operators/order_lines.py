"""Weekly demand panels built from dated order lines, for businesses that do not export a weekly feed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    explode,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
    when,
)

from panelcast.functions.dates import DAYS_PER_WEEK, truncate_to_week
from panelcast.functions.statistics import mean_across, sum_or_zero
from panelcast.sources.folders import materialize

UNKNOWN_SEGMENT = "unknown"


def get_orders_with_week(orders: DataFrame) -> DataFrame:
    """Return the keys and `week` of each order with a non-null order date."""
    dated_orders = orders.where(col("o_orderdate").isNotNull())
    return dated_orders.select(
        "o_orderkey", "o_custkey", truncate_to_week(col("o_orderdate")).alias("week")
    )


def get_all_weeks(orders: DataFrame) -> Column:
    """Return an array of all weeks from the first order to the last."""
    week_range = sequence(
        F.min("week"), F.max("week"), make_dt_interval(lit(DAYS_PER_WEEK))
    )
    return get_orders_with_week(orders).select(week_range).scalar()


def _collect_latest_weeks(df: DataFrame, n_weeks: int) -> Column:
    latest_weeks = (
        df.select(unix_date("week").alias("day"))
        .distinct()
        .orderBy(desc("day"))
        .take(n_weeks)
    )
    return array(
        *(date_from_unix_date(lit(epoch_day)) for (epoch_day,) in latest_weeks)
    ).cast("array<date>")


def get_latest_weeks(orders: DataFrame, n_weeks: int) -> Column:
    """Return an array of the last `n_weeks` weeks that have an order."""
    return _collect_latest_weeks(get_orders_with_week(orders), n_weeks)


def build_weekly_panel(
    orders: DataFrame,
    order_lines: DataFrame,
    parts: DataFrame,
    group_mapping: Mapping[str, str],
    weeks: Column,
) -> DataFrame:
    """Aggregate demand per product group for each week in the `weeks` array, zero-filling weeks without sales.

    `group_mapping` maps each output column to its source column in `parts`.
    """
    products = parts.select(
        col("p_partkey").alias("l_partkey"),
        *(col(source).alias(name) for name, source in group_mapping.items()),
    ).dropna(subset=list(group_mapping))
    orders_in_range = get_orders_with_week(
        orders.where(col("o_orderdate") >= array_min(weeks))
    )
    # Both joins read directly from their shuffles, so AQE can split partitions skewed by a product or an order.
    sales = (
        order_lines.join(orders_in_range, col("l_orderkey") == col("o_orderkey"))
        .join(products, "l_partkey")
        .groupBy("week", *group_mapping)
        .agg(
            sum_or_zero("l_quantity").cast("double").alias("box_orders"),
            count("*").alias("n_lines"),
            count_distinct("o_custkey").alias("n_customers"),
        )
    )
    date_spine = (
        products.select(*group_mapping)
        .distinct()
        .select(explode(weeks).alias("week"), *group_mapping)
    )
    return date_spine.join(sales, ["week", *group_mapping], "left").fillna(0)


def compute_segment_preferences(
    customers: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    parts: DataFrame,
    horizon: int,
) -> DataFrame:
    """Compare each product type's share within a customer segment with its share across all segments.

    The last `horizon` weeks with sales are held out and forecast by applying each share to the segment's weekly
    quantity. The errors show whether segmentation improves accuracy. Only positive, finite quantities are included.
    """
    quantity = col("l_quantity").cast("double")
    segments = customers.select(
        col("c_custkey").alias("o_custkey"), col("c_mktsegment").alias("segment")
    )
    sales = materialize(
        order_lines.where((quantity > 0) & (quantity < float("inf")))
        .join(get_orders_with_week(orders), col("l_orderkey") == col("o_orderkey"))
        .join(
            parts.where(col("p_type").isNotNull()), col("l_partkey") == col("p_partkey")
        )
        .groupBy("o_custkey", "week", col("p_type").alias("box_type"))
        .agg(F.sum(quantity).alias("quantity"))
        .join(segments, "o_custkey", "left")
        .fillna({"segment": UNKNOWN_SEGMENT}),
        "sales",
    )
    # Index 0 covers all training weeks; holdout weeks are indexed from 1.
    week_index = array_position(_collect_latest_weeks(sales, horizon), col("week"))
    week_indices = range(horizon + 1)
    segment_type_totals = sales.groupBy("segment", "box_type").agg(
        count_distinct(when(week_index == 0, col("o_custkey"))).alias("n_customers"),
        *(
            sum_or_zero(when(week_index == i, col("quantity"))).alias(f"pair_{i}")
            for i in week_indices
        ),
    )
    segment_type_totals = materialize(segment_type_totals, "pairs")
    segment_totals = segment_type_totals.groupBy("segment").agg(
        *(F.sum(f"pair_{i}").alias(f"segment_{i}") for i in week_indices)
    )
    type_totals = segment_type_totals.groupBy("box_type").agg(
        F.sum("pair_0").alias("pooled")
    )

    shares = {
        "segment": col("pair_0") / col("segment_0"),
        "overall": col("pooled") / segment_type_totals.select(F.sum("pair_0")).scalar(),
    }

    def holdout_mae(share: Column) -> Column:
        return mean_across(
            [
                F.abs(share * col(f"segment_{i}") - col(f"pair_{i}"))
                for i in week_indices[1:]
            ]
        )

    pairs_with_train_sales = (
        segment_type_totals.where(col("pair_0") > 0)
        .join(segment_totals, "segment")
        .join(type_totals, "box_type")
    )
    return pairs_with_train_sales.select(
        "segment",
        "box_type",
        "n_customers",
        col("pair_0").alias("box_orders"),
        *(share.alias(f"{name}_share") for name, share in shares.items()),
        (shares["segment"] / shares["overall"]).alias("preference"),
        *(holdout_mae(share).alias(f"mae_{name}") for name, share in shares.items()),
    )
