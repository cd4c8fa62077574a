"""Tests that the skew helpers return exact results and distribute large groups across partitions."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from panelcast.operators import quantiles, skew
from panelcast.sources.folders import materialize
from tests.support import (
    CLUSTER_PLAN_OPTIONS,
    assert_same_rows,
    get_final_plan,
    physical_plan,
    session_options,
)


@pytest.fixture(autouse=True)
def cluster_plans(spark):
    with session_options(spark, CLUSTER_PLAN_OPTIONS):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with half of its rows in market 20 and the rest in 40 small markets."""
    return spark.range(0, 20_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 20, id % 80) as market_id",
        "0 as week",
        "string(id) as box_type",
        "pmod(hash(id), 5000) as value",
    )


def get_max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_running_totals_match_window_sums(rows):
    order_by = [desc("value"), "box_type"]
    window = Window.partitionBy("market_id")
    totals_df = skew.with_running_totals(rows, ["market_id"], order_by, ["value"])
    assert_same_rows(
        totals_df,
        rows.select(
            "*",
            F.sum("value").over(window.orderBy(*order_by)),
            F.sum("value").over(window),
        ),
    )
    assert len(totals_df.inputFiles()) == 8


def test_group_is_split_despite_ties_on_first_sort_key(spark, rows):
    numbered_df = skew.with_row_number(
        rows.where("market_id = 20"), ["market_id"], ["week", "box_type"], "number"
    )
    sorted_rows = sorted(numbered_df.collect(), key=lambda row: row.box_type)
    assert [row.number for row in sorted_rows] == list(range(1, 10_001))
    assert (
        max(spark.read.parquet(file).count() for file in numbered_df.inputFiles())
        < 2500
    )


def test_quantiles_match_numpy(rows):
    ranked_df = quantiles.rank_values(
        quantiles.value_counts(rows, ["market_id"], "value"), ["market_id"]
    )
    probabilities = [0, 0.1, 0.5, 0.999, 1]
    expected = [
        (market, *np.quantile(group.value, probabilities).tolist())
        for market, group in rows.toPandas().groupby("market_id")
    ]
    assert_same_rows(
        ranked_df.groupBy("market_id").agg(
            *(quantiles.quantile(float(p)) for p in probabilities)
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(rows, how):
    lookup_df = rows.where("market_id < 40").groupBy("market_id").count()
    assert_same_rows(
        skew.salted_join(rows, lookup_df, ["market_id"], how),
        rows.join(lookup_df, "market_id", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(rows):
    lookup_df = rows.groupBy("market_id").agg(F.max("value"))
    assert get_max_partition_rows(rows.join(lookup_df, "market_id")) >= 10_000
    assert (
        get_max_partition_rows(skew.salted_join(rows, lookup_df, ["market_id"])) < 5000
    )


@pytest.mark.parametrize("threshold, broadcast", [("10m", True), ("100", False)])
def test_lookup_table_is_broadcast_or_salted_but_not_both(
    spark, rows, threshold, broadcast
):
    lookup_df = materialize(rows.groupBy("market_id").count(), "counts")
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = physical_plan(skew.salted_join(rows, lookup_df, ["market_id"]))
    assert ("BroadcastHashJoin" in plan, "explode" in plan) == (
        broadcast,
        not broadcast,
    )


def test_aqe_splits_skewed_partitions_in_weekly_join(spark, rows):
    small_partition_options = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_options(spark, small_partition_options):
        joined_df = skew.salted_join_weekly(
            rows, rows.groupBy("market_id", "week").count(), how="left"
        )
        assert "skew=true" in get_final_plan(joined_df)


def test_replicate_rows_distributes_copies_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("many", 10_001), ("one", 1), ("none", 0)], "name string, times bigint"
    )
    replicated_df = skew.replicate_rows(counts_df, "times", batch=100)
    assert dict(replicated_df.groupBy("name").count().collect()) == {
        "many": 10_001,
        "one": 1,
    }
    assert get_max_partition_rows(replicated_df) < 2500
