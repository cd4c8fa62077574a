"""Scalability tests for the corpus operators: data skew, bounded work and physical plans."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, concat_ws, count, lit, spark_partition_id

from panelcast.llm import exact_dedup, joins, line_dedup, linking, url_filter
from panelcast.llm.jaccard_join import similar_components
from tests.llm.corpus import bag, make_df, generate_text
from tests.llm.test_url_filter import CAPTURES_DDL, ENTRIES_DDL
from tests.support import CLUSTER_PLAN_OPTIONS, physical_plan, session_options


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, -1, id div 4) AS key")
    with session_options(spark, CLUSTER_PLAN_OPTIONS):
        aggregated_df = joins.with_group_aggregates(df, ["key"], "id", size=count("*"))
        actual = aggregated_df.withColumn("task", spark_partition_id()).collect()
    expected_df = df.selectExpr("key", "id", "count(*) OVER (PARTITION BY key)")
    assert bag(row[:3] for row in actual) == bag(expected_df.collect())
    assert max(bag(row[3:] for row in actual).values()) < 5000


@pytest.mark.parametrize("filter_words", [1, joins.FILTER_WORDS])
def test_saturated_key_filter_does_not_change_join_result(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    lookup_df = spark.range(0, 5000, 10).selectExpr("id AS key", "-id AS finding")
    joined_df = joins.left_join_sparse(
        spark.range(5000), col("id"), lookup_df, "negated"
    )
    assert bag(joined_df.collect()) == bag(
        (key, None if key % 10 else -key) for key in range(5000)
    )


def test_large_near_duplicate_cluster_is_linked_in_bounded_groups_at_linear_cost(
    spark, monkeypatch
):
    base_text = generate_text(random.Random(18), 100)
    group_sizes = []
    original_compare = linking._hold_meetings

    def compare_spy(members_df, *args):
        group_sizes.extend(
            size for _, size in members_df.groupBy("meeting").count().collect()
        )
        return original_compare(members_df, *args)

    monkeypatch.setattr(linking, "_hold_meetings", compare_spy)
    docs = spark.range(3000).select(
        col("id").alias("doc_id"), concat_ws(" ", lit(base_text), "id").alias("text")
    )
    assert (
        similar_components(docs, tile_bytes=1 << 16).where("component_id = 0").count()
        == 3000
    )
    assert max(group_sizes) < 200 and sum(group_sizes) < 3100


def test_dataframe_only_operators_avoid_python_udfs_and_cross_joins(spark, monkeypatch):
    plans, original_write = [], DataFrameWriter.parquet

    def write_spy(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    docs = make_df(spark, [(1, "a")])
    classified_df = url_filter.classify_captures(
        make_df(spark, [], CAPTURES_DDL), make_df(spark, [], ENTRIES_DDL)
    )
    plans += map(
        physical_plan,
        (
            exact_dedup.find_exact_duplicates(docs),
            line_dedup.remove_repeated_runs(docs),
            classified_df,
        ),
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))
