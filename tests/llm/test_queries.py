"""Tests for the built-in corpus queries against the sample tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest

from panelcast.llm import definitions, queries
from tests.support import assert_same_rows


def connect_database(data_dir):
    connection = duckdb.connect()
    for table in ("documents", "labels", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, definitions.EXACT_DUPLICATES_SQL),
        (queries.without_repeated_lines, definitions.LINE_DEDUP_SQL),
        (queries.near_copies, definitions.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact_copies", "without_repeated_lines", "near_copies"],
)
def test_query_matches_reference_sql(spark, medium, query, sql):
    assert_same_rows(
        query(spark, medium).collect(), connect_database(medium).sql(sql).fetchall()
    )


def test_contamination_flags_all_verbatim_leaks_with_few_false_positives(spark, medium):
    verbatim_sql = (
        "SELECT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    )
    leaked_ids = {
        doc_id for (doc_id,) in connect_database(medium).sql(verbatim_sql).fetchall()
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium).collect()
        if row.contaminated
    }
    assert (
        leaked_ids
        and leaked_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(leaked_ids)
    )


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_classifiers_are_accurate_without_label_leakage(
    spark, medium, tmp_path, query, label, folds, fold
):
    connection = connect_database(medium)
    true_labels = dict(connection.sql(f"SELECT doc_id, {label} FROM labels").fetchall())
    rows = query(spark, medium).orderBy("doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) > 0.93
    )

    flipped_label_expr = f"if(doc_id IN {[row.doc_id for row in held_out]}, 1 - {label}, {label}) AS {label}"
    connection.sql(
        f"SELECT * REPLACE ({flipped_label_expr}) FROM labels"
    ).write_parquet(f"{tmp_path}/labels.parquet")
    connection.sql("FROM documents").write_parquet(f"{tmp_path}/documents.parquet")
    rerun_rows = query(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert np.allclose([row.score for row in rerun_rows], [row.score for row in rows])


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_documents(spark, medium):
    rows = queries.language_model_scores(spark, medium).where("held_out").collect()
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)


def test_all_queries_handle_invalid_utf8(spark, tmp_path):
    # Deliberately invalid UTF-8: an unexpected continuation byte and a truncated multi-byte sequence.
    words = " ".join(f"word{i}" for i in range(60))
    docs = spark.range(2).selectExpr(
        "id AS doc_id", f"concat(string(X'80'), '{words}', string(X'E282')) AS text"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.withColumnRenamed("doc_id", "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs.selectExpr("doc_id", "1 AS quality", "1 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    public_members = [
        value for name, value in vars(queries).items() if not name.startswith("_")
    ]
    all_queries = [
        value
        for value in public_members
        if getattr(value, "__module__", None) == queries.__name__
    ]
    with ThreadPoolExecutor(5) as pool:
        assert (
            list(
                pool.map(
                    lambda query: len(query(spark, str(tmp_path)).collect()),
                    all_queries,
                )
            )
            == [2] * 9
        )


def test_tokenization_round_trips_all_documents(spark, medium):
    assert (
        queries.piece_ids(spark, medium).where("round_trip").count()
        == connect_database(medium).table("documents").shape[0]
    )
