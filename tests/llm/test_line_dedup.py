"""Tests that winnowing removes exactly the same lines as a brute-force sliding-window scan."""

import random

import pytest

from panelcast.llm.line_dedup import remove_repeated_runs, winnow
from panelcast.llm.queries import without_repeated_lines
from tests.llm.corpus import (
    bag,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows, min_run):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        non_blank, removed = [
            i for i, line in enumerate(lines) if line.strip(" \t\r")
        ], set()
        for start in range(len(non_blank) - min_run + 1):
            run = tuple(lines[i] for i in non_blank[start : start + min_run])
            if run in seen:
                removed.update(non_blank[start : start + min_run])
            seen.add(run)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines) if text else 0,
            len(removed),
            tuple(sorted(removed)),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_matches_brute_force(spark, min_run):
    rng = random.Random(min_run)
    lines = [generate_text(rng, 3) for _ in range(5)] + ["", "menu", "menu"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 14))))
        for doc_id in range(150)
    ] + make_edge_case_rows()
    result = remove_repeated_runs(
        with_conflicting_columns(make_df(spark, rows)), min_run
    ).collect()
    actual = [
        (row.doc_id, row.text, row.n_lines, row.n_removed, tuple(row.removed_lines))
        for row in result
    ]
    assert bag(actual) == bag(brute_force_line_dedup(rows, min_run))
    assert any(row.n_removed for row in result) and {row.key for row in result} == {
        "mine"
    }


def test_extends_matches_in_both_directions_and_keeps_short_runs(spark):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\na\nb\n\nc\nd\ne\ny"), (3, "a\nb\nz")]
    texts = dict(
        remove_repeated_runs(make_df(spark, rows)).select("doc_id", "text").collect()
    )
    assert texts == {1: rows[0][1], 2: "x\n\ny", 3: rows[2][1]}


def test_query_removes_repeated_single_lines_and_pairs(spark, tmp_path):
    rows = [
        (1, "menu\na\nb"),
        (2, "x\nmenu\ny"),
        (3, "a\nb\nz"),
        (4, "menu"),
        (5, "c\n\nd\n\nc"),
    ]
    make_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    texts = dict(
        without_repeated_lines(spark, str(tmp_path)).select("doc_id", "text").collect()
    )
    assert texts == {1: rows[0][1], 2: "x\ny", 3: "z", 4: "", 5: "c\n\nd\n"}


def test_only_window_minima_become_fingerprints(spark):
    assert 700 < winnow(make_df(spark, make_edge_case_rows()[-1:]), 9).count() < 900


def test_empty_input(spark):
    assert remove_repeated_runs(make_df(spark, [])).count() == 0
