"""Tests for deduplicating paragraphs and passages within paragraphs."""

import random

import numpy as np
import pytest

from panelcast.llm.arrays import RaggedArray
from panelcast.llm.substring_dedup import (
    cluster_paragraphs,
    remove_repeated_passages,
    tune_bands,
)
from tests.llm.corpus import (
    bag,
    find_connected_components,
    mutate_text,
    make_df,
    make_edge_case_rows,
    generate_text,
    shingles,
    with_conflicting_columns,
    words,
)


def test_tuned_bands_reach_target_recall():
    banding = tune_bands(0.8, 0.99)
    hashes = np.random.default_rng(0).integers(0, 2**64, (3000, 100), np.uint64)
    hash_sets = (
        RaggedArray.of_sizes(subset.ravel(), np.full(3000, 90))
        for subset in (hashes[:, :90], hashes[:, 10:])
    )
    left_keys, right_keys = map(banding.keys, hash_sets)
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.985
    assert banding.recall(0.3) < 0.05


def test_clusters_match_brute_force(spark):
    rng = random.Random(8)
    base_texts = [generate_text(rng, size) for size in (60, 90, 150, 300)]
    lines = [
        mutate_text(rng, rng.choice(base_texts), rng.randint(0, 4)) for _ in range(240)
    ]
    rows = [
        (doc_id, "\n".join(lines[3 * doc_id : 3 * doc_id + 3])) for doc_id in range(80)
    ]
    roots = find_connected_components([shingles(line, 5) for line in lines], 80)

    def to_line_index(position):
        return 3 * position.place.doc_id + position.line

    actual = {
        to_line_index(row.position): to_line_index(row["first"])
        for row in cluster_paragraphs(make_df(spark, rows)).collect()
    }
    assert actual == {
        line_index: root
        for line_index, root in enumerate(roots)
        if roots.count(root) > 1
    }


def test_removes_later_duplicates_and_preserves_other_text(spark):
    rng = random.Random(9)
    paragraph = generate_text(rng, 120)
    copied_passage = generate_text(rng, 50)
    short_passage = generate_text(rng, 35)
    unchanged_rows = [
        (1, f"é {generate_text(rng, 9)}\n{paragraph}"),
        (
            2,
            f"{generate_text(rng, 80)} {copied_passage} {generate_text(rng, 80)}\n{short_passage}",
        ),
    ]
    unchanged_rows += [
        (3, f"{generate_text(rng, 30)}\n{short_passage}"),
        *make_edge_case_rows(),
    ]
    texts_with_duplicates = {
        4: f"😀 before\n{mutate_text(rng, paragraph, 1)}\nafter",
        5: f"{generate_text(rng, 70)} {copied_passage.replace(' ', chr(10), 7)} {generate_text(rng, 70)}",
        6: "{0}\n{0}".format(generate_text(rng, 55)),
    }
    result = remove_repeated_passages(
        with_conflicting_columns(
            make_df(spark, [*unchanged_rows, *texts_with_duplicates.items()])
        )
    ).collect()
    assert bag(
        (row.doc_id, row.text) for row in result if not row.removed_words
    ) == bag(unchanged_rows)
    assert {row.key for row in result} == {"mine"}

    modified = {row.doc_id: row for row in result if row.removed_words}
    assert modified[4].text == "😀 before\n\nafter"
    assert modified[6].text == texts_with_duplicates[6].split("\n")[0] + "\n"
    ((start, end),) = modified[5].removed_spans
    assert (
        modified[5].text
        == texts_with_duplicates[5][:start] + texts_with_duplicates[5][end:]
    )
    assert (
        " ".join(words(texts_with_duplicates[5][start:end])) in copied_passage
        and modified[5].removed_words >= 40
    )


def test_removes_copied_passage_at_exact_word_boundaries(spark):
    rng = random.Random(19)
    source_words = generate_text(rng, 400).split()
    rows = []
    seen = set()
    expected = {}
    for doc_id in range(40):
        start = 55 * (doc_id % 4) + 20 - doc_id // 4
        unique_words = [f"own{doc_id}-{i}" for i in range(200)]
        tokens = (
            unique_words[: rng.choice([0, 3, 100])]
            + source_words[start : start + 50 + 2 * (doc_id // 4)]
            + unique_words[100:]
        )
        ngrams = [tuple(tokens[i : i + 50]) for i in range(len(tokens) - 49)]
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(50)
        }
        seen.update(ngrams)
        rows.append((doc_id, " ".join(tokens)))
        expected[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed_indices
        ]
    assert {
        row.doc_id: words(row.text)
        for row in remove_repeated_passages(make_df(spark, rows)).collect()
    } == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(spark, rows):
    actual = remove_repeated_passages(make_df(spark, rows)).collect()
    assert bag(row[:3] for row in actual) == bag((*row, 0) for row in rows)
