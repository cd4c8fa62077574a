"""Tests that the Jaccard join produces the same connected components as an all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm.components import connected_components
from panelcast.llm.jaccard_join import (
    ParitySketches,
    drop_similar,
    similar_components,
    similar_pairs,
)
from panelcast.llm.linking import SimilarityConfig
from panelcast.llm.texts import split_words
from tests.llm.corpus import (
    bag,
    find_connected_components,
    mutate_text,
    make_df,
    make_edge_case_rows,
    generate_text,
    shingles,
    with_conflicting_columns,
)


def generate_texts():
    """Generate star and chain edit clusters near the threshold and size-band boundaries, plus shared boilerplate."""
    rng, texts = random.Random(3), []
    for size in (1, 2, 4, 6, 11, 19, 34, 66, 70, 130, 260):
        base = chain_text = generate_text(rng, size)
        texts += [
            base,
            base.upper(),
            *(
                mutate_text(rng, base, rng.randint(1, size // 25 + 2))
                for _ in range(20)
            ),
        ]
        for _ in range(12):
            texts.append(chain_text := mutate_text(rng, chain_text, size // 70 + 1))
    footer = generate_text(rng, 60)
    texts += [f"{generate_text(rng, rng.randint(1, 25))} {footer}" for _ in range(80)]
    rng.shuffle(texts)
    return texts


def compute_expected_rows(rows, width, percent):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    sets = [shingles(text, width) for _, text in rows]
    return [
        (row[0], len(shingle_set), rows[root][0])
        for row, shingle_set, root in zip(
            rows, sets, find_connected_components(sets, percent)
        )
    ]


@pytest.mark.parametrize(
    "width, percent, tile_bytes", [(4, 85, 1 << 19), (5, 80, 2048), (1, 40, 4096)]
)
def test_matches_brute_force_across_tile_sizes(spark, width, percent, tile_bytes):
    rows = list(enumerate(generate_texts())) + make_edge_case_rows()
    result = similar_components(
        with_conflicting_columns(make_df(spark, rows)),
        SimilarityConfig(width, percent / 100),
        tile_bytes,
    )
    assert bag(row[:3] for row in result.collect()) == bag(
        compute_expected_rows(rows, width, percent)
    )


def test_similar_pairs_lists_each_pair_of_duplicate_groups_once(spark):
    rows = list(enumerate(generate_texts() * 2))
    canonical_ids = {text: doc_id for doc_id, text in reversed(rows)}
    sets = sorted((doc_id, shingles(text, 5)) for text, doc_id in canonical_ids.items())
    similarities = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in itertools.combinations(sets, 2)
    ]
    pairs, members = similar_pairs(make_df(spark, rows), tile_bytes=4096)
    assert bag(pairs.collect()) == bag(pair for pair in similarities if pair[2] >= 0.8)
    assert dict(members.collect()) == {
        doc_id: canonical_ids[text] for doc_id, text in rows
    }


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("a", 17)),
        (3, make_text("b", 19)),
        (4, make_text("b", 16)),
    ]
    result = similar_components(make_df(spark, rows), SimilarityConfig(1, 0.85)).select(
        "doc_id", "component_id"
    )
    assert dict(result.collect()) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    rng = random.Random(4)
    base = generate_text(rng, 200)
    variants = [mutate_text(rng, base, n_edits) for n_edits in range(30)]
    sketches = ParitySketches(4, 17, 20).folded(
        split_words(pa.array(variants)).shingle_hashes(4).distinct(), 8
    )
    distance = np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    difference = np.array(
        [len(shingles(base, 4) ^ shingles(text, 4)) for text in variants]
    )
    assert (distance <= difference).all() and distance.sum() > 0.9 * difference.sum()


def test_drop_similar_keeps_first_row_per_component(spark):
    base = generate_text(random.Random(6), 100)
    docs = with_conflicting_columns(
        make_df(
            spark,
            [(3, base), (2, base + " more"), (None, base), *make_edge_case_rows()],
        )
    )
    deduped = drop_similar(docs)
    assert deduped.columns == docs.columns
    assert bag(row[:2] for row in deduped.collect()) == bag(
        {(2, base + " more"), *make_edge_case_rows()}
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(7).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 500) for leaf in range(100, 300)),
        (900, 900),
    ]
    result = dict(
        connected_components(make_df(spark, edges, "a long, b long")).collect()
    )
    assert result == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 300), 500], 100
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(spark, rows):
    assert bag(similar_components(make_df(spark, rows)).collect()) == bag(
        (row[0], 0, row[0], 1) for row in rows
    )
