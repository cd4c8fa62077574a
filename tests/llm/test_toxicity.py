"""Tests for the toxicity tagger. The toxic terms are made-up nonsense words."""

import itertools
import random

import numpy as np
import pytest

from panelcast.llm.chain import ChainPosterior
from panelcast.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    SYLLABLES,
    bag,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_DDL = "doc_id long, toxic int"


def generate_corpus(start_id, num_docs):
    """Generate documents, giving every fifth two toxic terms (a fixed word or a stem with a random suffix)."""
    rng, rows = random.Random(start_id), []
    for doc_id in range(start_id, start_id + num_docs):
        tokens = generate_text(rng, rng.randint(10, 200)).split()
        for _ in range(2 * (doc_id % 5 == 0)):
            tokens.insert(
                rng.randrange(len(tokens)),
                rng.choice(["Wugwump!", "jaxy" + rng.choice(SYLLABLES)]),
            )
        rows.append((doc_id, " ".join(tokens)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (9001, 0),
        (9002, None),
        (5, 1),
    ]
    docs = with_conflicting_columns(
        make_df(spark, generate_corpus(0, 300) + make_edge_case_rows())
    )
    return fit_toxicity_model(docs, make_df(spark, labels, LABELS_DDL))


@pytest.mark.parametrize("starts", [[0], [0, 1, 1, 4, 7]])
def test_forward_backward_matches_brute_force_enumeration(starts):
    rng = np.random.default_rng(1)
    emissions = rng.normal(0, 2, 7)
    transitions = rng.normal(0, 2, (2, 2))
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=7)))
    counts = np.zeros((len(tag_sequences), 2, 2))
    for i in set(range(7)) - set(starts):
        counts[
            np.arange(len(tag_sequences)), tag_sequences[:, i - 1], tag_sequences[:, i]
        ] += 1
    weights = np.exp(
        tag_sequences @ emissions + (counts * transitions).sum(axis=(1, 2))
    )
    posterior = ChainPosterior(emissions, transitions, np.array(starts))
    assert np.allclose(posterior.marginals(), np.average(tag_sequences, 0, weights))
    assert np.allclose(posterior.expected_transitions(), np.average(counts, 0, weights))


def test_classifies_held_out_documents(spark, model):
    scored_rows = model.score(make_df(spark, generate_corpus(1000, 200))).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 5 == 0) for row in scored_rows)


def test_span_offsets_match_toxic_terms_even_at_end_of_long_text(spark, model):
    rows = [
        (1, "😀 ba, WUGWUMP jaxyqq! do"),
        (2, make_edge_case_rows()[-1][1] + " wugwump"),
        (3, "wugwump"),
    ]
    scored_rows = model.score(make_df(spark, rows).coalesce(1)).collect()
    spans = {
        row.doc_id: [row.text[span.start : span.end] for span in row.spans]
        for row in scored_rows
    }
    assert spans == {1: ["WUGWUMP jaxyqq"], 2: ["wugwump"], 3: ["wugwump"]}


def test_edge_case_rows_pass_toxicity_filter_unchanged(spark, model):
    docs = with_conflicting_columns(
        make_df(spark, [*make_edge_case_rows(), (1, "wugwump ba wugwump")])
    )
    assert all(
        0 <= row.score <= 1 and row.key == "mine" for row in model.score(docs).collect()
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns and bag(
        row[:2] for row in filtered_df.collect()
    ) == bag(make_edge_case_rows())


def test_empty_tables(spark, model):
    assert model.score(make_df(spark, [])).count() == 0
    docs = make_df(spark, generate_corpus(0, 10) + make_edge_case_rows())
    assert (
        fit_toxicity_model(docs, make_df(spark, [], LABELS_DDL))
        .drop_toxic(docs)
        .count()
        == docs.count()
    )
