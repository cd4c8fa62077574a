"""Tests for the attention-based quality classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm.quality import (
    AttentionPass,
    extract_passage_features,
    fit_quality_model,
    initial_weights,
)
from panelcast.llm.training import SampleLimits, labelled_sample
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_DDL = "doc_id long, quality int"
# Synthetic spam.
SPAM_TEXT = "BUY$$$ NOW!!! " * 30


def generate_corpus(start_id, n_docs):
    """Generate documents where every fourth one has a single spam passage among many clean ones."""
    rng = random.Random(start_id)
    return [
        (
            doc_id,
            f"{generate_text(rng, rng.randint(0, 900))} {SPAM_TEXT * (doc_id % 4 == 0)}{generate_text(rng, rng.randint(20, 900))}",
        )
        for doc_id in range(start_id, start_id + n_docs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)] + [
        (None, 1),
        (9001, None),
        (777, 0),
    ]
    docs = with_conflicting_columns(
        make_df(spark, generate_corpus(0, 120) + make_edge_case_rows())
    )
    return fit_quality_model(docs, make_df(spark, labels, LABELS_DDL))


def test_attention_locates_spam_passage_in_held_out_documents(spark, model):
    for row in model.score(make_df(spark, generate_corpus(1000, 60))).collect():
        assert (row.score >= 0.5) == (row.doc_id % 4 > 0)
        if row.score < 0.5:
            assert "$$$" in row.text[row.decisive.start : row.decisive.end]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = extract_passage_features(
        pa.array([text for _, text in generate_corpus(0, 3)])
    )[0]
    labels = np.array([0, 1, 1])
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights(rng).items()
    }

    def compute_loss(name, delta):
        scores = AttentionPass(weights | {name: weights[name] + delta}, features).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, grad in AttentionPass(weights, features).gradient(labels).items():
        delta = rng.normal(0, 1e-6, grad.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-3)


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    result = model.score(
        with_conflicting_columns(make_df(spark, make_edge_case_rows()))
    ).collect()
    assert len(result) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 and row.key == "mine" for row in result
    )
    assert len({round(row.score, 9) for row in result if not row.text}) == 1


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs = make_df(spark, generate_corpus(0, 120))
    labels = make_df(spark, [(doc_id, 1) for doc_id in range(120)], LABELS_DDL)
    assert (
        len(labelled_sample(docs, labels, "quality", SampleLimits(max_documents=30)))
        == 30
    )
    sample = labelled_sample(docs, labels, "quality", SampleLimits(max_bytes=200_000))
    assert (
        180_000
        < sum(len(text.encode()) for text in sample["text"].to_pylist())
        <= 200_000
    )
    assert sample == labelled_sample(
        docs.repartition(7), labels, "quality", SampleLimits(max_bytes=200_000)
    )


def test_empty_documents_or_labels(spark, model):
    assert model.score(make_df(spark, [])).count() == 0
    docs = make_df(spark, [(1, "text"), (2, None)])
    assert {
        row.score
        for row in fit_quality_model(docs, make_df(spark, [], LABELS_DDL))
        .score(docs)
        .collect()
    } == {0.5}
