"""Tests for the suffix-tree language model."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import udf

from panelcast.llm import suffix_tree, symbol_strings
from panelcast.llm.arrays import RaggedArray
from panelcast.llm.suffix_tree import GrowthConfig, fit_language_model
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def generate_second_order_text(rng, length):
    """Generate random text in which `a b` is always followed by `c`."""
    tokens = []
    for _ in range(length):
        tokens.append("c" if tokens[-2:] == ["a", "b"] else rng.choice("abcdef"))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    return fit_language_model(
        make_df(
            spark,
            [(doc_id, generate_second_order_text(rng, 400)) for doc_id in range(60)],
        )
    )


@pytest.mark.parametrize("common_words", [16, suffix_tree.COMMON_WORDS])
def test_counts_and_base_scores_match_brute_force(spark, monkeypatch, common_words):
    monkeypatch.setattr(suffix_tree, "COMMON_WORDS", common_words)
    rng = random.Random(13)
    long_words = " ".join(["x" * 40, "X" * 40, "y" * 50])
    train_rows = [
        *((doc_id, generate_text(rng, 50)) for doc_id in range(40)),
        (41, long_words),
        *make_edge_case_rows(),
    ]
    rows = [*train_rows, (50, f"unseen {'z' * 60} {long_words}")]
    counts = Counter(token for _, text in train_rows for token in [*words(text), None])
    total = counts.total()

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in [*words(text), None]]
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            doc_id or 0,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            base_score,
        )

    actual = (
        fit_language_model(make_df(spark, train_rows))
        .score(with_conflicting_columns(make_df(spark, rows)))
        .collect()
    )
    assert np.allclose(
        sorted((row[0] or 0, *row[1:5]) for row in actual),
        sorted(compute_expected_row(*row) for row in rows),
        1e-11,
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def build_brute_force_scorer(train_texts):
    """Build a dictionary-based reference model and return a function that scores text token by token."""
    counts = Counter(word for text in train_texts for word in [*words(text), ""])
    suffix_classes = range(suffix_tree.NUM_SUFFIX_CLASSES)

    def to_symbol(word):
        suffix = word.encode()[-2:]
        return (
            word
            if counts[word] >= 5
            else (31 * suffix[0] + sum(suffix[1:])) % len(suffix_classes)
        )

    weights = Counter(dict.fromkeys(suffix_classes, 0.5))
    next_counts = defaultdict(Counter)
    for word, count in counts.items():
        weights[to_symbol(word)] += count + 0.5
    for text in train_texts:
        sequence = ("", *map(to_symbol, words(text)), "")
        for i in range(1, len(sequence)):
            for start in range(max(i - 3, 0), i):
                next_counts[sequence[start:i]][sequence[i]] += 1

    @cache
    def get_probability(context, next_symbol):
        if not context:
            return weights[next_symbol] / weights.total()
        context_count = next_counts[context].total()
        frequent = {symbol: n for symbol, n in next_counts[context].items() if n >= 5}
        backoff_probs = {
            symbol: get_probability(context[1:], symbol) for symbol in frequent
        }
        cells = [
            *zip(frequent.values(), backoff_probs.values()),
            (context_count - sum(frequent.values()), 1 - sum(backoff_probs.values())),
        ]
        if 2 * sum(
            n * math.log(n / (context_count * prob)) for n, prob in cells if n
        ) <= 4 * len(frequent):
            return get_probability(context[1:], next_symbol)
        smoothed_probs = {
            symbol: (n - 0.75 + 5 * backoff_probs[symbol]) / (context_count + 5)
            for symbol, n in frequent.items()
        }
        return (
            smoothed_probs.get(next_symbol)
            or get_probability(context[1:], next_symbol)
            * (1 - sum(smoothed_probs.values()))
            / cells[-1][1]
        )

    def score(text):
        context, log_prob = ("",), 0
        for word in [*words(text), ""]:
            log_prob += math.log10(
                get_probability(context, to_symbol(word))
                * (counts[word] + 0.5)
                / weights[to_symbol(word)]
            )
            context = (*context[-2:], to_symbol(word))
        return log_prob

    return score


@pytest.mark.parametrize("saturated", [False, True])
def test_scores_match_brute_force_for_contexts_too_rare_to_broadcast(
    spark, monkeypatch, saturated
):
    monkeypatch.setattr(suffix_tree, "COMMON_WORDS", 200)
    if saturated:
        monkeypatch.setattr(symbol_strings, "FILTER_WORDS", 1)
    rng = random.Random(16)
    phrases = [f"left{i} in the right{i}" for i in range(30)] + [
        generate_text(rng, 3) for _ in range(60)
    ]
    texts = [
        " ".join(
            [
                *rng.choices(phrases, k=3),
                generate_second_order_text(rng, 20),
                generate_text(rng, 4),
            ]
        )
        for _ in range(300)
    ]
    rows = list(enumerate([None, "", *texts]))
    model = fit_language_model(
        make_df(spark, rows[:250]), GrowthConfig(min_probability=0.005)
    )
    reference_score = build_brute_force_scorer([text for _, text in rows[:250]])
    actual = dict(model.score(make_df(spark, rows)).select("doc_id", "score").collect())
    assert actual == pytest.approx(
        {doc_id: reference_score(text) for doc_id, text in rows}, rel=1e-9
    )


def test_frequent_long_word_is_scored_without_a_join(spark):
    url = "https://example.org/" + "é" * 5000
    tree = fit_language_model(
        make_df(spark, [(doc_id, f"see {url}") for doc_id in range(30)])
    ).tree
    result = tree.read(pa.array([f"see {url}", f"see {url}x"]), pa.array([1, 2]))
    assert result["n_known"].tolist() == [3, 2]
    assert [len(rare_words) for rare_words in result["rare"]] == [0, 1]
    assert tree.common.nbytes < 100


def test_retains_only_significant_contexts(model):
    tree = model.tree
    vocabulary = tree.common.to_pylist()
    bigrams = tree.levels[1]
    retained = {
        (vocabulary[a], vocabulary[b])
        for a, b in zip(
            *np.divmod(bigrams.keys[bigrams.retained], len(tree.symbol_weights))
        )
    }
    assert ("a", "b") in retained
    # Allow for the significance test's false positive rate of up to about 5%.
    assert sum(last != "b" for _, last in retained) <= 0.05 * len(bigrams.keys)


def test_next_symbol_probabilities_sum_to_one(model):
    num_symbols = len(model.tree.symbol_weights)
    rng = random.Random(14)
    for context in [
        [0, 1, 2],
        [3, 1, 2],
        *([rng.randrange(1, 9) for _ in range(3)] for _ in range(50)),
    ]:
        texts = RaggedArray.of_sizes(
            np.array([[0, *context, symbol] for symbol in range(num_symbols)]).ravel(),
            np.full(num_symbols, 5),
        )
        assert model.tree.symbol_probabilities(texts)[4::5].sum() == pytest.approx(1)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    rng = random.Random(15)
    text = generate_second_order_text(rng, 3000)
    rows = [(1, text), (2, " ".join(rng.sample(text.split(), 3000)))]
    original, shuffled = model.score(make_df(spark, rows)).orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score + 30 < original.base_score < original.score - 30


def test_tree_without_contexts_ignores_word_order(spark):
    docs = make_df(spark, [(1, "a b " * 20), (2, "a a b b " * 10)])
    first, second = (
        fit_language_model(docs, GrowthConfig(max_context=0)).score(docs).collect()
    )
    assert first.score == pytest.approx(second.score)


def test_empty_tables(spark, model):
    assert model.score(make_df(spark, [])).count() == 0
    (row,) = (
        fit_language_model(make_df(spark, []))
        .score(make_df(spark, [(1, "two words")]))
        .collect()
    )
    assert row[:5] == (1, 3, 0, 0, pytest.approx(0)) and row.score < 0


def test_scoring_does_not_materialize_rare_words_or_symbol_strings(
    spark, model, monkeypatch
):
    schemas = []
    original_materialize = suffix_tree.materialize

    def materialize_spy(df, *args):
        schemas.append(df.schema.simpleString())
        return original_materialize(df, *args)

    monkeypatch.setattr(suffix_tree, "materialize", materialize_spy)
    rows = [
        (1, "a b c unseen"),
        (2, "a b c unseen"),
        (2, "a b c unseen"),
        (None, "a b c unseen"),
    ]
    scores = [row.score for row in model.score(make_df(spark, rows)).collect()]
    assert scores == pytest.approx([scores[0]] * 4, rel=1e-12)
    assert not [
        schema
        for schema in schemas
        if "word:string" in schema or "array<binary>" in schema
    ]


def test_ngram_counts_are_exact_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(symbol_strings, "BUCKET_STRINGS", 100)
    symbols = np.random.default_rng(17).integers(0, 7, (40, 50)) * 70_000
    packed_symbols = symbol_strings.packed(
        RaggedArray.of_sizes(symbols.ravel(), np.full(40, 50))
    )
    texts_df = spark.createDataFrame(pa.table({"symbols": packed_symbols})).repartition(
        3
    )
    ngrams_df = symbol_strings.find_frequent_ngrams(
        texts_df, symbols.size, 3, 5, lambda texts: texts.values > 0
    )
    ngram_ends = [
        (text, end)
        for text in symbols.astype(">i4")
        for end in range(2, 50)
        if text[end]
    ]
    counts = Counter(text[end - 2 : end + 1].tobytes() for text, end in ngram_ends)
    assert sorted(ngrams_df.collect()) == sorted(
        item for item in counts.items() if item[1] >= 5
    )


def test_scoring_reads_each_text_once(spark, model):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs = make_df(spark, [(doc_id, "a b c unseen") for doc_id in range(5)])
    assert (
        len(model.score(docs.withColumn("text", count_reads("text"))).collect())
        == read_count.value
        == 5
    )
