"""Tests for aggregations and lookup joins that shuffle keys in blocks."""

from collections import Counter

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from panelcast.llm import key_blocks
from tests.llm.corpus import make_df

WORDS = ["", "a", "é", "a\x00", *(f"same-beginning-{i}-same-end" for i in range(40))]
TEXTS = [
    (doc_id, " ".join(WORDS[doc_id % 9 :: doc_id % 4 + 1] * 2)) for doc_id in range(60)
]


def test_counts_are_summed_across_batches_and_buckets(spark):
    def count_words(texts):
        return pc.value_counts(pc.split_pattern(texts, " ").flatten()).flatten()

    result = key_blocks.sum_counts_by_key(
        make_df(spark, TEXTS).select("text"), count_words, batch_bytes=2000
    )
    expected = Counter(word.encode() for _, text in TEXTS for word in text.split(" "))
    assert sorted(result.collect()) == sorted(expected.items())


def test_lookup_join_returns_matched_values_or_zeros(spark, monkeypatch):
    def extract_keys(texts, doc_ids):
        words = pc.split_pattern(texts, " ")
        return words.flatten(), {
            "doc_id": doc_ids.take(pc.list_parent_indices(words)),
            "word": words.flatten(),
        }

    def build_output(payload, lookup_values):
        return {**payload, "number": lookup_values[:, 0], "half": lookup_values[:, 1]}

    monkeypatch.setattr(key_blocks, "BUCKET_KEYS", 1)
    lookup = {word: (i, i / 2) for i, word in enumerate(WORDS[::2], 1)}
    lookup_df = make_df(
        spark,
        [(word, *values) for word, values in lookup.items()],
        "word string, n long, half double",
    )
    docs = make_df(spark, TEXTS).select("text", "doc_id")
    schema = "doc_id long, word string, number double, half double"
    expected = [
        (doc_id, word, *lookup.get(word, (0, 0)))
        for doc_id, text in TEXTS
        for word in text.split(" ")
    ]
    assert sorted(
        key_blocks.batch_lookup_join(
            docs, lookup_df, extract_keys, build_output, schema, 2000
        ).collect()
    ) == sorted(expected)


def test_payload_is_compressed_losslessly_for_shuffle(spark, monkeypatch):
    numbers = np.random.default_rng(3).integers(0, 4096, 200_000, np.int32)
    shuffle_bytes = []
    original_by_bucket = key_blocks._by_bucket

    def record_shuffle_bytes(blocks):
        shuffle_bytes.extend(
            blocks.agg(F.sum(length("keys") + length("values"))).first()
        )
        return original_by_bucket(blocks)

    def extract_keys(texts):
        return texts[:0], {"number": numbers}

    def build_output(payload, lookup_values):
        return {
            "unchanged": [np.array_equal(payload["number"], numbers)],
            "answers": [len(lookup_values)],
        }

    monkeypatch.setattr(key_blocks, "_by_bucket", record_shuffle_bytes)
    docs = make_df(spark, [(1, "a")]).select("text")
    lookup_df = make_df(spark, [("a", 1)], "word string, n long")
    assert key_blocks.batch_lookup_join(
        docs, lookup_df, extract_keys, build_output, "unchanged boolean, answers long"
    ).collect() == [(True, 0)]
    assert sum(shuffle_bytes) < numbers.nbytes / 2
