"""Tests for exact deduplication and the structure of its hash index."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from panelcast.llm import exact_dedup
from tests.llm.corpus import (
    ASCII_LOWERCASE_MAP,
    bag,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def rows():
    rng = random.Random(1)
    texts = (
        [generate_text(rng, 6) for _ in range(120)]
        + ["Hot text"] * 60
        + ["HOT TEXT", "hot  text", "É", "é"]
    )
    return (
        list(enumerate(rng.choices(texts, k=400) + texts[-4:])) + make_edge_case_rows()
    )


def compute_expected_rows(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").translate(ASCII_LOWERCASE_MAP)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("options", [{}, {"bucket_capacity": 2, "key_bits": 3}])
def test_finds_duplicates_by_content_despite_hash_collisions(spark, options):
    result = exact_dedup.find_exact_duplicates(
        with_conflicting_columns(make_df(spark, rows())), **options
    )
    assert bag(result.collect()) == bag(compute_expected_rows(rows()))


def test_only_buckets_over_capacity_are_split(spark):
    index = exact_dedup.build_index(make_df(spark, rows()), bucket_capacity=8)
    directory = index.directory.collect()
    bucket_sizes = Counter(row.bucket for row in index.chains.collect())
    global_depth = max(row.local_depth for row in directory)
    assert sorted(row.slot for row in directory) == list(range(2**global_depth))
    assert len({row.local_depth for row in directory}) > 1
    assert max(bucket_sizes.values()) <= 8
    for bucket in {row.bucket for row in directory}:
        assert (
            sum(
                size
                for other, size in bucket_sizes.items()
                if bin(other).startswith(bin(bucket >> 1))
            )
            > 8
        )


def test_hash_collisions_are_chained(spark):
    chains = exact_dedup.build_index(
        make_df(spark, list(enumerate("abcdefgh"))), key_bits=1
    ).chains.collect()
    for key in (0, 1):
        chain_positions = sorted(row.link for row in chains if row.key == key)
        assert chain_positions == list(range(len(chain_positions)))
    assert len(chains) == 8


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark):
    docs = with_conflicting_columns(make_df(spark, rows()))
    deduped = exact_dedup.drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert not bag(deduped.collect()) - bag(docs.collect())
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(
        row[0] for row in compute_expected_rows(rows()) if row[3]
    )


def test_empty_input(spark):
    assert exact_dedup.find_exact_duplicates(make_df(spark, [])).count() == 0
    assert exact_dedup.drop_exact_duplicates(make_df(spark, [])).count() == 0
