"""N-grams of integer symbols, encoded as binary keys for distributed tables: four big-endian bytes per symbol."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, unhex

from panelcast.llm.arrays import RaggedArray, splitmix64_mix, concat_ranges
from panelcast.llm.batches import Columns, map_batches, map_partitions
from panelcast.llm.joins import FILTER_WORDS
from panelcast.llm.texts import as_binary, utf8_bytes

SYMBOL_BYTES = 4
# Approximate maximum number of n-grams per counting bucket, which bounds task memory.
BUCKET_STRINGS = 1 << 19
# A Bloom filter is built in shards of this many 64-bit words, each by a single task.
FILTER_PART_WORDS = 1 << 14


def encode_unigram(symbol: Column) -> Column:
    """Encode a single symbol as a binary key."""
    return unhex(lpad(F.hex(symbol), 2 * SYMBOL_BYTES, "0"))


def packed(texts: RaggedArray) -> pa.Array:
    """Pack each row of symbols into one binary value."""
    return as_binary(
        RaggedArray(texts.values.astype(">i4").view(np.uint32), texts.offsets)
    ).cast(pa.binary())


def encode_ngrams(
    texts: RaggedArray, ends: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Encode the n-grams with the given inclusive end positions and lengths as binary keys."""
    return packed(
        RaggedArray.of_sizes(
            texts.values[concat_ranges(ends - lengths + 1, lengths)], lengths
        )
    )


def decode_ngrams(ngrams: pa.Array) -> RaggedArray:
    """Decode each binary value into a row of symbols."""
    raw_bytes = utf8_bytes(ngrams)
    return RaggedArray(
        raw_bytes.values.view(">i4").astype(np.int64), raw_bytes.offsets // SYMBOL_BYTES
    )


def valid_end_mask(texts: RaggedArray, length: int) -> np.ndarray:
    """Mark the positions where an n-gram of this length can end without crossing a text boundary."""
    mask = np.ones(len(texts.values), bool)
    mask[concat_ranges(texts.offsets[:-1], np.minimum(texts.sizes, length - 1))] = False
    return mask


def _merge_counts(entries: np.ndarray) -> np.ndarray:
    """Sum counts by n-gram. Each column of `entries` holds an n-gram's symbols followed by its count."""
    *key_cols, count_col = names = [str(i) for i in range(len(entries))]
    sums = (
        pa.table(list(entries), names)
        .group_by(key_cols, use_threads=False)
        .aggregate([(count_col, "sum")])
    )
    return np.stack([sums[name].to_numpy() for name in (*key_cols, f"{count_col}_sum")])


def find_frequent_ngrams(
    texts: DataFrame,
    n_symbols: int,
    length: int,
    min_count: int,
    candidate_fn: Callable[[RaggedArray], np.ndarray],
) -> DataFrame:
    """Return each n-gram (`string`) of this length that occurs at least `min_count` times, with its `count`.

    Only end positions marked by `candidate_fn` are counted. `n_symbols` is the total number of symbols in `texts`.
    Counts are pre-aggregated per batch so that common n-grams do not become hot keys, then shuffled as one block
    per bucket, which is much cheaper than one row per n-gram.
    """
    n_buckets = n_symbols // BUCKET_STRINGS + 1

    def count_and_bucket(encoded_texts: pa.Array) -> Columns:
        symbols = decode_ngrams(encoded_texts)
        ends = np.flatnonzero(candidate_fn(symbols) & valid_end_mask(symbols, length))
        symbol_cols = [symbols.values[ends - lag] for lag in reversed(range(length))]
        entries = _merge_counts(np.array([*symbol_cols, np.ones_like(ends)], np.int32))
        hashes = np.zeros(entries.shape[1], np.uint64)
        for symbol_col in entries[:-1]:
            hashes = splitmix64_mix(hashes + symbol_col.astype(np.uint64))
        bucket = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
        sizes = np.bincount(bucket)
        sorted_entries = entries.astype(np.int32).take(
            np.argsort(bucket, kind="stable"), axis=1
        )
        blocks = RaggedArray.of_sizes(
            sorted_entries.T.ravel(), sizes[sizes > 0] * len(entries)
        )
        return {"bucket": np.flatnonzero(sizes), "block": packed(blocks)}

    def aggregate_bucket(blocks: pa.Table) -> pa.Table:
        partial_counts = np.frombuffer(
            b"".join(blocks["block"].to_pylist()), ">i4"
        ).reshape(-1, length + 1)
        entries = _merge_counts(np.ascontiguousarray(partial_counts.T, np.int32))
        entries = entries[:, entries[-1] >= min_count]
        ngrams = RaggedArray.of_sizes(
            entries[:-1].T.ravel(), np.full(entries.shape[1], length)
        )
        return pa.table({"string": packed(ngrams), "count": entries[-1]})

    blocks = map_batches(texts, count_and_bucket, "bucket long, block binary")
    return blocks.groupBy("bucket").applyInArrow(
        aggregate_bucket, "string binary, count long"
    )


def _iter_ngram_hashes(texts: RaggedArray) -> Iterator[np.ndarray]:
    """Yield the hash of the n-gram ending at each position, for n = 1, 2 and so on."""
    symbols = (texts.values + 1).astype(np.uint64)
    hashes = np.zeros(len(texts.values), np.uint64)
    while True:
        hashes = splitmix64_mix(np.roll(hashes, 1) + symbols)
        yield hashes


def _bloom_positions(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and bitmask for each hash."""
    one = np.uint64(1)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), one << (
        hashes & 63
    ) | one << (hashes >> 6 & 63)


@dataclass(frozen=True)
class NgramBloomFilter:
    """A size-bounded Bloom filter that drops most n-grams absent from a table before they are shuffled.

    The false positive rate rises once the table exceeds a few tens of millions of n-grams, but results are unaffected.
    """

    words: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> NgramBloomFilter:
        """Build a filter from the table's `string` column."""
        n_words = min(table.count() // 2 + 1, FILTER_WORDS)
        n_shards = (n_words - 1) // FILTER_PART_WORDS + 1

        def hash_and_shard(ngrams: pa.Array) -> Columns:
            symbols = decode_ngrams(ngrams)
            hashes = np.zeros(len(ngrams), np.uint64)
            for length, position_hashes in enumerate(
                islice(_iter_ngram_hashes(symbols), symbols.sizes.max()), 1
            ):
                rows = np.flatnonzero(symbols.sizes == length)
                hashes[rows] = position_hashes[symbols.offsets[rows + 1] - 1]
            hashes.sort()
            shards, sizes = np.unique(
                _bloom_positions(hashes, n_words)[0] // FILTER_PART_WORDS,
                return_counts=True,
            )
            return {
                "part": shards,
                "hashes": as_binary(RaggedArray.of_sizes(hashes, sizes)).cast(
                    pa.binary()
                ),
            }

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            words = np.zeros((n_shards, FILTER_PART_WORDS), np.uint64)
            for batch in batches:
                hashes = utf8_bytes(batch["hashes"]).values.view(np.uint64)
                np.bitwise_or.at(words.ravel(), *_bloom_positions(hashes, n_words))
            for shard in np.flatnonzero(words.any(axis=1)):
                yield {"part": [shard], "words": [words[shard].tobytes()]}

        sharded_hashes = map_batches(
            table.select("string"), hash_and_shard, "part long, hashes binary"
        ).repartition("part")
        words = np.zeros((n_shards, FILTER_PART_WORDS), np.uint64)
        for shard, shard_bytes in map_partitions(
            sharded_hashes, build_shards, "part long, words binary"
        ).collect():
            words[shard] = np.frombuffer(shard_bytes, np.uint64)
        return cls(words.ravel()[:n_words])

    def _holds(self, hashes: np.ndarray) -> np.ndarray:
        word_idx, bitmask = _bloom_positions(hashes, len(self.words))
        return self.words[word_idx] & bitmask == bitmask

    def may_hold(self, texts: RaggedArray, length: int) -> np.ndarray:
        """Return whether the table might contain the n-gram of this length ending at each position."""
        return self._holds(
            next(islice(_iter_ngram_hashes(texts), length - 1, None))
        ) & valid_end_mask(texts, length)

    def may_hold_each(self, texts: RaggedArray, longest: int) -> np.ndarray:
        """Return the `may_hold` masks for lengths 1 to `longest`, one column per length."""
        by_length = enumerate(islice(_iter_ngram_hashes(texts), longest), 1)
        return np.column_stack(
            [
                self._holds(hashes) & valid_end_mask(texts, length)
                for length, hashes in by_length
            ]
        )
