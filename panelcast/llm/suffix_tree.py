"""Language model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Word counts for the training corpus are kept in a distributed table. Words that reach a minimum count get their own
symbol. Every other word maps to the symbol of its suffix class and takes a count-weighted share of its probability.

The tree is also built in distributed tables, one level per pass over the corpus. A context is a candidate if it
reaches the minimum count, and is retained if its next-symbol distribution diverges significantly from that of its
shorter suffix. Each token is scored using the longest retained suffix of the preceding text.

The most frequent words and n-grams are broadcast with the tasks to avoid hot keys. The rest are looked up by join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.llm.arrays import RaggedArray, SortedKeys, find, concat_ranges, records
from panelcast.llm.batches import BATCH_BYTES, Columns, map_batches
from panelcast.llm.columns import text_or_empty
from panelcast.llm.key_blocks import batch_lookup_join, sum_counts_by_key
from panelcast.llm.symbol_strings import (
    SYMBOL_BYTES,
    NgramBloomFilter,
    find_frequent_ngrams,
    packed,
    encode_unigram,
    encode_ngrams,
    decode_ngrams,
)
from panelcast.llm.texts import Words, split_words, utf8_bytes
from panelcast.sources.folders import materialize

# The end-of-text token is the empty word, which sorts first and so is symbol 0. It also marks the start of a text.
END_SYMBOL = 0
NUM_SUFFIX_CLASSES = 251
# Words with a relative frequency of at least 1 / COMMON_WORDS are broadcast, so there are at most this many of them.
# All other word counts are looked up by join, where no word in the training corpus is a hot key.
COMMON_WORDS = 1 << 21
MAX_WORD_BYTES = 32
# Every batch is probed with all common words regardless of its size, so use larger batches to amortize the cost.
READ_BYTES = 2 * BATCH_BYTES
# Smoothing parameters: the pseudocount added to each word count, the absolute discount subtracted from each n-gram
# count, and the weight (in observations) of the lower-order distribution.
PSEUDOCOUNT = 0.5
DISCOUNT = 0.75
PRIOR_WEIGHT = 5.0
# IDs for non-broadcast symbols are assigned independently within this many hash buckets.
NUM_ID_BUCKETS = 4096
# A text's n-grams are several times larger than the text, so scoring runs in this many sequential chunks.
SCORING_PARTS = 4
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class GrowthConfig:
    """Hyperparameters for growing the tree.

    An n-gram is frequent if it occurs at least `min_count` times, regardless of corpus size. A context is
    retained if its G-statistic, twice its count times the Kullback-Leibler divergence from its suffix, exceeds
    `min_divergence` per frequent successor.

    Frequent n-grams with a relative frequency of at least `min_probability` are broadcast, at most
    `1 / min_probability` of each length, and the rest are looked up by join. This does not affect scores.
    """

    max_context: int = 3
    min_probability: float = 1e-5
    min_count: int = 5
    min_divergence: float = 4.0

    def __post_init__(self) -> None:
        if (
            not 1 / COMMON_WORDS <= self.min_probability <= 1
            or self.min_count < 1
            or self.max_context < 0
        ):
            raise ValueError(
                f"min_probability must be from 1/{COMMON_WORDS} to 1, and min_count positive"
            )


@dataclass(frozen=True)
class TreeLevel:
    """The broadcast n-grams of one length, sorted by `keys` (context index, then last symbol).

    `probability` is the conditional probability of the last symbol. If an n-gram is `retained` as a context, an
    infrequent successor backs off to `escape` times its probability under the shorter context.
    """

    keys: np.ndarray
    probability: np.ndarray
    retained: np.ndarray
    escape: np.ndarray

    @cached_property
    def index(self) -> SortedKeys:
        """An index over the keys for repeated lookups."""
        return SortedKeys(self.keys)


def _split_bounded_words(texts: pa.Array) -> Words:
    """Tokenize texts, replacing words longer than `MAX_WORD_BYTES` with a SHA-256 digest truncated to 128 bits.

    Each digest gets a fixed suffix containing a space, so none collides with a real word and all share a suffix class.
    """
    words = split_words(texts)
    is_long = pc.greater(pc.binary_length(words.distinct), MAX_WORD_BYTES)
    long_words = words.distinct.filter(is_long).cast(pa.large_binary()).to_pylist()
    digests = pa.array(
        [f"{sha256(word).hexdigest()[:32]} #" for word in long_words],
        words.distinct.type,
    )
    return Words(words.codes, pc.replace_with_mask(words.distinct, is_long, digests))


def _suffix_classes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word to a suffix class."""
    suffixes = utf8_bytes(pc.binary_slice(words.cast(pa.binary()), -2))
    weights = np.where(
        np.arange(len(suffixes.values)) == suffixes.offsets[suffixes.rows], 31, 1
    )
    return suffixes.reduce(np.add, suffixes.values * weights) % NUM_SUFFIX_CLASSES


def _resolve_rare_words(batch: Columns, lookups: np.ndarray) -> RaggedArray:
    """Return each text's symbols, replacing a rare word's suffix class with its symbol from `lookups`, if any."""
    texts = decode_ngrams(batch["symbols"])
    symbols = lookups[:, 0].astype(np.int64)
    positions = (
        np.repeat(texts.offsets[:-1], pc.list_value_length(batch["rare"]))
        + batch["rare"].flatten().to_numpy()
    )
    texts.values[positions[symbols > 0]] = symbols[symbols > 0]
    return texts


@dataclass(frozen=True)
class SuffixTree:
    """The broadcast part of the model. The first `n_frequent` of the `common` words have their own symbols.

    The suffix classes come next, followed by one placeholder symbol that represents all non-broadcast symbols.
    """

    common: pa.Array
    common_counts: np.ndarray
    n_frequent: int
    symbol_counts: np.ndarray
    symbol_weights: np.ndarray
    levels: tuple[TreeLevel, ...]

    def _symbols(self, words: Words) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's symbols wrapped in `END_SYMBOL`, and each distinct word's index in `common` or -1."""
        # Building the hash table on the batch's words and probing with the model's is faster than the reverse.
        batch_idx = (
            pc.index_in(self.common, value_set=words.distinct).fill_null(-1).to_numpy()
        )
        common_idx = np.full(len(words.distinct), -1)
        common_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        is_frequent = (common_idx >= 0) & (common_idx < self.n_frequent)
        symbol_ids = np.where(
            is_frequent, common_idx, self.n_frequent + _suffix_classes(words.distinct)
        )
        sizes = words.codes.sizes
        texts = RaggedArray.of_sizes(np.full((sizes + 2).sum(), END_SYMBOL), sizes + 2)
        texts.values[concat_ranges(texts.offsets[:-1] + 1, sizes)] = symbol_ids[
            words.codes.values
        ]
        return texts, common_idx

    def _extensions(
        self, texts: RaggedArray, ngram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and keys of the (n+1)-grams formed by two consecutive broadcast n-grams."""
        is_candidate = (ngram_ids >= 0) & np.roll(ngram_ids >= 0, 1)
        is_candidate[texts.offsets[:-1]] = False
        positions = np.flatnonzero(is_candidate)
        return (
            positions,
            ngram_ids[positions - 1] * len(self.symbol_weights)
            + texts.values[positions],
        )

    def _strings(self, texts: RaggedArray) -> Iterator[np.ndarray]:
        """Yield, for each level, the index of the broadcast n-gram ending at each position, or -1."""
        ngram_ids = texts.values
        yield ngram_ids
        for level in self.levels[1:]:
            positions, keys = self._extensions(texts, ngram_ids)
            ngram_ids = np.full(len(ngram_ids), -1)
            ngram_ids[positions] = level.index.find(keys)
            yield ngram_ids

    def deepened(self, ngrams: pa.Table) -> SuffixTree:
        """Return a copy with a new level built from `string`, `probability` and `escape` (null unless retained)."""
        ngrams = ngrams.sort_by("string")
        keys, *next_symbols = (
            decode_ngrams(ngrams["string"].combine_chunks())
            .values.reshape(len(ngrams), -1)
            .T
        )
        for level, symbol in zip(self.levels, next_symbols):
            keys = find(level.keys, keys) * len(self.symbol_weights) + symbol
        probability = ngrams["probability"].to_numpy()
        escape = ngrams["escape"]
        level = TreeLevel(
            keys,
            probability,
            escape.is_valid().to_numpy(),
            escape.fill_null(1.0).to_numpy(),
        )
        return replace(self, levels=(*self.levels, level))

    def symbol_probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return each symbol's probability given its longest retained context, using only broadcast n-grams."""
        probability = self.levels[0].probability[texts.values]
        level_ids = list(self._strings(texts))
        for level, next_level, context_ids, ngram_ids in zip(
            self.levels, self.levels[1:], level_ids, level_ids[1:]
        ):
            idx = (
                np.flatnonzero(
                    (context_ids[:-1] >= 0) & level.retained[context_ids[:-1]]
                )
                + 1
            )
            backoff = probability[idx] * level.escape[context_ids[idx - 1]]
            probability[idx] = np.where(
                ngram_ids[idx] >= 0, next_level.probability[ngram_ids[idx]], backoff
            )
        return probability

    def read(self, texts: pa.Array, doc_ids: pa.Array) -> Columns:
        """Encode texts using the common words, and list the `rare` words that still need a lookup."""
        words = _split_bounded_words(texts)
        symbols, common_idx = self._symbols(words)
        word_idx = common_idx[words.codes.values]
        end_count = self.common_counts[END_SYMBOL]
        log_counts = np.where(
            word_idx >= 0, np.log10(self.common_counts + PSEUDOCOUNT)[word_idx], 0
        )
        rare = words.codes.where(word_idx < 0)
        rare_positions = (
            np.flatnonzero(word_idx < 0) - words.codes.offsets[rare.rows] + 1
        ).astype(np.int32)
        return {
            "doc_id": doc_ids,
            "n_tokens": words.codes.sizes + 1,
            "n_known": words.codes.sizes - rare.sizes + int(end_count > 0),
            "log_counts": words.codes.reduce(np.add, log_counts)
            + math.log10(end_count + PSEUDOCOUNT),
            "symbols": packed(symbols),
            "rare": rare.to_arrow(
                records(word=words.distinct.take(rare.values), at=rare_positions)
            ),
        }

    def _own(self, texts: RaggedArray) -> RaggedArray:
        """Replace all non-broadcast symbols with the placeholder symbol."""
        return RaggedArray(
            np.minimum(texts.values, len(self.symbol_weights) - 1), texts.offsets
        )

    def weigh(self, batch: Columns, lookups: np.ndarray) -> Columns:
        """Compute partial scores from the broadcast n-grams, given each rare word's symbol and count in `lookups`."""
        texts = _resolve_rare_words(batch, lookups)
        counts = lookups[:, 1]
        clipped = self._own(texts)
        rare = RaggedArray.of_sizes(
            counts, pc.list_value_length(batch["rare"]).to_numpy()
        )
        log_shares = np.log10(
            self.symbol_probabilities(clipped) / self.symbol_weights[clipped.values]
        )
        log_shares[clipped.offsets[:-1]] = 0
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": batch["n_tokens"],
            "n_known": batch["n_known"].to_numpy() + rare.where(counts > 0).sizes,
            "log_counts": batch["log_counts"].to_numpy()
            + rare.reduce(np.add, np.log10(counts + PSEUDOCOUNT)),
            "log_shares": clipped.reduce(np.add, log_shares),
            "completed": packed(texts),
        }

    def other_strings(
        self, completed: pa.Array, rows: pa.Array, rarer: NgramBloomFilter, longest: int
    ) -> tuple[pa.Array, Columns]:
        """Return the non-broadcast n-grams that pass the `rarer` Bloom filter, and their count per row."""
        texts = decode_ngrams(completed)
        mask = rarer.may_hold_each(texts, longest)
        for depth, ngram_ids in enumerate(self._strings(self._own(texts))):
            mask[:, depth] &= (
                ngram_ids < 0 if depth else ngram_ids == len(self.symbol_weights) - 1
            )
        ends, depths = np.nonzero(mask)
        return encode_ngrams(texts, ends, depths + 1), {
            "row": rows,
            "n_strings": np.diff(np.searchsorted(ends, texts.offsets)),
        }


def _materialize_zstd(table: DataFrame, label: str) -> DataFrame:
    """Materialize a table with Zstandard, since the default codec compresses symbol data poorly."""
    return materialize(table, label, "zstd")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as its result is materialized, to limit disk usage."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _read(
    docs: DataFrame, tree: SuffixTree, words: DataFrame, finalize: Callable, schema: str
) -> DataFrame:
    """Encode each batch, look up its rare words in `words`, and pass the batch and lookup results to `finalize`."""

    def prepare_lookup(texts: pa.Array, doc_ids: pa.Array) -> tuple[pa.Array, Columns]:
        batch = tree.read(texts, doc_ids)
        rare_words, positions = batch["rare"].flatten().flatten()
        return rare_words, {
            **batch,
            "rare": pa.ListArray.from_arrays(batch["rare"].offsets, positions),
        }

    texts = docs.select(text_or_empty().alias("text"), col("doc_id").cast("long"))
    return batch_lookup_join(
        texts.sortWithinPartitions("doc_id", "text"),
        words,
        prepare_lookup,
        finalize,
        schema,
        READ_BYTES,
    )


def _sum_weights(asked: Columns, weights: np.ndarray) -> Columns:
    ngram_weights = RaggedArray.of_sizes(weights[:, 0], asked["n_strings"].to_numpy())
    return {
        "row": asked["row"],
        "rest": ngram_weights.reduce(np.add, ngram_weights.values),
    }


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree and its training `vocabulary`: `n_types` rows of `word` and `count`, totaling `n_tokens`.

    Words longer than `MAX_WORD_BYTES` are stored as digests. `strings` holds each non-broadcast n-gram (`string`)
    and the `weight` that each occurrence adds to a text's score.
    """

    tree: SuffixTree
    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    strings: DataFrame
    string_filter: NgramBloomFilter
    max_context: int

    def _weigh_rarer(self, partial_scores: DataFrame) -> DataFrame:
        """Sum the weights of each row's non-broadcast n-grams as `rest`, and materialize the result."""
        prepare_lookup = partial(
            self.tree.other_strings,
            rarer=self.string_filter,
            longest=self.max_context + 1,
        )
        adjustments = batch_lookup_join(
            partial_scores.select("completed", "row"),
            self.strings,
            prepare_lookup,
            _sum_weights,
            "row long, rest double",
        )
        return _materialize_zstd(adjustments, "rest-of-scores")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per row of `docs`, with the log10 probability of its full text as `score`.

        Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. `n_known` of
        the `n_tokens` were seen in the training corpus, whose size is `train_tokens`. `base_score` is the unigram
        score with a pseudocount of 0.5, and `perplexity` is the model's per-token perplexity.

        A null or empty text has only the end-of-text token. Each row is scored independently, even if its `doc_id`
        is null or duplicated. Other columns are ignored.
        """
        with _eager_shuffle_cleanup(docs.sparkSession):
            words = self.vocabulary.select("word", zeroifnull("symbol"), "count")
            schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_shares double, completed binary"
            partial_scores = _read(docs, self.tree, words, self.tree.weigh, schema)
            partial_scores = _materialize_zstd(
                partial_scores.withColumn("row", monotonically_increasing_id()),
                "partial-scores",
            )
            chunks = (
                partial_scores.where(col("row") % SCORING_PARTS == i)
                for i in range(SCORING_PARTS)
            )
            adjustments = reduce(DataFrame.unionByName, map(self._weigh_rarer, chunks))

        log_total = math.log10(self.n_tokens + PSEUDOCOUNT * (self.n_types + 1))
        scored = (
            partial_scores.drop("completed")
            .join(adjustments.hint("shuffle_hash"), "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                "n_known",
                lit(self.n_tokens).cast("long").alias("train_tokens"),
                (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
                (col("log_counts") + col("log_shares") + zeroifnull("rest")).alias(
                    "score"
                ),
            )
        )
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


def _count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = _split_bounded_words(texts)
    distinct = pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)])
    counts = np.append(
        np.bincount(words.codes.values, minlength=len(words.distinct)), len(texts)
    )
    return distinct, counts


def _count_suffix_classes(words: pa.Array, counts: pa.Array) -> Columns:
    class_ids = _suffix_classes(words)
    tokens = np.bincount(class_ids, counts.to_numpy(), NUM_SUFFIX_CLASSES).astype(
        np.int64
    )
    return {
        "ending": np.arange(NUM_SUFFIX_CLASSES),
        "tokens": tokens,
        "types": np.bincount(class_ids, minlength=NUM_SUFFIX_CLASSES),
    }


def _build_root(
    vocabulary: DataFrame, n_tokens: int, min_count: int, min_common_count: int
) -> SuffixTree:
    """Build a tree with no levels. Words that reach `min_count` are symbols, and the rest map to suffix classes."""
    is_symbol = (col("word") == "") | (col("count") >= min_count)
    is_common = (col("word") == "") | (col("count") >= min_common_count)
    common = vocabulary.where(is_common).withColumn("is_symbol", is_symbol).toArrow()
    if not n_tokens:
        common = pa.table({"word": [""], "count": [0], "is_symbol": [True]})
    common = common.sort_by([("is_symbol", "descending"), ("word", "ascending")])
    common_counts = common["count"].to_numpy()
    n_frequent = pc.sum(common["is_symbol"]).as_py()

    tokens, types = np.zeros((2, n_frequent + NUM_SUFFIX_CLASSES), np.int64)
    tokens[:n_frequent] = common_counts[:n_frequent]
    class_counts = map_batches(
        vocabulary.where(~is_symbol),
        _count_suffix_classes,
        "ending long, tokens long, types long",
    )
    for class_id, *totals in (
        class_counts.groupBy("ending").sum("tokens", "types").collect()
    ):
        tokens[n_frequent + class_id], types[n_frequent + class_id] = totals
    (placeholder_weight,) = (
        vocabulary.where(is_symbol & ~is_common)
        .agg(zeroifnull(F.sum(col("count") + PSEUDOCOUNT)))
        .first()
    )
    # A suffix class's weight includes a pseudocount for each of its words, plus one for an unseen word.
    weights = np.append(tokens + PSEUDOCOUNT * (types + 1), placeholder_weight)
    return SuffixTree(
        common["word"].combine_chunks(),
        common_counts,
        n_frequent,
        np.append(tokens, 0),
        weights,
        (),
    )


def _assign_symbol_ids(words: DataFrame, first: int) -> DataFrame:
    """Assign each word a unique `symbol` ID no lower than `first`."""
    bucket = pmod(F.hash("word"), lit(NUM_ID_BUCKETS))
    rank = row_number().over(Window.partitionBy(bucket).orderBy("word")) - 1
    return _materialize_zstd(
        words.withColumn("symbol", first + rank * NUM_ID_BUCKETS + bucket), "symbols"
    )


def _build_first_level(tree: SuffixTree, symbol_lookup: DataFrame) -> DataFrame:
    """Build the unigram level: each symbol encoded as a `string`, with its `count` and `probability`."""
    broadcast_symbols = {
        "symbol": np.arange(len(tree.symbol_counts)),
        "count": tree.symbol_counts,
        "weight": tree.symbol_weights,
    }
    rare_symbols = symbol_lookup.select(
        "symbol", "count", (col("count") + PSEUDOCOUNT).alias("weight")
    )
    level = (
        symbol_lookup.sparkSession.createDataFrame(pa.table(broadcast_symbols))
        .unionByName(rare_symbols)
        .select(
            encode_unigram(col("symbol")).alias("string"),
            "count",
            (col("weight") / float(tree.symbol_weights.sum())).alias("probability"),
            lit(0.0).alias("gain"),
        )
    )
    return _materialize_zstd(level, "level")


def _frequent_candidate_mask(
    texts: RaggedArray, length: int, shorter: NgramBloomFilter | None
) -> np.ndarray:
    """Mark the end positions of n-grams whose prefix and suffix both pass the `shorter` filter (Apriori pruning)."""
    maybe_frequent = (
        shorter.may_hold(texts, length - 1)
        if shorter
        else np.ones(len(texts.values), bool)
    )
    return maybe_frequent & np.roll(maybe_frequent, 1)


def _build_next_level(
    texts: DataFrame,
    n_tokens: int,
    shorter: DataFrame,
    length: int,
    config: GrowthConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent n-grams of this length, and the `escape` weight of each retained context in `shorter`.

    An n-gram's `gain` is the log10 ratio of its last symbol's smoothed probability to its backoff probability.
    """
    candidate_fn = partial(
        _frequent_candidate_mask,
        length=length,
        shorter=NgramBloomFilter.of(shorter) if length > 2 else None,
    )
    frequent = find_frequent_ngrams(
        texts, n_tokens, length, config.min_count, candidate_fn
    )
    width = SYMBOL_BYTES * (length - 1)
    shorter = shorter.hint("shuffle_hash")
    join_keys = {
        "context": substring("string", 1, width),
        "suffix": substring("string", 1 + SYMBOL_BYTES, width),
    }
    ngrams = frequent.withColumns(join_keys).join(
        shorter.selectExpr("string AS context", "count AS seen"), "context"
    )
    ngrams = ngrams.join(
        shorter.selectExpr("string AS suffix", "probability AS expected"), "suffix"
    )
    ngrams = _materialize_zstd(ngrams.drop(*join_keys), "strings").withColumn(
        "context", join_keys["context"]
    )

    count, context_count, expected, n_successors = map(
        col, ("count", "seen", "expected", "followers")
    )
    contexts = ngrams.groupBy("context", "seen").agg(
        F.count("*").alias("followers"),
        F.sum(count).alias("count"),
        F.sum(expected).alias("expected"),
        F.sum(count * log(count / (context_count * expected))).alias("divergence"),
    )
    # Pool all infrequent successors into a single cell of the G-test.
    tail_count = context_count - count
    tail_prob = greatest(1 - expected, lit(1e-12))
    divergence = col("divergence") + tail_count * log(
        greatest(tail_count, lit(1)) / (context_count * tail_prob)
    )
    escape = ((tail_count + DISCOUNT * n_successors) / tail_prob + PRIOR_WEIGHT) / (
        context_count + PRIOR_WEIGHT
    )
    retained = contexts.where(2 * divergence > config.min_divergence * n_successors)
    retained = _materialize_zstd(
        retained.select("context", escape.alias("escape")), "contexts"
    ).hint("shuffle_hash")

    smoothed = (count - DISCOUNT + PRIOR_WEIGHT * expected) / (
        context_count + PRIOR_WEIGHT
    )
    level = ngrams.join(retained, "context", "left").select(
        "string",
        "count",
        when(col("escape").isNull(), expected).otherwise(smoothed).alias("probability"),
        zeroifnull(log10(smoothed / (expected * col("escape")))).alias("gain"),
    )
    return _materialize_zstd(level, "level"), retained.withColumnRenamed(
        "context", "string"
    )


def _grow(
    texts: DataFrame, n_tokens: int, level: DataFrame, config: GrowthConfig
) -> DataFrame:
    """Grow the tree from the unigram `level` and return all its n-grams. Only retained contexts have an `escape`."""
    completed_levels = []
    for length in range(2, config.max_context + 2):
        next_level, retained = _build_next_level(texts, n_tokens, level, length, config)
        if next_level.isEmpty():
            break
        completed_levels.append(level.join(retained, "string", "left"))
        level = next_level
    last_level = level.withColumn("escape", lit(None).cast("double"))
    return _materialize_zstd(
        reduce(DataFrame.unionByName, completed_levels, last_level), "tree"
    )


def _encode_training_texts(
    docs: DataFrame, tree: SuffixTree, symbol_lookup: DataFrame
) -> DataFrame:
    """Encode texts as `symbols` and materialize them, so tokenization and lookups run once for all levels."""

    def resolve_symbols(batch: Columns, lookups: np.ndarray) -> Columns:
        return {"symbols": packed(_resolve_rare_words(batch, lookups))}

    texts = docs.select("text", xxhash64("text").alias("doc_id"))
    return _materialize_zstd(
        _read(
            texts,
            tree,
            symbol_lookup.select("word", "symbol"),
            resolve_symbols,
            "symbols binary",
        ),
        "symbol-texts",
    )


def fit_language_model(
    docs: DataFrame, config: GrowthConfig = GrowthConfig()
) -> LanguageModel:
    """Fit a model on the full texts in `docs`. Null texts are treated as empty, and rows are not deduplicated.

    All counts are exact. Empty input produces a uniform distribution over symbols.
    """
    with _eager_shuffle_cleanup(docs.sparkSession):
        word_counts = sum_counts_by_key(
            docs.select(text_or_empty()), _count_words, READ_BYTES
        )
        vocabulary = _materialize_zstd(
            word_counts.select(col("key").cast("string").alias("word"), "count"),
            "vocabulary",
        )
        n_tokens, n_types = vocabulary.agg(
            zeroifnull(F.sum("count")), F.count("*")
        ).first()

        min_broadcast_count = max(
            config.min_count, math.ceil(config.min_probability * n_tokens)
        )
        min_common_count = min(min_broadcast_count, math.ceil(n_tokens / COMMON_WORDS))
        tree = _build_root(vocabulary, n_tokens, config.min_count, min_common_count)
        is_rare_symbol = (col("word") != "") & col("count").between(
            config.min_count, min_common_count - 1
        )
        symbol_lookup = _assign_symbol_ids(
            vocabulary.where(is_rare_symbol), len(tree.symbol_weights)
        )
        ngrams = _grow(
            _encode_training_texts(docs, tree, symbol_lookup),
            n_tokens,
            _build_first_level(tree, symbol_lookup),
            config,
        )

    length = F.length("string") / SYMBOL_BYTES
    is_broadcast_symbol = col("string") < encode_unigram(lit(len(tree.symbol_weights)))
    is_broadcast = when(length == 1, is_broadcast_symbol).otherwise(
        col("count") >= min_broadcast_count
    )
    broadcast_ngrams = (
        ngrams.where(is_broadcast)
        .select("string", "probability", "escape", length.alias("length"))
        .toArrow()
    )
    for order in np.unique(broadcast_ngrams["length"].to_numpy()):
        tree = tree.deepened(
            broadcast_ngrams.filter(pc.equal(broadcast_ngrams["length"], order))
        )

    # A retained context's escape weight is applied to every successor; a frequent successor's gain offsets it.
    weight = col("gain") + zeroifnull(log10("escape"))
    rare_ngrams = (
        ngrams.where(~is_broadcast)
        .select("string", weight.alias("weight"))
        .where(col("weight") != 0)
    )
    vocabulary = vocabulary.where(~is_rare_symbol).unionByName(
        symbol_lookup, allowMissingColumns=True
    )
    return LanguageModel(
        tree,
        vocabulary,
        n_tokens,
        n_types,
        rare_ngrams,
        NgramBloomFilter.of(rare_ngrams),
        config.max_context,
    )
