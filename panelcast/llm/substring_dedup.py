"""Deduplicate long passages across a corpus using paragraph-level MinHash LSH (Broder, 1997).

Paragraphs whose signatures collide in a band are verified by exact Jaccard similarity and clustered into connected
components. The first paragraph in each component is kept, and the rest are removed from their documents.

Paragraph-level matching misses passages that are embedded in a longer paragraph or span several short ones.
These are detected through excerpts: word n-grams selected at content-defined positions (winnowing), so that every
occurrence yields the same ones. Duplicate excerpts are then extended to the passage boundaries.
"""

import math
import re
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from panelcast.llm.arrays import RaggedArray, splitmix64_mix, concat_ranges, records
from panelcast.llm.batches import Columns, map_batches, with_computed_columns
from panelcast.llm.columns import (
    digest,
    place,
    valid_utf8_text,
    unique_column_name,
    text_or_empty,
)
from panelcast.llm.joins import (
    left_join_sparse,
    filter_possible_matches,
    with_group_aggregates,
)
from panelcast.llm.linking import (
    SimilarityConfig,
    count_unshared_keys,
    cluster_texts,
    assign_node_ids,
)
from panelcast.llm.texts import split_words
from panelcast.sources.folders import materialize

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding parameters for a MinHash signature of `bands` * `rows` values."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: RaggedArray) -> np.ndarray:
        """Compute one LSH bucket key per shingle set and band. All sets must be non-empty."""
        seeds = (
            splitmix64_mix(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(-1, 2)
        )
        values = shingles.values.astype(np.uint32)
        permuted = np.empty_like(values)
        keys = np.repeat(
            np.arange(self.bands, dtype=np.uint64)[:, None] << np.uint64(32),
            len(shingles),
            axis=1,
        )
        for hash_idx, (mask, multiplier) in enumerate(seeds):
            np.multiply(
                np.bitwise_xor(values, mask, out=permuted),
                multiplier | np.uint32(1),
                out=permuted,
            )
            band = hash_idx // self.rows
            keys[band] = splitmix64_mix(
                keys[band] + np.minimum.reduceat(permuted, shingles.offsets[:-1])
            )
        return keys.T.view(np.int64)


def tune_bands(threshold: float, recall: float, max_hashes: int = 128) -> BandingConfig:
    """Return the most selective banding within `max_hashes` that achieves `recall` at the similarity threshold."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if BandingConfig(bands, rows).recall(threshold) >= recall:
                return BandingConfig(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def _compute_band_keys(
    texts: DataFrame,
    banding: BandingConfig,
    similarity: SimilarityConfig,
    min_words: int,
) -> DataFrame:
    """Map (text, id) rows to their id (`owner`) and band `keys`, skipping texts shorter than `min_words` words."""

    def compute_batch(texts: pa.Array, text_ids: pa.Array) -> Columns:
        words = split_words(texts)
        eligible_idx = np.flatnonzero(words.codes.sizes >= min_words)
        keys = banding.keys(
            words.shingle_hashes(similarity.shingle_words).take(eligible_idx)
        )
        keys = RaggedArray(
            keys.ravel(), np.arange(len(eligible_idx) + 1) * banding.bands
        )
        return {"owner": text_ids.take(eligible_idx), "keys": keys.to_arrow()}

    return map_batches(texts, compute_batch, "owner long, keys array<long>")


def cluster_paragraphs(
    docs: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = SimilarityConfig(),
    recall: float = 0.999,
) -> DataFrame:
    """Return the `position` of each paragraph that has a near-duplicate, and the `first` position in its cluster.

    A paragraph is a line of at least `min_words` words. A position is a document key (`place`) and a `line` index.
    """
    banding = tune_bands(similarity.threshold, recall)
    lines = docs.select(place().alias("place"), "text").select(
        "place", posexplode(split(text_or_empty(), "\n"))
    )
    position = struct("place", col("pos").alias("line"))
    paragraphs = lines.where(octet_length("col") >= 2 * min_words - 1).select(
        col("col").alias("text"),
        xxhash64(position).alias("owner"),
        position.alias("position"),
    )

    # Add each paragraph's id (`owner`) as an extra key so that it gets a count even if all its bands are shared.
    keys = _compute_band_keys(
        paragraphs.drop("position"), banding, similarity, min_words
    )
    unshared_counts = count_unshared_keys(
        keys.select("owner", explode(array_append("keys", col("owner"))).alias("key"))
    )
    candidate_ids = materialize(
        unshared_counts.where(col("n_private") <= banding.bands), "suspects"
    )
    candidates = filter_possible_matches(
        paragraphs, col("owner"), candidate_ids.select("owner")
    ).join(candidate_ids, "owner")
    candidates = materialize(
        candidates.withColumn("digest", digest(col("text"))), "paragraphs"
    )

    texts = assign_node_ids(
        candidates.dropDuplicates(["digest"]), (col("n_private") - 1) / banding.bands
    )
    buckets = _compute_band_keys(
        texts.select("text", "node"), banding, similarity, min_words
    )
    buckets = buckets.select(
        col("owner").alias("node"), explode("keys").alias("bucket")
    )
    shared_buckets = with_group_aggregates(
        buckets,
        ["bucket"],
        "node",
        col("uses") > 1,
        uses=count("*"),
        leader=F.min("node"),
    )
    components = candidates.select("digest", "position").join(
        cluster_texts(texts, shared_buckets, similarity), "digest"
    )
    aggs = {"first": F.min("position"), "cluster_size": count("*")}
    clusters = with_group_aggregates(
        components, ["component"], "position", col("cluster_size") > 1, **aggs
    )
    return clusters.select("position", *aggs)


def _select_excerpts(texts: pa.Array, places: pa.Array, min_words: int) -> Columns:
    """Select the minimum-hash n-gram in each window of `min_words` words, where n is 80% of the window size."""
    length = excerpt_length(min_words)
    ngrams_per_window = min_words - length + 1
    words = split_words(texts)
    ngrams = words.shingle_hashes(length)
    window_starts = concat_ranges(
        ngrams.offsets[:-1], np.maximum(words.codes.sizes - min_words + 1, 0)
    )
    mask = np.zeros(len(ngrams.values), bool)
    if len(window_starts):
        mask[
            window_starts
            + sliding_window_view(ngrams.values, ngrams_per_window).argmin(axis=1)[
                window_starts
            ]
        ] = True
    excerpts = ngrams.where(mask)
    starts = (np.flatnonzero(mask) - ngrams.offsets[excerpts.rows]).astype(np.int32)
    return {
        "place": places,
        "excerpts": excerpts.to_arrow(
            records(key=excerpts.values.view(np.int64), word=starts)
        ),
    }


def excerpt_length(min_words: int) -> int:
    """Return the excerpt length in words. Longer excerpts need less extension, but more of them are selected."""
    return math.ceil(min_words * 4 / 5)


def find_repeated_excerpts(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return the `place` and starting `word` index of each excerpt that duplicates an earlier one."""
    texts = docs.select(text_or_empty(), place().alias("place"))
    schema = f"place {texts.schema['place'].dataType.simpleString()}, excerpts array<struct<key: long, word: int>>"
    doc_excerpts = materialize(
        map_batches(texts, partial(_select_excerpts, min_words=min_words), schema),
        "excerpts",
    )
    excerpts = doc_excerpts.select("place", inline("excerpts"))
    # Nearly all excerpts are unique, so count the keys alone first to avoid shuffling their positions.
    duplicate_keys = materialize(
        excerpts.groupBy("key").count().where("count > 1").select("key"),
        "repeated-keys",
    )
    candidates = materialize(
        filter_possible_matches(excerpts, col("key"), duplicate_keys),
        "repeated-excerpts",
    )
    candidates = candidates.select("key", struct("place", "word").alias("position"))
    aggs = {"first": F.min("position"), "uses": count("*")}
    duplicates = with_group_aggregates(
        candidates, ["key"], "position", col("uses") > 1, **aggs
    )
    return duplicates.where(col("position") > col("first")).select("position.*")


def _hash_ngrams(texts: pa.Array, places: pa.Array, length: int) -> Columns:
    """Hash every n-gram of `length` words, in text order."""
    ngrams = split_words(texts).shingle_hashes(length)
    return {
        "place": places,
        "keys": ngrams.to_arrow(pa.array(ngrams.values.view(np.int64))),
    }


def _find_boundary_ngrams(
    texts: pa.Array, places: pa.Array, starts: pa.Array, min_words: int
) -> Columns:
    """Find n-grams that share a `min_words` window with an excerpt at `starts` and include words no excerpt covers."""
    length = excerpt_length(min_words)
    max_extension = min_words - length
    ngrams = split_words(texts).shingle_hashes(length)
    mask = np.zeros(len(ngrams.values), bool)
    for row, doc_starts in enumerate(starts.to_pylist()):
        doc_mask = mask[ngrams.offsets[row] : ngrams.offsets[row + 1]]
        for prev_start, start, next_start in zip(
            [-math.inf, *doc_starts], doc_starts, [*doc_starts[1:], math.inf]
        ):
            if start - prev_start > length:
                doc_mask[max(start - max_extension, 0) : start] = True
            if next_start - start > length:
                doc_mask[start + 1 : start + 1 + max_extension] = True
    boundary_ngrams = ngrams.where(mask)
    word_idx = (np.flatnonzero(mask) - ngrams.offsets[boundary_ngrams.rows]).astype(
        np.int32
    )
    return {
        "key": boundary_ngrams.values.view(np.int64),
        "place": places.take(boundary_ngrams.rows),
        "word": word_idx,
    }


def extend_repeated_excerpts(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return the `place` and starting `word` index of each excerpt and boundary n-gram that also occurs earlier.

    A boundary n-gram may extend any earlier occurrence of its excerpt, not just the first, so all texts are searched.
    """
    excerpts = materialize(find_repeated_excerpts(docs, min_words), "later-excerpts")
    starts = excerpts.groupBy(col("place").alias("key")).agg(
        sort_array(collect_set("word")).alias("finding")
    )
    texts = docs.select(text_or_empty().alias("text"), place().alias("place"))
    place_ddl = f"place {texts.schema['place'].dataType.simpleString()}"
    position = struct("place", "word")
    affected_docs = left_join_sparse(texts, col("place"), starts, "starts").where(
        col("starts").isNotNull()
    )
    boundary_ngrams = map_batches(
        affected_docs,
        partial(_find_boundary_ngrams, min_words=min_words),
        f"key long, {place_ddl}, word int",
    )
    boundary_ngrams = materialize(
        boundary_ngrams.select("key", position.alias("position")), "overhangs"
    )

    ngrams = map_batches(
        texts,
        partial(_hash_ngrams, length=excerpt_length(min_words)),
        f"{place_ddl}, keys array<long>",
    )
    ngrams = ngrams.select("place", posexplode("keys").alias("word", "key"))
    candidates = filter_possible_matches(
        ngrams, col("key"), boundary_ngrams.select("key")
    )
    occurrences = boundary_ngrams.unionByName(
        materialize(
            candidates.groupBy("key").agg(F.min(position).alias("position")),
            "first-runs",
        )
    )
    aggs = {"first": F.min("position"), "last": F.max("position")}
    duplicates = with_group_aggregates(
        occurrences, ["key"], "position", col("last") > col("first"), **aggs
    )
    return excerpts.unionByName(
        duplicates.where(col("position") > col("first")).select("position.*")
    )


def _remove_spans(
    text: str, lines: list[int], starts: list[int], length: int
) -> tuple[str, list[tuple[int, int]], int]:
    """Remove the given lines and excerpts. Return the cleaned text, removed character spans and removed word count."""
    word_spans = np.array([match.span() for match in WORD_PATTERN.finditer(text)])
    line_offsets = list(
        accumulate((len(line) + 1 for line in text.split("\n")), initial=0)
    )
    is_removed = np.zeros(len(word_spans), bool)
    for line in lines:
        is_removed[
            slice(*np.searchsorted(word_spans[:, 0], line_offsets[line : line + 2]))
        ] = True
    for start in starts:
        is_removed[start : start + length] = True
    start_idx, end_idx = (
        np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    span_starts = word_spans[start_idx, 0].tolist()
    span_ends = word_spans[end_idx - 1, 1].tolist()
    cleaned_text = "".join(
        text[start:stop]
        for start, stop in zip([0, *span_ends], [*span_starts, len(text)])
    )
    return cleaned_text, list(zip(span_starts, span_ends)), int(is_removed.sum())


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: SimilarityConfig = SimilarityConfig(),
    recall: float = 0.999,
) -> DataFrame:
    """Remove passages of about `min_words` or more words that occur earlier in the corpus or in the same text.

    Returns all rows and columns of `docs` with `text` rewritten, plus `removed_words` and `removed_spans` (the
    `start` and exclusive `end` character offsets in the original text). A paragraph is removed if its cluster
    contains an earlier one; pairs at the similarity threshold are detected with probability `recall`. Exact
    duplicates of at least `min_words` words are always removed in full, and spans shorter than an excerpt are
    never removed. Matching ignores ASCII case and the type of whitespace.

    Documents are ordered by `doc_id`, nulls last, with ties broken by a hash of the text. Rows with the same id and
    text are treated as one document and get the same result. Null and empty texts are left unchanged.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    clusters = cluster_paragraphs(docs, min_words, similarity, recall)
    duplicate_paragraphs = clusters.where(col("position") > col("first")).select(
        "position.*"
    )
    removals = duplicate_paragraphs.unionByName(
        extend_repeated_excerpts(docs, min_words), allowMissingColumns=True
    )
    removal_agg = struct(
        collect_set("line").alias("lines"), collect_set("word").alias("starts")
    )
    removals_by_doc = removals.groupBy(col("place").alias("key")).agg(
        removal_agg.alias("finding")
    )
    removal_col = unique_column_name(docs, "finding")
    cleaned_col = unique_column_name(docs, "remainder")
    length = excerpt_length(min_words)

    def rewrite_batch(texts: pa.Array, removal_specs: pa.Array) -> Columns:
        pairs = zip(texts.to_pylist(), removal_specs.to_pylist())
        rows = [
            _remove_spans(text, **spec, length=length) if spec else (None, [], 0)
            for text, spec in pairs
        ]
        return dict(zip([cleaned_col, "removed_spans", "removed_words"], zip(*rows)))

    schema = f"{cleaned_col} string, removed_words long, removed_spans array<struct<start: long, end: long>>"
    affected_text = when(col(removal_col).isNotNull(), valid_utf8_text())
    cleaned_docs = with_computed_columns(
        left_join_sparse(docs, place(), removals_by_doc, removal_col),
        rewrite_batch,
        schema,
        affected_text,
        col(removal_col),
    )
    return cleaned_docs.withColumn("text", coalesce(cleaned_col, "text")).drop(
        removal_col, cleaned_col
    )
