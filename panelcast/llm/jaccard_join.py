"""Exact Jaccard similarity self-join over word shingles, using parity sketches.

Each shingle flips one bit of a sketch, so shared shingles cancel when two sketches are XORed: their Hamming distance
is at most the size of the sets' symmetric difference. For similar sets of known size, that difference has an upper
bound, the budget. If their sketches are split into more segments than the budget, at least one must match, so an
equi-join on segments finds every similar pair (the pigeonhole principle, as in Arasu, Ganti and Kaushik, 2006).

Conceptually, a segment has one bit per 64-bit hash. Its join key is the XOR of the indices of its set bits, and it is
folded into one machine word to compute distances. The number of segments depends on the power-of-two size band.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.llm.arrays import RaggedArray, splitmix64_mix
from panelcast.llm.batches import Columns, map_batches, with_computed_columns
from panelcast.llm.columns import digest, place, text_or_empty
from panelcast.llm.joins import (
    apply_dedup_decisions,
    filter_possible_matches,
    with_group_aggregates,
)
from panelcast.llm.linking import (
    TILE_BYTES,
    SimilarityConfig,
    count_unshared_keys,
    cluster_texts,
    assign_node_ids,
    find_text_pairs,
)
from panelcast.llm.texts import Words, split_words
from panelcast.operators.skew import salted_join
from panelcast.sources.folders import materialize


@dataclass(frozen=True)
class ParitySketches:
    """Parity sketch builder for a given shingle width and a Jaccard threshold of `above / below`."""

    shingle_words: int
    above: int
    below: int

    def budget(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any similar set."""
        return size * (self.below - self.above) // self.above

    def bands(self, size: int) -> list[tuple[int, int]]:
        """Return (band, budget) for each size band that could contain a similar set of equal or smaller size."""
        min_size = -(-size * self.above // self.below)
        bands = range(max(min_size.bit_length(), 1), size.bit_length() + 1)
        return [(band, self.budget(min(size, (1 << band) - 1))) for band in bands]

    def segments(self, band: int) -> int:
        """Return the band's segment count: 25% above the pigeonhole minimum, so boilerplate segments can be skipped."""
        return (self.budget((1 << band) - 1) + 1) * 5 // 4

    def _sets(self, words: Words) -> RaggedArray:
        return words.shingle_hashes(self.shingle_words).distinct()

    def _xor_by_segment(
        self, sets: RaggedArray, band: int, masks: np.ndarray
    ) -> np.ndarray:
        n_segments = self.segments(band)
        segment_ids = (
            (sets.values >> np.uint64(32)) * np.uint64(n_segments) >> np.uint64(32)
        ).astype(np.int64)
        parities = np.zeros(len(sets) * n_segments, np.uint64)
        np.bitwise_xor.at(parities, sets.rows * n_segments + segment_ids, masks)
        return parities.reshape(len(sets), n_segments)

    def folded(self, sets: RaggedArray, band: int) -> np.ndarray:
        """Return each set's sketch with its segments folded to 64 bits. Folding never increases Hamming distance."""
        return self._xor_by_segment(
            sets, band, np.uint64(1) << (sets.values & np.uint64(63))
        )

    def measure(self, texts: pa.Array) -> Columns:
        """Return the distinct shingle count and size bands of each text."""
        sizes = self._sets(split_words(texts)).sizes
        return {
            "n_shingles": sizes,
            "bands": [self.bands(size) for size in sizes.tolist()],
        }

    def segment_keys(self, texts: pa.Array, text_ids: pa.Array) -> Columns:
        """Return the segment join `keys` and the number of skippable segments (`spare`) for each text and band."""
        sets = self._sets(split_words(texts))
        members_by_band = defaultdict(list)
        for text_idx, size in enumerate(sets.sizes.tolist()):
            for band, budget in self.bands(size):
                members_by_band[band].append(
                    (text_idx, self.segments(band) - budget - 1)
                )
        result = {"owner": [], "band": [], "spare": [], "keys": []}
        for band, members in members_by_band.items():
            rows, n_skippable = np.array(members).T
            band_sets = sets.take(rows)
            segment_seeds = splitmix64_mix(
                np.arange(self.segments(band), dtype=np.uint64) * np.uint64(64)
                + np.uint64(band)
            )
            result["keys"].extend(
                (
                    self._xor_by_segment(band_sets, band, band_sets.values)
                    ^ segment_seeds
                ).view(np.int64)
            )
            result["owner"].extend(text_ids.take(rows).to_pylist())
            result["band"].extend([band] * len(rows))
            result["spare"].extend(n_skippable.tolist())
        return result

    def screen(self, words: Words) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a filter that prunes candidate pairs whose set sizes or Hamming distance rule out a match."""
        sets = self._sets(words)
        sizes, sketch_cache = sets.sizes, {}

        def filter_candidates(text_idx: int, candidates: np.ndarray) -> np.ndarray:
            size = int(sizes[text_idx])
            band = size.bit_length()
            if band not in sketch_cache:
                in_size_range = (2 * sizes * self.below >= self.above << band) & (
                    sizes * self.above <= self.below << band
                )
                sketch_cache[band] = np.cumsum(in_size_range) - 1, self.folded(
                    sets.take(np.flatnonzero(in_size_range)), band
                )
            sketch_idx, sketches = sketch_cache[band]
            candidate_sizes = sizes[candidates]
            candidates = candidates[
                (candidate_sizes * self.below >= size * self.above)
                & (size * self.below >= candidate_sizes * self.above)
            ]
            distance = np.bitwise_count(
                sketches[sketch_idx[candidates]] ^ sketches[sketch_idx[text_idx]]
            ).sum(axis=1, dtype=np.int64)
            return candidates[
                distance * (self.below + self.above)
                <= (size + sizes[candidates]) * (self.below - self.above)
            ]

        return filter_candidates


def _explode_segments(texts: DataFrame, sketches: ParitySketches) -> DataFrame:
    segment_keys = map_batches(
        texts,
        sketches.segment_keys,
        "owner long, band int, spare int, keys array<long>",
    )
    return segment_keys.select("owner", "band", "spare", explode("keys").alias("key"))


def _find_candidates(
    texts: DataFrame, sizes: DataFrame, sketches: ParitySketches
) -> DataFrame:
    """Assign node IDs to candidates: distinct texts whose unshared segment count is within budget in some band."""
    segments = _explode_segments(texts.select("text", xxhash64("digest")), sketches)
    unshared_counts = count_unshared_keys(
        segments.select("key", col("owner").bitwiseXOR(col("band")).alias("owner"))
    )
    text_bands = sizes.select("digest", inline("bands")).distinct()
    text_bands = text_bands.withColumn(
        "owner", xxhash64("digest").bitwiseXOR(col("band"))
    ).join(unshared_counts, "owner", "left")
    unshared_ratio = zeroifnull("n_private") / (col("budget") + 1)
    candidates = materialize(
        text_bands.where(unshared_ratio < 1)
        .groupBy("digest")
        .agg(F.min(unshared_ratio).alias("oddity")),
        "suspects",
    )
    candidate_texts = filter_possible_matches(
        texts, col("digest"), candidates.select("digest")
    ).dropDuplicates(["digest"])
    return assign_node_ids(candidate_texts.join(candidates, "digest"), col("oddity"))


def _prefix_filter_segments(texts: DataFrame, sketches: ParitySketches) -> DataFrame:
    """Return each text's shared segments, excluding its `spare` most frequent ones.

    Similar texts differ in at most `budget` segments, so their `budget + 1` rarest segments must overlap.
    """
    segments = _explode_segments(
        texts.select("text", "node"), sketches
    ).withColumnsRenamed({"owner": "node", "key": "bucket"})
    shared = with_group_aggregates(
        segments,
        ["bucket"],
        "node",
        col("uses") > 1,
        uses=count("*"),
        leader=F.min("node"),
    )
    by_frequency = sort_array(collect_list(struct("uses", "bucket", "leader")))
    prefix = F.slice(
        by_frequency, 1, greatest(count("*").cast("int") - col("spare"), lit(0))
    )
    return (
        shared.groupBy("node", "band", "spare")
        .agg(prefix.alias("rarest"))
        .select("node", inline("rarest"))
    )


def _compute_sizes_and_candidates(
    docs: DataFrame, sketches: ParitySketches
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `place`, `digest`, `n_shingles` and `bands`, and the texts selected by `_find_candidates`."""
    texts = docs.select(
        place().alias("place"),
        digest(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )
    schema = "n_shingles long, bands array<struct<band: int, budget: long>>"
    sizes = materialize(
        with_computed_columns(texts, sketches.measure, schema, col("text")).drop(
            "text"
        ),
        "set-sizes",
    )
    return sizes, _find_candidates(texts.drop("place"), sizes, sketches)


def _assign_components(
    docs: DataFrame, config: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Return each row's `place` and `n_shingles`, with its component's minimum `place` (`first`) and `component_size`."""
    sketches = ParitySketches(config.shingle_words, *config.ratio)
    sizes, candidates = _compute_sizes_and_candidates(docs, sketches)
    clusters = cluster_texts(
        candidates,
        _prefix_filter_segments(candidates, sketches),
        config,
        sketches.screen,
        tile_bytes,
    )

    is_unclustered = col("component").isNull()
    is_empty = col("n_shingles") == 0
    group_key = struct(
        "component", when(is_unclustered, col("digest")), when(is_empty, col("place"))
    )
    assignments = salted_join(sizes, clusters, ["digest"], "left", spread_by="place")
    assignments = assignments.select("place", "n_shingles", group_key.alias("group"))
    return with_group_aggregates(
        assignments, ["group"], "place", first=F.min("place"), component_size=count("*")
    )


def similar_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row of `docs`.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the shingle width forms
    a single shingle. `component_id` is the smallest `doc_id` in the row's connected component of the similarity
    graph. Every similar pair is found, and the threshold is inclusive.

    Null, empty and blank texts have no shingles and match nothing. `component_id` is null only if every ID in the
    component is null. Duplicate rows get the same result and each counts towards the size. Rows that share only
    their ID are evaluated independently. Other columns are ignored.
    """
    components = _assign_components(docs, config, tile_bytes)
    return components.selectExpr(
        "place.doc_id", "n_shingles", "first.doc_id AS component_id", "component_size"
    )


def similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each row to its equivalence class.

    Rows with identical text form a class, identified by its smallest ID. The first DataFrame has `left_id`, `right_id`
    and `jaccard` per pair of classes; the second has `doc_id` and `class_id` per row. Edge cases are handled as in
    `similar_components`. A near-duplicate cluster has quadratically many pairs, which that function avoids enumerating.
    """
    sketches = ParitySketches(config.shingle_words, *config.ratio)
    sizes, candidates = _compute_sizes_and_candidates(docs, sketches)
    edges = find_text_pairs(
        candidates,
        _prefix_filter_segments(candidates, sketches),
        config,
        sketches.screen,
        tile_bytes,
    )

    class_id = F.min("place.doc_id")
    node_classes = (
        sizes.groupBy("digest")
        .agg(class_id)
        .join(candidates.select("digest", "node"), "digest")
        .drop("digest")
    )
    class_edges = edges.join(node_classes.toDF("one", "high"), "high").join(
        node_classes.toDF("other", "low"), "low"
    )
    sorted_ids = array_sort(array("one", "other"))
    pairs = class_edges.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
    )
    return pairs, with_group_aggregates(
        sizes, ["digest"], "place", class_id=class_id
    ).select("place.doc_id", "class_id")


def drop_similar(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Keep the row with the smallest ID in each component (see `similar_components`), with all columns unchanged."""
    duplicates = _assign_components(docs, config, tile_bytes).where(
        col("component_size") > 1
    )
    return apply_dedup_decisions(
        docs, duplicates.withColumn("kept", col("place") == col("first"))
    )
