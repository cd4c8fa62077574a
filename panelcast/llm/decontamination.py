"""Detect exact and approximate benchmark matches in a corpus by q-gram filtering (Rasmussen, Stoye and Myers, 2006).

One edit changes at most q of a passage's q-grams, so a match within k edits preserves all but k * q of them, on
diagonals at most k apart. Shared q-grams are counted in bands of that width. The few bands that meet this threshold
are scanned with a sliding window, and windows that also meet it are verified by banded alignment. Every match within
the edit budget is found, regardless of its offset in the benchmark item.
"""

import math
import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from panelcast.llm.arrays import RaggedArray, split_by_size, concat_ranges
from panelcast.llm.batches import Columns, map_batches
from panelcast.llm.columns import digest, place, valid_utf8_text, unique_column_name
from panelcast.llm.joins import left_join_sparse
from panelcast.llm.texts import SPACE, code_points, normalize_characters
from panelcast.sources.folders import materialize

# Approximate batch sizes within a task for counting q-gram hits and aligning candidate regions.
MAX_HITS_PER_BATCH = 1 << 20
MAX_REGIONS_PER_BATCH = 1 << 13
# A hit is packed into one integer: the section index from this bit up, and the diagonal (offset to be positive) below.
SECTION_BIT = 36
# A serialized index is stored in chunks of this size, one per row.
PIECE_BYTES = 1 << 13


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds for contamination detection.

    A passage is any `passage_chars` consecutive characters of an item, or the whole item if it is shorter. Items under
    `min_chars` are ignored because they would match by chance. A passage may differ from a document by `error_rate`
    edits per q-gram. An exact match of any `verbatim_chars` consecutive characters also counts as contamination.

    Items are indexed in overlapping sections, so every passage is fully contained in one section. Each corpus scan
    covers about `block_passages` sections, which bounds the index size sent to tasks and does not affect the result.
    """

    passage_chars: int = 100
    min_chars: int = 24
    error_rate: float = 0.1
    q: int = 8
    block_passages: int = 20_000
    verbatim_chars: int = 50

    def __post_init__(self) -> None:
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars
            or self.block_passages < 1
        ):
            raise ValueError(
                "1 <= q <= min_chars <= passage_chars and a positive block_passages are required"
            )
        if self.verbatim_chars < self.q:
            raise ValueError("verbatim_chars must be at least q")
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError(
                "error_rate must be below 1 / q, or a match need not share any q-gram"
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(self.error_rate * (lengths - self.q + 1) + 1e-9).astype(
            np.int64
        )

    def sections(self, items: pa.Array, item_ids: pa.Array) -> Columns:
        """Normalize benchmark items and split them into overlapping sections."""
        characters, _ = _normalise(items)
        rows, sections = [], []
        for row in range(len(characters)):
            text = characters[row].tobytes().decode("utf-32-le").strip()
            if len(text) >= self.min_chars:
                for start in range(
                    0, max(len(text) - self.passage_chars, 0) + 1, self.passage_chars
                ):
                    rows.append(row)
                    sections.append(text[start : start + 2 * self.passage_chars - 1])
        return {"section": sections, "item_id": item_ids.take(np.array(rows, np.int64))}


def _normalise(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return lowercase letters and digits with single spaces after words, and each character's original offset."""
    characters = normalize_characters(texts)
    is_alnum = characters.values != SPACE
    follows_alnum = np.concatenate([[False], is_alnum])
    follows_alnum[characters.offsets] = False
    positions = np.flatnonzero(is_alnum | follows_alnum[:-1])
    offsets = np.searchsorted(positions, characters.offsets)
    source_pos = positions - np.repeat(characters.offsets[:-1], np.diff(offsets))
    return RaggedArray(characters.values[positions], offsets), RaggedArray(
        source_pos, offsets
    )


def _qgram_hash_slots(characters: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Return the hash slot of the q-gram starting at each position. Collisions can only inflate hit counts."""
    slots = np.zeros(max(len(characters) - q + 1, 0), np.uint32)
    for offset in range(q):
        slots += characters[offset : offset + len(slots)]
        slots *= np.uint32(0x9E3779B1)
    return slots >> np.uint32(32 - bits)


class PassageIndex:
    """Inverted q-gram index over one block of sections, each identified by a key."""

    def __init__(
        self, sections: list[str], keys: list[bytes], config: MatchConfig
    ) -> None:
        characters = code_points(pa.array(sections))
        self.q = config.q
        self.sizes = characters.sizes
        self.keys = pa.array(keys, pa.binary())
        self.lengths = np.minimum(self.sizes, config.passage_chars)
        self.verbatim = np.minimum(self.lengths, config.verbatim_chars)
        self.budgets = config.edit_budget(self.lengths)
        self.slack, self.longest = int(self.budgets.max()), int(self.sizes.max())
        self.needed = (
            np.minimum(self.lengths - self.q * self.budgets, self.verbatim) - self.q + 1
        )
        self.patterns = np.zeros((len(sections), self.longest + 1), np.uint32)
        self.patterns[np.arange(self.longest + 1) < self.sizes[:, None]] = (
            characters.values
        )

        n_qgrams = self.sizes - self.q + 1
        self.bits = min(int(n_qgrams.sum()).bit_length() + 4, 23)
        slots = _qgram_hash_slots(characters.values, self.q, self.bits)[
            concat_ranges(characters.offsets[:-1], n_qgrams)
        ]
        section = np.repeat(np.arange(len(sections)), n_qgrams)
        position = concat_ranges(np.zeros_like(n_qgrams), n_qgrams)
        self.postings = ((section << SECTION_BIT) + self.longest - position)[
            np.argsort(slots)
        ]
        self.counts = np.bincount(slots, minlength=1 << self.bits).astype(np.int32)
        self.firsts = np.cumsum(self.counts, dtype=np.int32) - self.counts

    def _regions(self, stream: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of bands with enough shared q-grams for a match, as packed section and first diagonal."""
        slots = _qgram_hash_slots(stream, self.q, self.bits)
        positions = np.flatnonzero((self.counts > 0)[slots])
        counts = self.counts[slots[positions]]
        posting_starts = self.firsts[slots[positions]]
        min_hits = int(self.needed.min())
        for start, stop in split_by_size(counts, MAX_HITS_PER_BATCH):
            # Batches overlap by the maximum match length, so every match is fully contained in one batch.
            batch = slice(start, stop + self.longest + self.slack)
            hits = self.postings[
                concat_ranges(posting_starts[batch], counts[batch])
            ] + np.repeat(positions[batch], counts[batch])
            hits.sort()
            # Each hit starts a band of `slack + 1` diagonals, which has at least n hits if the n-th hit falls inside it.
            first_hit = np.flatnonzero(
                hits[min_hits - 1 :] - hits[: max(len(hits) - min_hits + 1, 0)]
                <= self.slack
            )
            section = hits[first_hit] >> SECTION_BIT
            last_hit = first_hit + self.needed[section] - 1
            is_candidate = (last_hit < len(hits)) & (
                hits.take(last_hit, mode="clip") - hits[first_hit]
                <= self.budgets[section]
            )
            diagonals = hits[first_hit[is_candidate]] & ((1 << SECTION_BIT) - 1)
            bands = np.unique(
                hits[first_hit[is_candidate]] - diagonals % (self.slack + 1)
            )
            for batch_start in range(0, len(bands), MAX_REGIONS_PER_BATCH):
                yield bands[batch_start : batch_start + MAX_REGIONS_PER_BATCH]

    def _matches(self, stream: np.ndarray, regions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of (section, start, end, edits). `edits` is -1 for an exact match shorter than a passage."""
        section = regions >> SECTION_BIT
        width = 3 * self.slack + 1
        window_start = (regions & ((1 << SECTION_BIT) - 1)) - self.longest - self.slack
        window = stream.take(
            window_start[:, None] + np.arange(self.longest + width), mode="clip"
        )
        patterns = self.patterns[section]
        sizes = self.sizes[section, None]
        lengths = self.lengths[section, None]
        # Track the run of matching characters on each diagonal, and the longest run ending at each pattern position.
        runs = np.zeros((len(regions), width), np.int32)
        max_runs = np.zeros(patterns.shape, np.int32)
        for row in range(sizes.max() + 1):
            is_match = (window[:, row : row + width] == patterns[:, row, None]) & (
                row < sizes
            )
            run_region, diagonal = np.nonzero(
                ~is_match & (runs >= self.verbatim[section, None])
            )
            end = window_start[run_region] + row + diagonal
            run_length = runs[run_region, diagonal]
            yield np.column_stack(
                [
                    section[run_region],
                    end - run_length,
                    end,
                    np.where(run_length < lengths[run_region, 0], -1, 0),
                ]
            )
            runs = (runs + 1) * is_match
            max_runs[:, row] = runs.max(axis=1)

        cum_hits = np.cumsum(max_runs >= self.q, axis=1)
        offsets = np.arange((sizes - lengths).max() + 1)
        last_pos = np.minimum(offsets + lengths - 1, self.longest)
        hit_counts = (
            np.take_along_axis(cum_hits, last_pos, 1)
            - (cum_hits - (max_runs >= self.q))[:, offsets + self.q - 1]
        )
        is_inexact = (np.take_along_axis(max_runs, last_pos, 1) < lengths) & (
            last_pos < sizes
        )
        region, offset = np.nonzero(
            is_inexact & (hit_counts >= self.needed[section, None])
        )
        for batch_start in range(0, len(region), MAX_REGIONS_PER_BATCH):
            batch = slice(batch_start, batch_start + MAX_REGIONS_PER_BATCH)
            yield self._align(
                stream,
                section[region[batch]],
                offset[batch],
                window_start[region[batch]] + offset[batch],
            )

    def _align(
        self,
        stream: np.ndarray,
        section: np.ndarray,
        offset: np.ndarray,
        window_start: np.ndarray,
    ) -> np.ndarray:
        """Align the passages at the given offsets and return (section, start, end, edits) for those within budget."""
        lengths = self.lengths[section]
        width = 3 * self.slack + 1
        window = stream.take(
            window_start[:, None] + np.arange(lengths.max() + width), mode="clip"
        )
        # Each DP cell packs edits * width + the starting diagonal, so taking the minimum also propagates the start.
        gap_costs = np.arange(width, dtype=np.int32) * width
        costs = np.tile(gap_costs // width, (len(section), 1))
        for row in range(lengths.max()):
            pattern_chars = self.patterns[section, offset + row, None]
            next_costs = costs + np.int32(width) * (
                window[:, row : row + width] != pattern_chars
            )
            np.minimum(next_costs[:, :-1], costs[:, 1:] + width, out=next_costs[:, :-1])
            next_costs = (
                np.minimum.accumulate(next_costs - gap_costs, axis=1) + gap_costs
            )
            costs = np.where((row < lengths)[:, None], next_costs, costs)
            if row % self.q == 0:
                within_budget = costs.min(axis=1) // width <= self.budgets[section]
                state = section, offset, window_start, lengths, window, costs
                section, offset, window_start, lengths, window, costs = (
                    array[within_budget] for array in state
                )
        edits, start_diagonal = np.divmod(costs.min(axis=1), width)
        matches = np.column_stack(
            [
                section,
                window_start + start_diagonal,
                window_start + costs.argmin(axis=1) + lengths,
                edits,
            ]
        )
        return matches[edits <= self.budgets[section]]

    def search(self, texts: pa.Array, doc_keys: pa.Array) -> Columns:
        """Find matches of the indexed passages in a batch of documents."""
        characters, source_pos = _normalise(texts)
        # Separate documents with zero padding wider than a band, so no band contains matches from two documents.
        padding = 3 * self.slack + 2
        doc_starts = characters.offsets + padding * np.arange(1, len(characters) + 2)
        stream = np.zeros(doc_starts[-1], np.uint32)
        for row in range(len(characters)):
            stream[doc_starts[row] : doc_starts[row + 1] - padding] = characters[row]

        match_batches = [
            batch
            for regions in self._regions(stream)
            for batch in self._matches(stream, regions)
        ]
        section, start, end, edits = np.concatenate(
            [np.zeros((0, 4), np.int64), *match_batches]
        ).T
        row = (
            np.searchsorted(doc_starts - padding // 2, (start + end) // 2, "right") - 1
        )

        def to_source_offset(position: np.ndarray) -> np.ndarray:
            return source_pos.values[
                source_pos.offsets[row]
                + np.clip(position - doc_starts[row], 0, source_pos.sizes[row] - 1)
            ]

        spans = {"start": to_source_offset(start), "end": to_source_offset(end - 1) + 1}
        edits = pa.array(edits, mask=edits < 0)
        return {
            "place": doc_keys.take(row),
            "key": self.keys.take(section),
            **spans,
            "edits": edits,
        }


def _build_indexes(sections: DataFrame, config: MatchConfig) -> Iterator[PassageIndex]:
    """Build and materialize an index per block of `sections` on the executors, then collect them one at a time."""
    n_blocks = math.ceil(sections.count() / config.block_passages)
    if not n_blocks:
        return

    def build_serialized_index(block: pa.Table) -> pa.Table:
        index = PassageIndex(
            block["section"].to_pylist(), block["key"].to_pylist(), config
        )
        payload = zlib.compress(pickle.dumps(vars(index)), 1)
        chunks = [
            payload[start : start + PIECE_BYTES]
            for start in range(0, len(payload), PIECE_BYTES)
        ]
        return pa.table(
            {
                "block": [block["block"][0]] * len(chunks),
                "number": range(len(chunks)),
                "piece": chunks,
            }
        )

    blocks = sections.withColumn(
        "block", pmod(xxhash64("key"), lit(n_blocks))
    ).repartition(n_blocks, "block")
    index_chunks = materialize(
        blocks.groupBy("block").applyInArrow(
            build_serialized_index, "block long, number long, piece binary"
        ),
        "indexes",
    )
    for block_id in range(n_blocks):
        if chunks := sorted(
            index_chunks.where(col("block") == block_id)
            .select("number", "piece")
            .collect()
        ):
            index = object.__new__(PassageIndex)
            vars(index).update(
                pickle.loads(zlib.decompress(b"".join(chunk for _, chunk in chunks)))
            )
            yield index


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per contaminated document, with its `place` as `key` and the matched items as `finding`."""
    items = benchmark.select(valid_utf8_text(), col("item_id").cast("long"))
    sections = map_batches(items, config.sections, "section string, item_id long")
    sections = materialize(
        sections.withColumn("key", digest(col("section"))), "sections"
    )

    texts = docs.select(valid_utf8_text(), place().alias("place"))
    schema = f"place {texts.schema['place'].dataType.simpleString()}, key binary, start long, end long, edits long"
    block_matches = [docs.sparkSession.createDataFrame([], schema).limit(0)]
    for index in _build_indexes(sections.select("section", "key").distinct(), config):
        block_matches.append(
            materialize(map_batches(texts, index.search, schema), "matches")
        )

    span_aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    ]
    section_matches = (
        reduce(DataFrame.union, block_matches).groupBy("place", "key").agg(*span_aggs)
    )
    item_matches = (
        section_matches.join(sections.select("key", "item_id").distinct(), "key")
        .groupBy("place", "item_id")
        .agg(*span_aggs)
    )
    item_matches = item_matches.withColumn("edits", zeroifnull("edits"))
    sorted_matches = sort_array(
        collect_list(struct("item_id", "start", "end", "edits"))
    )
    return item_matches.groupBy(col("place").alias("key")).agg(
        sorted_matches.alias("finding")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag documents that contain, anywhere in their text, a passage from `benchmark` (`item_id`, `text`).

    Returns all rows and columns of `docs`, plus `contaminated`, `n_items` and `leaks`. For each matched item, `leaks`
    holds the `start` and exclusive `end` character offsets spanning its matches, and the `edits` of its closest passage.
    If only a shorter exact substring matches, `edits` is 0. Case, punctuation and whitespace are ignored.

    Null texts, empty texts and an empty benchmark produce no matches. A passage shared by several items is
    reported for each of them, and all items with a null `item_id` count as one. Duplicate rows get the
    same result, and rows with a null or non-unique `doc_id` are evaluated on their own text.
    """
    matches_col = unique_column_name(docs, "finding")
    leaks = coalesce(matches_col, F.array())
    output_cols = {
        "contaminated": size(leaks) > 0,
        "n_items": size(leaks).cast("long"),
        "leaks": leaks,
    }
    return (
        left_join_sparse(
            docs, place(), _find_contamination(docs, benchmark, config), matches_col
        )
        .withColumns(output_cols)
        .drop(matches_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving all columns unchanged."""
    matches_col = unique_column_name(docs, "finding")
    joined = left_join_sparse(
        docs, place(), _find_contamination(docs, benchmark, config), matches_col
    )
    return joined.where(col(matches_col).isNull()).drop(matches_col)
