"""SentencePiece encoding and decoding by a batched Viterbi search (Kudo and Richardson, 2018).

The distinct words of a batch form one lattice, whose edges are found by looking up substring hashes in the
model's sorted keys. All words then advance together, one character per step, and each position stores a
backpointer to the best piece ending there.

For a unigram model, the best path has the highest total score. Byte-pair encoding (BPE) scores are merge ranks,
whose sum is meaningless, so a transition is instead allowed only between pieces that BPE would leave adjacent.
Exactly one path consists entirely of such transitions, and it matches the standard BPE output (Berglund and
van der Merwe, 2023).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.llm.arrays import RaggedArray, concat_ranges
from panelcast.llm.batches import Columns, with_computed_columns
from panelcast.llm.columns import valid_utf8_text
from panelcast.llm.piece_model import SPACE_MARK, MergeTable, PieceModel, extend_hashes
from panelcast.llm.texts import SPACE, as_binary, code_points, utf8_bytes

CACHE_SLOTS = 262_139


class _TransitionCache:
    """Cache of which pieces may be adjacent, since a batch looks up the same few pairs repeatedly."""

    def __init__(self, merges: MergeTable) -> None:
        self.merges = merges
        self.pairs = np.full(CACHE_SLOTS, -1)
        self.answers = np.zeros(CACHE_SLOTS, bool)

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * len(self.merges.starts) + right
        slots = pairs % CACHE_SLOTS
        results = self.answers[slots]
        misses = np.flatnonzero(self.pairs[slots] != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            new_results = self.merges.stay_apart(
                *np.divmod(new_pairs, len(self.merges.starts))
            )
            results[misses] = new_results[inverse]
            (
                self.pairs[new_pairs % CACHE_SLOTS],
                self.answers[new_pairs % CACHE_SLOTS],
            ) = (new_pairs, new_results)
        return results


def _build_lattice_edges(
    model: PieceModel, words: RaggedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the end position and ID of every piece found in `words`, and a mask of the boundaries a piece spans."""
    is_boundary = np.zeros(len(words.values) + 1, bool)
    is_boundary[words.offsets] = True
    pos = np.arange(len(words.values), dtype=np.int32)
    hashes = np.zeros(len(words.values), np.uint64)
    max_end, ends, pieces = pos + 1, [], []
    for length in range(1, model.lengths.max() + 1):
        hashes = extend_hashes(hashes, words.values[pos])
        key_index, pos = model.keys.find(hashes), pos + 1
        piece = np.where(
            key_index >= 0, model.ids[key_index], model.unknown if length == 1 else -1
        )
        ends.append(pos[piece >= 0])
        pieces.append(piece[piece >= 0])
        max_end[ends[-1] - length] = ends[-1]
        active = (key_index >= 0) & ~is_boundary[pos]
        pos, hashes = pos[active], hashes[active]
    spanned = np.concatenate([[0], np.maximum.accumulate(max_end)]) > np.arange(
        len(is_boundary)
    )
    return np.concatenate(ends), np.concatenate(pieces), spanned


def _find_best_paths(
    model: PieceModel, words: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece IDs on the Viterbi path through all words, and their end positions."""
    ends, pieces, spanned = _build_lattice_edges(model, words)
    # Every path passes through a boundary that no piece spans, so the search restarts there, even within a word.
    positions = np.arange(len(spanned))
    depth = positions - np.maximum.accumulate(np.where(spanned, 0, positions))
    end_depth = depth.astype(np.min_scalar_type(depth.max()))[ends - 1]
    edges_by_step = RaggedArray.of_sizes(
        np.argsort(end_depth, kind="stable"), np.bincount(end_depth)
    )

    best_scores = np.full(len(spanned), -np.inf)
    backpointers = np.full(len(spanned), model.unknown, np.int32)
    transitions = model.merges and _TransitionCache(model.merges)
    for step in range(len(edges_by_step)):
        end = ends[edges_by_step[step]]
        piece = pieces[edges_by_step[step]]
        start = end - model.lengths[piece]
        has_predecessor = spanned[start]
        if transitions:
            allowed = transitions.allowed(
                np.where(has_predecessor, backpointers[start], model.unknown), piece
            )
            end = end[allowed]
            piece = piece[allowed]
            start = start[allowed]
            has_predecessor = has_predecessor[allowed]
        path_scores = (
            np.where(has_predecessor, best_scores[start], 0) + model.scores[piece]
        )
        np.maximum.at(best_scores, end, path_scores)
        # Edges are ordered by length, so ties go to the longest piece.
        is_best = path_scores == best_scores[end]
        backpointers[end[is_best]] = piece[is_best]

    on_path = np.zeros(len(spanned), bool)
    pos = np.flatnonzero(~spanned)[1:]
    while len(pos):
        on_path[pos] = True
        pos = pos - model.lengths[backpointers[pos]]
        pos = pos[spanned[pos]]
    return backpointers[on_path], np.flatnonzero(on_path)


def _encode_words(model: PieceModel, words: pa.Array) -> RaggedArray:
    """Encode each word as token IDs, using byte fallback for unknown characters."""
    characters = code_points(words)
    data = utf8_bytes(words).values
    pieces, ends = _find_best_paths(model, characters)
    unknown = np.flatnonzero(pieces == model.unknown)
    fallback_bytes = RaggedArray(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ).take(ends[unknown] - 1)
    sizes = np.ones(len(pieces), np.int64)
    sizes[unknown] = fallback_bytes.sizes
    ids = RaggedArray.of_sizes(np.repeat(pieces, sizes), sizes)
    ids.values[concat_ranges(ids.offsets[unknown], fallback_bytes.sizes)] = (
        model.byte_ids[fallback_bytes.values]
    )
    return RaggedArray(
        ids.values, ids.offsets[np.searchsorted(ends, characters.offsets, "right")]
    )


def encode_batch(model: PieceModel, texts: pa.Array) -> RaggedArray:
    """Encode each text as token IDs. Each distinct word, including its leading spaces, is encoded once per batch."""
    data = utf8_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    if model.dummy_prefix:
        non_empty = data.sizes > 0
        data = RaggedArray.of_sizes(
            np.insert(data.values, data.offsets[:-1][non_empty], SPACE),
            data.sizes + non_empty,
        )
    is_space = data.values == SPACE
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[data.offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = as_binary(RaggedArray(data.values, word_offsets)).dictionary_encode()
    ids = _encode_words(model, words.dictionary.view(pa.large_string())).take(
        words.indices.to_numpy()
    )
    return RaggedArray(
        ids.values, ids.offsets[np.searchsorted(word_offsets, data.offsets)]
    )


def decode_batch(model: PieceModel, ids: RaggedArray) -> list[str]:
    """Decode each row of token IDs to text."""
    in_vocab = (ids.values >= 0) & (ids.values < len(model.surfaces))
    surface_bytes = model.surfaces.take(np.where(in_vocab, ids.values, model.unknown))
    data = RaggedArray(surface_bytes.values, surface_bytes.offsets[ids.offsets])
    prefix = " " if model.dummy_prefix else ""
    return [
        data[row].tobytes().decode(errors="replace").removeprefix(prefix)
        for row in range(len(data))
    ]


def _encode_to_columns(texts: pa.Array, model: PieceModel, verify: bool) -> Columns:
    ids = encode_batch(model, texts)
    output_columns = {"ids": ids.to_arrow(), "n_tokens": ids.sizes}
    if verify:
        output_columns["round_trip"] = pc.equal(
            pa.array(decode_batch(model, ids), texts.type), texts
        )
    return output_columns


def _decode_to_columns(rows: pa.Array, model: PieceModel) -> Columns:
    sizes = pc.list_value_length(rows).fill_null(0).to_numpy()
    texts = decode_batch(
        model, RaggedArray.of_sizes(rows.flatten().fill_null(-1).to_numpy(), sizes)
    )
    return {"text": pc.if_else(rows.is_valid(), pa.array(texts), None)}


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Tokenize each text without truncation, adding `ids` and `n_tokens` and keeping all rows and columns of `docs`.

    With `verify`, the IDs are decoded again and `round_trip` indicates whether the result matches the text. Only
    texts containing U+2581, which SentencePiece treats as a space, fail this check. A null or empty text has no IDs.
    Only `text` is read, so duplicate rows get the same result.
    """
    schema = "ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(
        docs,
        partial(_encode_to_columns, model=model, verify=verify),
        schema,
        valid_utf8_text(),
    )


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `text` column, keeping all rows and columns.

    A null array decodes to null. Control pieces produce no output, null or out-of-range IDs decode as the unknown
    piece, and invalid UTF-8 bytes become U+FFFD.
    """
    return with_computed_columns(
        rows, partial(_decode_to_columns, model=model), "text string", col("ids")
    )
