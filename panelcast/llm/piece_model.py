"""Load a SentencePiece model file into the lookup arrays used by the encoder."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2

from panelcast.llm.arrays import (
    RaggedArray,
    SortedKeys,
    splitmix64_mix,
    sizes_to_offsets,
)
from panelcast.llm.texts import code_points, utf8_bytes

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NEVER = np.iinfo(np.int32).max


def extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Update each string hash with one appended character. The empty string's hash is 0."""
    return splitmix64_mix(hashes + characters + np.uint64(1))


@dataclass(frozen=True)
class MergeTable:
    """The byte-pair encoding (BPE) merge history of each piece, which determines the pieces that can be adjacent.

    A piece's history starts at `starts[piece]` and has one state per merge: its `first` and `last` symbols,
    and the rank of its next merge (`upcoming`). `pairs` lists the mergeable symbol pairs, with their `pair_ranks`.
    """

    starts: np.ndarray
    first: np.ndarray
    last: np.ndarray
    upcoming: np.ndarray
    pairs: SortedKeys
    pair_ranks: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether both pieces of each pair are fully merged before any merge across their boundary applies."""
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self.starts[left]
        right = self.starts[right]
        while len(pending):
            cross_rank = self.pair_ranks[
                self.pairs.find(self.last[left] * len(self.starts) + self.first[right])
            ]
            left_rank = self.upcoming[left]
            right_rank = self.upcoming[right]
            # On equal ranks, the leftmost merge is applied first.
            merges_across = (cross_rank < left_rank) & (cross_rank <= right_rank)
            is_separate[pending[merges_across]] = False
            active = ~merges_across & (np.minimum(left_rank, right_rank) < NEVER)
            left = (left + (left_rank <= right_rank))[active]
            right = (right + (left_rank > right_rank))[active]
            pending = pending[active]
        return is_separate


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary stored as lookup arrays.

    `keys` holds the sorted hashes of all pieces and their prefixes, and `ids` maps each to its piece ID or -1.
    `lengths` (in characters), `scores` and `surfaces` (decoded bytes) are indexed by piece ID. A unigram model
    has no `merges`, and the scores of a BPE model are all zero.
    """

    keys: SortedKeys
    ids: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    merges: MergeTable | None
    surfaces: RaggedArray
    byte_ids: np.ndarray
    unknown: int
    dummy_prefix: bool


def _history(
    piece: str, ids: dict[str, int], ranks: dict[str, int]
) -> list[tuple[int, int, int]]:
    """Apply BPE merges to a piece's characters and return each state as (first ID, last ID, next merge rank)."""
    symbols, states = list(piece), []
    while True:
        candidates = [
            (ranks.get(left + right, NEVER), pos)
            for pos, (left, right) in enumerate(zip(symbols, symbols[1:]))
        ]
        rank, pos = min(candidates, default=(NEVER, 0))
        states.append((ids[symbols[0]], ids[symbols[-1]], rank))
        if rank == NEVER:
            return states
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def _build_merges(
    ids: dict[str, int], scores: np.ndarray
) -> tuple[MergeTable, dict[str, int]]:
    """Return the merge table of a BPE model and the pieces reachable through its merges."""
    rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
    ranks = {piece: rank_by_id[piece_id] for piece, piece_id in ids.items()}
    histories = [[(piece_id, piece_id, NEVER)] for piece_id in range(len(scores))]
    pairs = {}
    for piece, piece_id in ids.items():
        histories[piece_id] = _history(piece, ids, ranks)
        for split in range(1, len(piece)):
            if piece[:split] in ids and piece[split:] in ids:
                pairs[ids[piece[:split]] * len(scores) + ids[piece[split:]]] = ranks[
                    piece
                ]
    starts = sizes_to_offsets(np.array([len(states) for states in histories]))[:-1]
    states = np.array([state for states in histories for state in states]).T.copy()
    merges = MergeTable(
        starts,
        *states,
        SortedKeys(np.fromiter(pairs, np.int64)),
        np.array([*pairs.values(), NEVER]),
    )
    return merges, {
        piece: piece_id
        for piece, piece_id in ids.items()
        if len(histories[piece_id]) == len(piece)
    }


def _build_prefix_index(ids: dict[str, int]) -> tuple[SortedKeys, np.ndarray]:
    prefixes = list(
        {piece[:length] for piece in ids for length in range(1, len(piece) + 1)}
    )
    characters = code_points(pa.array(prefixes))
    hashes = np.zeros(len(prefixes), np.uint64)
    for step in range(characters.sizes.max()):
        active = np.flatnonzero(characters.sizes > step)
        hashes[active] = extend_hashes(
            hashes[active], characters.values[characters.offsets[active] + step]
        )
    return SortedKeys(hashes), np.array(
        [ids.get(prefix, -1) for prefix in prefixes], np.int32
    )


def load_model(path: str | os.PathLike | None = None) -> PieceModel:
    """Load a unigram or BPE model. Defaults to `piece_bpe_32k.model` in the `TOKENIZER_DIR` directory.

    Only the driver needs the file. The model must be lossless: it uses byte fallback, and neither normalises
    text nor strips whitespace. Lossy models and models with user-defined pieces raise `ValueError`.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)).read_bytes()
    )
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_type = proto.SentencePiece
    texts = [piece.piece.replace(SPACE_MARK, " ") for piece in proto.pieces]
    types = [piece.type for piece in proto.pieces]
    ids = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if types[piece_id] == piece_type.NORMAL
    }
    violations = {
        "is neither a unigram nor a byte-pair model": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "normalises its input": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has user-defined or unused pieces": {
            piece_type.USER_DEFINED,
            piece_type.UNUSED,
        }
        & set(types),
        "has pieces that span words": any(" " in text.lstrip(" ") for text in ids),
        "has pieces with characters that are no pieces": set("".join(ids)) - set(ids),
    }
    if any(violations.values()):
        raise ValueError(
            "the model "
            + " and ".join(message for message, failed in violations.items() if failed)
        )

    unk_id = types.index(piece_type.UNKNOWN)
    scores = np.array([piece.score for piece in proto.pieces])
    surfaces = [text.encode() if text in ids else b"" for text in texts]
    surfaces[unk_id] = trainer.unk_surface.encode()
    byte_ids = np.array(
        [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    lengths = np.array([len(text) if text in ids else 1 for text in texts], np.int32)

    if trainer.model_type == trainer.BPE:
        merges, ids = _build_merges(ids, scores)
        scores = np.zeros_like(scores)
    else:
        # SentencePiece scores an unknown character as the minimum piece score minus 10.
        merges, scores[unk_id] = None, scores[list(ids.values())].min() - 10
    surface_bytes = utf8_bytes(pa.array(surfaces))
    dummy_prefix = normalizer.add_dummy_prefix
    return PieceModel(
        *_build_prefix_index(ids),
        lengths,
        scores,
        merges,
        surface_bytes,
        byte_ids,
        unk_id,
        dummy_prefix,
    )
