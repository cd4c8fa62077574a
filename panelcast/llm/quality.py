"""A quality classifier by multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the document has a label. Each passage is encoded, a gate weighs the
passages against each other, and the weighted encoding is scored. A little junk in a long text can thus decide.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.llm.arrays import RaggedArray, factorize, concat_ranges, records
from panelcast.llm.batches import Columns, bounded_batches, with_computed_columns
from panelcast.llm.columns import valid_utf8_text
from panelcast.llm.texts import SPACE, hash_values, split_words, utf8_bytes
from panelcast.llm.training import (
    SampleLimits,
    Weights,
    minimize_adam,
    labelled_sample,
    sigmoid,
)

PASSAGE_BYTES = 400
# Bins of the histograms that describe a passage: bytes, word lengths, distances between repeats, hashed words.
BYTE_BINS = 64
LENGTH_BINS = 16
GAP_BINS = 8
WORD_BINS = 32
N_FEATURES = BYTE_BINS + LENGTH_BINS + 2 * GAP_BINS + WORD_BINS + 1
ENCODING, GATES = 24, 12
STEPS = 600
BAGS_PER_STEP = 128
LEARNING_RATE = 0.02
WEIGHT_DECAY = 2e-4


def _byte_bins() -> np.ndarray:
    """A bin for each ASCII sign; digits, small letters, capitals and ranges of other scripts have one each."""
    table = np.arange(256)
    table[:SPACE] = np.where(table[:SPACE] == ord("\n"), ord("\n"), 0)
    for first, last in ("09", "az", "AZ", "\x80\xbf"):
        table[ord(first) : ord(last) + 1] = ord(first)
    table[0xC0:] &= 0xFC
    return factorize(table)


def _repeat_gaps(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How far back the same code last occurred in the same text, on a logarithmic scale; 0 for never."""
    ordered = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    position = ordered & 0xFFFFFFFF
    repeats = np.flatnonzero(
        (np.diff(ordered >> 32) == 0) & (np.diff(text[position]) == 0)
    )
    gaps = np.zeros(len(codes), np.int64)
    distance = position[repeats + 1] - position[repeats]
    gaps[position[repeats + 1]] = np.minimum(
        np.ceil(np.log2(distance) / 2) + 1, GAP_BINS - 1
    )
    return gaps


def extract_passage_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Cut each text into passages of equal size, at least one. Returns their features and their byte borders."""
    data = utf8_bytes(texts)
    words = split_words(texts)
    counts = np.maximum(-(-data.sizes // PASSAGE_BYTES), 1)
    text = np.repeat(np.arange(len(data)), counts)
    number = concat_ranges(np.zeros_like(counts), counts)
    borders = np.append(
        data.offsets[text] + number * data.sizes[text] // counts[text], len(data.values)
    )
    of_byte = np.repeat(np.arange(len(text)), np.diff(borders))

    blank = (data.values == SPACE) | (
        data.values - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    after_blank = np.concatenate([[True], blank])
    after_blank[data.offsets] = True
    of_word = of_byte[~blank & after_blank[:-1]]

    def histogram(passage: np.ndarray, bins: np.ndarray, width: int) -> np.ndarray:
        tally = np.bincount(
            passage * width + bins, minlength=len(text) * width
        ).reshape(-1, width)
        return np.sqrt(tally / np.maximum(tally.sum(axis=1, keepdims=True), 1))

    codes = words.codes.values.astype(np.int64)
    owner = words.codes.rows
    previous = np.concatenate([[0], codes + 1])
    previous[words.codes.offsets] = 0
    pairs = factorize(previous[:-1] * len(words.distinct) + codes)
    lengths = np.minimum(pc.utf8_length(words.distinct).to_numpy(), LENGTH_BINS - 1)
    features = [
        histogram(of_byte, _byte_bins()[data.values], BYTE_BINS),
        histogram(of_word, lengths[codes], LENGTH_BINS),
        histogram(of_word, _repeat_gaps(codes, owner), GAP_BINS),
        histogram(of_word, _repeat_gaps(pairs, owner), GAP_BINS),
        histogram(
            of_word,
            (hash_values(words.distinct) % WORD_BINS).astype(np.int64)[codes],
            WORD_BINS,
        ),
        np.diff(borders)[:, None] / PASSAGE_BYTES,
    ]
    return RaggedArray.of_sizes(np.hstack(features, dtype=np.float32), counts), borders


class AttentionPass:
    """One pass of the network over bags of passages, with what its gradient needs."""

    def __init__(self, weights: Weights, bags: RaggedArray) -> None:
        self.weights = weights
        self.bags = bags
        self.bag = bags.rows
        self.encoded = np.tanh(bags.values @ weights["encoder"] + weights["shift"])
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        energy = (self.content * self.gate) @ weights["energy"]
        strength = np.exp(energy - bags.reduce(np.maximum, energy)[self.bag])
        self.attention = strength / bags.reduce(np.add, strength)[self.bag]
        self.pooled = bags.reduce(np.add, self.attention[:, None] * self.encoded)
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["bias"])

    def gradient(self, labels: np.ndarray) -> Weights:
        """The slope of the mean cross-entropy in every weight."""
        weights = self.weights
        error = (self.scores - labels) / len(labels)
        to_energy = (
            error[self.bag]
            * self.attention
            * ((self.encoded - self.pooled[self.bag]) @ weights["output"])
        )
        to_product = np.outer(to_energy, weights["energy"])
        to_content = to_product * self.gate * (1 - self.content**2)
        to_gate = to_product * self.content * self.gate * (1 - self.gate)
        to_encoded = np.outer(error[self.bag] * self.attention, weights["output"])
        to_encoded += to_content @ weights["content"].T + to_gate @ weights["gate"].T
        to_encoded *= 1 - self.encoded**2
        return {
            "encoder": self.bags.values.T @ to_encoded,
            "shift": to_encoded.sum(axis=0),
            "content": self.encoded.T @ to_content,
            "gate": self.encoded.T @ to_gate,
            "energy": to_energy @ (self.content * self.gate),
            "output": error @ self.pooled,
            "bias": error.sum(keepdims=True),
        }


def initial_weights(random: np.random.Generator) -> Weights:
    """A network that scores every text 0.5."""
    gating = (ENCODING, GATES)
    shapes = {
        "encoder": (N_FEATURES, ENCODING),
        "content": gating,
        "gate": gating,
        "energy": (GATES,),
    }
    drawn = {
        name: random.normal(0, shape[0] ** -0.5, shape)
        for name, shape in shapes.items()
    }
    return drawn | {
        "shift": np.zeros(ENCODING),
        "output": np.zeros(ENCODING),
        "bias": np.zeros(1),
    }


@dataclass(frozen=True)
class QualityModel:
    """The network's `weights`, and the mean features of the passages that it learned from."""

    weights: Weights
    centre: np.ndarray

    def _read(self, texts: pa.Array) -> Columns:
        bags, borders = extract_passage_features(texts)
        network = AttentionPass(
            self.weights, RaggedArray(bags.values - self.centre, bags.offsets)
        )
        focus = np.lexsort((-network.attention, bags.rows))[bags.offsets[:-1]]
        data = utf8_bytes(texts)
        continuations = np.flatnonzero(data.values & 0xC0 == 0x80)
        borders = borders - np.searchsorted(continuations, borders)
        start, end = (
            borders[at] - borders[bags.offsets[:-1]] for at in (focus, focus + 1)
        )
        decisive = records(start=start, end=end, attention=network.attention[focus])
        return {"score": network.scores, "n_passages": bags.sizes, "decisive": decisive}

    def score(self, docs: DataFrame) -> DataFrame:
        """Add to all rows and columns of `docs` the `score` of each whole text: how likely its label is 1.

        Also adds `n_passages` and the `decisive` one: its `start` and exclusive `end` in characters and its share
        of the `attention`, the first such if several tie. Only `text` is read, so repeated rows get the same
        result. A null or empty text is scored as one empty passage.
        """
        layout = "score double, n_passages long, decisive struct<start: long, end: long, attention: double>"
        return with_computed_columns(docs, self._read, layout, valid_utf8_text())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    size: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> QualityModel:
    """Learn from a `labelled_sample` of the documents. Without any labelled text, every score is 0.5."""
    sample = labelled_sample(docs, labels, label, size)
    random = np.random.default_rng(seed)
    if not len(sample):
        return QualityModel(initial_weights(random), np.zeros(N_FEATURES))
    parts = [
        extract_passage_features(batch["text"])[0]
        for batch in bounded_batches(sample.to_batches())
    ]
    features = np.concatenate([part.values for part in parts])
    centre = features.mean(axis=0)
    targets = sample["label"].to_numpy()
    bags = RaggedArray.of_sizes(
        features - centre, np.concatenate([part.sizes for part in parts])
    )

    def gradient(weights: Weights) -> Weights:
        chosen = random.choice(len(bags), min(BAGS_PER_STEP, len(bags)), replace=False)
        slopes = AttentionPass(weights, bags.take(chosen)).gradient(targets[chosen])
        return {
            name: slope + WEIGHT_DECAY * weights[name] for name, slope in slopes.items()
        }

    return QualityModel(
        minimize_adam(initial_weights(random), gradient, STEPS, LEARNING_RATE), centre
    )
