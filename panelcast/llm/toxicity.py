"""Toxic spans and document scores from a linear-chain conditional random field (Lafferty et al., 2001).

The CRF tags each token using its word and prefix features, the adjacent words and their tags. Training needs
token-level tags but labels are document-level, so tags are derived by weak supervision: a small set of cue words and
stems that explain the toxic labels marks the tokens. Token marginals are then aggregated into a calibrated score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.llm.arrays import (
    RaggedArray,
    SortedKeys,
    splitmix64_mix,
    concat_ranges,
    records,
)
from panelcast.llm.batches import Columns, bounded_batches, with_computed_columns
from panelcast.llm.chain import ChainPosterior
from panelcast.llm.columns import valid_utf8_text, unique_column_name
from panelcast.llm.texts import (
    SPACE,
    as_binary,
    normalize_characters,
    hash_values,
    utf8_bytes,
)
from panelcast.llm.training import (
    SampleLimits,
    Weights,
    minimize_adam,
    labelled_sample,
    sigmoid,
)

STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 9, 10)
# Minimums for a cue: toxic document count, precision, and log-likelihood gain over the cues already selected.
# Each occurrence of a selected cue multiplies its document's weight by LEFT_UNEXPLAINED.
CUE_TEXTS = 2
CUE_PRECISION = 0.7
CUE_EVIDENCE = 9.0
LEFT_UNEXPLAINED = 0.6
# Tokens per training snippet, and the fraction of the snippet limit reserved for snippets with a toxic token.
SNIPPET_TOKENS, TOXIC_SHARE = 12, 0.3
STEPS = 60
LEARNING_RATE = 0.5
PENALTY = 0.05
NEIGHBOUR_PENALTY = 5.0


def _hash_word_features(words: pa.Array) -> np.ndarray:
    """Hash each UTF-32 word and its stems (prefixes). A stem's hash is 0 unless the word is longer than the stem."""
    word_bytes = utf8_bytes(words)
    code_points = RaggedArray(
        word_bytes.values.view(np.uint32), word_bytes.offsets // 4
    )
    features = [hash_values(words)]
    stem_hashes = np.ones(len(code_points), np.uint64)
    for length in range(1, max(STEM_LENGTHS) + 1):
        stem_hashes = splitmix64_mix(
            stem_hashes
            + code_points.values.take(
                code_points.offsets[:-1] + length - 1, mode="clip"
            )
        )
        if length in STEM_LENGTHS:
            features.append(stem_hashes * (code_points.sizes > length))
    return np.column_stack(features)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded alphanumeric tokens per text. `codes` holds row indices into `features`."""

    codes: RaggedArray
    features: np.ndarray


def tokenize(texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return each text's lowercased tokens with their start and exclusive end character offsets."""
    characters = normalize_characters(texts)
    is_alnum = characters.values != SPACE
    mid_token = np.concatenate([[False], is_alnum]) & np.concatenate(
        [is_alnum, [False]]
    )
    mid_token[characters.offsets] = False
    starts = np.flatnonzero(is_alnum & ~mid_token[:-1])
    ends = np.flatnonzero(is_alnum & ~mid_token[1:]) + 1
    encoded = as_binary(
        RaggedArray.of_sizes(characters.values[is_alnum], ends - starts)
    ).dictionary_encode()
    codes = RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(starts, characters.offsets)
    )
    text_offsets = characters.offsets[codes.rows]
    return (
        Tokens(codes, _hash_word_features(encoded.dictionary)),
        starts - text_offsets,
        ends - text_offsets,
    )


def _tokenize_sample(sample: pa.Table) -> Tokens:
    """Tokenize the sample in batches, deduplicating word features into a shared vocabulary."""
    vocab_hashes = np.zeros(0, np.uint64)
    features = []
    codes = []
    sizes = []
    for batch in bounded_batches(sample.to_batches(max_chunksize=128)):
        batch_tokens = tokenize(batch["text"])[0]
        word_ids = (
            SortedKeys(vocab_hashes).find(batch_tokens.features[:, 0]).astype(np.int32)
        )
        features.append(batch_tokens.features[word_ids < 0])
        word_ids[word_ids < 0] = len(vocab_hashes) + np.arange(len(features[-1]))
        vocab_hashes = np.append(vocab_hashes, features[-1][:, 0])
        codes.append(word_ids[batch_tokens.codes.values])
        sizes.append(batch_tokens.codes.sizes)
    return Tokens(
        RaggedArray.of_sizes(np.concatenate(codes), np.concatenate(sizes)),
        np.concatenate(features),
    )


def _find_candidate_cues(
    words: RaggedArray, features: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find features that occur mostly in toxic documents.

    Returns parallel arrays with one entry per (feature, toxic document) pair: feature hash, document index, count in
    that document and total count in clean documents. Counts are over each document's distinct words, ignoring repeats.
    """
    in_toxic_doc = np.repeat(is_toxic, words.sizes)
    clean_word_counts = np.bincount(
        words.values[~in_toxic_doc], minlength=len(features)
    )
    words = words.where(in_toxic_doc)
    candidates = []
    for column in features.T:
        hashes, word_to_feature = np.unique(column, return_inverse=True)
        pairs, counts = np.unique(
            word_to_feature[words.values] * len(words) + words.rows, return_counts=True
        )
        feature_idx, doc_idx = np.divmod(pairs, len(words))
        n_docs, n_toxic = (
            np.bincount(feature_idx, weights, len(hashes)) for weights in (None, counts)
        )
        n_clean = np.bincount(word_to_feature, clean_word_counts)
        mask = (
            (hashes != 0)
            & (n_docs >= CUE_TEXTS)
            & (n_toxic >= CUE_PRECISION * (n_toxic + n_clean))
        )[feature_idx]
        candidates.append(
            (
                hashes[feature_idx[mask]],
                doc_idx[mask],
                counts[mask],
                n_clean[feature_idx[mask]],
            )
        )
    return tuple(map(np.concatenate, zip(*candidates)))


def derive_tags(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Tag the tokens in toxic documents that match a cue.

    Cues are selected greedily by likelihood ratio. A document is down-weighted for each selected cue it contains,
    so benign words in a toxic document, or in many near-duplicates of one, do not become cues.
    """
    words = tokens.codes.distinct()
    features, doc_idx, counts, clean_counts = _find_candidate_cues(
        words, tokens.features, is_toxic
    )
    cue_hashes, first_idx, cue_idx = np.unique(
        features, return_index=True, return_inverse=True
    )
    n_toxic = np.bincount(cue_idx, counts)
    n_clean = clean_counts[first_idx]
    base_rate = (words.sizes[is_toxic].sum() + 1) / (len(words.values) + 2)
    precision = np.maximum((n_toxic + base_rate) / (n_toxic + n_clean + 1), base_rate)
    gain = np.log(precision / base_rate)
    cost = n_clean * np.log((1 - base_rate) / (1 - precision))

    doc_weights, selected = np.ones(len(is_toxic)), []
    while len(selected) < len(cue_hashes):
        evidence = gain * np.bincount(cue_idx, doc_weights[doc_idx] * counts) - cost
        evidence[selected] = -np.inf
        best_cue = evidence.argmax()
        if evidence[best_cue] < CUE_EVIDENCE:
            break
        selected.append(best_cue)
        doc_weights[doc_idx[cue_idx == best_cue]] *= (
            LEFT_UNEXPLAINED ** counts[cue_idx == best_cue]
        )
    return (
        np.isin(tokens.features, cue_hashes[selected]).any(axis=1)[tokens.codes.values]
        & is_toxic[tokens.codes.rows]
    )


@dataclass(frozen=True)
class CrfTagger:
    """A linear-chain CRF. `weights` has one row per known feature, plus a final zero row for unknown features."""

    known: np.ndarray
    weights: Weights

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Look up the weight row index of each feature."""
        indices = pc.index_in(
            pa.array(features.ravel()), value_set=pa.array(self.known)
        )
        return indices.fill_null(len(self.known)).to_numpy().reshape(features.shape)

    def posterior(self, codes: RaggedArray, weight_rows: np.ndarray) -> ChainPosterior:
        """Compute the posterior over token tags, given each word's weight row indices."""
        emissions = (
            self.weights["own"][weight_rows].sum(axis=1) + self.weights["bias"]
        )[codes.values]
        word_rows = weight_rows[:, 0][codes.values]
        same_sequence = np.diff(codes.rows) == 0
        emissions[1:] += same_sequence * self.weights["previous"][word_rows[:-1]]
        emissions[:-1] += same_sequence * self.weights["next"][word_rows[1:]]
        return ChainPosterior(emissions, self.weights["transitions"], codes.offsets)

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each token is toxic."""
        return self.posterior(tokens.codes, self.rows_of(tokens.features)).marginals()


def _sample_snippets(
    tokens: Tokens, tags: np.ndarray, limit: int, rng: np.random.Generator
) -> tuple[Tokens, np.ndarray]:
    counts = -(-tokens.codes.sizes // SNIPPET_TOKENS)
    starts = np.repeat(
        tokens.codes.offsets[:-1], counts
    ) + SNIPPET_TOKENS * concat_ranges(np.zeros_like(counts), counts)
    snippets = RaggedArray(np.arange(len(tags)), np.append(starts, len(tags)))
    is_toxic = snippets.reduce(np.add, tags) > 0
    strata = (is_toxic, round(limit * TOXIC_SHARE)), (
        ~is_toxic,
        round(limit * (1 - TOXIC_SHARE)),
    )
    sampled = snippets.take(
        np.concatenate(
            [rng.permutation(np.flatnonzero(mask))[:quota] for mask, quota in strata]
        )
    )
    word_ids, codes = np.unique(
        tokens.codes.values[sampled.values], return_inverse=True
    )
    return (
        Tokens(RaggedArray(codes, sampled.offsets), tokens.features[word_ids]),
        tags[sampled.values],
    )


def fit_tagger(
    tokens: Tokens, tags: np.ndarray, max_snippets: int, seed: int
) -> CrfTagger:
    """Fit the CRF on sampled snippets by maximising the L2-regularised conditional likelihood of the binary tags."""
    tokens, tags = _sample_snippets(
        tokens, tags, max_snippets, np.random.default_rng(seed)
    )
    known_features = np.setdiff1d(tokens.features, np.zeros(1, np.uint64))
    codes = tokens.codes
    initial_weights = {
        name: np.zeros(len(known_features) + 1) for name in ("own", "previous", "next")
    }
    initial_weights |= {
        "bias": np.log([(tags.sum() + 0.5) / (len(tags) + 100)]),
        "transitions": np.zeros((2, 2)),
    }
    weight_rows = CrfTagger(known_features, initial_weights).rows_of(tokens.features)
    word_rows = weight_rows[:, 0][codes.values]
    same_sequence = np.diff(codes.rows) == 0
    observed = np.bincount(
        (2 * tags[:-1] + tags[1:])[same_sequence], minlength=4
    ).reshape(2, 2)

    def sum_by_row(row_idx: np.ndarray, errors: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(row_idx, errors, len(known_features) + 1)[:-1], 0.0
        )

    def compute_gradient(weights: Weights) -> Weights:
        posterior = CrfTagger(known_features, weights).posterior(codes, weight_rows)
        errors = posterior.marginals() - tags
        word_errors = np.repeat(
            np.bincount(codes.values, errors, len(weight_rows)), weight_rows.shape[1]
        )
        return {
            "own": sum_by_row(weight_rows.ravel(), word_errors)
            + PENALTY * weights["own"],
            "previous": sum_by_row(word_rows[:-1], same_sequence * errors[1:])
            + NEIGHBOUR_PENALTY * weights["previous"],
            "next": sum_by_row(word_rows[1:], same_sequence * errors[:-1])
            + NEIGHBOUR_PENALTY * weights["next"],
            "bias": errors.sum(keepdims=True),
            "transitions": posterior.expected_transitions()
            - observed
            + NEIGHBOUR_PENALTY * weights["transitions"],
        }

    return CrfTagger(
        known_features,
        minimize_adam(initial_weights, compute_gradient, STEPS, LEARNING_RATE),
    )


def _calibration_features(codes: RaggedArray, marginals: np.ndarray) -> np.ndarray:
    """Build per-document features: intercept, maximum marginal, and scaled toxic token count and fraction.

    Marginals are squared before summing, so many small values in a very long clean document stay negligible.
    """
    toxic_count = codes.reduce(np.add, marginals**2)
    capped_pct = np.minimum(100 * toxic_count / np.maximum(codes.sizes, 1), 1)
    return np.column_stack(
        [
            np.ones(len(codes)),
            codes.reduce(np.maximum, marginals),
            np.tanh(toxic_count / 2),
            capped_pct,
        ]
    )


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit logistic regression by Newton's method, with a prior that predicts toxic only if a token is toxic."""
    prior = np.array([-3.0, 2.0, 2.0, 2.0])
    weights = prior.copy()
    for _ in range(50):
        scores = sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, (scores - is_toxic) @ features + weights - prior
        )
        weights -= step / max(np.abs(step).max(), 1)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF `tagger` and the `calibration` weights that map its marginals to a document score."""

    tagger: CrfTagger
    calibration: np.ndarray

    def _read(self, texts: pa.Array) -> Columns:
        tokens, starts, ends = tokenize(texts)
        marginals = self.tagger.marginals(tokens)
        toxic_tokens = RaggedArray(
            np.arange(len(marginals)), tokens.codes.offsets
        ).where(marginals >= 0.5)
        is_span_start = (np.diff(toxic_tokens.values, prepend=-2) > 1) | (
            np.diff(toxic_tokens.rows, prepend=-1) > 0
        )
        span_tokens = RaggedArray(
            toxic_tokens.values,
            np.append(np.flatnonzero(is_span_start), len(is_span_start)),
        )
        spans = records(
            start=starts[span_tokens.values[span_tokens.offsets[:-1]]],
            end=ends[span_tokens.values[span_tokens.offsets[1:] - 1]],
            probability=span_tokens.reduce(np.maximum, marginals[span_tokens.values]),
        )
        scores = sigmoid(
            _calibration_features(tokens.codes, marginals) @ self.calibration
        )
        return {
            "score": scores,
            "spans": toxic_tokens.where(is_span_start).to_arrow(spans),
        }

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return `docs_df` with an added `score` column: the probability that each document is toxic.

        Also adds the toxic `spans`, each with `start` and exclusive `end` character offsets and its maximum token
        `probability`. Only `text` is read, so duplicate rows get the same result. A null or empty text has no spans
        and scores like any text without a toxic token.
        """
        schema = "score double, spans array<struct<start: long, end: long, probability: double>>"
        return with_computed_columns(docs_df, self._read, schema, valid_utf8_text())

    def drop_toxic(self, docs_df: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        score_col = unique_column_name(docs_df, "score")

        def compute_scores(texts: pa.Array) -> Columns:
            return {score_col: self._read(texts)["score"]}

        scored_df = with_computed_columns(
            docs_df, compute_scores, f"{score_col} double", valid_utf8_text()
        )
        return scored_df.where(col(score_col) < threshold).drop(score_col)


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = SampleLimits(),
    max_snippets: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Derive tags for a `labelled_sample`, fit the CRF on up to `max_snippets` snippets, and calibrate its scores.

    Without toxic examples, every text scores close to 0.
    """
    sample = labelled_sample(docs_df, labels_df, label_col, limits)
    if not len(sample):
        sample = pa.table({"text": [""], "label": [0]})
    tokens = _tokenize_sample(sample)
    is_toxic = sample["label"].to_numpy() > 0
    tagger = fit_tagger(tokens, derive_tags(tokens, is_toxic), max_snippets, seed)
    weight_rows = tagger.rows_of(tokens.features)
    feature_batches = []
    for doc_idx in np.array_split(np.arange(len(is_toxic)), 16):
        codes = tokens.codes.take(doc_idx)
        feature_batches.append(
            _calibration_features(
                codes, tagger.posterior(codes, weight_rows).marginals()
            )
        )
    return ToxicityModel(tagger, _calibrate(np.concatenate(feature_batches), is_toxic))
