"""Squared-loss gradient boosting (Friedman, 2001), vectorised across many small models within one task.

A weekly series has a few hundred rows at most, so fitting models one by one would be dominated by
interpreter overhead. Instead, the rows of a batch of models are concatenated and each NumPy call processes all
of them. Split finding is exhaustive, and each model is independent of the others in its batch.

Trees for long series are grown level-wise. Short series get the same trees faster leaf-wise, using `small_trees`.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

from panelcast.models.small_trees import BLOCK_ROWS, Lanes
from panelcast.settings import Boosting

# A tree is stored as an array of leaves. All rows start in leaf 0; rows in leaf i's `parent` then move to leaf i
# if their `feature` exceeds `threshold`. An unused leaf has an infinite threshold and receives no rows.
LEAF_DTYPE = np.dtype(
    [("parent", "u1"), ("feature", "<u2"), ("threshold", "<f8"), ("value", "<f8")]
)
# Copying leaves as raw bytes is much faster than copying field by field.
_LEAF_BYTES_DTYPE = np.dtype((np.void, LEAF_DTYPE.itemsize))
# A series is short if it has enough rows for at most this many leaves. Each leaf costs a pass over all its rows.
FEW_LEAVES = 16
# Rows per group of short series grown together, which amortises the calls that select and record splits.
GROUP_ROWS = 5 * BLOCK_ROWS
# Small enough to keep a batch's trees in the CPU cache.
MODELS_PER_SCORING_BATCH = 64
_NO_LEAF, _PADDING = np.uint8(254), np.uint8(255)


class _Level(NamedTuple):
    """The splittable leaves of a tree level, with their rows concatenated in one sort order per feature."""

    model: np.ndarray
    leaf: np.ndarray
    size: np.ndarray
    rows: np.ndarray
    ranks: np.ndarray
    cut_weight: np.ndarray


def _starts(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes


def _places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, for concatenated segments of the given sizes."""
    return np.arange(sizes.sum()) - _starts(sizes).repeat(sizes)


def _take_flat(source: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index into the flattened source. Wrap mode skips the bounds check, which accounts for half the runtime."""
    return source.take(indices, mode="wrap")


def _allocate_trees(*shape: int) -> np.ndarray:
    trees = np.zeros(shape, LEAF_DTYPE)
    trees["threshold"] = np.inf
    return trees


def _split_weights(sizes: np.ndarray, min_rows: int) -> np.ndarray:
    """Return 1 / sqrt(n_left * n_right) for a split after each row, or 0 if either child would be too small."""
    n_left = _places(sizes) + 1.0
    product = n_left * (sizes.repeat(sizes) - n_left)
    min_product = (min_rows * (sizes - min_rows)).astype(float).repeat(sizes)
    return (product >= min_product) / np.sqrt(np.maximum(product, min_product))


def _best_cuts(
    residuals: np.ndarray, level: _Level
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gain (reduction in squared error), feature and position of each leaf's best split.

    Residuals are centred per leaf and quantised to integers that sum to exactly zero. A single cumulative sum
    therefore resets at every leaf, and its magnitude at a split measures the difference between the child means.
    """
    sizes, starts = level.size, _starts(level.size)
    centred = _take_flat(residuals, level.rows[0])
    totals = np.add.reduceat(centred, starts)
    centred -= (totals / sizes).repeat(sizes)
    l1_norm = np.add.reduceat(np.abs(centred), starts)
    scale = 2.0**30 / np.where(l1_norm > 1e-9 * np.abs(totals), l1_norm, np.inf)
    quantised = (centred * scale.repeat(sizes)).astype(np.int32)
    quantised[starts] -= np.add.reduceat(quantised, starts, dtype=np.int32)
    quantised_by_row = np.empty(len(residuals), np.int32)
    quantised_by_row[level.rows[0]] = quantised

    imbalance = _take_flat(quantised_by_row, level.rows)
    np.abs(imbalance.cumsum(axis=1, out=imbalance), out=imbalance)
    imbalance[:, :-1] *= level.ranks[:, :-1] != level.ranks[:, 1:]
    split_scores = imbalance.max(axis=0) * level.cut_weight
    best_scores = np.maximum.reduceat(split_scores, starts)
    best_positions = np.flatnonzero(split_scores == best_scores.repeat(sizes))
    position = best_positions[best_positions.searchsorted(starts)]
    # Quantisation error is under one unit per row, so a split score of up to 2 may be only rounding noise.
    gain = np.where(
        best_scores > 2, sizes * (best_scores * l1_norm / 2.0**30) ** 2, 0.0
    )
    return gain, imbalance[:, position].argmax(axis=0), position


def _split_threshold(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a threshold in [`low`, `high`): the midpoint if it is below `high`, otherwise `low`."""
    midpoint = low / 2 + high / 2
    return np.where(midpoint < high, midpoint, low)


def _grow(
    x: np.ndarray,
    level: _Level,
    min_rows: int,
    residuals: np.ndarray,
    trees: np.ndarray,
) -> np.ndarray:
    """Grow one tree per model level-wise, writing into `trees`. Returns each row's leaf index."""
    leaf_of_row = np.zeros(len(residuals), np.uint8)
    side_of_row = np.empty(len(residuals), np.int8)
    leaves_used = np.ones(len(trees), np.intp)
    while True:
        gain, feature, position = _best_cuts(residuals, level)

        # Allocate each model's remaining leaves to its highest-gain splits.
        candidates = np.flatnonzero(gain)
        candidates = candidates[
            np.lexsort((-gain[candidates], level.model[candidates]))
        ]
        n_candidates = np.bincount(level.model[candidates], minlength=len(trees))
        new_leaf = np.zeros_like(level.leaf)
        new_leaf[candidates] = leaves_used.repeat(n_candidates) + _places(n_candidates)
        leaves_used += n_candidates
        should_split = (new_leaf > 0) & (new_leaf < trees.shape[1])

        low, high = (
            x[feature, level.rows[feature, position + offset]] for offset in (0, 1)
        )
        new_leaf_idx = level.model[should_split], new_leaf[should_split]
        trees["parent"][new_leaf_idx] = level.leaf[should_split]
        trees["feature"][new_leaf_idx] = feature[should_split]
        trees["threshold"][new_leaf_idx] = _split_threshold(low, high)[should_split]

        # In the child arrays below, row 0 holds the left children and row 1 the right children.
        n_left = position + 1 - _starts(level.size)
        child_sizes = np.array([n_left, level.size - n_left])
        child_leaves = np.array(
            [level.leaf, np.where(should_split, new_leaf, level.leaf)]
        )
        is_splittable = should_split & (child_sizes >= 2 * min_rows)

        width = level.rows.shape[1]
        rows_by_child = _take_flat(
            level.rows, (feature * width).repeat(level.size) + np.arange(width)
        )
        leaf_of_row[rows_by_child] = child_leaves.T.astype(np.uint8).repeat(
            child_sizes.T.ravel()
        )
        if not is_splittable.any():
            return leaf_of_row
        markers = np.int8([[1], [2]])
        side_of_row[rows_by_child] = (is_splittable * markers).T.repeat(
            child_sizes.T.ravel()
        )
        sides = _take_flat(side_of_row, level.rows)
        active_idx = np.hstack(
            [np.flatnonzero(sides == marker).reshape(len(x), -1) for marker in (1, 2)]
        )
        level = _Level(
            level.model[is_splittable.nonzero()[1]],
            child_leaves[is_splittable],
            child_sizes[is_splittable],
            _take_flat(level.rows, active_idx),
            _take_flat(level.ranks, active_idx),
            _split_weights(child_sizes[is_splittable], min_rows),
        )


def _build_root_level(x: np.ndarray, sizes: np.ndarray, min_rows: int) -> _Level:
    """Build the root level shared by every tree. Features are presorted once here."""
    model_of_row = np.arange(len(sizes)).repeat(sizes)
    rows = np.stack([np.lexsort((values, model_of_row)) for values in x])
    sorted_x = np.take_along_axis(x, rows, axis=1)
    # Ranks only distinguish values within a model, so overflow is safe in the smallest dtype that fits its row count.
    ranks = (sorted_x != np.roll(sorted_x, 1, axis=1)).cumsum(
        axis=1, dtype=np.min_scalar_type(sizes.max())
    )
    models = np.arange(len(sizes))
    return _Level(
        models,
        np.zeros_like(models),
        sizes,
        rows,
        ranks,
        _split_weights(sizes, min_rows),
    )


def _make_level_grower(x: np.ndarray, sizes: np.ndarray, min_rows: int) -> Callable:
    return partial(_grow, x, _build_root_level(x, sizes, min_rows), min_rows)


def _iter_padded_batches(sizes: np.ndarray, rows: int) -> Iterator[slice]:
    """Yield balanced slices of descending `sizes`, each with at most `rows` rows after padding, or a single series."""
    start = 0
    while remaining := len(sizes) - start:
        n_batches = math.ceil(remaining / max(1, rows // sizes[start]))
        stop = start + math.ceil(remaining / n_batches)
        yield slice(start, stop)
        start = stop


class _LeafGrower:
    """Grows one tree per segment of `x`, searching one leaf per model at a time. `sizes` must be descending."""

    def __init__(self, x: np.ndarray, sizes: np.ndarray, min_rows: int):
        self._sizes = sizes
        self._starts = _starts(sizes)
        self._min_rows = min_rows
        self._filled = np.arange(sizes.max()) < sizes[:, None]
        self._values = np.full((len(sizes), len(x), sizes.max()), np.nan)
        for padded, values in zip(self._values.swapaxes(0, 1), x):
            padded[self._filled] = values
        self._order, self._places = np.empty(
            (2, *self._values.shape), np.min_scalar_type(sizes.max())
        )
        for models in _iter_padded_batches(sizes, BLOCK_ROWS):
            self._order[models] = order = self._values[models].argsort(kind="stable")
            self._values[models] = np.take_along_axis(
                self._values[models], order, axis=2
            )
            np.put_along_axis(
                self._places[models], order, np.arange(sizes.max()), axis=2
            )
        self._lanes = Lanes.of(self._order, self._values, sizes, min_rows)

    def _close_cuts(
        self, residuals: np.ndarray, models: np.ndarray, in_leaf: np.ndarray
    ) -> np.ndarray:
        """Resolve near-tied splits for `models` with `_best_cuts`. The split layout matches `Lanes.clear_cuts`."""
        order = self._order[models].swapaxes(0, 1)
        sizes = in_leaf[models].sum(axis=1)
        active_idx = np.flatnonzero(
            _take_flat(in_leaf, order + models[:, None] * in_leaf.shape[1])
        ).reshape(len(order), -1)
        rows = _take_flat(order, active_idx) + self._starts[models].repeat(sizes)
        values = _take_flat(self._values[models].swapaxes(0, 1), active_idx)
        level = _Level(
            models,
            np.zeros_like(models),
            sizes,
            rows,
            values,
            _split_weights(sizes, self._min_rows),
        )
        gain, feature, position = _best_cuts(residuals, level)
        low, high = (
            active_idx[feature, position + offset] % in_leaf.shape[1]
            for offset in (0, 1)
        )
        return np.array([models, feature, position + 1 - _starts(sizes), low, high])[
            :, gain != 0
        ]

    def __call__(self, residuals: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Grow one tree per model into `trees`, which must have room for every leaf. Returns each row's leaf index."""
        lanes, min_split_rows, (_, n_features, width) = (
            self._lanes,
            2 * self._min_rows,
            self._values.shape,
        )
        quantised = np.zeros(self._filled.shape, np.int32)
        quantised[self._filled] = lanes.rounded(residuals, self._sizes)
        leaf_of_row = ~self._filled * _PADDING
        leaves_used = np.ones(len(trees), np.uint8)
        pending_sizes = np.zeros(trees.shape[::-1], np.intp)
        pending_sizes[0] = self._sizes
        while (sizes := pending_sizes.max(axis=0)).max() >= min_split_rows:
            is_splittable = sizes >= min_split_rows
            parents = pending_sizes.argmax(axis=0)
            pending_sizes[parents, np.arange(len(trees))] = 0
            in_leaf = (
                leaf_of_row
                == np.where(is_splittable, parents, _NO_LEAF).astype(np.uint8)[:, None]
            )
            lanes = lanes.covering(is_splittable)
            splits, near_tie_models = lanes.clear_cuts(
                quantised, in_leaf, np.maximum(sizes, min_split_rows)
            )
            if len(near_tie_models):
                splits = np.hstack(
                    (splits, self._close_cuts(residuals, near_tie_models, in_leaf))
                )

            models, feature, n_left, low, high = splits
            parent, new_leaf, column = (
                parents[models],
                leaves_used[models],
                models * n_features + feature,
            )
            new_leaf_idx = models, new_leaf.astype(np.intp)
            trees["parent"][new_leaf_idx] = parent
            trees["feature"][new_leaf_idx] = feature
            trees["threshold"][new_leaf_idx] = _split_threshold(
                *(_take_flat(self._values, column * width + pos) for pos in (low, high))
            )
            goes_right = (
                self._places.reshape(-1, width).take(column, axis=0)
                > low.astype(self._places.dtype)[:, None]
            )
            goes_right &= in_leaf.take(models, axis=0)
            leaf_of_row[models] = np.maximum(
                leaf_of_row.take(models, axis=0),
                goes_right.view(np.uint8) * new_leaf[:, None],
            )
            pending_sizes[parent, models], pending_sizes[new_leaf_idx[::-1]] = (
                n_left,
                sizes[models] - n_left,
            )
            leaves_used[models] += 1
        return leaf_of_row[self._filled]


def _group_models(
    sizes: np.ndarray, params: Boosting
) -> Iterator[tuple[np.ndarray, Callable]]:
    """Yield groups of splittable models with the tree grower to use. Short series are grouped by length."""
    n_leaves = sizes // params.min_leaf_rows
    is_splittable = np.minimum(n_leaves, params.max_leaves) > 1
    is_short = n_leaves <= min(params.max_leaves, FEW_LEAVES)
    short_models = np.flatnonzero(is_splittable & is_short)
    long_models = np.flatnonzero(is_splittable & ~is_short)
    short_models = short_models[sizes[short_models].argsort()[::-1]]
    for batch in _iter_padded_batches(sizes[short_models], GROUP_ROWS):
        yield short_models[batch], _LeafGrower
    if len(long_models):
        yield long_models, _make_level_grower


def _boost(
    grow_fn: Callable,
    y: np.ndarray,
    means: np.ndarray,
    sizes: np.ndarray,
    n_leaves: int,
    params: Boosting,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Boost a group of models and return their trees, residuals and scores. The first tree includes the label `means`."""
    residuals = y - means.repeat(sizes)
    scores = means.repeat(sizes)
    forests = np.empty((len(sizes), params.trees, n_leaves), _LEAF_BYTES_DTYPE)
    leaf_offsets = (np.arange(len(sizes)) * n_leaves).repeat(sizes)
    for tree_idx in range(params.trees):
        trees = _allocate_trees(len(sizes), n_leaves)
        flat_leaf_idx = leaf_offsets + grow_fn(residuals, trees)
        counts = np.bincount(flat_leaf_idx, minlength=trees.size)
        leaf_values = params.learning_rate * (
            np.bincount(flat_leaf_idx, residuals, trees.size) / np.maximum(counts, 1)
        )
        trees["value"] = leaf_values.reshape(trees.shape)
        if tree_idx == 0:
            trees["value"] += means[:, None]
        forests[:, tree_idx] = trees.view(_LEAF_BYTES_DTYPE)
        updates = _take_flat(leaf_values, flat_leaf_idx)
        residuals -= updates
        scores += updates
    return forests.view(LEAF_DTYPE), residuals, scores


def fit(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, params: Boosting
) -> tuple[list, np.ndarray]:
    """Fit one model to each segment of `sizes` rows. Segments must be non-empty.

    `x` has one row per feature; NaN sorts below every number. Returns each model's trees as a `LEAF_DTYPE`
    array, with the label mean included in the first tree, and the residual of every training row.
    """
    return fit_and_score(x, y, sizes, params)[:2]


def fit_and_score(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, params: Boosting
) -> tuple[list, np.ndarray, np.ndarray]:
    """Fit as in `fit`, and also return each training row's score, exactly matching the output of `predict`."""
    x = np.where(np.isnan(x), -np.inf, x)
    means = np.add.reduceat(y, _starts(sizes)) / sizes
    residuals = y - means.repeat(sizes)
    scores = means.repeat(sizes)
    n_leaves = np.clip(sizes // params.min_leaf_rows, 1, params.max_leaves)
    constant_forests = _allocate_trees(len(sizes), params.trees, 1)
    constant_forests["value"][:, 0] += means[:, None]
    forests = list(constant_forests)

    for models, make_grower in _group_models(sizes, params):
        lengths = sizes[models]
        rows = _starts(sizes)[models].repeat(lengths) + _places(lengths)
        grow_fn = make_grower(x.take(rows, axis=1), lengths, params.min_leaf_rows)
        max_leaves = n_leaves[models].max()
        fitted, residuals[rows], scores[rows] = _boost(
            grow_fn, y[rows], means[models], lengths, max_leaves, params
        )
        for model, forest in zip(models, fitted):
            forests[model] = forest[:, : n_leaves[model]]
    return forests, residuals, scores


def _score(forests: list, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Score one batch of models for `predict`, skipping threshold comparisons for unused leaves."""
    n_trees, n_leaves = np.max([forest.shape for forest in forests], axis=0)
    stacked = _allocate_trees(n_trees, len(forests), n_leaves)
    for target, forest in zip(stacked.view(_LEAF_BYTES_DTYPE).swapaxes(0, 1), forests):
        target[: forest.shape[0], : forest.shape[1]] = forest.view(_LEAF_BYTES_DTYPE)
    model_of_row = np.arange(len(forests)).repeat(sizes)
    positions = _places(sizes)
    width = max(1, sizes.max())
    padded = np.zeros((len(x), len(forests), width))
    padded[:, model_of_row, positions] = x

    scores = np.zeros((len(forests), width))
    trees_per_block = max(1, 2 * BLOCK_ROWS // scores.size)
    for first_tree in range(0, n_trees, trees_per_block):
        block = stacked[first_tree : first_tree + trees_per_block].reshape(-1, n_leaves)
        leaf_of_row = np.zeros((len(block), width), np.uint8)
        for leaf_idx in range(1, n_leaves):
            active = np.flatnonzero(block["threshold"][:, leaf_idx] < np.inf)
            parent, feature, threshold = (
                block[name][:, leaf_idx][active]
                for name in ("parent", "feature", "threshold")
            )
            columns = feature.astype(np.intp) * len(forests) + active % len(forests)
            current_leaf = leaf_of_row.take(active, axis=0)
            goes_right = (
                padded.reshape(-1, width).take(columns, axis=0) > threshold[:, None]
            )
            goes_right &= current_leaf == parent[:, None]
            leaf_of_row[active] = np.maximum(
                current_leaf, goes_right.view(np.uint8) * np.uint8(leaf_idx)
            )
        flat_leaf_idx = leaf_of_row + np.arange(0, block.size, n_leaves)[:, None]
        for values in _take_flat(block["value"], flat_leaf_idx).reshape(
            -1, *scores.shape
        ):
            scores += values
    return scores[model_of_row, positions]


def predict(forests: list, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Score each segment of `sizes` rows of `x` with its own model."""
    scores = np.empty(x.shape[1])
    starts = _starts(sizes)
    for first_model in range(0, len(forests), MODELS_PER_SCORING_BATCH):
        models = slice(first_model, first_model + MODELS_PER_SCORING_BATCH)
        rows = slice(starts[first_model], starts[first_model] + sizes[models].sum())
        scores[rows] = _score(forests[models], x[:, rows], sizes[models])
    return scores


def serialize_forests(forests: list) -> tuple[np.ndarray, np.ndarray]:
    """Return the models as one contiguous byte buffer, with the offsets that delimit each model."""
    offsets = np.cumsum([0, *(forest.nbytes for forest in forests)])
    data = np.empty(offsets[-1], np.uint8)
    for forest, start, stop in zip(forests, offsets, offsets[1:]):
        data[start:stop].view(_LEAF_BYTES_DTYPE).reshape(forest.shape)[:] = forest.view(
            _LEAF_BYTES_DTYPE
        )
    return data, offsets


def split_counts(forest: np.ndarray, n_features: int) -> np.ndarray:
    """Count how often a model splits on each feature."""
    return np.bincount(
        forest["feature"][forest["threshold"] < np.inf], minlength=n_features
    )
