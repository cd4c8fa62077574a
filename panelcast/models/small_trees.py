"""Vectorized split search for small trees over a batch of short series.

With few leaves, partitioning rows by leaf is not worth the cost. Rows are presorted once per feature, and a leaf
is searched by masking all other rows to zero. The sorted features of all models are stored side by side as
lanes, so every step is vectorized, including the cumulative sums.

All splits are evaluated on quantized residuals. The best is returned only if its margin exceeds the rounding error.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

# Lanes are processed in blocks of at most BLOCK_ROWS rows, and each block in strips of at most STRIP positions.
# These sizes amortize NumPy call overhead while keeping the working set in the CPU cache.
BLOCK_ROWS = 32_000
STRIP = 12


def _models_per_block(n_models: int, width: int) -> int:
    """Return the number of models per block that gives evenly sized blocks, with `width` rows per model."""
    return math.ceil(n_models / math.ceil(n_models / max(1, BLOCK_ROWS // width)))


def _block_starts(n_models: int, width: int) -> np.ndarray:
    """Return each model's starting row offset within its block."""
    return np.arange(n_models) % _models_per_block(n_models, width) * width


def _accumulate(vectors: Iterable[np.ndarray], total: np.ndarray) -> np.ndarray:
    """Compute cumulative sums of `vectors` in place, starting from `total`, and return the final sum."""
    for vector in vectors:
        total = np.add(vector, total, vector)
    return total


@dataclass(frozen=True)
class Lanes:
    """Presorted row indices with one column (lane) per `model` and `feature`. Indices in `rows` are block-relative.

    Each row is packed as its residual, quantized to a multiple of `step`, plus one. Counts stay below `step`, so one
    `running` sum encodes both the residual sum and the row count to the left of a split. `count_bits` is the bitmask
    for that count, or 0 at positions with no valid split. Its dtype is the smallest that holds n_left * n_right.

    `running` is stored only at the start of each `strip` of positions. Strips that may contain the best split are
    recomputed. `model` indexes into `covered`, and `reach` is each model's exclusive upper bound on split positions.
    """

    covered: np.ndarray
    reach: np.ndarray
    model: np.ndarray
    feature: np.ndarray
    rows: np.ndarray
    count_bits: np.ndarray
    running: np.ndarray
    width: int
    strip: int
    step: int
    min_rows: int

    @classmethod
    def of(
        cls, order: np.ndarray, values: np.ndarray, sizes: np.ndarray, min_rows: int
    ) -> Lanes:
        """Build lanes for splittable features from sorted `order` and `values`, shaped (model, feature, position)."""
        width, max_left = order.shape[2], sizes - min_rows
        n_strips = (width - 2 * min_rows) // STRIP + 1
        strip_size = (width - 2 * min_rows) // n_strips + 1
        step = 1 << width.bit_length()
        n_left = np.arange(1, min_rows + n_strips * strip_size)
        positions = n_left.clip(max=width - 1) - 1
        split_mask = (values[:, :, :-1] != values[:, :, 1:]).take(positions, axis=2)
        split_mask &= (n_left >= min_rows) & (n_left <= max_left[:, None, None])
        model, feature = map(np.ascontiguousarray, split_mask.any(axis=2).nonzero())
        # Use the narrowest dtypes: every search reads all lanes, and memory bandwidth is the bottleneck under load.
        row_dtype = np.min_scalar_type(max(BLOCK_ROWS, width))
        count_dtype = np.min_scalar_type(-(width**2 // 4) - 1)
        rows = np.ascontiguousarray(order[model, feature].T[positions], row_dtype)
        rows += _block_starts(len(sizes), width)[model].astype(row_dtype)
        count_bits = np.ascontiguousarray(split_mask[model, feature].T, count_dtype) * (
            step - 1
        )
        covered = np.arange(len(sizes))
        running = np.empty((n_strips, len(model)), np.int32)
        return cls(
            covered,
            max_left,
            model,
            feature,
            rows,
            count_bits,
            running,
            width,
            strip_size,
            step,
            min_rows,
        )

    def covering(self, model_mask: np.ndarray) -> Lanes:
        """Return lanes for at least the models in `model_mask`, dropping the rest only when worth the copy."""
        model_mask = model_mask[self.covered]
        selected_lanes = np.flatnonzero(model_mask[self.model])
        covered = self.covered[model_mask]
        if 3 * len(selected_lanes) >= 2 * len(self.model):
            return self
        model = (model_mask.cumsum() - 1)[self.model[selected_lanes]]
        rows, count_bits = (
            columns.take(selected_lanes, axis=1, mode="wrap")
            for columns in (self.rows, self.count_bits)
        )
        row_shifts = (
            _block_starts(len(covered), self.width)
            - _block_starts(len(model_mask), self.width)[model_mask]
        )
        rows += row_shifts[model].astype(rows.dtype)
        return replace(
            self,
            covered=covered,
            reach=self.reach[model_mask],
            model=model,
            feature=self.feature[selected_lanes],
            rows=rows,
            count_bits=count_bits,
            running=np.empty((len(self.running), len(selected_lanes)), np.int32),
        )

    def rounded(self, residuals: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Quantize residuals to multiples of `step`, scaling each segment in `sizes` to an L1 norm of at most 2**30."""
        l1_norms = np.add.reduceat(np.abs(residuals), sizes.cumsum() - sizes)
        scaled = (2.0**30 / self.step / np.maximum(l1_norms, 1e-290)).repeat(sizes)
        scaled *= residuals
        return scaled.astype(np.int32) * np.int32(self.step)

    @staticmethod
    def _merits(
        running: np.ndarray,
        count_bits: np.ndarray,
        sizes: np.ndarray,
        min_product: np.ndarray,
    ) -> np.ndarray:
        """Compute split gains as sum**2 / (n_left * n_right). Denominators below `min_product` are set to -1."""
        product = running.astype(count_bits.dtype)
        product &= count_bits
        scratch = sizes - product
        product *= scratch
        np.subtract(product, min_product, out=scratch)
        scratch >>= 8 * scratch.itemsize - 1
        product |= scratch
        gains = running.astype(np.float32)
        np.square(gains, out=gains)
        gains /= product.astype(np.float32)
        return gains

    def _marks(
        self, quantized: np.ndarray, leaf_mask: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return packed residuals for the covered models, centred on the leaf mean and zeroed outside the leaf."""
        packed = quantized.take(self.covered, axis=0)
        in_leaf = leaf_mask.take(self.covered, axis=0).view(np.uint8).astype(np.int32)
        packed *= in_leaf
        means = packed.sum(axis=1, dtype=np.int32) // (sizes * self.step) * self.step
        in_leaf *= (means - 1).astype(np.int32)[:, None]
        packed -= in_leaf
        return packed

    def _sweep(
        self, packed: np.ndarray, sizes: np.ndarray, min_product: np.ndarray
    ) -> np.ndarray:
        """Populate `running` and return the maximum split gain for each strip and lane."""
        max_gains = np.zeros(self.running.shape, np.float32)
        models_per_block = _models_per_block(len(packed), self.width)
        for first_model in range(0, len(packed), models_per_block):
            block, lanes = slice(first_model, first_model + models_per_block), slice(
                *self.model.searchsorted((first_model, first_model + models_per_block))
            )
            rows = self.rows[:, lanes]
            count_bits = self.count_bits[:, lanes]
            block_values = packed[block].ravel()
            limits = [
                limit[None, lanes].repeat(self.strip, axis=0)
                for limit in (sizes, min_product)
            ]
            sums = np.empty(limits[0].shape, np.int32)
            sum_views = list(sums)
            total = block_values.take(rows[: self.min_rows - 1], mode="wrap").sum(
                0, np.int32
            )
            for strip_index, start in enumerate(
                range(self.min_rows - 1, self.reach[block].max(), self.strip)
            ):
                strip, self.running[strip_index, lanes] = (
                    slice(start, start + self.strip),
                    total,
                )
                block_values.take(rows[strip], out=sums, mode="wrap")
                total = _accumulate(sum_views, self.running[strip_index, lanes])
                np.maximum.reduce(
                    self._merits(sums, count_bits[strip], *limits),
                    out=max_gains[strip_index, lanes],
                )
        return max_gains

    def clear_cuts(
        self, quantized: np.ndarray, leaf_mask: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unambiguous best splits, and the models whose best split is ambiguous due to rounding error.

        `leaf_mask` selects the `sizes` rows in each model's leaf. Leaves that tied values make unsplittable appear in
        neither result. Each column of the splits holds the model, feature, left row count and positions of the values
        on either side. Models with an empty mask are skipped, but their size must still be large enough to split.
        """
        sizes = sizes[self.covered]
        n_lanes = len(self.model)
        packed = self._marks(quantized, leaf_mask, sizes)
        lane_sizes = sizes.astype(self.count_bits.dtype)[self.model]
        min_product = self.min_rows * (lane_sizes - self.min_rows)
        max_gains = self._sweep(packed, lane_sizes, min_product)
        best_gain = np.zeros(len(sizes), np.float32)
        np.maximum.at(best_gain, self.model, max_gains.max(axis=0))

        # Upper bound on the rounding error in sqrt(gain), for this search and an exact search combined.
        error_bound = (self.step + 5) * (np.sqrt(sizes / self.min_rows) + 1)
        min_sqrt_gain = np.sqrt(best_gain) * (1 - 1e-5) - 2 * error_bound
        gain_threshold = np.where(min_sqrt_gain > 0, min_sqrt_gain**2, np.inf).astype(
            np.float32
        )[self.model]
        candidate_strips = np.flatnonzero(max_gains >= gain_threshold)
        strip_index = candidate_strips // n_lanes
        lane = candidate_strips - strip_index * n_lanes
        start = self.min_rows - 1 + self.strip * strip_index
        flat_indices = start * n_lanes + lane + np.arange(self.strip)[:, None] * n_lanes
        block_offsets = np.arange(len(sizes)) * self.width - _block_starts(
            len(sizes), self.width
        )
        sums = packed.take(
            self.rows.take(flat_indices, mode="wrap") + block_offsets[self.model[lane]],
            mode="wrap",
        )
        _accumulate(sums, self.running.take(candidate_strips))
        gains = self._merits(
            sums,
            self.count_bits.take(flat_indices, mode="wrap"),
            lane_sizes[lane],
            min_product[lane],
        )
        candidate_splits = np.flatnonzero(gains >= gain_threshold[lane])
        offset = candidate_splits // len(lane)
        column = candidate_splits - offset * len(lane)

        # A split repeats at every position between its two rows, so it is unique if the first and last candidates match.
        split_id = lane[column] * self.step + (
            sums.take(candidate_splits) & (self.step - 1)
        )
        keys = split_id * self.step + start[column] + offset
        model = self.model[lane[column]]
        min_key = np.full(len(sizes), n_lanes * self.step**2)
        max_key = np.full(len(sizes), -1)
        np.minimum.at(min_key, model, keys)
        np.maximum.at(max_key, model, keys)
        is_unique = min_key // self.step == max_key // self.step
        # The cumulative sum at a split includes the left row count and is never zero, so valid splits have positive gain.
        resolved_models = np.flatnonzero(is_unique)
        ambiguous_models = np.flatnonzero(~is_unique & (best_gain > 0))
        min_key, max_key, feature = (
            min_key[resolved_models],
            max_key[resolved_models],
            self.feature[min_key[resolved_models] // self.step**2],
        )
        n_left, left_position, right_position = np.array(
            [min_key // self.step, min_key, max_key + 1]
        ) & (self.step - 1)
        return (
            np.array(
                [
                    self.covered[resolved_models],
                    feature,
                    n_left,
                    left_position,
                    right_position,
                ]
            ),
            self.covered[ambiguous_models],
        )
