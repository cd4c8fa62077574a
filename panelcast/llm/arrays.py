"""NumPy building blocks for the work that a task does on a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of each range, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive `(start, stop)` whose sizes add up to `limit` at most; a larger item goes alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted key, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    positions = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == wanted, positions, -1)


class SortedKeys:
    """Distinct 64-bit keys, sorted by a scrambled value whose leading bits tell where to start looking.

    A probe then takes one step or two, where a binary search takes twenty that each miss the cache.
    """

    def __init__(self, keys: np.ndarray) -> None:
        scrambled = self._scramble(keys)
        order = np.argsort(scrambled)
        bits = len(keys).bit_length() + 1
        self.sorted = np.append(scrambled[order], ~np.uint64(0))
        self.positions = np.append(order, -1)
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(
            self.sorted, np.arange(1 << bits, dtype=np.uint64) << self.shift
        )

    @staticmethod
    def _scramble(keys: np.ndarray) -> np.ndarray:
        return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key among the keys as they were given, or -1."""
        wanted = self._scramble(wanted)
        at = self.starts[(wanted >> self.shift).view(np.int64)]
        behind = np.flatnonzero(self.sorted[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.sorted[at[behind]] < wanted[behind]]
        return np.where(self.sorted[at] == wanted, self.positions[at], -1)


def factorize(values: np.ndarray) -> np.ndarray:
    """Replace values by small integers that are equal exactly where the values are."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths, stored end to end."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, sizes_to_offsets(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """These rows, in this order."""
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return RaggedArray.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def where(self, keep: np.ndarray) -> RaggedArray:
        """All rows, with only the values to `keep`."""
        positions = np.flatnonzero(keep)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def distinct(self) -> RaggedArray:
        """Each row sorted and without repeats."""
        ordered = RaggedArray(self.values.copy(), self.offsets)
        for row in range(len(self)):
            ordered[row].sort()
        first = np.ones(len(self.values) + 1, bool)
        first[1:-1] = ordered.values[1:] != ordered.values[:-1]
        first[self.offsets] = True
        return ordered.where(first[:-1])

    def reduce(self, function: np.ufunc, amounts: np.ndarray) -> np.ndarray:
        """Combine `amounts`, one for each value, row by row. An empty row gives zero."""
        filled = self.sizes > 0
        combined = function.reduceat(amounts, self.offsets[:-1][filled])
        result = np.zeros((len(self), *combined.shape[1:]), combined.dtype)
        result[filled] = combined
        return result

    def to_arrow(self, values: pa.Array | None = None) -> pa.ListArray:
        """A list per row, of the own values or of others in their place."""
        return pa.ListArray.from_arrays(
            self.offsets, pa.array(self.values) if values is None else values
        )


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
