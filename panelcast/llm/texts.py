"""Views of a batch of texts as arrays of bytes, characters, words or shingles. The texts must not be null."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelcast.llm.arrays import (
    RaggedArray,
    splitmix64_mix,
    factorize,
    sizes_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def as_binary(rows: RaggedArray) -> pa.Array:
    """Return each row's bytes as an Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer(rows.offsets * rows.values.itemsize),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    utf32_bytes = utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray.of_sizes(
        np.frombuffer(utf32_bytes, np.uint32), pc.utf8_length(texts).to_numpy()
    )


def normalize_characters(texts: pa.Array) -> RaggedArray:
    """Return each text's lowercased code points, replacing non-alphanumeric characters with spaces."""
    characters = code_points(texts)
    lookup = np.zeros(characters.values.max(initial=0) + 1, np.uint32)
    lookup[characters.values] = 1
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [
        ord(char.lower()[0]) if char.isalnum() else SPACE for char in map(chr, distinct)
    ]
    return RaggedArray(lookup[characters.values], characters.offsets)


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string or binary value."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of each text: `codes` index into the batch's `distinct` words."""

    codes: RaggedArray
    distinct: pa.Array

    def _padded(self, values: np.ndarray, width: int) -> tuple[np.ndarray, RaggedArray]:
        """Return `values` zero-padded after each text, and each text's shingle start positions in that array."""
        sizes = self.codes.sizes
        offsets = sizes_to_offsets(sizes + width)
        padded = np.zeros(offsets[-1], values.dtype)
        padded[concat_ranges(offsets[:-1], sizes)] = values
        counts = np.maximum(sizes - width + 1, sizes > 0)
        return padded, RaggedArray.of_sizes(concat_ranges(offsets[:-1], counts), counts)

    def shingle_hashes(self, width: int) -> RaggedArray:
        """Hash each shingle of `width` words, in text order. A shorter text with any words yields one shingle."""
        padded, starts = self._padded(
            hash_values(self.distinct)[self.codes.values], width
        )
        hashes = padded[: len(padded) - width].copy()
        for offset in range(1, width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded[offset : offset + len(hashes)]
        return RaggedArray(splitmix64_mix(hashes[starts.values]), starts.offsets)

    def shingle_numbers(self, width: int) -> RaggedArray:
        """Encode the same shingles as `shingle_hashes` as small integer IDs, collision-free within the batch."""
        padded, starts = self._padded(self.codes.values.astype(np.int64) + 1, width)
        shingle_ids = padded[starts.values]
        for offset in range(1, width):
            shingle_ids = factorize(
                shingle_ids * (len(self.distinct) + 1) + padded[starts.values + offset]
            )
        return RaggedArray(shingle_ids, starts.offsets)


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts by lowercasing ASCII letters and splitting on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    codes = RaggedArray.of_sizes(
        encoded.indices.to_numpy(), pc.list_value_length(word_lists).to_numpy()
    )
    return Words(
        codes.where(pc.binary_length(words).to_numpy() > 0), encoded.dictionary
    )
