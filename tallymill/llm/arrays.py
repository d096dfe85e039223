"""Flat array representations of text blocks: raw bytes and 64-bit word and n-gram hashes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Increment of the SplitMix64 generator, whose finalizer is `mix64`.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """An array of variable-length rows. Row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, _sizes_to_bounds(sizes))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow array of numeric lists. Nulls become empty rows."""
        sizes = pc.list_value_length(lists).fill_null(0)
        return cls.of_sizes(lists.flatten().to_numpy(), sizes.to_numpy())

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.bounds[:-1][self.sizes > 0]

    def per_value(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, self.sizes)

    def places(self) -> np.ndarray:
        """Return the zero-based index of each value within its row."""
        return np.arange(self.bounds[-1]) - self.per_value(self.bounds[:-1])

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def holding(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.bounds)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.bounds[row_indices]
        sizes = self.bounds[row_indices + 1] - starts
        bounds = _sizes_to_bounds(sizes)
        value_indices = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
        return RaggedArray(self.values[value_indices], bounds)

    def sums(self) -> np.ndarray:
        sums = np.zeros(len(self.bounds) - 1, self.values.dtype)
        sums[self.sizes > 0] = np.add.reduceat(self.values, self.firsts)
        return sums

    def distinct(self) -> RaggedArray:
        """Return the distinct values of each row in ascending order."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows.rows():
            row.sort()
        is_first_occurrence = sorted_rows.values != np.roll(sorted_rows.values, 1)
        is_first_occurrence[self.firsts] = True
        return sorted_rows.where(is_first_occurrence)

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.bounds, to_signed(self.values))

    def to_binaries(self) -> pa.Array:
        offsets = self.bounds * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


def _sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret uint64 hashes as int64, since Spark has no unsigned types."""
    return values.view(np.int64) if values.dtype == np.uint64 else values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add `prefix` and `suffix` to each text, treating nulls as empty strings."""
    return pc.binary_join_element_wise(
        prefix, texts.cast(pa.string()).fill_null(""), suffix, ""
    )


class WordSpans(NamedTuple):
    """Byte offsets of the words in a block of texts. `bounds` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(
        cls, texts: pa.Array, is_word_byte: np.ndarray = IS_WORD_BYTE
    ) -> WordSpans:
        text_bytes = RaggedArray.of_bytes(pad_texts(texts, "", " "))
        word_boundaries = np.flatnonzero(
            np.diff(is_word_byte.take(text_bytes.values), prepend=False)
        )
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        return cls(
            text_bytes.values, starts, ends, np.searchsorted(starts, text_bytes.bounds)
        )

    def hashes(self) -> RaggedArray:
        """Hash each full word in 8-byte chunks, salting each with its distance from the end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunks = RaggedArray.of_sizes(np.repeat(self.starts, n_chunks), n_chunks)
        offsets = chunks.values + 8 * chunks.places()
        remaining_bytes = chunks.per_value(self.ends) - offsets
        chunk_data = (
            uint64_windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        chunk_hashes = mix64(
            mix64(chunk_data) + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
        )
        return RaggedArray(chunks.holding(chunk_hashes).sums(), self.bounds)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash the words of each text after lowercasing ASCII letters."""
    return WordSpans.find(pc.ascii_lower(texts)).hashes()


def ngram_hashes(words: RaggedArray, order: int) -> list[np.ndarray]:
    """For n from 1 to `order`, hash the n-gram ending at each word, truncated at the text start."""
    ngrams = [words.values]
    for _ in range(order - 1):
        context_hashes = np.roll(mix64(ngrams[-1]), 1)
        context_hashes[words.firsts] = 0
        ngrams.append(context_hashes + words.values)
    return ngrams
