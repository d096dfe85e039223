"""Tokenize texts into overlapping word windows and character n-grams for a recurrent network.

Words are lowercased runs of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.arrays import GOLDEN_RATIO_64, RaggedArray, WordSpans

WINDOW_WORDS = 32
# Any run of WINDOW_WORDS - STRIDE_WORDS + 1 words is fully contained in at least one window.
STRIDE_WORDS = 24

# Byte n-grams of these lengths end at each byte of a word and at its trailing boundary.
NGRAM_BYTE_LENGTHS = (3, 7)
NGRAM_HASH_BITS = 18

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class WindowSpans(NamedTuple):
    """Merged overlapping windows. `starts` and `ends` are code point offsets within each text."""

    starts: RaggedArray
    ends: np.ndarray
    windows: RaggedArray


class TokenizedTexts(NamedTuple):
    """`texts` holds each text's words as indices into `hashes` and `grams` (n-gram buckets)."""

    texts: RaggedArray
    hashes: np.ndarray
    grams: RaggedArray
    words: WordSpans

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize a block, hashing n-grams once per distinct word. Null texts have no words."""
        words = WordSpans.find(pc.utf8_lower(texts), _IS_WORD_BYTE)
        word_ids, hashes = pd.factorize(words.hashes().values)
        occurrence_indices = np.empty(len(hashes), np.int64)
        occurrence_indices[word_ids] = np.arange(len(word_ids))
        starts = words.starts[occurrence_indices]
        ngrams = _hash_ngrams(
            words.data, starts, words.ends[occurrence_indices] - starts
        )
        return cls(RaggedArray(word_ids, words.bounds), hashes, ngrams, words)

    def windows(self) -> RaggedArray:
        """Return each text's windows as rows of WINDOW_WORDS word indices.

        The last window is aligned to the end of the text. A text shorter than WINDOW_WORDS has one
        window, padded with -1.
        """
        firsts = self._first_words()
        positions = firsts.values[:, None] + np.arange(WINDOW_WORDS)
        is_word = positions < firsts.per_value(self.texts.bounds[1:])[:, None]
        return firsts.holding(
            np.append(self.texts.values, -1)[np.where(is_word, positions, -1)]
        )

    def passages(self, window_indices: np.ndarray) -> list[bytes]:
        """Return the text of the selected windows, given one window index per text."""
        firsts, (data, starts, ends, bounds) = (
            self._first_words().values[window_indices],
            self.words,
        )
        lasts = np.minimum(firsts + WINDOW_WORDS, bounds[1:]) - 1
        return [
            data[starts[first] : ends[last]].tobytes() if first <= last else b""
            for first, last in zip(firsts, lasts)
        ]

    def stretches(self, is_selected: np.ndarray, texts: pa.Array) -> WindowSpans:
        """Merge the selected windows into spans of the original `texts`, skipping empty windows."""
        firsts, (data, starts, ends, bounds) = self._first_words(), self.words
        lasts = (
            np.minimum(firsts.values + WINDOW_WORDS, firsts.per_value(bounds[1:])) - 1
        )
        is_selected = is_selected & (firsts.values <= lasts)
        firsts = firsts.where(is_selected)
        lasts = lasts[is_selected]
        is_start = firsts.values > np.append(-1, lasts)[:-1]
        firsts = firsts.where(is_start)
        lasts = lasts[np.roll(is_start, -1)]

        # Lowercasing preserves code point counts, and each text in `data` is followed by a space.
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
        text_starts = firsts.per_value(np.cumsum(lengths) - lengths)
        offsets = np.stack([starts[firsts.values], ends[lasts]])
        offsets -= text_starts + np.searchsorted(
            np.flatnonzero(data & 0xC0 == 0x80), offsets
        )
        windows = RaggedArray(
            np.flatnonzero(is_selected), np.flatnonzero(np.append(is_start, True))
        )
        return WindowSpans(firsts.holding(offsets[0]), offsets[1], windows)

    def _first_words(self) -> RaggedArray:
        max_offsets = np.maximum(self.texts.sizes - WINDOW_WORDS, 0)
        n_windows = -(-max_offsets // STRIDE_WORDS) + 1
        windows = RaggedArray.of_sizes(
            np.repeat(self.texts.bounds[:-1], n_windows), n_windows
        )
        offsets = np.minimum(
            windows.places() * STRIDE_WORDS, windows.per_value(max_offsets)
        )
        return windows.holding(windows.values + offsets)


def _hash_ngrams(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> RaggedArray:
    word_starts = RaggedArray.of_sizes(np.repeat(starts, sizes + 1), sizes + 1)
    offsets = word_starts.places()
    word_bytes = data[word_starts.values + offsets]
    word_bytes[word_starts.bounds[1:] - 1] = ord(" ")
    padded = np.concatenate([np.zeros(7, np.uint8), word_bytes])
    packed_bytes = np.ndarray(len(word_bytes), ">u8", padded, strides=(1,)).astype(
        np.uint64
    )
    masks = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
    ngrams = np.stack(
        [packed_bytes & masks[np.minimum(offsets + 1, n)] for n in NGRAM_BYTE_LENGTHS],
        axis=1,
    )
    buckets = (ngrams.ravel() * GOLDEN_RATIO_64 >> 64 - NGRAM_HASH_BITS).astype(
        np.int32
    )
    return RaggedArray(buckets, word_starts.bounds * len(NGRAM_BYTE_LENGTHS))
