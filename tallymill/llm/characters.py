"""Unicode code point extraction and character class lookup for blocks of texts."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.arrays import RaggedArray

LETTER, NUMBER, OTHER, SPACE = range(4)

# Arrow treats these four separators as whitespace, but Unicode doesn't.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


@cache
def class_table() -> np.ndarray:
    """Map each code point to LETTER, NUMBER, SPACE or OTHER. Surrogates map to OTHER."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    utf8 = np.frombuffer(
        str(all_code_points.data, "utf-32-le", "replace").encode(), np.uint8
    )
    bounds = np.append(character_starts(utf8), len(utf8))
    characters = RaggedArray(utf8, bounds).to_binaries().cast(pa.large_string())
    table = np.full(len(characters), OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        SPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        table[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    table[_INFORMATION_SEPARATORS] = OTHER
    return table


def character_starts(utf8: np.ndarray) -> np.ndarray:
    return np.flatnonzero(utf8 & 0xC0 != 0x80)


def code_points(texts: pa.Array) -> RaggedArray:
    utf32 = str(RaggedArray.of_bytes(texts).values.data, "utf-8").encode("utf-32-le")
    sizes = pc.utf8_length(texts).fill_null(0).to_numpy()
    return RaggedArray.of_sizes(np.frombuffer(utf32, "<u4"), sizes)
