r"""Pretokenize texts into pieces for byte-level BPE, without a regular expression.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point gets a character class that also encodes the pattern's lookahead. Each class defines
a transition function of a small finite automaton. Function composition is associative, so one
prefix scan computes the state at every code point of a batch in O(log n) array operations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from tallymill.llm.arrays import RaggedArray
from tallymill.llm.characters import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    character_starts,
    code_points,
)

# Directly before non-whitespace, U+0020 prefixes the next piece and any other whitespace character
# is its own piece. An apostrophe may begin a contraction with a one- or two-letter suffix.
LEADING_SPACE, LONE_SPACE, ONE_MORE, TWO_MORE = range(4, 8)
CONTRACTIONS = {ONE_MORE: ("s", "t", "m", "d"), TWO_MORE: ("re", "ve", "ll")}

# Each state is named after the class that leads to it. After LONE_SPACE, no piece is in progress.
_STATES = _CLASSES = range(8)
_CLOSED = LONE_SPACE


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of `char_class`, and whether it starts a new piece."""
    if state in CONTRACTIONS:
        return ONE_MORE if state == TWO_MORE else _CLOSED, False
    if char_class in CONTRACTIONS:
        return (OTHER, False) if state in (OTHER, LEADING_SPACE) else (char_class, True)
    if char_class in (LETTER, NUMBER, OTHER):
        return char_class, state not in (char_class, LEADING_SPACE)
    return char_class, not char_class == state == SPACE


def _all_compositions(class_functions: list[tuple[int, ...]]) -> np.ndarray:
    functions = class_functions + [
        (targets[_CLOSED],) * len(_STATES) for targets in class_functions
    ]
    seen = set(functions)
    for first in functions:
        unseen = {
            tuple(second[state] for state in first) for second in class_functions
        } - seen
        functions += sorted(unseen)
        seen |= unseen
    return np.array(functions, np.uint8)


class Pretokenizer:
    """Splits texts using a precomputed composition table of the automaton's transition functions.

    Function k is the transition for class k, and function 8 + k for class k at the start of a text.
    """

    def __init__(self, class_table: np.ndarray) -> None:
        self._class_table = class_table
        transitions = np.array(
            [
                [_transition(state, char_class) for state in _STATES]
                for char_class in _CLASSES
            ],
            np.uint8,
        )
        self._starts_piece = transitions[:, :, 1].astype(bool).ravel()

        functions = _all_compositions(
            [tuple(targets) for targets in transitions[:, :, 0].tolist()]
        )
        self._final_state = functions[:, _CLOSED]
        # Pack each function's eight target states into one integer to use as its lookup key.
        function_index = pd.Index(functions.view(np.uint64).ravel())
        composed = np.ascontiguousarray(functions[:, functions].swapaxes(0, 1)).view(
            np.uint64
        )
        self._composed = function_index.get_indexer(composed.ravel()).astype(np.int32)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces as slices of the texts' bytes, and the offsets that group them by text."""
        text_bytes = RaggedArray.of_bytes(texts)
        chars = code_points(texts)
        char_classes = self._classify(chars)
        function_ids = char_classes.astype(np.int32)
        function_ids[chars.firsts] += len(_CLASSES)
        prev_states = np.roll(self._final_state.take(self._scan(function_ids)), 1)
        prev_states[chars.firsts] = _CLOSED
        is_start = self._starts_piece.take(char_classes * len(_STATES) + prev_states)
        offsets = character_starts(text_bytes.values)[np.flatnonzero(is_start)]
        pieces = RaggedArray(
            text_bytes.values, np.append(offsets, len(text_bytes.values))
        )
        return pieces.to_binaries(), np.searchsorted(offsets, text_bytes.bounds)

    def _classify(self, chars: RaggedArray) -> np.ndarray:
        values = chars.values
        char_classes = self._class_table.take(values)
        is_space = char_classes == SPACE
        is_run_end = is_space & ~np.roll(is_space, -1)
        is_run_end[chars.firsts - 1] = False
        last_spaces = np.flatnonzero(is_run_end)
        char_classes[last_spaces] = np.where(
            values[last_spaces] == ord(" "), LEADING_SPACE, LONE_SPACE
        )

        apostrophes = np.flatnonzero(values == ord("'"))
        text_ends = chars.bounds[np.searchsorted(chars.bounds, apostrophes, "right")]
        for char_class, suffixes in CONTRACTIONS.items():
            for suffix in suffixes:
                matches = apostrophes[apostrophes + len(suffix) < text_ends]
                for offset, letter in enumerate(suffix, start=1):
                    matches = matches[values[matches + offset] == ord(letter)]
                char_classes[matches] = char_class
        return char_classes

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan under composition by recursing on adjacent pairs."""
        if len(function_ids) < 2:
            return function_ids
        scanned = function_ids.copy()
        scanned[1::2] = self._scan(
            self._compose(function_ids[:-1:2], function_ids[1::2])
        )
        scanned[2::2] = self._compose(scanned[1:-1:2], function_ids[2::2])
        return scanned

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._final_state) + second)
