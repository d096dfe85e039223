"""Represent the element trees of a batch of pages as arrays for vectorised operations."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence

import numpy as np

from tallymill.llm.html_blocks import Block, Element


class Outline:
    """Array-backed trees of the elements that contain text, indexed with parents before children.

    `own` maps each block to its element. `parent`, `depth`, `page` and `opening` (the first block)
    have one entry per element. A page is identified by its root, which is its own parent.
    """

    def __init__(self, blocks: Sequence[Block]) -> None:
        element_to_idx: dict[Element, int] = {}
        first_blocks = []
        for block_idx, block in enumerate(blocks):
            new_elements, element = [], block.element
            while element and element not in element_to_idx:
                new_elements.append(element)
                element = element.parent
            for element in reversed(new_elements):
                element_to_idx[element] = len(element_to_idx)
                first_blocks.append(block_idx)
        self.elements = elements = list(element_to_idx)
        self.own = np.array([element_to_idx[block.element] for block in blocks])
        self.opening = np.array(first_blocks)
        self.parent = np.array(
            [element_to_idx[element.parent or element] for element in elements]
        )
        self.depth = np.array([element.depth for element in elements])
        self.is_root = self.depth == 0
        self.page = self.innermost(self.is_root)
        self._tags, self.tag = _factorize([element.tag for element in elements])
        self._names, self._name = _factorize([element.names for element in elements])

    def tagged(self, *tags: str) -> np.ndarray:
        """Return a mask of the elements whose tag is in `tags`."""
        return np.array([tag in tags for tag in self._tags])[self.tag]

    def named(self, predicate: Callable[[frozenset[str]], object]) -> np.ndarray:
        """Return a mask of the elements whose names satisfy `predicate`."""
        return np.array([bool(predicate(names)) for names in self._names])[self._name]

    def inherited(
        self, values: np.ndarray, combine: np.ufunc = np.maximum
    ) -> np.ndarray:
        """Combine each element's value with its ancestors'. The root may be counted more than once.

        Uses pointer doubling, so the number of iterations is logarithmic in the tree depth.
        """
        ancestor = self.parent
        for _ in range(int(self.depth.max()).bit_length()):
            values = combine(values, values[ancestor])
            ancestor = ancestor[ancestor]
        return values

    def innermost(self, mask: np.ndarray) -> np.ndarray:
        """Return each element's nearest ancestor-or-self in `mask`, falling back to its root."""
        return self.inherited(np.where(mask | self.is_root, np.arange(len(mask)), 0))

    def added_up(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each element's subtree, including the element itself."""
        totals = values.tolist()
        bottom_up = np.flatnonzero(self.depth)[::-1]
        for child, parent in zip(bottom_up.tolist(), self.parent[bottom_up].tolist()):
            totals[parent] += totals[child]
        return np.array(totals)

    def holds(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each element or any of its descendants is in `mask`."""
        has_match = mask.tolist()
        parents = self.parent.tolist()
        for element in self.parent[mask].tolist():
            while not has_match[element]:
                has_match[element] = True
                element = parents[element]
        return np.array(has_match)


def _factorize(values: Sequence[Hashable]) -> tuple[list, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    codes = {value: code for code, value in enumerate(dict.fromkeys(values))}
    return list(codes), np.array([codes[value] for value in values])
