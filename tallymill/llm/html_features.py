"""Extract numeric features for each block of a page from its text, markup and page layout.

This module does no classification. A class name like "sidebar" may mark a sidebar or the wrapper of
the whole page, so each markup hint comes with the context features a classifier needs to weigh it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import compress

import numpy as np

from tallymill.llm.html_blocks import (
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADINGS,
    PROSE_TAGS,
    ARTICLE_WORDS,
    WRAPPER_WORDS,
    Block,
)
from tallymill.llm.html_outline import Outline

N_FEATURES = 54

# Maximum length in characters of a byline, such as the author name above a comment.
BYLINE_CHARS = 48
# Text density is multiplied by this factor for an element that starts with a heading, and divided
# by it once for each boilerplate signal.
DENSITY_FACTOR = 3

_SENTENCE_ENDS = tuple(".!?。！？")


class _BlockStats:
    """Per-block text statistics that do not depend on the surrounding blocks."""

    def __init__(self, blocks: Sequence[Block]) -> None:
        self.n_chars = np.array([len(block.text) for block in blocks])
        self.link_share = np.array([block.link_share for block in blocks], float)
        self.is_emphasised = np.array([block.is_emphasised for block in blocks])
        self.ends_sentence = np.array(
            [block.text.endswith(_SENTENCE_ENDS) for block in blocks]
        )
        self.is_short = (self.n_chars <= BYLINE_CHARS) & ~self.ends_sentence
        self.announces_comments = np.zeros(len(blocks), bool)
        self.announces_comments[self.is_short] = [
            not BOILERPLATE_WORDS["comments"].isdisjoint(block.text.lower().split())
            for block in compress(blocks, self.is_short)
        ]


class _ElementStats(Outline):
    """Per-element statistics, aggregated from descendants and inherited from ancestors."""

    def __init__(self, blocks: Sequence[Block]) -> None:
        super().__init__(blocks)
        tagged = self.tagged
        named = self.named
        inherited = self.inherited
        self.in_article = inherited(tagged("article"))
        self.in_main = inherited(
            tagged("main") | named(lambda names: names == {"main"})
        )
        self.in_furniture = inherited(tagged(*BOILERPLATE_TAGS))
        self.has_story_name = named(ARTICLE_WORDS.intersection)
        self.in_story_name = inherited(self.has_story_name)
        self.is_named_in_passing = np.array(
            [elem.is_named_in_passing for elem in self.elements]
        )
        self.hints = [
            tagged(*BOILERPLATE_TAGS),
            tagged("header") | named(lambda names: "header" in names),
            tagged("form"),
            tagged("article") & self.in_article[self.parent],
            *[named(words.intersection) for words in BOILERPLATE_WORDS.values()],
        ]
        # A region is the page root or an element with a markup hint, excluding nested regions.
        self.region = self.innermost(np.any(self.hints, axis=0))

    def add_up(self, block_stats: _BlockStats) -> None:
        """Aggregate block statistics over each element's subtree."""
        block_elem = self.own
        first_block = self.opening
        n_elements = len(self.elements)
        self.n_blocks = self.added_up(np.bincount(block_elem, minlength=n_elements))
        self.n_plain = self.added_up(
            np.bincount(block_elem, _plain_chars(block_stats), n_elements)
        )
        self.n_own = np.bincount(
            self.region[block_elem], _plain_chars(block_stats), n_elements
        )
        self.has_title = self.holds(self.tagged("h1"))
        # An article that starts with a link is only a teaser for another page.
        is_teaser = (block_stats.link_share[first_block] == 1) & ~self.tagged("h1")[
            block_elem[first_block]
        ]
        self.has_landmark = self.holds(self.tagged("article", "main") & ~is_teaser)

    def settle(self, block_stats: _BlockStats, has_similar_sibling: np.ndarray) -> None:
        """Compute the statistics that depend on subtree aggregates. Call after `add_up`."""
        parent = self.parent
        first_block = self.opening
        n_blocks = self.n_blocks
        self.is_group = (n_blocks > 1) & (self.is_root | (n_blocks != n_blocks[parent]))
        self.is_headed = self.tagged(*HEADINGS)[self.own[first_block]]
        self.is_bylined = (
            (n_blocks > 1) & block_stats.is_short[first_block] & ~self.is_headed
        )
        self.level = self.inherited((self.is_group & ~self.is_root).astype(int), np.add)
        self.in_twin = self.inherited(self.is_group & has_similar_sibling)
        self.in_record = self.inherited(
            self.is_group & has_similar_sibling & self.is_bylined
        )
        self.in_announced = self.inherited(
            self.is_group & block_stats.announces_comments[first_block]
        )
        starts_region = self.region != self.region[parent]
        self.n_rival = self.inherited(
            np.where(starts_region, self.n_own[self.region[parent]], 0)
        )

    def group(self) -> np.ndarray:
        """Return each block's innermost enclosing element that contains multiple blocks."""
        return self.innermost(self.n_blocks > 1)[self.own]


def describe(blocks: Sequence[Block]) -> np.ndarray:
    """Return a feature matrix with N_FEATURES values per block, each roughly between 0 and 1.

    `blocks` may be the concatenated blocks of several pages. Batching is much faster than one call
    per small page, and each page's features are independent of the other pages.
    """
    if not blocks:
        return np.empty((0, N_FEATURES))
    block_stats = _BlockStats(blocks)
    tree = _compute_element_stats(blocks, block_stats)
    tagged = tree.tagged
    block_idx = np.arange(len(blocks))
    block_elem, group = tree.own, tree.group()
    page = tree.page[block_elem]
    region = tree.region[block_elem]
    densest = _find_densest_elements(block_stats, tree, group)
    is_densest = np.bincount(densest, minlength=len(tree.elements)) > 0
    in_densest = tree.inherited(is_densest)
    has_densest = tree.holds(is_densest)
    top_elem = block_elem[
        _argmax_per_page(
            page, in_densest[block_elem], group == densest, block_stats.n_chars
        )
    ]
    next_block = block_idx + np.append(page[1:] == page[:-1], False)
    offset_in_densest = block_idx - tree.opening[densest]

    features = [
        _log_scaled_size(block_stats.n_chars),
        block_stats.link_share,
        block_stats.is_emphasised,
        block_stats.ends_sentence,
        *(
            tagged(*PROSE_TAGS)[block_elem],
            tagged("p")[block_elem],
            tagged("td", "th")[block_elem],
        ),
        *(tagged(*HEADINGS)[block_elem], tagged("h1")[block_elem]),
        *(tree.in_article[block_elem], tree.in_main[block_elem]),
        *(tree.in_story_name[block_elem], tree.in_furniture[block_elem]),
        tree.in_article[top_elem] & ~tree.in_article[block_elem],
        tree.in_main[top_elem] & ~tree.in_main[block_elem],
        *[hint[region] for hint in tree.hints],
        *(tree.is_named_in_passing[region], tagged("section")[region]),
        *(tree.has_story_name[region], tree.named(WRAPPER_WORDS.intersection)[region]),
        *(tree.is_headed[region], tree.has_title[region], tree.has_landmark[region]),
        has_densest[region],
        *(
            _log_scaled_size(tree.n_own[region]),
            _log_scaled_size(tree.n_rival[region]),
            region == tree.region[top_elem],
        ),
        *(
            tree.is_headed[group],
            tree.is_bylined[group],
            tree.has_title[group],
            has_densest[group],
        ),
        tree.n_plain[group] / (tree.n_plain[page] + 1),
        *(
            tree.in_twin[block_elem],
            tree.in_record[block_elem],
            tree.in_announced[block_elem],
        ),
        tree.opening[group] == block_idx,
        *(tree.in_record[block_elem[next_block]], block_stats.link_share[next_block]),
        block_stats.link_share[tree.opening[group]],
        *(
            in_densest[block_elem],
            group == densest,
            offset_in_densest == -1,
            offset_in_densest >= tree.n_blocks[densest],
        ),
        _apply_elementwise(math.tanh, (tree.level[group] - tree.level[densest]) / 2),
        _apply_elementwise(
            math.tanh, (tree.depth[block_elem] - tree.depth[top_elem]) / 2
        ),
    ]
    return np.stack(features, axis=1)


def _compute_element_stats(
    blocks: Sequence[Block], block_stats: _BlockStats
) -> _ElementStats:
    """Compute statistics for each element with text, flagging structurally similar siblings."""
    tree = _ElementStats(blocks)
    tree.add_up(block_stats)
    fields = tree.parent, tree.tag, tree.tag[tree.own[tree.opening]], tree.n_blocks > 1
    signatures = list(zip(*(field.tolist() for field in fields)))
    signature_counts = Counter(signatures)
    tree.settle(
        block_stats, np.array([signature_counts[sig] > 1 for sig in signatures])
    )
    return tree


def _find_densest_elements(
    block_stats: _BlockStats, tree: _ElementStats, group: np.ndarray
) -> np.ndarray:
    """For each block, return its page's densest element by non-link text. Subgroups count half."""
    block_elem = tree.own
    has_outer_text = tree.n_rival[tree.region] > 0
    n_signals = np.sum(
        [tree.in_furniture, tree.in_record, tree.in_announced, has_outer_text], axis=0
    )
    weight = _plain_chars(block_stats) / DENSITY_FACTOR ** n_signals[block_elem]
    parent_group = tree.parent[tree.innermost(tree.is_group)[group]]
    has_parent_group = tree.n_blocks[parent_group] > tree.n_blocks[group]
    parent_group = np.where(has_parent_group, parent_group, group)
    density = np.zeros(len(tree.elements))
    contributions = np.column_stack([weight, has_parent_group * weight / 2])
    np.add.at(density, np.column_stack([group, parent_group]), contributions)
    candidates = np.concatenate([group, parent_group])
    scores = density * np.where(tree.is_headed, DENSITY_FACTOR, 1)
    return candidates[
        _argmax_per_page(tree.page[candidates], scores[candidates])[: len(block_elem)]
    ]


def _argmax_per_page(page: np.ndarray, *scores: np.ndarray) -> np.ndarray:
    """For each entry, return the index of its page's first top score. Later scores break ties."""
    order = np.lexsort([-np.arange(len(page)), *reversed(scores), page])
    return order[np.searchsorted(page[order], page, side="right") - 1]


def _plain_chars(block_stats: _BlockStats) -> np.ndarray:
    return block_stats.n_chars * (1 - block_stats.link_share)


def _log_scaled_size(n_chars: np.ndarray) -> np.ndarray:
    return np.minimum(_apply_elementwise(math.log2, 1 + n_chars) / 10, 1)


def _apply_elementwise(
    function: Callable[[float], float], values: np.ndarray
) -> np.ndarray:
    """Apply a scalar function elementwise, avoiding NumPy ufuncs whose last digit varies by CPU."""
    return np.fromiter(map(function, values.tolist()), float, len(values))
