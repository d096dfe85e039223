"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each text block is a node. Its terminal capacity is its log-odds of being content, predicted by a
classifier from its text, markup and position (see `html_features`). Consecutive and sibling blocks
are connected by edges whose capacity decreases with DOM tree distance. The cut therefore keeps an
ambiguous block inside an article and drops one surrounded by menus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import RaggedArray
from tallymill.llm.blocks import Columns, add_columns, emit_rows, valid_text
from tallymill.llm.html_blocks import Block, Element, parse_blocks
from tallymill.llm.html_features import N_FEATURES, describe
from tallymill.llm.min_cut import solve_min_cut
from tallymill.llm.perceptron import Perceptron, fit_perceptron

# Penalty, in log-odds, for assigning different labels to adjacent blocks of the same element.
SMOOTHNESS = 2.0
MAX_TREE_DISTANCE = 8
# Small pages are featurized in batches of up to this many tags in total.
BUNDLE_TAGS = 2_500

_CAPACITY_SCALE = 100


def fit_block_classifier(examples: DataFrame, max_blocks: int = 100_000) -> Perceptron:
    """Train on pages with `html` and `main_text`, your own or from `generate_synthetic_pages`.

    A block is labelled as content if it appears in the main text. Up to `max_blocks` distinct blocks
    are sampled by hash and collected, so duplicate pages and row order do not affect the result.
    Nulls are treated as empty strings. With no training blocks, the classifier is neutral and all
    extracted text is empty.
    """

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            features, labels = [], []
            for (blocks, vectors), main_text in zip(
                _featurize_pages(batch["html"]), batch["main_text"]
            ):
                main_text = f" {' '.join((main_text.as_py() or '').split())} "
                features += [vector.tobytes() for vector in vectors.astype(np.float16)]
                labels += [f" {block.text} " in main_text for block in blocks]
            yield features, labels

    pages = examples.select(valid_text("html"), valid_text("main_text"))
    blocks = emit_rows(
        pages, "features binary, is_content boolean", label_blocks
    ).distinct()
    sample = (
        blocks.orderBy(F.xxhash64("features", "is_content")).limit(max_blocks).toArrow()
    )
    features = RaggedArray.of_bytes(sample["features"].combine_chunks()).values.view(
        np.float16
    )
    labels = sample["is_content"].to_numpy()
    return fit_perceptron(features.reshape(-1, N_FEATURES).astype(float), labels)


def extract_main_text(pages: DataFrame, classifier: Perceptron) -> DataFrame:
    """Add `text` (the space-joined content blocks of `html`), `n_blocks` and `n_content_blocks`.

    Each page is processed independently and in full, so duplicate rows produce the same text. Null
    and boilerplate-only pages produce empty text. Ties between minimum cuts are broken in favour of
    the least content. Malformed HTML never fails the job.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for batch in batches:
            yield list(
                zip(*(_extract(*page, classifier) for page in _featurize_pages(batch)))
            )

    schema = "text string, n_blocks int, n_content_blocks int"
    return add_columns(pages, valid_text("html"), schema, extract_batches)


def _featurize_pages(pages: pa.Array) -> Iterator[tuple[list[Block], np.ndarray]]:
    """Yield the blocks and feature matrix of each page."""
    for batch in _parse_page_batches(pages):
        features = describe([block for blocks in batch for block in blocks])
        start = 0
        for blocks in batch:
            yield blocks, features[start : start + len(blocks)]
            start += len(blocks)


def _parse_page_batches(pages: pa.Array) -> Iterator[list[list[Block]]]:
    """Yield batches of parsed pages. A page exceeding BUNDLE_TAGS gets its own batch, unsplit."""
    batch, n_tags = [], 0
    for page in pages:
        html = page.as_py() or ""
        n_page_tags = 1 + html.count("<")
        if batch and n_tags + n_page_tags > BUNDLE_TAGS:
            yield batch
            batch, n_tags = [], 0
        batch.append(parse_blocks(html))
        n_tags += n_page_tags
    yield batch


def _extract(
    blocks: Sequence[Block], features: np.ndarray, classifier: Perceptron
) -> tuple[str, int, int]:
    log_odds = classifier.log_odds(features)
    terminal_capacities = (_CAPACITY_SCALE * log_odds).round().astype(int).tolist()
    content_mask = solve_min_cut(terminal_capacities, _smoothness_edges(blocks))
    content = [
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    ]
    return " ".join(content), len(blocks), len(content)


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges connecting each block to the previous block and to its previous sibling."""
    last_child = {}
    for index, block in enumerate(blocks):
        for neighbour in {index - 1, last_child.get(block.element.parent, -1)} - {-1}:
            distance = _tree_distance(blocks[neighbour].element, block.element)
            yield neighbour, index, round(
                _CAPACITY_SCALE * SMOOTHNESS / (1 + distance / 2)
            )
        last_child[block.element.parent] = index


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
