"""Latent semantic analysis: hashed TF-IDF vectors projected onto their leading singular vectors."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.arrays import GOLDEN_RATIO_64, WordSpans, mix64
from tallymill.llm.blocks import Columns, emit_rows, valid_text

POWER_ITERATIONS = 3
# Each task returns one partial sum per pass over the sample.
FITTING_TASKS = 8

# Maps each byte to its word-shape class: lowercase, uppercase, digit or non-ASCII. Each
# punctuation mark has its own class.
_BYTE_SHAPES = np.minimum(np.arange(256, dtype=np.uint64), 128)
for _members in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _BYTE_SHAPES[list(_members.encode())] = ord(_members[0])


class LatentSpace(NamedTuple):
    idf: np.ndarray
    basis: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit-length embedding for each text, or a zero vector if it has no words."""
        return _normalize_rows(_tf_idf(texts, self.idf) @ self.basis)


def fit_latent_space(sample: DataFrame, n_terms: int, rank: int) -> LatentSpace:
    """Fit `rank` components by subspace iteration, with one Spark job over the sample per step."""
    texts = sample.select(valid_text()).coalesce(FITTING_TASKS)
    doc_freq = _sum_over(
        texts, (n_terms,), lambda batch: (_term_counts(batch, n_terms) > 0).sum(0)
    )
    idf = (1 + np.log((1 + sample.count()) / (1 + doc_freq))).astype(np.float32)
    basis = np.random.default_rng(0).standard_normal((n_terms, rank), np.float32)

    def compute_gram_product(batch: pa.Array) -> np.ndarray:
        vectors = _tf_idf(batch, idf)
        return vectors.T @ (vectors @ basis)

    for _ in range(POWER_ITERATIONS):
        product = _sum_over(texts, basis.shape, compute_gram_product)
        singular_vectors, singular_values, _ = np.linalg.svd(
            product, full_matrices=False
        )
        basis = (
            singular_vectors * (singular_values > 1e-5 * singular_values[0])
        ).astype(np.float32)
    return LatentSpace(idf, basis)


def _sum_over(
    texts: DataFrame, shape: tuple[int, ...], batch_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield (
            [
                sum(
                    (batch_fn(batch["text"]) for batch in batches), np.zeros(shape)
                ).tobytes()
            ],
        )

    partial_sums = emit_rows(texts, "part binary", sum_partition).collect()
    return sum(
        (np.frombuffer(row.part).reshape(shape) for row in partial_sums),
        np.zeros(shape),
    )


def _term_counts(texts: pa.Array, n_terms: int) -> np.ndarray:
    """Count hashed terms. Both a word and its shape are terms, capturing style as well as topic.

    The shape encodes the word's first and last byte classes, or that it repeats the previous word.
    """
    words = WordSpans.find(texts)
    hashes = words.hashes()
    is_repeat = hashes.values == np.roll(hashes.values, 1)
    is_repeat[hashes.firsts] = False
    first = _BYTE_SHAPES[words.data[words.starts]]
    last = _BYTE_SHAPES[words.data[words.ends - 1]]
    shapes = mix64(np.where(is_repeat, 0, first << 8 | last) + GOLDEN_RATIO_64)
    row_starts = hashes.per_value(np.arange(len(texts)) * n_terms)
    flat_indices = [
        row_starts + (terms % n_terms).astype(np.int64)
        for terms in (hashes.values, shapes)
    ]
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * n_terms
    ).reshape(-1, n_terms)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _normalize_rows(
        np.sqrt(_term_counts(texts, len(idf)).astype(np.float32)) * idf
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)
