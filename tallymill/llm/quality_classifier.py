"""Score text quality with a k-nearest-neighbours classifier in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.blocks import Columns, add_columns, valid_text
from tallymill.llm.frames import labelled_sample, settle
from tallymill.llm.latent_semantics import LatentSpace, fit_latent_space
from tallymill.workspace import scratch_scope

# Number of cosine similarities that a task holds in memory at once.
BLOCK_COSINES = 2**20
# Similarities this close are treated as tied, since they differ only by rounding error.
TIE_TOLERANCE = 1e-6


class QualityModel(NamedTuple):
    """A latent space, with the embedding and label of each training example."""

    space: LatentSpace
    vectors: np.ndarray
    is_good: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    n_terms: int = 4_096,
    rank: int = 48,
) -> QualityModel:
    """Fit on at most `max_examples` labelled documents (see `labelled_sample`).

    The model, which is broadcast, holds at most (`max_examples` + `n_terms`) * (`rank` + 1) values.
    """
    with scratch_scope():
        sample = settle(labelled_sample(docs, labels, max_examples), "examples")
        space = fit_latent_space(sample, n_terms, rank)

        def embed_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
            return (
                ([vector.tobytes() for vector in space.embed(batch)],)
                for batch in batches
            )

        embedded = add_columns(sample, valid_text(), "vector binary", embed_batches)
        examples = sorted(embedded.select("doc_id", "is_good", "vector").collect())
    vectors = np.frombuffer(b"".join(row.vector for row in examples), np.float32)
    is_good = np.array([row.is_good for row in examples], bool)
    return QualityModel(space, vectors.reshape(-1, rank), is_good)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    n_neighbours: int = 9,
    weight_exponent: float = 8.0,
) -> DataFrame:
    """Add `score`: the similarity-weighted fraction of nearest neighbours labelled good.

    Each full text is compared with every example. A neighbour's weight is its cosine similarity
    raised to `weight_exponent`. A null or wordless text, or one similar to no example, falls back to
    the overall fraction of good examples, or 0.5 if the model has no examples. Duplicate rows get
    the same score. Examples tied with the k-th neighbour share the remaining votes equally, so the
    result doesn't depend on their order.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (*model.space, *model[1:])
    )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        idf, basis, examples, is_good = broadcast_model.value
        chunk_size = max(1, BLOCK_COSINES // max(1, len(examples)))
        for batch in batches:
            vectors = LatentSpace(idf, basis).embed(batch)
            scores = [
                _knn_vote(
                    vectors[start : start + chunk_size] @ examples.T,
                    is_good,
                    n_neighbours,
                    weight_exponent,
                )
                for start in range(0, len(vectors), chunk_size)
            ]
            yield (np.concatenate(scores),)

    return add_columns(docs, valid_text(), "score double", score_batches)


def _knn_vote(
    similarities: np.ndarray, is_good: np.ndarray, k: int, weight_exponent: float
) -> np.ndarray:
    if not len(is_good):
        return np.full(len(similarities), 0.5)
    k = min(k, len(is_good))
    kth_similarity = np.partition(similarities, -k, axis=1)[:, -k]
    rows, neighbours = np.nonzero(
        similarities >= kth_similarity[:, None] - TIE_TOLERANCE
    )
    top_similarities = similarities[rows, neighbours].astype(float)
    is_tied = top_similarities <= kth_similarity[rows] + TIE_TOLERANCE
    tie_weight = (k - np.bincount(rows, ~is_tied)) / np.bincount(rows, is_tied)
    weights = top_similarities.clip(0) ** weight_exponent * np.where(
        is_tied, tie_weight[rows], 1
    )
    good_weight = np.bincount(rows, weights * is_good[neighbours])
    total_weight = np.bincount(rows, weights)
    scores = np.divide(
        good_weight,
        total_weight,
        out=np.full(len(total_weight), is_good.mean()),
        where=total_weight > 0,
    )
    # Round because further digits depend on the summation order of single-precision products.
    return scores.round(4)
