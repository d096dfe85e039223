"""Score texts for toxicity by running a recurrent network over overlapping sliding windows.

The network (see `toxicity_model`) is trained on a bounded sample and broadcast. Scoring is one pass
over the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.blocks import Columns, add_columns, valid_text
from tallymill.llm.descent import sigmoid
from tallymill.llm.frames import sample_keys, settle
from tallymill.llm.recurrent import Network
from tallymill.llm.toxicity_model import (
    WindowPredictions,
    TrainingConfig,
    Weights,
    train,
)
from tallymill.workspace import scratch_scope

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, score: double>>"


class ToxicityModel(NamedTuple):
    """Trained weights and `toxic_share`, the fraction of all labelled documents that are toxic.

    `weights` is None unless the training sample contains both classes.
    """

    weights: Weights | None
    toxic_share: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_bytes: int = 32 * 2**20,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit on full texts, capped at `max_examples` and `max_bytes`, each split evenly by class.

    `labels` has `doc_id` and `toxic` (1 or 0). Other values, null ids and ids with no matching
    document are ignored, and a document with conflicting labels counts as toxic. Sampling is
    deterministic: examples are selected by id hash, and the longest are dropped to fit the byte
    limit. Model size depends only on `training` and is at most 9 MB by default.
    """
    with scratch_scope():
        doc_labels = (
            labels.where(F.col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        doc_labels = settle(doc_labels, "verdicts")
        toxic_share = doc_labels.agg(F.avg("toxic")).first()[0] or 0.0
        examples = _sample_training_examples(
            docs, doc_labels, max_examples // 2, max_bytes // 2
        )
    is_toxic = examples["toxic"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(None, toxic_share)
    texts = examples["text"].combine_chunks()
    return ToxicityModel(train(texts, is_toxic, toxic_share, training), toxic_share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and `passage`, its top-scoring window.

    Every window is scored regardless of text length, and the text gets the maximum score. The
    passage is lowercased, and ties go to the first window. A text that is null or has no words
    scores 0 with an empty passage. Rows are scored independently, so duplicates get the same score
    and empty input gives empty output. A model without weights scores every row as `toxic_share`.
    """
    if model.weights is None:
        return docs.withColumns(
            {"score": F.lit(model.toxic_share), "passage": F.lit("")}
        )

    def postprocess(preds: WindowPredictions, _: pa.Array) -> Columns:
        top_windows = preds.worst_windows()
        has_words = preds.reading.texts.sizes > 0
        return _compute_scores(preds)[top_windows] * has_words, preds.reading.passages(
            top_windows
        )

    return _add_predictions(
        docs, model.weights, "score double, passage string", postprocess
    )


def find_toxic_spans(
    docs: DataFrame, model: ToxicityModel, min_score: float = 0.5
) -> DataFrame:
    """Add `spans`, the ranges of `text` whose windows score at least `min_score`, in text order.

    Overlapping windows are merged into one span with their maximum `score`. A span runs from its
    first word to its last and is `text[start:end]` in code points, so long texts can be reviewed
    or redacted selectively. There are no spans if the text is null or has no words, or if the model
    has no weights. Duplicate rows get the same spans, and empty input gives empty output.
    """
    if model.weights is None:
        return docs.withColumn("spans", F.array().cast(_SPANS_SCHEMA))

    def postprocess(preds: WindowPredictions, texts: pa.Array) -> Columns:
        scores = _compute_scores(preds)
        starts, ends, windows = preds.reading.stretches(scores >= min_score, texts)
        maxima = np.maximum.reduceat(scores[windows.values], windows.firsts)
        spans = pa.StructArray.from_arrays(
            [starts.values, ends, maxima], ["start", "end", "score"]
        )
        return [pa.ListArray.from_arrays(starts.bounds, spans)]

    return _add_predictions(docs, model.weights, f"spans {_SPANS_SCHEMA}", postprocess)


def _add_predictions(
    docs: DataFrame,
    weights: Weights,
    schema: str,
    postprocess: Callable[[WindowPredictions, pa.Array], Columns],
) -> DataFrame:
    *vectors, network = weights
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (vectors, tuple(network))
    )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        local_weights = Weights(
            *broadcast_weights.value[0], Network(*broadcast_weights.value[1])
        )
        return (
            postprocess(WindowPredictions(local_weights, batch), batch)
            for batch in batches
        )

    return add_columns(docs, valid_text(), schema, process_batches)


def _compute_scores(preds: WindowPredictions) -> np.ndarray:
    # Round to 5 decimals, since further digits depend on float32 summation order.
    return sigmoid(preds.logits.values.astype(float)).round(5)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, n_per_class: int, bytes_per_class: int
) -> pa.Table:
    non_toxic, toxic = (
        sample_keys(labels.where(F.col("toxic") == label), "doc_id", n_per_class)
        for label in (0, 1)
    )
    text_bytes = F.octet_length("text")
    shortest_first = Window.partitionBy("toxic").orderBy(text_bytes, "doc_id")
    examples = (
        docs.select("doc_id", valid_text())
        .join(F.broadcast(non_toxic.union(toxic)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
        .withColumn("n_bytes", F.sum(text_bytes).over(shortest_first))
    )
    return (
        examples.where(F.col("n_bytes") <= bytes_per_class).toArrow().sort_by("doc_id")
    )
