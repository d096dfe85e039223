"""Tests for the k-nearest-neighbour quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import quality_classifier, queries
from tallymill.llm.quality_classifier import fit_quality_model, score_quality
from tests.helpers import create_df, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def shouted(seed):
    return generate_text(seed, 60).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [shouted(n) if n % 4 == 0 else generate_text(n, 60) for n in range(60)]
    labels = [(n, int(n % 4 > 0)) for n in range(60)]
    labels += [(1, 1), (2, None), (None, 0), (999, 0)]
    docs = with_conflicting_columns(documents(spark, texts), "quality")
    return fit_quality_model(
        docs.union(docs), create_df(spark, LABELS_SCHEMA, labels), max_examples=40
    )


def test_model_size_is_capped_by_max_examples(model):
    assert len(model.vectors) == len(model.is_good) == 40
    assert np.linalg.norm(model.vectors, axis=1) == pytest.approx(1, abs=1e-5)


def test_scores_match_brute_force_knn(spark, model, monkeypatch):
    monkeypatch.setattr(quality_classifier, "BLOCK_COSINES", 100)
    texts = [
        f"{generate_text(100 + n, 3 * n)} {shouted(n)[: 400 - 20 * n]}"
        for n in range(20)
    ]
    expected = []
    for vector in model.space.embed(pa.array(texts)):
        nearest = sorted(
            zip((model.vectors @ vector).tolist(), model.is_good), reverse=True
        )[:9]
        weights = [(max(cosine, 0) ** 8, is_good) for cosine, is_good in nearest]
        expected.append(
            sum(w for w, is_good in weights if is_good) / sum(w for w, _ in weights)
        )
    scores = collect_sorted_by_id(
        score_quality(documents(spark, texts), model), "score"
    )
    assert scores == pytest.approx(expected, abs=1e-3)
    assert scores[0] < 0.1 and scores[-1] > 0.9


def test_neighbours_tied_at_top_k_cutoff_are_weighted_equally(spark, model):
    vectors = np.repeat(model.space.embed(pa.array([generate_text(1, 60)])), 40, axis=0)
    for is_good in (np.arange(40) < 10, np.arange(40) >= 30):
        tied_model = model._replace(vectors=vectors, is_good=is_good)
        assert collect_sorted_by_id(
            score_quality(documents(spark, [generate_text(1, 50)]), tied_model), "score"
        ) == [0.25]


def test_scoring_handles_edge_case_rows(spark, model):
    low_quality_tail_text = (
        generate_text(0, 300) + " " + " ".join(map(shouted, range(3_000)))
    )
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, low_quality_tail_text], None
        ),
        "score",
    )
    scored = score_quality(docs, model)
    *scores, last_score = collect_sorted_by_id(scored, "score")
    assert scores[:3] == [round(model.is_good.mean(), 4)] * 3
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert all(0 <= score <= 1 for score in scores) and last_score < 0.3
    assert preserves_conflicting_columns(scored)


def test_score_defaults_to_half_without_training_examples(spark):
    untrained = fit_quality_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_by_id(
        score_quality(documents(spark, ["a b", None]), untrained), "score"
    ) == [0.5, 0.5]
    assert score_quality(documents(spark, []), untrained).collect() == []


def test_per_class_recall_on_held_out_documents(spark, medium_dir):
    true_labels = {
        label.doc_id: label.quality for label in records(medium_dir, "labels")
    }
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert len(rows) == len(records(medium_dir, "documents"))
    for label in (0, 1):
        predicted = [
            r.predicted
            for r in rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0
