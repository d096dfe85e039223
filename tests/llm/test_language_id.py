"""Tests for language identification using three synthetic languages."""

from itertools import product

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.language_id import (
    fit_language_profiles,
    identify_languages,
    select_mixture,
)
from tests.helpers import create_df, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "sch ü ber ung ka", "cc": "да не мо ри ту"}


def generate_language_text(lang, seed, n_words):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_language_text(lang, seed, 100), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [
        (None, "aa"),
        ("123", "no letters"),
        (generate_language_text("aa", 0, 9), None),
        rows[0],
    ]
    return fit_language_profiles(
        with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, rows))
    )


def test_fit_skips_languages_without_alphabetic_text(profiles):
    assert profiles.names == ["aa", "bb", "cc"]


def test_detects_single_language_in_monolingual_text(spark, profiles):
    texts = [
        generate_language_text(lang, 99, 12).upper().replace(" ", "!! ")
        for lang in SYLLABLES
    ]
    predictions = identify_languages(documents(spark, texts), profiles)
    assert collect_sorted_by_id(predictions, "lang_pred", "score", "languages") == [
        (n, 1, {n: 1}) for n in SYLLABLES
    ]


def test_estimates_language_proportions_over_entire_long_text(spark, profiles):
    aa_text = generate_language_text("aa", 99, 100_000)
    bb_text = generate_language_text("bb", 99, 200_000)
    row = identify_languages(
        documents(spark, [f"{aa_text} {bb_text}"]), profiles
    ).first()
    bb_fraction = len(bb_text) / (len(aa_text) + len(bb_text))
    assert row.lang_pred == "bb"
    assert row.languages == pytest.approx(
        {"aa": 1 - bb_fraction, "bb": bb_fraction}, abs=0.02
    )


def test_selected_mixture_matches_grid_search():
    rng, penalty = np.random.default_rng(0), 0.01
    grid = (
        np.array([parts for parts in product(range(41), repeat=4) if sum(parts) == 40])
        / 40
    )
    for _ in range(40):
        likelihoods = rng.dirichlet(np.full(60, 0.3), size=4) + 1e-4
        weights = (
            rng.multinomial(2_000, rng.dirichlet([0.3] * 4) @ (likelihoods - 1e-4))
            / 2_000
        )
        best_score = (
            np.log(grid @ likelihoods) @ weights - penalty * (grid > 0).sum(axis=1)
        ).max()
        selected, proportions = select_mixture(likelihoods, weights, penalty)
        actual_score = np.log(
            proportions @ likelihoods[selected]
        ) @ weights - penalty * len(selected)
        assert actual_score == pytest.approx(best_score, abs=penalty / 2)


def test_penalty_controls_number_of_selected_languages():
    likelihoods = np.array([[0.9, 0.1], [0.1, 0.9]])
    weights = np.array([0.7, 0.3])
    selected, proportions = select_mixture(likelihoods, weights, cost=0.1)
    assert selected == [0, 1] and proportions == pytest.approx([0.75, 0.25], abs=0.01)
    assert select_mixture(likelihoods, weights, cost=0.2)[0] == [0]
    assert select_mixture(np.ones((3, 2)), weights, cost=0.0)[0] == [0]


def test_handles_edge_case_texts_and_column_conflicts(spark, profiles):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, None), "score", "lang_pred"
    )
    predictions = identify_languages(docs, profiles)
    actual = collect_sorted_by_id(predictions, "lang_pred", "score")
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    for text, (lang, score) in zip(EDGE_CASE_TEXTS, actual):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)
    assert preserves_conflicting_columns(predictions)


def test_handles_empty_input(spark, profiles):
    untrained = fit_language_profiles(create_df(spark, LABELLED_SCHEMA, []))
    assert collect_sorted_by_id(
        identify_languages(documents(spark, ["abc"]), untrained), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents(spark, []), profiles).collect() == []


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            create_df(spark, LABELLED_SCHEMA, [("a", lang) for lang in SYLLABLES]), 2
        )


def test_query_has_high_accuracy_on_held_out_documents(spark, medium_dir):
    labels = {doc.doc_id: doc.lang for doc in records(medium_dir, "documents")}
    rows = queries.document_languages(spark, medium_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct) > 0
