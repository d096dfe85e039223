"""Test the toxicity network against a reference model, numerical gradients and held-out labels."""

import math
import random
import re
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import blame, queries
from tallymill.llm.arrays import RaggedArray
from tallymill.llm.recurrent import Network, ForwardPass
from tallymill.llm.toxicity import find_toxic_spans, fit_toxicity_model, score_toxicity
from tallymill.llm.toxicity_model import TrainingConfig
from tallymill.llm.word_windows import STRIDE_WORDS, WINDOW_WORDS, TokenizedTexts
from tests.helpers import create_df, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
SHORT_TRAINING_CONFIG = TrainingConfig(n_steps=3)

# Made-up words used as placeholders for real insults.
INSULTS = ["grobnitz", "flurzhead", "snargwump"]


def insert_insults(text, seed, insults=INSULTS):
    rng, words = random.Random(seed), text.split()
    for _ in range(rng.randint(1, 2)):
        words.insert(rng.randrange(len(words) + 1), rng.choice(insults))
    return " ".join(words)


def generate_corpus(seeds):
    texts = [generate_text(seed, 5 + seed * 7 % 150) for seed in seeds]
    return [
        insert_insults(text, seed) if seed % 4 == 0 else text
        for seed, text in zip(seeds, texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = create_df(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)])
    return fit_toxicity_model(documents(spark, generate_corpus(range(400))), labels)


def collect_scores(spark, model, texts, *extra_columns):
    return collect_sorted_by_id(
        score_toxicity(documents(spark, texts), model), "score", *extra_columns
    )


def reference_logit(network, vectors):
    """Compute a window's logit, running the GRU one time step and one direction at a time."""

    def run_gru(direction, sequence):
        state = np.zeros(network.from_state.shape[-1])
        for vector in sequence:
            input_proj = (
                network.from_input[direction] @ vector
                + network.cell_bias[direction, :, 0]
            )
            input_proj, state_proj = np.split(input_proj, 3), np.split(
                network.from_state[direction] @ state, 3
            )
            reset, update = (
                1 / (1 + np.exp(-input_proj[n] - state_proj[n])) for n in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * state_proj[2]
            )
            yield state

    states = np.hstack(
        [list(run_gru(0, vectors)), list(run_gru(1, vectors[::-1]))[::-1]]
    )
    attention_weights = [
        math.exp(network.query @ np.tanh(network.to_keys @ state)) for state in states
    ]
    return (
        network.output @ np.average(states, axis=0, weights=attention_weights)
        + network.output_bias[0]
    )


def reference_windows(weights, text):
    """Yield the start offset, end offset and score of each sliding window."""

    def embed_word(word):
        tokenized = TokenizedTexts.of(pa.array([word]))
        word_vector = weights.word_vectors[:, weights.entries(tokenized.hashes)[0]]
        return np.append(
            word_vector, weights.gram_vectors[:, tokenized.grams.values].mean(axis=1)
        )

    words = list(re.finditer(r"[A-Za-z0-9\x80-\U0010ffff]+", text))
    vectors = [embed_word(word[0]) for word in words]
    vectors += [0 * vectors[0]] * (WINDOW_WORDS - len(vectors))
    last_start = len(vectors) - WINDOW_WORDS
    for n in [*range(0, last_start, STRIDE_WORDS), last_start]:
        logit = reference_logit(weights.network, vectors[n : n + WINDOW_WORDS])
        yield words[n].start(), words[: n + WINDOW_WORDS][-1].end(), 1 / (
            1 + math.exp(-logit)
        )


def reference_score(weights, text):
    return max(score for *_, score in reference_windows(weights, text.lower()))


def reference_spans(weights, text, min_score):
    spans = []
    for start, end, score in reference_windows(weights, text):
        if score >= min_score and spans and start < spans[-1][1]:
            spans[-1] = spans[-1][0], end, max(score, spans[-1][2])
        elif score >= min_score:
            spans.append((start, end, score))
    return spans


def test_scores_match_reference(spark, model):
    texts = [generate_text(n, n) for n in (1, 31, 32, 33, 56, 57, 130)]
    texts += [insert_insults(text, 0, ["Grobnit", "é-flurz,"]) for text in texts]
    expected = [reference_score(model.weights, text) for text in texts]
    assert collect_scores(spark, model, texts) == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("min_score, most_spans", [(0, 1), (0.5, 3), (1.1, 0)])
def test_merged_spans_match_reference(spark, model, min_score, most_spans):
    # Lowercasing makes the first character one byte longer and the second one byte shorter.
    filler = f"Ⱥ İ 😀 é, {generate_text(1, 90)}."
    texts = [
        f" {filler} GROBNITZ! {filler} flurzhead {filler} snargwump\n",
        filler,
        "-grobnitz-",
    ]
    actual = collect_sorted_by_id(
        find_toxic_spans(documents(spark, [None, *texts]), model, min_score), "spans"
    )
    assert actual[0] == [] and len(actual[1]) == most_spans
    for text, spans in zip(texts, actual[1:]):
        expected = reference_spans(model.weights, text, min_score)
        assert list(map(tuple, spans)) == [
            pytest.approx(span, abs=1e-4) for span in expected
        ]


def test_span_detection_handles_edge_case_rows(spark, model):
    long_text = generate_text("long", 30_000)
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, f"{long_text} grobnitz {long_text}"], None
    )
    result = find_toxic_spans(
        with_conflicting_columns(docs.union(docs), "spans"), model
    )
    *clean_spans, (span,), duplicate_spans = collect_sorted_by_id(result, "spans")
    assert (
        clean_spans == [[]] * len(clean_spans)
        and duplicate_spans == [span]
        and preserves_conflicting_columns(result)
    )
    assert (
        len(long_text) - 1_000
        < span.start
        <= len(long_text) + 1
        < span.end
        < len(long_text) + 1_000
    )
    assert find_toxic_spans(docs.limit(0), model).isEmpty()
    assert not any(
        collect_sorted_by_id(
            find_toxic_spans(docs, model._replace(weights=None)), "spans"
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(size=param.shape) for param in Network.drawn(3, 2, rng))
    )
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    d_network, d_inputs = ForwardPass(network, inputs, for_training=True).gradients(
        d_logits
    )
    for values, gradient in zip([*network, inputs], [*d_network, d_inputs]):
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(ForwardPass(network, inputs).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_feature_probabilities_match_reference_and_discount_spurious_features():
    # Features 0 and 1 are toxic, 2 only co-occurs with them, 3 is ubiquitous and 4 is too rare.
    toxic_texts = (
        [[0, 3]] * 9 + [[1, 3]] * 8 + [[0, 2, 3], [1, 2, 3]] * 3 + [[3, 4]] * 2 + [[]]
    )
    doc_freqs, probabilities = [12, 11, 6, 200, 2, 0], [blame.BACKGROUND_RATE] * 6
    for _ in range(blame.N_ITERATIONS):
        expected_counts = [0] * 6
        for text in toxic_texts:
            p_nontoxic = math.exp(-blame.BACKGROUND_RATE) * math.prod(
                1 - probabilities[n] for n in text
            )
            for n in text:
                discount = max(
                    1 - blame.CHANCE_TEXTS / sum(n in other for other in toxic_texts), 0
                )
                expected_counts[n] += discount * probabilities[n] / (1 - p_nontoxic)
        probabilities = [
            count / (n + blame.CHANCE_TEXTS)
            for count, n in zip(expected_counts, doc_freqs)
        ]
    blocks = [
        RaggedArray.of_lists(pa.array(part))
        for part in (toxic_texts[:11], toxic_texts[11:])
    ]
    actual = blame.estimate_feature_probabilities(blocks, np.array(doc_freqs))
    assert actual == pytest.approx(probabilities)
    assert min(actual[:2]) > 0.6 and max(actual[2:]) < 0.02


def test_accuracy_on_held_out_texts(spark, model):
    seeds = range(1_000, 1_200)
    scores = collect_scores(spark, model, generate_corpus(seeds))
    assert (
        mean((score >= 0.5) == (seed % 4 == 0) for seed, score in zip(seeds, scores))
        >= 0.98
    )


def test_subword_features_detect_out_of_vocabulary_insults(spark, model):
    endings = [
        "grobnitzes flurzheads",
        "flurzheaded snargwumps",
        "kalomineruz dupivotesaz",
    ]
    *toxic_scores, clean_score = collect_scores(
        spark, model, [f"{generate_text(0, 9)} {end}" for end in endings]
    )
    assert min(toxic_scores) > 10 * clean_score


def test_detects_single_insult_anywhere_in_long_text(spark, model):
    words = generate_text("long", 60_000).split()
    texts = [
        " ".join([*words[:n], "GROBNITZ!", *words[n:]]) for n in (0, 31_111, 60_000)
    ]
    *toxic_results, (clean_score, _) = collect_scores(
        spark, model, [*texts, " ".join(words)], "passage"
    )
    assert clean_score < 0.5
    for score, passage in toxic_results:
        assert (
            score > 0.5
            and "grobnitz" in passage
            and len(passage.split()) == WINDOW_WORDS
        )


def test_scoring_handles_edge_case_rows(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS, None)
    scored = score_toxicity(
        with_conflicting_columns(docs.union(docs), "score", "passage"), model
    )
    actual = collect_sorted_by_id(scored, "score", "passage")
    assert actual[0::2] == actual[1::2] and preserves_conflicting_columns(scored)
    assert actual[:6] == [(0, "")] * 6 and all(0 <= score < 0.5 for score, _ in actual)
    assert collect_scores(spark, model, []) == []


def test_training_is_unaffected_by_edge_case_labels_and_row_order(spark):
    docs = documents(spark, [*generate_corpus(range(8)), None, ""])
    labels = [(n, int(n % 4 == 0)) for n in range(10)]
    noisy_labels = [*labels, *labels, (0, 0), (1, None), (2, 7), (None, 1), (99, 1)]
    baseline_model = fit_toxicity_model(
        docs, create_df(spark, LABELS_SCHEMA, labels), training=SHORT_TRAINING_CONFIG
    )
    docs = with_conflicting_columns(docs.union(docs), "toxic")
    noisy_labels = create_df(spark, LABELS_SCHEMA, noisy_labels)
    noisy_model = fit_toxicity_model(
        docs.repartition(5), noisy_labels, training=SHORT_TRAINING_CONFIG
    )
    assert noisy_model.toxic_share == baseline_model.toxic_share == 0.3
    assert all(
        map(np.array_equal, noisy_model.weights.network, baseline_model.weights.network)
    )


@pytest.mark.parametrize(
    "labels, max_bytes, score",
    [([], 99, 0), ([(0, 0)], 99, 0), ([(0, 1)], 99, 1), ([(0, 0), (1, 1)], 9, 0.5)],
)
def test_score_falls_back_to_prior_without_both_classes(
    spark, labels, max_bytes, score
):
    texts = ["a", "too long"]
    model = fit_toxicity_model(
        documents(spark, texts), create_df(spark, LABELS_SCHEMA, labels), 9, max_bytes
    )
    assert collect_scores(spark, model, texts) == [score] * 2


def test_training_handles_examples_without_words(spark):
    labels = create_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)])
    model = fit_toxicity_model(
        documents(spark, [None, "!"]), labels, training=SHORT_TRAINING_CONFIG
    )
    assert 0 < collect_scores(spark, model, ["word"])[0] < 1


def test_query_beats_majority_class_baseline_on_held_out_documents(spark, medium_dir):
    true_labels = {label.doc_id: label.toxic for label in records(medium_dir, "labels")}
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    eval_pairs = [
        (r.predicted, true_labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert len(rows) == len(records(medium_dir, "documents"))
    assert mean(predicted == label for predicted, label in eval_pairs) > mean(
        not label for _, label in eval_pairs
    )
