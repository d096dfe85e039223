"""Tests for text statistics, decision list learning and rule-based quality filtering."""

import random

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.decision_lists import Condition, learn_rules
from tallymill.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_quality_rules,
)
from tests.helpers import assert_matches_sql, create_df, get_physical_plan, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def counts_by_hand(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_starts = {}
    for start in range(len(tokens) - 7):
        ngram_starts.setdefault(tuple(tokens[start : start + 8]), []).append(start)
    repeated_positions = {
        s + n
        for starts in ngram_starts.values()
        if len(starts) > 1
        for s in starts
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "#\r\n", " \n"], k=n))
        for n in range(80)
    ]
    texts += [
        "a " * 8,
        "a " * 9,
        f"{generate_text(0, 100_000)} {generate_text(0, 12)}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, texts, None), "kept", "n_words"), []
    )
    expected = list(map(counts_by_hand, texts))
    assert collect_sorted_by_id(result, *REPORTED_COUNTS) == expected
    assert collect_sorted_by_id(result, "kept") == [
        n >= 20 and 100 * n_repeated <= 30 * n for n, *_, n_repeated in expected
    ]
    assert preserves_conflicting_columns(result)


def test_first_matching_rule_applies_without_udfs_or_shuffles(spark):
    rules = [
        (Condition("symbol_share", True, 0.1), Condition("capital_share", False, 0.5)),
        (Condition("mean_word_length", True, 7),),
    ]
    clean_text = generate_text(0, 40)
    noisy_text = clean_text.replace(" ", "#### ")
    result = apply_quality_rules(
        documents(spark, [clean_text, noisy_text, noisy_text.upper()]), rules
    )
    assert collect_sorted_by_id(result, "kept", "rule") == [
        (True, None),
        (False, "symbol_share > 0.1 and capital_share <= 0.5"),
        (False, "mean_word_length > 7"),
    ]
    plan = get_physical_plan(result.where("kept"))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_recovers_known_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = {name: rng.random(4_000) for name in "abcd"}
    true_labels = (examples["a"] > 0.9) | (examples["b"] < 0.3) & (examples["c"] > 0.6)
    rules = learn_rules(examples, true_labels ^ (rng.random(4_000) < 0.02), 0.8, 5)
    matches = [
        np.all([c.holds(examples[c.statistic]) for c in rule], axis=0) for rule in rules
    ]
    assert (np.any(matches, axis=0) == true_labels).mean() > 0.98
    assert len(rules) <= 6


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [1, 1, 1], [0, 1, 0, 1]])
def test_learns_no_rules_from_constant_feature(labels):
    assert (
        learn_rules({"a": np.ones(len(labels))}, np.array(labels, bool), 0.8, 1) == []
    )


def test_handles_edge_case_labels_and_empty_tables(spark):
    texts = [
        generate_text(n, 40) if n % 2 else generate_text(n, 40).replace(" ", "$$ ")
        for n in range(20)
    ]
    labels = [
        *((n, n % 2) for n in range(20)),
        (1, 1),
        (None, 0),
        (3, None),
        (20, 1),
        (99, 0),
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, None]), "quality")
    rules = fit_quality_rules(docs.union(docs), create_df(spark, LABELS_SCHEMA, labels))
    assert collect_sorted_by_id(apply_quality_rules(docs, rules), "kept") == [
        False,
        True,
    ] * 10 + [False]
    assert fit_quality_rules(docs, create_df(spark, LABELS_SCHEMA, [])) == []
    assert (
        fit_quality_rules(documents(spark, []), create_df(spark, LABELS_SCHEMA, labels))
        == []
    )
    assert apply_quality_rules(documents(spark, []), rules).collect() == []


def test_per_class_recall_on_held_out_documents(spark, medium_dir):
    docs = queries.load_corpus_table(spark, medium_dir)
    labels = queries.load_corpus_table(spark, medium_dir, "labels")
    rules = fit_quality_rules(docs, labels.where("doc_id % 3 != 0"))
    rows = (
        apply_quality_rules(docs, rules)
        .where("doc_id % 3 = 0 AND NOT base_failed")
        .collect()
    )
    true_labels = {
        label.doc_id: label.quality for label in records(medium_dir, "labels")
    }
    for label, min_recall in [(1, 0.99), (0, 0.85)]:
        predicted = [row.kept for row in rows if true_labels.get(row.doc_id) == label]
        assert predicted.count(label) >= min_recall * len(predicted) > 0


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.quality_verdicts(spark, medium_dir).drop("kept", "rule")
    assert_matches_sql(result, queries.BASE_VERDICTS_SQL, medium_dir)
