"""Filter texts with two fixed quality rules and a learned decision list, as Spark expressions.

Rules are evaluated in a single pass in the JVM, with no shuffle. Training collects only the
statistics of a bounded sample of labelled documents to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.decision_lists import Rule, learn_rules
from tallymill.llm.frames import labelled_sample, unique_column_name
from tallymill.llm.text_statistics import compute_text_statistics, text_counts
from tallymill.operators.projection import compute_once

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 2,
    clearance: float = 3.0,
) -> list[Rule]:
    """Learn rules that reject low-quality documents from at most `max_examples` labelled examples.

    See `labelled_sample` for the labels and `learn_rules` for the other parameters. Texts with
    fewer than MIN_WORDS words are ignored. Returns no rules unless both classes are present.
    """
    sample = labelled_sample(docs, labels, max_examples)
    counts = F.col("counts")
    with_counts = compute_once(sample, counts=text_counts(F.col("text")))
    stats = compute_text_statistics(counts)
    examples = with_counts.where(counts["n_words"] >= MIN_WORDS)
    rows = sorted(examples.select("doc_id", "is_good", *stats.values()).collect())
    is_good, *values = (
        np.array([row[1:] for row in rows], float).reshape(-1, 1 + len(stats)).T
    )
    features = dict(zip(stats, values))
    return learn_rules(features, is_good == 0, min_precision, min_support, clearance)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add REPORTED_COUNTS, `base_failed`, `kept` and `rule` (the first matching learned rule).

    A text fails the base rules if it has fewer than MIN_WORDS words (including null or empty text)
    or more than MAX_REPEAT_PERCENT of its words are repeated. It is kept if it passes the base
    rules and matches no learned rule. Rows are evaluated independently on their full text, so
    duplicate rows get the same result.
    """
    temp_name = unique_column_name(docs, "counts")
    counts = F.col(temp_name)
    n_words = counts["n_words"]
    is_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    rule = first_matching_rule(rules, counts)
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }
    return (
        compute_once(docs, **{temp_name: text_counts(F.col("text"))})
        .withColumns({name: counts[name] for name in REPORTED_COUNTS} | result_cols)
        .drop(temp_name)
    )


def first_matching_rule(rules: Sequence[Rule], counts: Column) -> Column:
    """Build a CASE expression that returns the first matching rule's description, or null."""
    stats = compute_text_statistics(counts)
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        predicates = (condition.holds(stats[condition.statistic]) for condition in rule)
        case_expr = case_expr.when(
            reduce(and_, predicates), " and ".join(map(str, rule))
        )
    return case_expr
