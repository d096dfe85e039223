"""Learn an ordered list of threshold rules by sequential covering (Fürnkranz and Widmer, 1994)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, value):
        """Evaluate the condition on an array or a Spark column."""
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def learn_rules(
    examples: Examples,
    is_positive: np.ndarray,
    min_precision: float,
    min_support: int,
    margin: float = 0.0,
) -> list[Rule]:
    """Learn conjunctive rules for the positive class, each from the examples not yet covered.

    Each rule is grown on two thirds of the remaining examples and pruned on the other third.
    Learning stops at the first rule that covers fewer than `min_support` positives or falls below
    `min_precision`.

    When choosing thresholds, the negatives are shifted toward the positives by `margin` times the
    negatives' standard deviation. This favours features that separate the classes by a wide gap.
    """
    rules = []
    is_remaining = np.ones(len(is_positive), bool)
    while (is_remaining & is_positive).any():
        is_holdout = np.zeros_like(is_remaining)
        for class_mask in (is_remaining & is_positive, is_remaining & ~is_positive):
            is_holdout[np.flatnonzero(class_mask)[2::3]] = True
        rule = _grow_rule(examples, is_positive, is_remaining & ~is_holdout, margin)
        rule = _prune_rule(rule, examples, is_positive, is_holdout)
        is_covered = _coverage_mask(rule, examples, is_remaining)
        covered, holdout = is_positive[is_covered], is_positive[is_covered & is_holdout]
        if not rule or covered.sum() < min_support:
            break
        if any(
            labels.sum() < min_precision * len(labels) for labels in (covered, holdout)
        ):
            break
        rules.append(rule)
        is_remaining &= ~is_covered
    return rules


def _coverage_mask(
    rule: Sequence[Condition], examples: Examples, mask: np.ndarray
) -> np.ndarray:
    for condition in rule:
        mask = mask & condition.holds(examples[condition.statistic])
    return mask


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, mask: np.ndarray, margin: float
) -> Rule:
    """Greedily add conditions by information gain until only positives are covered."""
    rule = []
    while not is_positive[mask].all():
        gain, _, condition = max(
            _best_split(feature, is_above, values[mask], is_positive[mask], margin)
            for feature, values in examples.items()
            for is_above in (True, False)
        )
        if gain <= 0:
            break
        rule.append(condition)
        mask = _coverage_mask([condition], examples, mask)
    return tuple(rule)


def _best_split(
    feature: str,
    is_above: bool,
    values: np.ndarray,
    is_positive: np.ndarray,
    margin: float,
) -> tuple[float, float, Condition]:
    """Return the best split as (gain, relative gap around the threshold, condition)."""
    sign = 1 if is_above else -1
    values = values + ~is_positive * sign * margin * values[~is_positive].std()
    order = np.argsort(-sign * values)
    values = values[order]
    run_ends = np.flatnonzero(np.diff(values, append=np.inf))
    true_positives = np.cumsum(is_positive[order])[run_ends]
    gains = true_positives * np.log2(
        true_positives.clip(1) / (run_ends + 1) / is_positive.mean()
    )
    boundary_values = values[run_ends[gains.argmax()] :][:2]
    gap = np.ptp(boundary_values) / (np.abs(boundary_values).sum() or 1)
    return gains.max(), gap, Condition(feature, is_above, float(boundary_values.mean()))


def _prune_rule(
    rule: Rule, examples: Examples, is_positive: np.ndarray, mask: np.ndarray
) -> Rule:
    """Drop trailing conditions unless doing so reduces accuracy on the holdout set."""

    def score_prefix(length: int) -> int:
        covered = is_positive[_coverage_mask(rule[:length], examples, mask)]
        return 2 * covered.sum() - len(covered)

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
