"""Decision lists of threshold rules, learned by sequential covering and run as one CASE expression.

The learner follows IREP (Fuernkranz and Widmer, 1994). It grows a conjunction on two thirds of the
remaining examples, prunes it on the other third, and removes the examples that the rule covers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Table = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Column | Table) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a mapping of feature names to arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that each predict the target class. The first matching rule applies."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Return the text of the first rule that matches a struct of features, or null."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(
                _covers(rule, features), " AND ".join(map(str, rule))
            )
        return case_expr


def learn_decision_list(
    features: Table, target: np.ndarray, max_rules: int = 16, max_conditions: int = 4
) -> DecisionList:
    """Learn rules that cover the rows where ``target`` is true. The rows must already be shuffled.

    Learning stops at the first rule that covers fewer than two positive rows or has an error rate
    above 50%. Ties between conditions are broken by the widest margin between the classes.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(target), bool)
    while len(rules) < max_rules:
        prune_mask = np.zeros_like(remaining)
        for class_mask in (remaining & target, remaining & ~target):
            prune_mask[np.flatnonzero(class_mask)[2::3]] = True
        rule = _grow_rule(features, target, remaining & ~prune_mask, max_conditions)
        if not rule:
            break
        # Prune the rule to its best-scoring prefix, preferring the shortest on ties.
        prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
        rule = max(
            prefixes,
            key=lambda prefix: _score_rule(prefix, features, target, prune_mask),
        )
        prune_score, total_score = (
            _score_rule(rule, features, target, mask)
            for mask in (prune_mask, remaining)
        )
        if prune_score < 0 or total_score < 2:
            break
        rules.append(rule)
        remaining &= ~_covers(rule, features)
    return DecisionList(tuple(rules))


def _covers(rule: Sequence[Condition], features: Column | Table) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _score_rule(
    rule: Rule, features: Table, target: np.ndarray, mask: np.ndarray
) -> int:
    """Return the rule's true positives minus its false positives on the rows in ``mask``."""
    covered_labels = target[mask & _covers(rule, features)]
    return 2 * int(covered_labels.sum()) - len(covered_labels)


def _grow_rule(
    features: Table, target: np.ndarray, mask: np.ndarray, max_conditions: int
) -> Rule:
    """Greedily add the highest-gain condition until the rule covers only positive rows."""
    rule: Rule = ()
    while len(rule) < max_conditions and 0 < target[mask].sum() < mask.sum():
        splits = [
            s
            for name in features
            for s in _find_best_splits(name, features[name][mask], target[mask])
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule += (condition,)
        mask = mask & condition.holds(features)
    return rule


def _find_best_splits(
    feature_name: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the FOIL gain, margin and condition for the best threshold in each direction."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(target[order])
    split_indices = np.flatnonzero(np.diff(values))
    if not len(split_indices):
        return []
    best_splits = []
    for above, true_positives, n_covered in (
        (False, cum_positives[split_indices], split_indices + 1),
        (
            True,
            cum_positives[-1] - cum_positives[split_indices],
            len(values) - split_indices - 1,
        ),
    ):
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_covered / target.mean()
        )
        low, high = values[split_indices[gains.argmax()] :][:2]
        condition = Condition(feature_name, above, float(low + high) / 2)
        best_splits.append((gains.max(), (high - low) / values.std(), condition))
    return best_splits
