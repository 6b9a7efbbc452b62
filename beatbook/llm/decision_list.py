"""Ordered threshold rules, learned by sequential covering (Cohen, 1995).

Each rule is grown on two thirds of the uncovered rows, one threshold at a time, and pruned on the
remaining third. The rows it covers are then removed, and the next rule is learned from the rest.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = pd.DataFrame | Mapping[str, Column]


@dataclass(frozen=True)
class Threshold:
    feature: str
    is_lower_bound: bool
    value: float

    def holds(self, features: Features) -> pd.Series | Column:
        column = features[self.feature]
        return column > self.value if self.is_lower_bound else column <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_lower_bound else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    thresholds: tuple[Threshold, ...]

    def covers(self, features: Features) -> pd.Series | Column:
        return reduce(
            operator.and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def first_match(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def _find_best_thresholds(
    features: pd.DataFrame, labels: np.ndarray
) -> Iterator[tuple[float, Threshold]]:
    """Yield the highest FOIL information gain and its threshold for each feature and direction."""
    for feature in features:
        values, value_idx = np.unique(features[feature], return_inverse=True)
        if len(values) < 2:
            continue
        cum_counts = np.cumsum(
            [np.bincount(value_idx, labels), np.bincount(value_idx)], axis=1
        )
        for is_lower_bound, (positives, covered) in (
            (True, cum_counts[:, -1:] - cum_counts),
            (False, cum_counts),
        ):
            precision = np.maximum(positives[:-1], 1) / covered[:-1]
            gains = positives[:-1] * np.log2(precision / labels.mean())
            split_idx = gains.argmax()
            midpoint = float(values[split_idx : split_idx + 2].mean())
            yield gains[split_idx], Threshold(feature, is_lower_bound, midpoint)


def _grow_rule(features: pd.DataFrame, labels: np.ndarray) -> list[Threshold]:
    thresholds = []
    while labels.any() and not labels.all():
        gain, best = max(
            _find_best_thresholds(features, labels),
            key=lambda x: x[0],
            default=(0, None),
        )
        if gain <= 0 or best in thresholds:
            break
        thresholds.append(best)
        covered = best.holds(features).to_numpy()
        features = features[covered]
        labels = labels[covered]
    return thresholds


def _score_rule(
    rule: Rule, features: pd.DataFrame, labels: np.ndarray, min_precision: float
) -> float:
    """Return the rule's true positive count minus the count required to meet `min_precision`."""
    covered_labels = labels[rule.covers(features).to_numpy()]
    return covered_labels.sum() - min_precision * len(covered_labels)


def learn_rules(
    features: pd.DataFrame, labels: np.ndarray, min_precision: float = 0.65
) -> list[Rule]:
    """Learn rules that cover the positive examples. The input rows must be in random order.

    Learning stops at the first rule that does not exceed `min_precision` on its pruning set. Ties
    are broken in favor of the earlier feature and the shorter rule.
    """
    rules = []
    while labels.any():
        prune_mask = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 2
        thresholds = _grow_rule(features[~prune_mask], labels[~prune_mask])
        candidates = [Rule(tuple(thresholds[: i + 1])) for i in range(len(thresholds))]
        scores = [
            _score_rule(rule, features[prune_mask], labels[prune_mask], min_precision)
            for rule in candidates
        ]
        if max(scores, default=0) <= 0:
            break
        rules.append(candidates[np.argmax(scores)])
        uncovered = ~rules[-1].covers(features).to_numpy()
        features, labels = features[uncovered], labels[uncovered]
    return rules
