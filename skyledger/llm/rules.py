"""Sparse rule ensembles (Friedman and Popescu, 2008): paths of small trees, weighted by lasso logistic regression."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_TREES = 100
MAX_DEPTH = 3
SHRINKAGE = 0.05
MIN_LEAF_ROWS = 2

_MAX_LASSO_STEPS = 3000
_LASSO_TOLERANCE = 1e-6


class Condition(NamedTuple):
    feature: int
    above: bool
    threshold: float


# A rule matches a row when all of its conditions are true.
Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds of label 1 are the intercept plus the weights of all matching rules."""

    features: tuple[str, ...]
    intercept: float
    weights: dict[Rule, float]

    def sql_rules(self) -> dict[str, float]:
        """Return a mapping from each rule's SQL predicate to its weight."""

        def to_sql(condition: Condition) -> str:
            return f"{self.features[condition.feature]} {'>' if condition.above else '<='} {condition.threshold!r}D"

        return {
            " AND ".join(map(to_sql, rule)): weight
            for rule, weight in self.weights.items()
        }

    def probability(self) -> Column:
        """Return the probability of label 1 as a single Spark expression. Features must be SQL column names."""
        terms = [
            f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.sql_rules().items()
        ]
        return 1 / (1 + F.exp(-F.expr(_balanced_sum([f"{self.intercept!r}D", *terms]))))


def fit_rules(
    features: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    penalty: float = 0.03,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to ``values`` (one row per example) and 0/1 ``labels``.

    Only an intercept is fitted unless both classes are present. The L1 regularization strength is ``penalty`` divided
    by the square root of the row count, matching the rate at which sampling noise decreases.
    """
    positives = int(labels.sum())
    if positives in (0, len(labels)):
        return RuleEnsemble(
            tuple(features),
            float(np.log((positives + 1) / (len(labels) - positives + 1))),
            {},
        )

    # Deduplicate rules that match identical or complementary sets of rows, keeping the shortest.
    rules = {}
    for rule in sorted(
        _generate_candidate_rules(values, labels, np.random.default_rng(seed)), key=len
    ):
        mask = _evaluate_rule(rule, values)
        rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    design = (
        np.array([_evaluate_rule(rule, values) for rule in rules.values()], bool)
        .reshape(len(rules), len(labels))
        .T
    )
    intercept, weights = fit_lasso_logistic(
        design, labels, penalty / np.sqrt(len(labels))
    )
    nonzero_weights = {
        rule: float(weight) for rule, weight in zip(rules.values(), weights) if weight
    }
    return RuleEnsemble(tuple(features), intercept, nonzero_weights)


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, strength: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss plus ``strength`` times the weights' L1 norm.

    Uses accelerated proximal gradient descent (FISTA) with restarts, on centered columns and a leading bias column.
    """
    means = design.mean(axis=0, dtype=np.float32)
    design = np.hstack([np.ones((len(design), 1), np.float32), design - means])
    labels = labels.astype(np.float32)
    step_size = float(4 * len(design) / np.linalg.eigvalsh(design.T @ design)[-1])
    soft_thresholds = np.array([0, *[step_size * strength] * len(means)], np.float32)

    weights = lookahead = np.zeros(len(soft_thresholds), np.float32)
    momentum_steps = 0
    for _ in range(_MAX_LASSO_STEPS):
        errors = 0.5 + 0.5 * np.tanh(design @ lookahead / 2) - labels
        new_weights = lookahead - step_size / len(design) * (errors @ design)
        new_weights -= np.clip(new_weights, -soft_thresholds, soft_thresholds)
        if np.abs(new_weights - lookahead).max() < step_size * _LASSO_TOLERANCE:
            break
        momentum_steps = (
            0
            if (lookahead - new_weights) @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
    return float(new_weights[0] - means @ new_weights[1:]), new_weights[1:]


def _evaluate_rule(rule: Rule, values: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [
            (values[:, feature] > threshold) == above
            for feature, above, threshold in rule
        ]
    )


def _generate_candidate_rules(
    values: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[Rule]:
    """Fit gradient-boosted regression trees and yield the path to each node. Each split samples half the features."""
    residuals = labels - labels.mean()
    num_features = values.shape[1]
    for _ in range(NUM_TREES):
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            feature_subset = rng.permutation(num_features)[: (num_features + 1) // 2]
            split = (
                _find_best_split(values[rows], residuals[rows], feature_subset)
                if len(path) < MAX_DEPTH
                else None
            )
            if split is None:
                residuals[rows] -= SHRINKAGE * residuals[rows].mean()
                continue
            feature, threshold = split
            for above in (False, True):
                rule = (*path, Condition(feature, above, threshold))
                nodes.append((rule, rows[(values[rows, feature] > threshold) == above]))
                yield rule


def _find_best_split(
    values: np.ndarray, targets: np.ndarray, features: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and threshold that reduce squared error the most, or None if no split reduces it."""
    best_split, best_gain = None, 1e-9
    left_sizes = np.arange(MIN_LEAF_ROWS, len(targets) - MIN_LEAF_ROWS + 1)
    for feature in features if len(left_sizes) else ():
        order = np.argsort(values[:, feature])
        column = values[order, feature]
        prefix_sums = np.cumsum(targets[order] - targets.mean())
        gains = (
            prefix_sums[left_sizes - 1] ** 2
            * len(targets)
            / (left_sizes * (len(targets) - left_sizes))
        )
        gains[column[left_sizes - 1] == column[left_sizes]] = 0
        if gains.max() > best_gain:
            split_idx = left_sizes[gains.argmax()]
            best_split = (
                int(feature),
                float(column[split_idx - 1] + column[split_idx]) / 2,
            )
            best_gain = gains.max()
    return best_split


def _balanced_sum(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree, because Spark's analyzer recurses once per level of an expression."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
