"""Logistic regression of confirmed fraud on the eight scoring rules."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from fraudlens.operators.score_reports import count_rule_patterns
from fraudlens.operators.scoring import RULE_NAMES, STANDARD_RULES, ScoringRules
from fraudlens.storage.tables import RULE_WEIGHTS
from fraudlens.storage.warehouse import Warehouse

INTERCEPT = "INTERCEPT"

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200


def _minimise_loss(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the loss by Newton's method with step halving. The last feature is the unpenalised intercept."""
    ridge = np.append(np.full(features.shape[1] - 1, penalty), 0.0)

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + ridge @ coefficients**2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = 1 / (1 + np.exp(-features @ coefficients))
        gradient = (
            features.T @ (sample_weights * (predicted - labels))
            + 2 * ridge * coefficients
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + np.diag(2 * ridge)
        step = np.linalg.solve(hessian, gradient)
        while (
            loss(coefficients - step) > loss(coefficients)
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        coefficients -= step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return coefficients


@dataclass(frozen=True)
class RuleWeights:
    """The rule coefficients and intercept; all None if the training data had only one class."""

    coefficients: Mapping[str, float | None]
    hit_counts: Mapping[str, int]

    @classmethod
    def fit(cls, labelled: DataFrame, penalty: float = 0.0005) -> "RuleWeights":
        """Minimise the mean log loss plus ``penalty`` times the sum of squared rule coefficients.

        Rows with the same rule flags and label are identical to the model, so one aggregation
        reduces any input to at most 512 counts, which are sufficient to find the exact optimum.
        """
        patterns = np.array(
            count_rule_patterns(labelled, "is_fraud").collect(), dtype=np.int64
        )
        patterns = patterns.reshape(-1, len(RULE_NAMES) + 2)
        flags = patterns[:, :-2]
        labels = patterns[:, -2]
        row_counts = patterns[:, -1]
        terms = (*RULE_NAMES, INTERCEPT)
        hit_counts = dict(zip(RULE_NAMES, (row_counts @ flags).tolist()))
        if len(set(labels)) < 2:
            return cls(dict.fromkeys(terms), hit_counts)
        features = np.column_stack([flags, np.ones(len(row_counts))])
        coefficients = _minimise_loss(
            features, labels, row_counts / row_counts.sum(), penalty
        )
        return cls(dict(zip(terms, coefficients.tolist())), hit_counts)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "RuleWeights":
        rows = warehouse.read(RULE_WEIGHTS).collect()
        if not rows:
            raise LookupError("no rule weights have been stored in this warehouse")
        hit_counts = {row.term: row.hit_count for row in rows if row.term != INTERCEPT}
        return cls({row.term: row.coefficient for row in rows}, hit_counts)

    def save(self, warehouse: Warehouse, rules: ScoringRules = STANDARD_RULES) -> None:
        """Save the coefficients alongside the hand-tuned weights of ``rules``."""
        rows = [
            (term, coefficient, rules.weights.get(term), self.hit_counts.get(term))
            for term, coefficient in self.coefficients.items()
        ]
        warehouse.replace(RULE_WEIGHTS, warehouse.rows_for(RULE_WEIGHTS, rows))

    def probability(self) -> Column:
        """Return the fraud probability of a scored row."""
        logit = lit(self.coefficients[INTERCEPT]).cast("double")
        for name in RULE_NAMES:
            logit += col(name).cast("double") * lit(self.coefficients[name]).cast(
                "double"
            )
        return 1 / (1 + exp(-logit))
