"""Train a span classifier from weak labeler votes, without any labelled spans.

Expectation-maximisation estimates each labeler's accuracy from the agreement between labelers
(Dawid and Skene, 1979). Its posteriors are the soft labels for a logistic classifier, which also
uses features (`TRAITS`) that no labeler votes on (Ratner et al., 2016).

Spark counts the distinct evidence patterns across all spans. These counts are sufficient to fit
both models, and there are at most rules x 3^labelers x 2^traits of them, regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, get, lit

from pitchframe.llm.labelers import LABELERS, RULES, TRAITS

# A rule's n spans have a total weight of n / sqrt(n + 400), so frequent kinds do not dominate rare
# ones. 20 spans still weigh as much as the prior; with more, the prior only matters where the votes
# are inconclusive.
_DAMPING = 400
_INITIAL_RELIABILITY = 0.85
_PRIOR_WEIGHT = 1.0
_RIDGE_PENALTY = 0.05
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model with a bias per rule and a weight per vote and trait."""

    reliabilities: dict[str, float]
    biases: tuple[float, ...]
    weights: tuple[float, ...]

    def probability(self, rule: Column, evidence: Column) -> Column:
        """Return the probability that a span is PII."""
        logit = get(lit(list(self.biases)), rule)
        for index, weight in enumerate(self.weights):
            logit += evidence[index] * weight
        return 1 / (1 + exp(-logit))


def fit_span_classifier(spans: DataFrame) -> SpanClassifier:
    """Fit the label model and classifier on `spans` (rule, evidence), using the priors if empty."""
    patterns = sorted(spans.groupBy("rule", "evidence").count().collect())
    rule_ids = np.array([row["rule"] for row in patterns], int)
    counts = np.array([row["count"] for row in patterns], float)
    evidence = np.array([row["evidence"] for row in patterns], float)
    evidence = evidence.reshape(len(patterns), len(LABELERS) + len(TRAITS))
    weights = counts / np.sqrt(np.bincount(rule_ids, counts)[rule_ids] + _DAMPING)

    rule_one_hot = np.eye(len(RULES))[rule_ids]
    priors, reliabilities, soft_labels = estimate_reliabilities(
        rule_one_hot,
        evidence[:, : len(LABELERS)],
        weights,
        np.array([rule.prior for rule in RULES]),
    )
    initial_coefs = np.concatenate(
        [_logit(priors), _logit(reliabilities), np.zeros(len(TRAITS))]
    )
    coefs = _fit_logistic(
        np.hstack([rule_one_hot, evidence]), soft_labels, weights, initial_coefs
    ).tolist()
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        tuple(coefs[: len(RULES)]),
        tuple(coefs[len(RULES) :]),
    )


def estimate_reliabilities(
    rule_one_hot: np.ndarray,
    votes: np.ndarray,
    weights: np.ndarray,
    initial_priors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate each rule's precision, each labeler's reliability and each pattern's posterior.

    A labeler is only evaluated where another also votes, since a lone vote would confirm itself.
    """
    overlapping_votes = votes * (np.count_nonzero(votes, axis=1, keepdims=True) > 1)
    is_positive = overlapping_votes > 0
    is_negative = overlapping_votes < 0
    priors = initial_priors
    reliabilities = np.full(votes.shape[1], _INITIAL_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posteriors = _sigmoid(
            rule_one_hot @ _logit(priors) + votes @ _logit(reliabilities)
        )
        correct = (weights * posteriors) @ is_positive + (
            weights * (1 - posteriors)
        ) @ is_negative
        previous_params = np.concatenate([priors, reliabilities])
        priors = _smooth_rate(
            (weights * posteriors) @ rule_one_hot,
            weights @ rule_one_hot,
            initial_priors,
        )
        reliabilities = _smooth_rate(
            correct, weights @ (is_positive | is_negative), _INITIAL_RELIABILITY
        )
        if np.allclose(
            previous_params, np.concatenate([priors, reliabilities]), rtol=0, atol=1e-9
        ):
            break
    return priors, reliabilities, posteriors


def _smooth_rate(
    successes: np.ndarray, trials: np.ndarray, prior: np.ndarray | float
) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)


def _fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    weights: np.ndarray,
    initial_coefs: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression with a ridge penalty towards `initial_coefs`.

    Each pattern is augmented with copies that mask one vote at a time. With all votes visible, the
    classifier would only reproduce the label model. Masking makes it learn from the traits for
    spans that a labeler misses.
    """
    masked_copies = [features.copy() for _ in LABELERS]
    for labeler_index, masked in enumerate(masked_copies):
        masked[:, len(RULES) + labeler_index] = 0
    features = np.vstack([features, *masked_copies])
    labels = np.tile(soft_labels, len(masked_copies) + 1)
    weights = np.concatenate(
        [weights, np.tile(weights / len(masked_copies), len(masked_copies))]
    )

    # A fixed upper bound on the Hessian guarantees that every step is a descent step.
    inverse_hessian = np.linalg.pinv(
        features.T * weights @ features / 4
        + _RIDGE_PENALTY * np.eye(len(initial_coefs))
    )
    coefs = initial_coefs
    for _ in range(_MAX_ITERATIONS):
        errors = _sigmoid(features @ coefs) - labels
        coefs = coefs - inverse_hessian @ (
            features.T @ (weights * errors) + _RIDGE_PENALTY * (coefs - initial_coefs)
        )
    return coefs


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logit))
