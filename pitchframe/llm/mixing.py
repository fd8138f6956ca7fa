"""Resample a corpus to target domain weights using soft (probabilistic) domain assignments.

Document i has n_i tokens and posteriors p_i. Sampled at rate r_i, it contributes r_i n_i p_i to the
expected token totals per domain. The rates minimise the squared error between those totals and
their targets, subject to r_i >= 0, using accelerated projected gradient descent.

A gradient step updates every rate by p_i . step, where the step has one entry per domain. The list
of steps is therefore the entire solver state: tasks replay it to compute their rates, and no
per-document state is rewritten, shuffled or collected.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from pitchframe.llm.domains import NaiveBayesDomainClassifier
from pitchframe.llm.tasks import (
    select_id_and_text,
    list_array_to_matrix,
    map_batches,
    matrix_to_list_array,
    temp_column_name,
    sum_over_batches,
    rebatch_by_text_size,
    make_text_udf,
    sanitize_text,
)
from pitchframe.runtime import materialize

_MEMBERSHIP_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>, draw double"


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates.

    `natural`, `target` and `expected` are token totals, in the order of `classifier.domains`.
    """

    classifier: NaiveBayesDomainClassifier
    memberships: DataFrame
    steps: tuple[np.ndarray, ...]
    max_rate: float
    seed: int
    natural: np.ndarray
    target: np.ndarray
    expected: np.ndarray

    def rates(self) -> DataFrame:
        """Return doc_id, n_tokens, posteriors by domain, rate and copies for each fitted row.

        The catch-all class for unlisted domains is keyed by the empty string.
        """
        steps, max_rate = self.steps, self.max_rate

        def add_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rates = _replay_solver_steps(
                    steps, list_array_to_matrix(batch["posteriors"]), max_rate
                )
                yield batch.append_column("rate", pa.array(rates))

        domain_names = lit([name or "" for name in self.classifier.domains])
        return map_batches(
            self.memberships, add_rates, f"{_MEMBERSHIP_SCHEMA}, rate double"
        ).select(
            "doc_id",
            "n_tokens",
            map_from_arrays(domain_names, "posteriors").alias("posteriors"),
            "rate",
            _copy_count(col("rate"), col("draw")).alias("copies"),
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of `docs` by its sampled copy count, without a shuffle.

        Texts are classified without truncation. A null or empty text gets its rate from the priors.
        Rows with the same id and text, including null ids, get the same number of copies. All
        columns are preserved regardless of name, and empty input returns an empty result.
        """
        classifier = self.classifier
        steps = self.steps
        max_rate = self.max_rate
        rate_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: pa.array(
                _replay_solver_steps(steps, classifier.posteriors(texts), max_rate)
            ),
            "double",
        )
        copies_col = temp_column_name()
        with_copies = docs.withColumn(
            copies_col, _copy_count(rate_udf("text"), _deterministic_uniform(self.seed))
        )
        return with_copies.withColumn(
            copies_col, explode(array_repeat(lit(0), copies_col))
        ).drop(copies_col)


def fit_mixture(
    docs: DataFrame,
    classifier: NaiveBayesDomainClassifier,
    weights: Mapping[str, float],
    *,
    size: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_iterations: int = 50,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate per row of `docs` (doc_id, text) so domain token shares match `weights`.

    The target total is `size` times the corpus token count, with tokens split on ASCII whitespace.
    A class without a weight keeps its original share, and the others divide the rest. The solver
    stops when no total is off by more than `tolerance` times the target total, or progress stalls.
    Rates have no upper bound unless `max_rate` is set. Infeasible targets are approximated as
    closely as possible, and a warning reports the gap between `expected` and `target`.

    Texts are never truncated, and null texts are treated as empty. An empty text uses the priors as
    posteriors and adds no tokens. Duplicate rows are each counted and get the same copy count. Null
    ids are treated like any other id, other columns are ignored, and empty input yields no rates.
    """
    if size < 0 or max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("Needs size >= 0, weights >= 0 and max_rate > 0.")
    memberships = materialize(_compute_memberships(docs, classifier, seed))
    n_classes = len(classifier.domains)

    def compute_token_totals(
        rate_fn: Callable[[np.ndarray], np.ndarray], n_rate_vectors: int
    ) -> np.ndarray:
        def compute_batch_totals(batch: pa.RecordBatch) -> np.ndarray:
            posteriors = list_array_to_matrix(batch["posteriors"])
            return rate_fn(posteriors) * batch["n_tokens"].to_numpy() @ posteriors

        return sum_over_batches(
            memberships, compute_batch_totals, (n_rate_vectors, n_classes)
        )

    overlap = compute_token_totals(np.transpose, n_classes)
    natural = overlap.sum(axis=0)
    target = size * _compute_target_totals(
        natural, [weights.get(name) for name in classifier.domains]
    )
    # Preconditioning with the inverse of the domain overlap matrix makes 1 a safe step size.
    preconditioner = np.linalg.pinv(overlap + np.eye(n_classes) * natural.sum() * 1e-5)
    abs_tol = tolerance * max(target.sum(), 1.0)

    steps, expected, previous = [], natural, natural
    while len(steps) < max_iterations:
        lookahead = expected + _momentum(len(steps)) * (expected - previous)
        steps.append(preconditioner @ (target - lookahead))
        previous = expected
        [expected] = compute_token_totals(
            lambda posteriors: _replay_solver_steps(steps, posteriors, max_rate), 1
        )
        if (
            abs(expected - target).max() <= abs_tol
            or abs(expected - previous).max() <= abs_tol / 10
        ):
            break
    if (max_error := abs(expected - target).max()) > abs_tol:
        message = f"The mix misses a domain's target by {max_error:.1f} of {target.sum():.0f} tokens."
        warnings.warn(message, stacklevel=2)
    return Mixture(
        classifier, memberships, tuple(steps), max_rate, seed, natural, target, expected
    )


def _compute_memberships(
    docs: DataFrame, classifier: NaiveBayesDomainClassifier, seed: int
) -> DataFrame:
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 1 << 20):
            token_counts = [
                len(text.split())
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": pa.array(token_counts, pa.int64()),
                    "posteriors": matrix_to_list_array(
                        classifier.posteriors(batch["text"])
                    ),
                    "draw": batch["draw"],
                }
            )

    return map_batches(
        select_id_and_text(docs).withColumn("draw", _deterministic_uniform(seed)),
        classify,
        _MEMBERSHIP_SCHEMA,
    )


def _compute_target_totals(
    natural: np.ndarray, weights: Sequence[float | None]
) -> np.ndarray:
    weights = np.array(weights, float)
    has_weight = ~np.isnan(weights)
    shares = weights / (weights[has_weight].sum() or 1.0)
    return np.where(has_weight, shares * natural[has_weight].sum(), natural)


def _momentum(iteration: int) -> float:
    return max(iteration - 1, 0) / (iteration + 2)


def _replay_solver_steps(
    steps: Sequence[np.ndarray], posteriors: np.ndarray, max_rate: float
) -> np.ndarray:
    """Compute per-document sampling rates by applying the solver's `steps`, starting from 1."""
    rates = previous = np.ones(len(posteriors))
    for iteration, step in enumerate(steps):
        lookahead = rates + _momentum(iteration) * (rates - previous)
        previous = rates
        rates = np.clip(lookahead + posteriors @ step, 0.0, max_rate)
    return rates


def _deterministic_uniform(seed: int) -> Column:
    """Hash the seed, id and text to a value in [0, 1), so task retries produce the same sample."""
    row_hash = xxhash64(lit(seed), col("doc_id").cast("long"), sanitize_text("text"))
    return shiftrightunsigned(row_hash, 11) / float(1 << 53)


def _copy_count(rate: Column, draw: Column) -> Column:
    return floor(rate + draw).cast("int")
