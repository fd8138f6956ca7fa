"""Tests for domain posteriors and the sampling rates that rebalance a corpus to target weights."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from pitchframe.llm import fit_domain_classifier, fit_mixture, queries
from pitchframe.llm.domains import sample_labelled_examples
from tests.compare import records, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, make_documents, prose, table

WEIGHTS = {"en": 0.3, "de": 0.4, "fr": 0.3}
LANGUAGES = ["en"] * 120 + ["de"] * 50 + ["fr"] * 40 + ["es"] * 20
TEXTS = [prose(seed, 20 + seed % 50, lang) for seed, lang in enumerate(LANGUAGES)]
MIXED_LANGUAGE_TEXTS = [
    f"{prose(seed, 20 + seed, 'en')} {prose(seed, 25, 'de')}" for seed in range(30)
]


def make_examples(spark, labelled):
    return table(spark, labelled, text=pa.string(), domain=pa.string())


@pytest.fixture(scope="module")
def classifier(spark):
    labelled = [
        (prose(1000 + seed, 60, lang), lang) for seed in range(12) for lang in SYLLABLES
    ]
    edge_cases = [(None, "en"), ("", "de"), ("no domain", None)]
    return fit_domain_classifier(
        make_examples(spark, labelled + edge_cases), [*WEIGHTS, "unseen"]
    )


def totals(mixture) -> np.ndarray:
    """Recompute the expected token count per domain from the rows of `mixture.rates()`."""
    return sum(
        row["rate"]
        * row["n_tokens"]
        * np.array([prob for _, prob in row["posteriors"]])
        for row in records(mixture.rates())
    )


def reference_posteriors(labelled, texts) -> np.ndarray:
    """Compute byte-bigram naive Bayes language posteriors, capping each text's weight at 12 bigrams."""
    bigram_counts = {lang: Counter() for lang in SYLLABLES}
    doc_counts = Counter(lang for _, lang in labelled)
    for text, lang in labelled:
        bigram_counts[lang].update(pairwise(text.encode()))
    pooled_counts = sum(bigram_counts.values(), Counter())
    bigram_totals = {lang: counts.total() for lang, counts in bigram_counts.items()}

    def log_likelihood(bigram, lang: str) -> float:
        background_prob = (pooled_counts[bigram] + 0.01) / (
            sum(bigram_totals.values()) + 0.01 * 256**2
        )
        return math.log(
            0.98 * bigram_counts[lang][bigram] / bigram_totals[lang]
            + 0.02 * background_prob
        )

    def unnormalized_posterior(text: str, lang: str) -> float:
        log_probs = [log_likelihood(bigram, lang) for bigram in pairwise(text.encode())]
        return (doc_counts[lang] + 1) * math.exp(
            sum(log_probs) * 12 / max(len(log_probs), 12)
        )

    scores = np.array(
        [
            [unnormalized_posterior(text or "", lang) for lang in SYLLABLES]
            for text in texts
        ]
    )
    return scores / scores.sum(axis=1, keepdims=True)


def reference_rates(
    posteriors: np.ndarray, token_counts: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the non-negative rates closest to 1, weighted by token count, that meet the target."""
    unclipped = np.ones(len(token_counts), bool)
    for _ in range(50):
        contributions = (posteriors * (token_counts * unclipped)[:, None]).T
        multipliers = np.linalg.lstsq(
            contributions @ posteriors, target - contributions.sum(axis=1)
        )[0]
        unclipped = posteriors @ multipliers > -1
    return (1 + posteriors @ multipliers).clip(0)


def test_rates_match_reference_classifier_and_dense_solver(spark):
    labelled = [
        (prose(1000 + seed, 60, lang), lang) for seed, lang in enumerate(LANGUAGES[::5])
    ]
    texts = [*TEXTS, *MIXED_LANGUAGE_TEXTS, *EDGE_CASE_TEXTS]
    model = fit_domain_classifier(make_examples(spark, labelled), list(WEIGHTS))
    mixture = fit_mixture(
        make_documents(spark, enumerate(texts)), model, WEIGHTS, tolerance=1e-7
    )
    _, actual_posteriors, rates = zip(
        *sorted(rows(mixture.rates(), "doc_id", "posteriors", "rate"))
    )

    expected_posteriors = reference_posteriors(labelled, texts)
    token_counts = np.array([len((text or "").encode().split()) for text in texts])
    *listed_totals, unlisted_total = token_counts @ expected_posteriors
    target = np.array(
        [*(sum(listed_totals) * weight for weight in WEIGHTS.values()), unlisted_total]
    )
    assert np.allclose(
        [list(dict(row).values()) for row in actual_posteriors], expected_posteriors
    )
    assert rates == pytest.approx(
        reference_rates(expected_posteriors, token_counts, target), abs=1e-5
    )


def test_classifies_unseen_texts_and_gives_mixed_texts_soft_posteriors(classifier):
    assert classifier.domains == ("en", "de", "fr", None)
    predicted = classifier.posteriors(pa.array(TEXTS)).argmax(axis=1)
    assert [classifier.domains[i] or "es" for i in predicted] == LANGUAGES
    english_probs = classifier.posteriors(pa.array(MIXED_LANGUAGE_TEXTS))[:, 0]
    assert ((english_probs > 0.1) & (english_probs < 0.9)).sum() >= 5


def test_expected_token_totals_meet_targets(spark, classifier):
    docs = make_documents(spark, enumerate(TEXTS + MIXED_LANGUAGE_TEXTS))
    mixture = fit_mixture(docs, classifier, WEIGHTS, size=0.8)
    domain_totals = totals(mixture)
    n_tokens = sum(len(text.split()) for text in TEXTS + MIXED_LANGUAGE_TEXTS)
    assert domain_totals == pytest.approx(mixture.expected)
    assert domain_totals.sum() == pytest.approx(0.8 * n_tokens, rel=1e-3)
    assert domain_totals[:3] / domain_totals[:3].sum() == pytest.approx(
        list(WEIGHTS.values()), abs=1e-3
    )
    assert domain_totals[3] == pytest.approx(0.8 * mixture.natural[3], rel=1e-2)


def test_rare_domain_is_upsampled_to_target_weight(spark, classifier):
    mixture = fit_mixture(
        make_documents(spark, enumerate(TEXTS[:173])), classifier, WEIGHTS
    )
    assert mixture.natural[2] < 0.03 * mixture.natural.sum()
    domain_totals = totals(mixture)[:3]
    assert domain_totals / domain_totals.sum() == pytest.approx(
        list(WEIGHTS.values()), abs=1e-3
    )


def test_rates_stay_in_bounds_when_targets_are_infeasible(spark, classifier):
    docs = make_documents(spark, enumerate(TEXTS))
    weights = {"en": 0, "de": 0, "fr": 1}
    with pytest.warns(UserWarning, match="misses a domain's target"):
        mixture = fit_mixture(docs, classifier, weights, max_rate=2.0)
    rates = [rate for _, rate in sorted(rows(mixture.rates(), "doc_id", "rate"))]
    expected = [{"fr": 2.0, "es": 1.0}.get(lang, 0.0) for lang in LANGUAGES]
    assert (
        0 <= min(rates)
        and max(rates) <= 2
        and rates == pytest.approx(expected, abs=0.01)
    )
    assert mixture.expected[2] < mixture.target[2]


def test_edge_cases_get_rates_and_resampling_matches_copy_counts(spark, classifier):
    texts = [*TEXTS, *EDGE_CASE_TEXTS, prose(7, 300_000)]
    corpus = [*enumerate(texts), (None, TEXTS[130]), (130, TEXTS[130])]
    docs = make_documents(spark, corpus)
    mixture = fit_mixture(docs, classifier, WEIGHTS)
    rate_rows = rows(mixture.rates(), "doc_id", "n_tokens", "copies")
    token_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in corpus
    ]
    assert Counter(row[:2] for row in rate_rows) == Counter(token_counts)
    resampled_df = mixture.resample(docs.repartition(5))
    assert resampled_df.columns == docs.columns
    copy_counts = Counter(
        doc_id for doc_id, _, copies in rate_rows for _ in range(copies)
    )
    assert (
        Counter(doc_id for (doc_id,) in rows(resampled_df.select("doc_id")))
        == copy_counts
    )
    assert max(copy_counts.values()) > 1 and len(copy_counts) < len(texts)


def test_handles_empty_inputs(spark, classifier):
    assert fit_mixture(make_documents(spark, []), classifier, WEIGHTS).rates().isEmpty()
    untrained = fit_domain_classifier(make_examples(spark, []), list(WEIGHTS))
    rates_df = fit_mixture(
        make_documents(spark, enumerate(TEXTS[:5])), untrained, WEIGHTS
    ).rates()
    assert rows(rates_df, "rate", "copies") == [(1.0, 1)] * 5


def test_examples_are_bounded_sample_of_labelled_documents(spark):
    docs = make_documents(spark, enumerate(TEXTS[:40]))
    labels = table(spark, [(doc_id // 2,) for doc_id in range(40)], doc_id=pa.int64())
    sampled = rows(
        sample_labelled_examples(docs, labels, "doc_id", max_examples=7), "domain"
    )
    assert len(sampled) == 7 and max(sampled) < (20,)


def test_mixing_job_meets_target_weights_by_true_language(spark, small_tables):
    docs = queries.read_input_table(spark, small_tables, "documents")
    rates_df = queries.compute_mixing_rates(spark, small_tables).join(docs, "doc_id")
    token_counts = dict(
        rows(
            rates_df.selectExpr("lang", "rate * n_tokens AS n").groupBy("lang").sum("n")
        )
    )
    shares = {
        lang: count / sum(token_counts.values()) for lang, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.02)
