"""A naive Bayes classifier that assigns each text a probability distribution over domains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, broadcast, col, lit, pmod, xxhash64

from pitchframe.llm.tasks import (
    sum_over_batches,
    rebatch_by_text_size,
    get_text_buffers,
    sanitize_text,
)

_BYTE_PAIRS = 1 << 16


@dataclass(frozen=True)
class NaiveBayesDomainClassifier:
    """Multinomial naive Bayes over byte bigrams.

    Bigrams within a text are highly correlated, so a text's weight is capped at `evidence` bigrams.
    This prevents overconfident posteriors for mixed or unusual texts, regardless of their length.
    """

    domains: tuple[str | None, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    evidence: float

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return posteriors of shape (texts, domains). Texts under two bytes get the priors."""
        bigrams, text_idx = _extract_byte_bigrams(texts)
        tempering = self.evidence / np.bincount(text_idx, minlength=len(texts)).clip(
            self.evidence
        )
        scores = [
            np.bincount(text_idx, log_probs[bigrams], len(texts))
            for log_probs in self.log_likelihoods
        ]
        logits = np.column_stack(scores) * tempering[:, None] + self.log_priors
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, domain_col: str, max_examples: int = 50_000
) -> DataFrame:
    """Return (text, domain) for the documents listed in `labels`, using `domain_col` as the class.

    At most `max_examples` ids are sampled by hash. This bounds the size of the broadcast, which
    avoids shuffling the texts.
    """
    ids = labels.select("doc_id").distinct().orderBy(xxhash64("doc_id"), "doc_id")
    examples = docs.select("doc_id", "text", col(domain_col).alias("domain"))
    return examples.join(
        broadcast(ids.limit(max_examples)), "doc_id", "left_semi"
    ).drop("doc_id")


def fit_domain_classifier(
    examples: DataFrame, domains: Sequence[str], evidence: float = 12.0
) -> NaiveBayesDomainClassifier:
    """Fit a classifier for `domains` on all rows of `examples` (text, domain).

    Examples from any other domain form an extra class, None. Rows with a null domain are ignored,
    and domains without examples are dropped. If there are no examples, None is the only class.
    """
    classes = (*domains, None)
    position = array_position(lit(list(domains)).cast("array<string>"), col("domain"))
    encoded = examples.select("text", col("domain").cast("string")).where(
        "domain IS NOT NULL"
    )
    encoded = encoded.select(
        sanitize_text("text").alias("text"),
        pmod(position - 1, lit(len(classes))).alias("number"),
    )

    def count_by_class(batch: pa.RecordBatch) -> np.ndarray:
        width = _BYTE_PAIRS + 1
        counts = np.zeros(len(classes) * width)
        for sub_batch in rebatch_by_text_size([batch], 1 << 20):
            bigrams, text_idx = _extract_byte_bigrams(sub_batch["text"])
            class_offsets = sub_batch["number"].to_numpy() * width
            counts += np.bincount(
                class_offsets[text_idx] + bigrams, minlength=len(counts)
            )
            counts += np.bincount(class_offsets + _BYTE_PAIRS, minlength=len(counts))
        return counts.reshape(len(classes), width)

    counts = sum_over_batches(encoded, count_by_class, (len(classes), _BYTE_PAIRS + 1))
    class_indices = (
        np.flatnonzero(counts[:, -1]) if counts.any() else [len(classes) - 1]
    )
    text_counts = counts[class_indices, -1] + 1
    bigram_counts = counts[class_indices, :-1]
    # Smooth towards the pooled frequencies so that unseen bigrams do not favour any class.
    pooled_freqs = (bigram_counts.sum(axis=0) + 0.01) / (
        bigram_counts.sum() + 0.01 * _BYTE_PAIRS
    )
    class_freqs = bigram_counts / bigram_counts.sum(axis=1, keepdims=True).clip(1)
    return NaiveBayesDomainClassifier(
        domains=tuple(classes[idx] for idx in class_indices),
        log_priors=np.log(text_counts / text_counts.sum()),
        log_likelihoods=np.log(0.98 * class_freqs + 0.02 * pooled_freqs),
        evidence=evidence,
    )


def _extract_byte_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams within each text as integers, and the row index of each bigram."""
    data, offsets = get_text_buffers(texts)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    same_text = text_idx[:-1] == text_idx[1:]
    return (data[:-1].astype(np.intp) << 8 | data[1:])[same_text], text_idx[1:][
        same_text
    ]
