"""Quality classifier using kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model is
linear and its normal equations are a sum over partitions. Training uses every labelled row, and the
size of the results returned by executors depends only on the number of features.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from pitchframe.llm.tasks import (
    list_array_to_matrix,
    map_batches,
    matrix_to_list_array,
    sum_over_batches,
    make_text_udf,
)
from pitchframe.operators.scans import can_filter_at_scan, filter_at_scan
from pitchframe.runtime import materialize_and_release, materialize, release

# Byte classes whose proportions are used as features. All remaining bytes count as symbols.
_BYTE_CLASSES = {
    "lower": bytes(range(ord("a"), ord("z") + 1)),
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": b" \t\r\n",
    "stop": b".,;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MASK = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)]
)
_BYTE_CLASS_ONE_HOT = np.column_stack(
    [_BYTE_CLASS_MASK, ~_BYTE_CLASS_MASK.any(axis=1)]
).astype(float)

STATISTICS = (
    *("words", "word_length", "line_length"),
    *(
        "repeated_words",
        "commonest_word",
        "stutter",
        "short_words",
        "repeated_lines",
        "open_lines",
    ),
    *_BYTE_CLASSES,
    "symbol",
)

# Histogram bin edges for calibration. The range covers ridge scores, which lie near 0 and 1.
_SCORE_BINS = np.linspace(-0.5, 1.5, 401)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map that approximates a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) / self.spread @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])

    @property
    def size(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1] + 1


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, with an isotonic curve mapping scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of `statistics`."""
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.chances
        )


def score_quality(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Return doc_id and `score`, the probability of quality 1, per row of `docs` (doc_id, text).

    The model is fitted on all documents labelled in `labels` (doc_id, quality), with `fit_kwargs`
    passed to `fit_quality_model`. A score depends only on the row's text. Texts are read once,
    without truncation.

    Null texts are scored as empty. Null labels and null ids are excluded from training, and
    multiple labels for one id are averaged. Duplicate rows are each counted and scored. With no
    labels, every score is 0.5. Other columns are ignored, and empty input returns an empty result.
    """
    stats_df = materialize(_described(docs))
    model = _fit_to_labels(stats_df, labels, **fit_kwargs)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            scores = model.score(list_array_to_matrix(batch["statistics"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return map_batches(stats_df, score_batches, "doc_id long, score double")


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, **fit_kwargs
) -> DataFrame:
    """Filter `docs` to the rows whose `score_quality` score is at least `threshold`.

    To avoid shuffling the texts, they are read a second time instead of joined to their scores.

    Texts are never truncated, and null texts are scored as empty. Duplicate rows are kept or
    dropped together, and rows with null ids are scored normally. With no labels, every score is
    0.5. All columns are preserved regardless of name, and empty input returns an empty result.
    """
    model = _fit_to_labels(
        _described(_prefilter_labelled_docs(docs, labels)), labels, **fit_kwargs
    )
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model.score(compute_text_statistics(texts))),
        "double",
    )
    return docs.where(score_udf("text") >= threshold)


def fit_quality_model(
    examples: DataFrame,
    *,
    frequencies: int = 128,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model in three passes over the materialized `examples` (statistics, label).

    The kernel's width is `bandwidth` times the typical distance of standardised statistics from
    their mean. To avoid label leakage, the calibration is fitted on leave-one-out scores, which
    ridge regression gives in closed form.
    """
    n_stats = len(STATISTICS)

    def sum_over_examples(
        partial_fn: Callable[..., np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            chunks = _split_batches([batch])
            return sum(
                partial_fn(list_array_to_matrix(c["statistics"]), c["label"].to_numpy())
                for c in chunks
            )

        return sum_over_batches(examples, sum_batch, shape)

    count, total, sum_squares = sum_over_examples(
        lambda rows, _: np.array([(rows**power).sum(axis=0) for power in range(3)]),
        (3, n_stats),
    )
    mean = total / count.clip(1)
    std = np.sqrt((sum_squares / count.clip(1) - mean**2).clip(0)).clip(0.05)
    projection = np.random.default_rng(seed).standard_normal((n_stats, frequencies))
    features = FourierFeatures(mean, std, projection / (bandwidth * math.sqrt(n_stats)))

    def build_normal_equations(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        design_matrix = features(rows)
        return design_matrix.T @ np.column_stack([design_matrix, labels])

    equations = sum_over_examples(
        build_normal_equations, (features.size, features.size + 1)
    )
    # Avoid `inv`: OpenBLAS's threaded LU can hang once the process has forked, e.g. to start Spark.
    inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(features.size), hermitian=True
    )
    weights = inverse @ equations[:, -1]

    def build_score_histogram(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        design_matrix = features(rows)
        leverage = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
        loo_scores = (design_matrix @ weights - leverage * labels) / (1 - leverage)
        bins = np.searchsorted(_SCORE_BINS, loo_scores)
        summands = np.ones(len(bins)), loo_scores, labels
        return np.array(
            [np.bincount(bins, values, len(_SCORE_BINS) + 1) for values in summands]
        )

    knots, probabilities = fit_isotonic_curve(
        *sum_over_examples(build_score_histogram, (3, len(_SCORE_BINS) + 1))
    )
    return QualityModel(features, weights, knots, probabilities)


def fit_isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on ascending bins and return each pool's mean score and label."""
    pools = []
    for pool in np.column_stack([counts, score_sums, label_sums])[counts > 0]:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools or [(1.0, 0.0, 0.5)]).T
    return score_sums / counts, (label_sums / counts).clip(0, 1)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute `STATISTICS` per text, applying log1p to the three lengths and sqrt to the ratios."""
    rows = [
        _compute_raw_statistics(content)
        for content in texts.cast(pa.large_binary()).to_pylist()
    ]
    raw = np.array(rows).reshape(len(texts), len(STATISTICS))
    return np.hstack([np.log1p(raw[:, :3]), np.sqrt(raw[:, 3:])])


def _compute_raw_statistics(content: bytes) -> list[float]:
    words = content.split()
    lines = [line for line in map(bytes.strip, content.splitlines()) if line]
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    class_counts = (
        np.bincount(np.frombuffer(content, np.uint8), minlength=256)
        @ _BYTE_CLASS_ONE_HOT
    )
    return [
        len(words),
        lengths.sum() / n_words,
        len(words) / n_lines,
        (len(words) - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        np.count_nonzero(lengths <= 3) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
        *class_counts / max(len(content), 1),
    ]


def _prefilter_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop unlabelled rows from `docs` if the filter can be pushed down to the scan."""
    if not can_filter_at_scan(docs):
        return docs
    labelled_ids = labels.select("doc_id").distinct()
    return filter_at_scan(docs, lambda df: df.join(labelled_ids, "doc_id", "left_semi"))


def _described(docs: DataFrame) -> DataFrame:
    stats_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: matrix_to_list_array(compute_text_statistics(texts)),
        "array<double>",
    )
    return docs.select(
        col("doc_id").cast("long"), stats_udf("text").alias("statistics")
    )


def _fit_to_labels(
    stats_df: DataFrame, labels: DataFrame, **fit_kwargs
) -> QualityModel:
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("double")
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    examples = materialize_and_release(
        lambda: stats_df.join(materialize(mean_labels), "doc_id").drop("doc_id")
    )
    model = fit_quality_model(examples, **fit_kwargs)
    release(examples)
    return model


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = 2048
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit each Fourier feature matrix to a few megabytes."""
    for batch in batches:
        for offset in range(0, len(batch), max_rows):
            yield batch[offset : offset + max_rows]
