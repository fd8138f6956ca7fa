"""Tests for the quality classifier's linear algebra, calibration and held-out accuracy."""

from __future__ import annotations

import re
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from pitchframe.llm import drop_low_quality, queries, score_quality
from pitchframe.llm.quality import (
    STATISTICS,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, junk, prose, table

CORPUS = [
    (seed, (junk if seed % 3 == 0 else prose)(seed, 30 + seed % 90))
    for seed in range(360)
]


def make_labels(spark, label_rows):
    return table(spark, label_rows, doc_id=pa.int64(), quality=pa.int32())


def plain_statistics(text: str | None) -> list[float]:
    content = (text or "").encode()
    words = content.split()
    lines = [line.strip() for line in content.splitlines() if line.strip()]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_stats = [
        len(words) - len(set(words)),
        max(map(words.count, words), default=1) - 1,
        sum(first == second for first, second in pairwise(words)),
        sum(len(word) <= 3 for word in words),
    ]
    line_stats = [
        len(lines) - len(set(lines)),
        sum(line[-1] not in b'.?!"' for line in lines),
    ]
    byte_classes = (
        b"a-z",
        b"A-Z",
        b"0-9",
        b" \t\r\n",
        b".,;:",
        b"!?",
        b"\"'()-",
        b"\x80-\xff",
    )
    byte_stats = [
        len(re.findall(b"[%s]" % byte_class, content)) for byte_class in byte_classes
    ]
    byte_stats.append(len(content) - sum(byte_stats))
    stat_groups = (
        (word_stats, n_words),
        (line_stats, n_lines),
        (byte_stats, max(len(content), 1)),
    )
    sizes = len(words), sum(map(len, words)) / n_words, len(words) / n_lines
    return [
        *np.log1p(sizes),
        *((n / total) ** 0.5 for counts, total in stat_groups for n in counts),
    ]


def reference_scores(texts, labels: np.ndarray) -> np.ndarray:
    """Score all texts, training on the first `len(labels)` and calibrating on leave-one-out refits."""
    statistics = np.array(list(map(plain_statistics, texts)))
    train_stats = statistics[: len(labels)]
    frequencies = np.random.default_rng(0).standard_normal((18, 16)) / 18**0.5
    angles = (
        (statistics - train_stats.mean(axis=0))
        / train_stats.std(axis=0).clip(0.05)
        @ frequencies
    )
    features = np.column_stack(
        [np.cos(angles) / 4, np.sin(angles) / 4, np.ones(len(texts))]
    )

    def fit_ridge(indices: np.ndarray) -> np.ndarray:
        augmented = np.vstack([features[indices], 0.1**0.5 * np.eye(33)])
        return np.linalg.lstsq(augmented, np.append(labels[indices], np.zeros(33)))[0]

    train_indices = np.arange(len(labels))
    loo_scores = np.array(
        [features[i] @ fit_ridge(np.delete(train_indices, i)) for i in train_indices]
    )
    bins = np.ceil(loo_scores * 200)
    pools = [train_indices[bins == bin_id] for bin_id in np.unique(bins)]
    while len(
        violators := np.flatnonzero(
            np.diff([labels[pool].mean() for pool in pools]) < 0
        )
    ):
        pools[violators[0]] = np.append(
            pools[violators[0]], pools.pop(violators[0] + 1)
        )
    knots, probs = (
        [values[pool].mean() for pool in pools] for values in (loo_scores, labels)
    )
    return np.interp(features @ fit_ridge(train_indices), knots, probs)


def test_scores_match_reference_implementation(spark):
    texts = [*(text for _, text in CORPUS), *EDGE_CASE_TEXTS]
    labels = [int((seed % 3 > 0) != (seed % 11 == 0)) for seed in range(240)]
    tables = make_documents(spark, enumerate(texts)), make_labels(
        spark, enumerate(labels)
    )
    expected = list(enumerate(reference_scores(texts, np.array(labels)).tolist()))
    assert_same_rows(
        rows(score_quality(*tables, frequencies=16)), expected, tolerance=1e-6
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    feature_map = FourierFeatures(np.zeros(3), np.ones(3), rng.normal(size=(3, 8_000)))
    features = feature_map(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert abs(features @ features.T - kernel).max() < 0.05


def test_aggregated_normal_equations_give_ridge_solution(spark):
    points = np.random.default_rng(1).normal(size=(300, len(STATISTICS)))
    labels = (points[:, 0] > 0).astype(float)
    schema = {"statistics": pa.list_(pa.float64()), "label": pa.float64()}
    model = fit_quality_model(
        table(spark, zip(points, labels), **schema), frequencies=16, ridge=0.5
    )
    features = model.features(points)
    assert features.T @ (labels - features @ model.weights) == pytest.approx(
        0.5 * model.weights
    )
    assert (np.diff(model.knots) > 0).all() and (np.diff(model.chances) >= 0).all()


def test_isotonic_calibration_pools_violators():
    counts = np.array([2, 0, 1, 3, 4])
    means = np.array([0.0, 0.0, 1.0, 1 / 3, 0.75])
    knots, probs = fit_isotonic_curve(counts, counts * np.arange(5), counts * means)
    assert knots.tolist() == [0, 2.75, 4] and probs.tolist() == [0, 0.5, 0.75]


def test_drops_unlabelled_junk_and_scores_edge_cases(spark):
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 200_000)], 1000),
        (None, CORPUS[301][1]),
        CORPUS[301],
    ]
    docs = make_documents(spark, CORPUS + edge_cases)
    labels = [(seed, int(seed % 3 > 0)) for seed in range(240)]
    labels = make_labels(spark, [*labels, (1, 1), (2, None), (None, 0), (9_999, 0)])
    scored = rows(score_quality(docs, labels))
    assert len(scored) == len(CORPUS + edge_cases) and all(
        0 <= score <= 1 for _, score in scored
    )
    scores = dict(scored)
    assert all((scores[seed] >= 0.3) == (seed % 3 > 0) for seed in range(240, 360))
    assert scores[1000] == scores[1001] and scores[None] == pytest.approx(scores[301])
    filtered_df = drop_low_quality(docs, labels)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        rows(filtered_df, "doc_id"), [(id_,) for id_, score in scored if score >= 0.3]
    )


def test_quality_filter_matches_score_threshold_on_parquet_input(cramped, tmp_path):
    make_documents(cramped, CORPUS).write.parquet(f"{tmp_path}/docs")
    docs = cramped.read.parquet(f"{tmp_path}/docs")
    labels = make_labels(cramped, [(seed, int(seed % 3 > 0)) for seed in range(240)])
    expected_df = score_quality(docs, labels).where("score >= 0.3")
    assert_same_rows(
        rows(drop_low_quality(docs, labels), "doc_id"), rows(expected_df, "doc_id")
    )


def test_handles_empty_inputs(spark):
    assert score_quality(
        make_documents(spark, []), make_labels(spark, [(1, 1)])
    ).isEmpty()
    untrained_scores = score_quality(
        make_documents(spark, CORPUS[:2]), make_labels(spark, [])
    )
    assert rows(untrained_scores, "score") == [(0.5,)] * 2


def test_quality_job_is_accurate_on_held_out_labels(spark, large_tables):
    labels = queries.read_input_table(spark, large_tables, "labels")
    scored_df = queries.compute_quality_scores(spark, large_tables).join(
        labels, "doc_id"
    )
    eval_rows = rows(scored_df, "doc_id", "held_out", "predicted", "quality")
    assert all(
        held_out == (zlib.crc32(str(id_).encode()) % 5 == 0)
        for id_, held_out, _, _ in eval_rows
    )
    y_pred, y_true = np.array([row[2:] for row in eval_rows if row[1]]).T
    assert y_pred[y_true == 1].mean() > 0.98 and (y_pred == y_true).mean() > 0.95


def test_held_out_labels_do_not_affect_scores(spark, small_tables, tmp_path):
    labels = queries.read_input_table(spark, small_tables, "labels")
    flipped = when(queries.is_held_out(col("doc_id")), 1 - col("quality"))
    labels = labels.withColumn("quality", flipped.otherwise(col("quality")))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_input_table(spark, small_tables, "documents")
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    expected, actual = (
        rows(queries.compute_quality_scores(spark, path))
        for path in (small_tables, tmp_path)
    )
    assert_same_rows(actual, expected, tolerance=1e-6)
