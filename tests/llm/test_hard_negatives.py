"""Test hard-negative mining against brute-force pairwise scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchframe.llm import hard_negatives, mine_hard_negatives, vector_tiles
from pitchframe.llm.hard_negatives import ColumnBlock
from pitchframe.llm.vector_tiles import search_tiles
from pitchframe.runtime import materialize
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    INVALID_VECTORS,
    LARGE_MAGNITUDE_VECTORS,
    as_long,
    make_embeddings,
    is_finite,
    round_to_float32,
)
from tests.work import measured


def reference_triplets(data, is_anchor):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in data
        if is_finite(vector) and None not in (vec_id, label)
    ]
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if is_anchor(row[0])
    ):
        scored = [
            (sum(map(math.prod, zip(anchor, v))), id_, label)
            for id_, v, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ]
        for positive_score, positive_id, _ in positives[:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 50 * positive_score <= 100 * row[0] <= 95 * positive_score
            ]
            for rank, (score, negative_id, _) in enumerate(negatives[:3], 1):
                yield anchor_id, positive_id, rank, negative_id, as_long(
                    positive_score
                ), as_long(score)


def make_block(values: np.ndarray) -> ColumnBlock:
    labels = pa.array(["a"] * len(values))
    return ColumnBlock(np.arange(len(values)), labels, values.T.astype(float))


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 120),
    st.integers(0, 30),
    st.sampled_from([1, 300, 2**40]),
)
def test_block_returns_exact_top_k_per_score_window(
    seed, num_rows, num_dims, max_value
):
    rng = np.random.default_rng(seed)
    *values, weights = rng.integers(
        -max_value, max_value + 1, (num_rows + 1, num_dims)
    ).tolist()
    scores = [math.sumprod(row, weights) for row in values]
    bounds = [
        scores[i] + int(rng.integers(-1, 2)) for i in rng.integers(0, num_rows, 6)
    ]
    windows = [(-math.inf, math.inf), *zip(bounds[::2], bounds[1::2])]
    candidates = rng.random(num_rows) < 0.8
    block = make_block(np.array(values))
    actual = block.best_in_windows(np.array(weights, float), candidates, windows, 3)
    for (low, high), top_k in zip(windows, actual, strict=True):
        in_window = [
            (i, s) for i, s in enumerate(scores) if candidates[i] and low <= s <= high
        ]
        assert top_k == sorted(in_window, key=lambda row: -row[1])[:3]


def test_scans_dimensions_by_descending_weight_magnitude_and_prunes_most_reads(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    block = make_block(rng.integers(-50, 51, (4000, 64)))
    weights = rng.permutation(np.concatenate([np.arange(100, 108), np.ones(56)]))
    weights *= rng.choice([-1, 1], 64)
    reads, original_read = [], block.read
    monkeypatch.setattr(
        block, "read", lambda *args: reads.append(args) or original_read(*args)
    )
    block.best_in_windows(weights, np.ones(4000, bool), [(10_000, 19_000)], 3)
    magnitudes = np.abs(
        weights[np.concatenate([dimensions for dimensions, _ in reads])]
    ).tolist()
    assert magnitudes == sorted(magnitudes, reverse=True)
    assert (
        sum(len(dimensions) * len(active_rows) for dimensions, active_rows in reads)
        < 4000 * 64 / 4
    )


@pytest.mark.parametrize("share", [0.0, 0.05, 0.3, 1.0])
def test_top_k_ignores_rows_excluded_by_dense_or_sparse_bitmap(share):
    rng = np.random.default_rng(3)
    values = rng.integers(-50, 51, (2000, 40))
    weights = rng.integers(-9, 10, 40) ** 3
    scores = values @ weights
    candidates = np.argsort(np.argsort(scores)) < share * len(scores)
    windows = [
        (-math.inf, math.inf),
        (-90_000, -60_000),
        (-80_000, -70_000),
        (-20_000, 10_000),
    ]
    for query_windows in (windows[:1], windows[1:]):
        actual = make_block(values).best_in_windows(
            weights.astype(float), candidates, query_windows, 3
        )
        for (low, high), top_k in zip(query_windows, actual, strict=True):
            in_window = np.flatnonzero(candidates & (low <= scores) & (scores <= high))
            assert (
                top_k
                == sorted(zip(in_window, scores[in_window]), key=lambda row: -row[1])[
                    :3
                ]
            )


@pytest.mark.parametrize(
    "sizes", [{}, {"block_rows": 70, "anchor_rows": 20}], ids=["whole", "cut"]
)
def test_triplets_match_reference_on_edge_cases(spark, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives, "_WAVE_GROWTH", 3)
    rng = np.random.default_rng(1)
    samples = round_to_float32(rng.normal(0, 0.2, (240, 20)))
    vectors = [
        *samples,
        *[samples[0]] * 40,
        *INVALID_VECTORS,
        [],
        [],
        [0.0] * 20,
        [2.5],
        *LARGE_MAGNITUDE_VECTORS,
        *LARGE_MAGNITUDE_VECTORS[::-1],
    ]
    data = [(vec_id, vector, vec_id % 3) for vec_id, vector in enumerate(vectors)]
    data += [
        data[10],
        (None, samples[1], 0),
        (500, samples[2], None),
        (505, samples[3], 99),
    ]
    df = make_embeddings(spark, data)
    anchors = df.where("vec_id % 5 = 0 OR vec_id > 280 OR vec_id IS NULL")
    expected = list(
        reference_triplets(data, lambda vec_id: vec_id % 5 == 0 or vec_id > 280)
    )
    assert any(row[-1] is None for row in expected)
    assert_same_rows(rows(mine_hard_negatives(df, anchors, **sizes)), expected)


def test_later_search_waves_return_fewer_hits_per_block_despite_duplicates(
    spark, monkeypatch
):
    vectors = round_to_float32(np.random.default_rng(2).normal(0, 0.2, (2700, 12)))
    data = [
        (vec_id, vectors[vec_id if vec_id % 3 else 0], vec_id % 2)
        for vec_id in range(2700)
    ]
    df = make_embeddings(spark, data)
    hits_per_block = []

    def search_tiles_spy(blocks, *args):
        hits = materialize(search_tiles(blocks, *args))
        hits_per_block.append(hits.count() / blocks.count())
        return hits

    monkeypatch.setattr(hard_negatives, "search_tiles", search_tiles_spy)
    monkeypatch.setattr(hard_negatives, "_WAVE_GROWTH", 3)
    actual = mine_hard_negatives(df, df.where("vec_id % 50 = 0"), block_rows=100)
    assert_same_rows(
        rows(actual), list(reference_triplets(data, lambda vec_id: vec_id % 50 == 0))
    )
    for first, second, third in (hits_per_block[:3], hits_per_block[3:]):
        assert third < second < first / 2


def test_larger_tiles_reduce_shuffle_without_changing_triplets(spark, monkeypatch):
    vectors = round_to_float32(np.random.default_rng(4).normal(0, 0.2, (1200, 64)))
    data = [(vec_id, vector, vec_id // 2) for vec_id, vector in enumerate(vectors)]
    df = make_embeddings(spark, data)
    expected = list(reference_triplets(data, lambda id_: id_ % 30 == 0))
    monkeypatch.setattr(vector_tiles, "core_count", lambda _: 1)

    def measure_shuffle_bytes(tile_bytes: int) -> int:
        monkeypatch.setattr(vector_tiles, "_TILE_BYTES", tile_bytes)
        anchors = df.where("vec_id % 30 = 0")
        actual = mine_hard_negatives(df, anchors, block_rows=180, anchor_rows=1)
        with measured(spark) as metrics:
            assert_same_rows(rows(actual), expected)
        return metrics.bytes_shuffled

    assert expected and 4 * measure_shuffle_bytes(1 << 20) < measure_shuffle_bytes(1)


def test_score_window_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    negatives = [
        (10 + i, [float(score)], 1) for i, score in enumerate([96, 95, 50, 49, -60])
    ]
    df = make_embeddings(
        spark, [(0, [1.0], 0), (1, [100.0], 0), (2, [-100.0], 0), *negatives]
    )
    actual = mine_hard_negatives(df, df.where("vec_id = 0"), scale=1)
    assert sorted(rows(actual)) == [(0, 1, 1, 11, 100, 95), (0, 1, 2, 12, 100, 50)]


def test_empty_tables(spark):
    df = make_embeddings(spark, [(1, [1.0], 0)])
    empty_df = make_embeddings(spark, [])
    assert (
        mine_hard_negatives(empty_df, df).isEmpty()
        and mine_hard_negatives(df, empty_df).isEmpty()
    )
