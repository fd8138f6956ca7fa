"""Tests for bit-sliced top-k search and the subspace join against brute force."""

from __future__ import annotations

import math
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchframe.llm import near_duplicate_vectors, queries, top_inner_products
from pitchframe.llm.bit_sliced import BitSlicedBlock
from pitchframe.llm.range_join import (
    find_pairs_within_distance,
    find_candidate_leaf_pairs,
    compute_region_boundaries,
    assign_regions,
)
from pitchframe.llm.vector_tiles import score_key, score_of_key
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    INVALID_VECTORS,
    LARGE_MAGNITUDE_VECTORS,
    as_long,
    make_embeddings,
    is_finite,
    min_component_ids,
    round_to_float32,
)

MAGNITUDES = st.sampled_from([1, 300, 2**28])


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 150), st.integers(0, 9), MAGNITUDES)
def test_block_returns_top_k_and_breaks_ties_by_id(
    seed, num_rows, width, max_magnitude
):
    rng = np.random.default_rng(seed)
    values = rng.integers(-max_magnitude, max_magnitude + 1, (num_rows + 1, width))
    ids = rng.permutation(num_rows)
    weights = values[-1]
    actual_ids, scores = BitSlicedBlock.from_values(ids, values[:-1]).top(
        weights, 5, excluded=3
    )
    expected = sorted(
        (-int(row @ weights), id_) for id_, row in zip(ids, values) if id_ != 3
    )
    assert (
        sorted((-score, id_) for score, id_ in zip(scores, actual_ids)) == expected[:5]
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"block_rows": 70, "query_rows": 9}], ids=["whole", "tiled"]
)
def test_search_matches_brute_force_on_edge_cases(spark, sizes):
    gaussian = round_to_float32(np.random.default_rng(0).normal(0, 0.3, (200, 6)))
    vectors = [
        *gaussian,
        *[gaussian[0]] * 12,
        *INVALID_VECTORS,
        [],
        [0.0] * 6,
        [2.5],
        [900.0] * 9,
        *LARGE_MAGNITUDE_VECTORS,
    ]
    data = [
        (vec_id, vector, 0)
        for vec_id, vector in [*enumerate(vectors), (5, gaussian[5])]
    ]
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector, _ in data
        if is_finite(vector)
    ]
    expected = []
    for query_id, query in (
        row for row in quantized if row[0] % 5 == 0 or row[0] > 210
    ):
        scored = (
            (-sum(map(math.prod, zip(query, vector))), id_) for id_, vector in quantized
        )
        candidates = [(neg_score, id_) for neg_score, id_ in scored if id_ != query_id]
        top_k = enumerate(sorted(candidates)[:5], 1)
        expected += [
            (query_id, rank, vec_id, as_long(-neg_score))
            for rank, (neg_score, vec_id) in top_k
        ]
    embeddings_df = make_embeddings(spark, [*data, (None, gaussian[1], 0)])
    query_df = embeddings_df.where("vec_id % 5 = 0 OR vec_id > 210 OR vec_id IS NULL")
    assert_same_rows(
        rows(top_inner_products(embeddings_df, query_df, **sizes)), expected
    )


def test_search_supports_large_magnitude_candidates_and_queries(spark):
    embeddings_df = make_embeddings(
        spark, [(0, [1.0, 0.5], 0), (1, [1e7, 0.0], 0), (2, [0.5, 0.5], 0)]
    )
    assert sorted(
        rows(top_inner_products(embeddings_df, embeddings_df.where("vec_id < 2")))
    ) == [
        (0, 1, 1, 655_360_000_000),
        (0, 2, 2, 49_152),
        (1, 1, 0, 655_360_000_000),
        (1, 2, 2, 327_680_000_000),
    ]


@given(st.lists(st.integers() | st.integers(-(2**300), 2**300)))
def test_score_keys_preserve_sort_order(scores):
    assert list(map(score_of_key, sorted(map(score_key, scores)))) == sorted(scores)


def test_search_handles_small_and_empty_inputs(spark):
    small_df = make_embeddings(spark, [(1, [1.0], 0), (2, [-0.5], 0)])
    empty_df = make_embeddings(spark, [])
    actual = rows(
        top_inner_products(
            small_df, small_df.where("vec_id = 1"), scale=2, exclude_self=False
        )
    )
    assert sorted(actual) == [(1, 1, 1, 4), (1, 2, 2, -2)]
    assert (
        top_inner_products(empty_df, small_df).isEmpty()
        and top_inner_products(small_df, empty_df).isEmpty()
    )


def test_search_job_matches_reference_sql(spark, large_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{large_tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(conn.sql(queries.TOP_MATCHES_SQL))
    actual = queries.find_top_matches(spark, large_tables).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows(actual), rows(expected))


def reference_groups(data, threshold: float):
    def cosine_similarity(a, b):
        return (
            math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b))
            if len(a) == len(b)
            else -1
        )

    non_null_indices = (i for i, row in enumerate(data) if None not in row)
    valid_indices = [
        i for i in non_null_indices if is_finite(data[i][1]) and any(data[i][1])
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if data[a][2] == data[b][2]
        and cosine_similarity(data[a][1], data[b][1]) >= threshold
    ]
    ids = [row[0] for row in data]
    degrees = np.bincount(np.ravel(edges), minlength=len(data)).tolist()
    return [
        (*row, row[0] == row[2])
        for row in zip(ids, degrees, min_component_ids(ids, edges))
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "settings"),
    [
        (64, 0.98, {}),
        (20, 0.98, {"tile_rows": 40}),
        (7, 0.9, {"tile_rows": 25, "block_dims": 3}),
    ],
)
def test_near_duplicates_match_brute_force_on_edge_cases(
    spark, width, threshold, settings
):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(80, width))
    # A third of the rows cluster around one centre, and pairs fall on both sides of the threshold.
    row_centres = centres[np.concatenate([np.zeros(160, int), np.arange(320) % 80])]
    noisy = row_centres + rng.normal(0, math.sqrt(1 - threshold), row_centres.shape)
    vectors = round_to_float32(noisy * rng.uniform(0.01, 100, (len(noisy), 1)))
    vectors += [
        *[vectors[0]] * 9,
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [],
        [],
        [0.0] * width,
        [0.0] * width,
    ]
    vectors += [[1.0, 2.0], [2.0, 4.0], [2.0**100, 2.0**101], [1.0, 2.0, 0.0]]
    data = [(900 - i, vector, int(i % 7 == 0)) for i, vector in enumerate(vectors)]
    data += [
        data[1],
        (None, vectors[1], 0),
        (1, vectors[1], None),
        (2, vectors[1], None),
    ]
    expected = reference_groups(data, threshold)
    assert max(row[1] for row in expected) > 30
    actual_df = near_duplicate_vectors(
        make_embeddings(spark, data), threshold, **settings
    )
    assert_same_rows(rows(actual_df), expected)


def test_empty_input_returns_no_near_duplicates(spark):
    assert near_duplicate_vectors(make_embeddings(spark, [])).isEmpty()


def test_near_duplicate_job_matches_brute_force_around_threshold(spark, tmp_path):
    rng, data = np.random.default_rng(2), []
    for pair_id, cosine in enumerate(np.linspace(0.979, 0.981, 40)):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        vectors = round_to_float32(
            np.stack([base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal])
        )
        data += [
            (2 * pair_id + side, vectors[side], side * (pair_id % 9 == 0))
            for side in (0, 1)
        ]
    make_embeddings(spark, data).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual_df = queries.find_near_duplicate_embeddings(spark, str(tmp_path))
    assert actual_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert_same_rows(rows(actual_df), reference_groups(data, 0.98))


@pytest.mark.parametrize("overload", [1, 6, 1000])
def test_partitioned_range_join_finds_each_close_pair_once(overload):
    points = (
        np.random.default_rng(3)
        .normal(0, 25, (2500, 4))
        .clip(-127, 127)
        .astype(np.int8)
    )
    points[:300] = points[0]
    point_indices, regions, replica_masks = assign_regions(
        points, compute_region_boundaries(points, overload, 12.5), 12.5
    )
    actual = []
    for region in np.unique(regions):
        region_indices = np.flatnonzero(regions == region)
        for left, right in find_pairs_within_distance(
            points[point_indices], region_indices, region_indices, int(12.5**2)
        ):
            pairs = np.sort([point_indices[left], point_indices[right]], axis=0)
            actual += pairs.T[
                (replica_masks[left] & replica_masks[right]) == 0
            ].tolist()
    squared_distances = sum(
        (axis[:, None] - axis) ** 2 for axis in points.T.astype(np.int32)
    )
    assert (
        sorted(actual) == np.argwhere(np.triu(squared_distances <= 12.5**2, 1)).tolist()
    )


def test_candidate_pair_fraction_decreases_with_input_size():
    def compute_candidate_fraction(count: int) -> float:
        points = np.random.default_rng(4).normal(0, 42, (count, 8))
        indices = np.arange(count)
        leaf_pairs = find_candidate_leaf_pairs(points, indices, indices, 27**2)
        return sum(len(a) * len(b) for a, b in leaf_pairs) / math.comb(count, 2)

    assert compute_candidate_fraction(20_000) < compute_candidate_fraction(2_000) / 3
