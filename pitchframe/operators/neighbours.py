"""Exact k-nearest-neighbour search in low dimensions using spatial partitioning."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import array, col, lit, pandas_udf, row_number, xxhash64

from pitchframe.runtime import core_count, materialize

# Together these cap the sample used to build the k-d tree at about two million points.
_SAMPLES_PER_CELL = 32
_MAX_DEPTH = 16

_CELLS_PER_TASK = 256
_MAX_DISTANCES_PER_BATCH = 1 << 20

# Noise added during cell assignment so that identical points can be spread across cells.
_JITTER = 1e-9


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int, cell_size: int = 500
) -> DataFrame:
    """Return each point's `k` nearest other points as `key`, rank, peerId and Euclidean distance.

    `key` is a unique string column and `axes` are non-null numeric columns of roughly unit scale.

    A k-d tree, split at the medians of a bounded sample, partitions the space into cells of about
    `cell_size` points. Each point's own cell is searched first. The farthest neighbour found there
    sets the search radius, and other cells are searched only if they lie within that radius.
    """
    axes = list(axes)
    points = materialize(points.select(col(key).alias("_id"), *axes))
    num_points = points.count()
    depth = min(int(np.ceil(np.log2(max(num_points / cell_size, 1)))), _MAX_DEPTH)
    num_partitions = max(core_count(points), 2**depth // _CELLS_PER_TASK)

    noise = (xxhash64("_id", lit(axis)) / 2.0**63 * _JITTER for axis in axes)
    jittered = points.withColumn(
        "_at", array(*(col(a) + n for a, n in zip(axes, noise)))
    )
    fraction = min(_SAMPLES_PER_CELL * (2**depth - 1) / max(num_points, 1), 1.0)
    sample = (
        jittered.sample(fraction=fraction, seed=0)
        .select("_at")
        .toArrow()["_at"]
        .combine_chunks()
    )
    find_cells = _build_partition_tree(
        sample.flatten().to_numpy().reshape(-1, len(axes)), depth
    )
    find_nearest = _make_local_knn(k, axes)

    @pandas_udf("int")
    def assign_cell(coords: pd.Series) -> pd.Series:
        return pd.Series(find_cells(np.stack(coords), np.zeros(len(coords)))[1])

    def search_own_cell(cell: pd.DataFrame) -> pd.DataFrame:
        """Return in-cell neighbour pairs, plus query rows (null `peerId`) for other cells in range."""
        neighbours = find_nearest(cell.assign(radius=np.inf), cell)
        bounds = neighbours.groupby("_id")["distance"].max() if len(cell) > k else {}
        cell["radius"] = cell["_id"].map(bounds).fillna(np.inf)
        queries = cell[cell["radius"] > 0]
        rows, cells = find_cells(
            queries[axes].to_numpy(), queries["radius"].to_numpy() + _JITTER
        )
        outgoing_queries = queries.iloc[rows].assign(_cell=cells)[
            cells != cell["_cell"].iat[0]
        ]
        return pd.concat([neighbours, outgoing_queries], ignore_index=True)

    def group_by_cell(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, "_cell").groupBy("_cell")

    pair_schema = "_id STRING, peerId STRING, distance DOUBLE"
    query_schema = ", ".join(
        ["_cell INT", "radius DOUBLE", *(f"`{axis}` DOUBLE" for axis in axes)]
    )
    assigned = jittered.withColumn("_cell", assign_cell("_at")).drop("_at")
    local_results = materialize(
        group_by_cell(assigned).applyInPandas(
            search_own_cell, f"{pair_schema}, {query_schema}"
        )
    )
    remote_queries = local_results.where("peerId IS NULL").drop("peerId", "distance")
    remote_pairs = (
        group_by_cell(remote_queries)
        .cogroup(group_by_cell(assigned))
        .applyInPandas(find_nearest, pair_schema)
    )

    candidates = remote_pairs.union(
        local_results.where("peerId IS NOT NULL").select(*remote_pairs.columns)
    )
    rank = row_number().over(Window.partitionBy("_id").orderBy("distance", "peerId"))
    ranked = candidates.select(
        col("_id").alias(key), rank.alias("rank"), "peerId", "distance"
    )
    return ranked.where(col("rank") <= k)


def _build_partition_tree(sample: np.ndarray, depth: int) -> Callable:
    """Build a k-d tree and return a function mapping points and radii to in-range (row, cell) pairs."""
    split_axis = np.zeros(2**depth, int)
    split_value = np.zeros(2**depth)
    node_samples = {1: sample}
    for node in range(1, 2**depth):
        subset = node_samples.pop(node)
        if len(subset):
            split_axis[node] = subset.std(axis=0).argmax()
            split_value[node] = np.median(subset[:, split_axis[node]])
        is_above = subset[:, split_axis[node]] > split_value[node]
        node_samples[2 * node], node_samples[2 * node + 1] = (
            subset[~is_above],
            subset[is_above],
        )

    def find_cells(
        coords: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(coords))
        nodes = np.ones(len(coords), int)
        for _ in range(depth):
            offset = coords[rows, split_axis[nodes]] - split_value[nodes]
            overlaps = np.column_stack([offset <= radius[rows], offset > -radius[rows]])
            overlap_idx, side = overlaps.nonzero()
            rows = rows[overlap_idx]
            nodes = 2 * nodes[overlap_idx] + side
        return rows, nodes

    return find_cells


def _make_local_knn(
    k: int, axes: list[str]
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Return a function that finds each query point's `k` nearest candidates within its radius."""

    def find_nearest(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        query_coords = queries[axes].to_numpy(float)
        candidate_coords = candidates[axes].to_numpy(float)
        self_idx = pd.Index(candidates["_id"]).get_indexer(queries["_id"])
        top_k = min(k, len(candidate_coords))
        peer_idx = np.zeros((len(query_coords), top_k), int)
        distances = np.zeros((len(query_coords), top_k))
        batch_size = max(_MAX_DISTANCES_PER_BATCH // max(len(candidate_coords), 1), 1)
        for start in range(0, len(query_coords) if top_k else 0, batch_size):
            batch = slice(start, start + batch_size)
            sq_distances = sum(
                (query_coords[batch, i, None] - candidate_coords[:, i]) ** 2
                for i in range(len(axes))
            )
            sq_distances[self_idx[batch, None] == np.arange(len(candidate_coords))] = (
                np.inf
            )
            peer_idx[batch] = sq_distances.argpartition(top_k - 1, axis=1)[:, :top_k]
            distances[batch] = np.sqrt(
                np.take_along_axis(sq_distances, peer_idx[batch], axis=1)
            )
        rows, cols = (distances < queries["radius"].to_numpy()[:, None]).nonzero()
        return pd.DataFrame(
            {
                "_id": queries["_id"].to_numpy()[rows],
                "peerId": candidates["_id"].to_numpy()[peer_idx[rows, cols]],
                "distance": distances[rows, cols],
            }
        )

    return find_nearest
