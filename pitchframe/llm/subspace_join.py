"""Near-duplicate detection for embeddings using an exact pigeonhole join over subspaces.

Unit vectors with cosine similarity at least t have squared distance at most 2 - 2t. If they are
rotated and their coordinates split into blocks, at least one block contributes no more than its
proportional share of that bound. Each block is therefore range-joined on its share (see
`range_join`), and candidate pairs are verified against the original vectors. The rotation balances
variance across blocks and does not affect the result.

A pair is found in one region per block and counted only in the first block that finds it. Tasks can
therefore count matches independently, and pairs are never materialized, shuffled or deduplicated.

Each vector is replicated to several regions, so it is shuffled as a quantized *point* with one byte
per coordinate. No matches are lost, because clipping only reduces distances and the bounds allow
for rounding error. Quantization also makes distances identical across tasks. Original vectors are
joined back only for points that have a candidate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from pitchframe.llm.links import UnionFind, with_component_ids
from pitchframe.llm.range_join import (
    find_pairs_within_distance,
    compute_region_boundaries,
    assign_regions,
)
from pitchframe.llm.tasks import list_array_to_matrix, map_batches, get_text_buffers
from pitchframe.runtime import (
    materialize_lookup,
    materialize_and_release,
    core_count,
    materialize,
)

_ROWS_PER_TASK = 1 << 16
_SAMPLE_ROWS = 4096
_MAX_VALUES_PER_BATCH = 1 << 20
_REGION_KEYS = ["scope", "block", "region"]
_TILE_KEYS = [*_REGION_KEYS, "low", "high"]


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    within: str | None = "label",
    block_dims: int = 8,
    tile_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Cluster `vectors` (vec_id, embedding) into per-row vec_id, n_links, component_id and kept.

    Two rows match if they have the same value in the `within` column and their double-precision
    cosine similarity is at least `threshold`. The search is exact. `n_links` is the number of other
    rows matched directly, `component_id` is the minimum vec_id in the connected component, and
    `kept` is true if that is the row's own id. Identical vectors are deduplicated before
    comparison, and oversized regions are split into tiles of about `tile_rows` rows per side.

    A row never matches if its id, label or vector is null, or if the vector is empty, all zeros or
    has a null or non-finite element. Vectors of different lengths never match. Duplicate rows stay
    separate and match each other. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 1 <= block_dims <= 8 or tile_rows < 1:
        raise ValueError(
            "Needs 0 < threshold <= 1, 1 <= block_dims <= 8 and tile_rows >= 1."
        )
    subspaces = _Subspaces(threshold, block_dims, seed)
    flagged = _flag_usable_vectors(vectors, within)
    clusters = materialize_and_release(
        lambda: _cluster_distinct_vectors(flagged.where("usable"), subspaces, tile_rows)
    )
    clustered = (
        flagged.where("usable")
        .select("vec_id", _vector_digest())
        .join(clusters, "digest")
    )
    unusable = flagged.where("NOT usable").selectExpr(
        "vec_id", "0L", "vec_id AS component_id"
    )
    result = clustered.select("vec_id", "n_links", "component_id").union(unusable)
    return result.withColumn("kept", expr("vec_id <=> component_id"))


@dataclass(frozen=True)
class _Subspaces:
    """Projection, distance bounds and pair search for the join, in quantized units."""

    threshold: float
    dims: int
    seed: int

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize vectors, rotate them into a whole number of blocks and quantize to int8."""
        rotation = _random_rotation(vectors.shape[1], self.dims, self.seed)
        scaled = _rescale_vectors(vectors)
        normalized = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        return (
            np.rint(normalized @ rotation * _quantization_scale(rotation.shape[1]))
            .clip(-127, 127)
            .astype(np.int8)
        )

    def radius(self, sub_dims: int, total_dims: int) -> float:
        """Return the distance bound for `sub_dims` of `total_dims`, allowing for rounding error."""
        unscaled_radius = math.sqrt((2 - 2 * self.threshold) * sub_dims / total_dims)
        return (
            unscaled_radius * _quantization_scale(total_dims)
            + math.sqrt(sub_dims)
            + 0.01
        )

    def cuts(self, sample: pa.Table, region_rows: int) -> list[list[list[int]]]:
        """Compute region boundaries per block and axis from a `sample` of one scope."""
        points = _decode_points(sample["point"].combine_chunks(), self.dims)
        load_factor = sample["size"][0].as_py() / region_rows
        radius = self.block_radius(points)
        return [
            compute_region_boundaries(block, load_factor, radius)
            for block in points.swapaxes(0, 1)
        ]

    def block_radius(self, points: np.ndarray) -> float:
        """Return the distance bound for a single block of `points`."""
        return self.radius(self.dims, points[0].size)

    def candidates(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row index pairs that are within the distance bounds and owned by this tile."""
        points = _decode_points(tile["point"].combine_chunks(), self.dims)
        total_dims = points[0].size
        max_block_sq_dist, max_total_sq_dist = (
            int(self.radius(dims, total_dims) ** 2) for dims in (self.dims, total_dims)
        )
        block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
        buckets = tile["part"].to_numpy()
        replica_masks = tile["moves"].to_numpy()
        left_rows = np.flatnonzero(buckets == low)
        right_rows = left_rows if low == high else np.flatnonzero(buckets == high)
        batch_size = max(_MAX_VALUES_PER_BATCH // total_dims, 1)
        for left, right in find_pairs_within_distance(
            points[:, block], left_rows, right_rows, max_block_sq_dist
        ):
            owned = np.flatnonzero((replica_masks[left] & replica_masks[right]) == 0)
            for start in range(0, len(owned), batch_size):
                i = left[owned[start : start + batch_size]]
                j = right[owned[start : start + batch_size]]
                diffs = np.subtract(points[i], points[j], dtype=np.int32)
                sq_dists = np.einsum("ijk,ijk->ij", diffs, diffs)
                is_first_block = (sq_dists[:, :block] > max_block_sq_dist).all(axis=1)
                is_candidate = is_first_block & (
                    sq_dists.sum(axis=1) <= max_total_sq_dist
                )
                yield i[is_candidate], j[is_candidate]

    def links(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate pairs whose cosine similarity meets the threshold."""
        vectors = _rescale_vectors(list_array_to_matrix(tile["vector"]))
        norms = np.linalg.norm(vectors, axis=1)
        for i, j in self.candidates(tile):
            cosines = np.einsum("ij,ij->i", vectors[i], vectors[j]) / (
                norms[i] * norms[j]
            )
            yield i[cosines >= self.threshold], j[cosines >= self.threshold]


def _quantization_scale(total_dims: int) -> float:
    """Return the scale at which int8 covers three standard deviations of a rotated coordinate."""
    return 127 * max(math.sqrt(total_dims) / 3, 1)


def _decode_points(column: pa.Array, block_dims: int) -> np.ndarray:
    """Decode equal-length binary points into an array of shape (rows, blocks, block_dims)."""
    return (
        get_text_buffers(column)[0].view(np.int8).reshape(len(column), -1, block_dims)
    )


@lru_cache(maxsize=4)
def _random_rotation(length: int, block_dims: int, seed: int) -> np.ndarray:
    """Build a random isometry from `length` dimensions to the next multiple of `block_dims`."""
    padded_length = math.ceil(length / block_dims) * block_dims
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((padded_length, length))
    )
    return (q * np.sign(np.diag(r))).T


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two to keep squares in range, preserving cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _flag_usable_vectors(vectors: DataFrame, within: str | None) -> DataFrame:
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    df = vectors.select(
        col("vec_id").cast("long"),
        (col(within) if within else lit(0)).alias("label"),
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    usable_condition = (
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return df.withColumn("usable", expr(f"coalesce({usable_condition}, false)"))


def _cluster_distinct_vectors(
    df: DataFrame, subspaces: _Subspaces, tile_rows: int
) -> DataFrame:
    """Return (digest, n_links, component_id) for each distinct (label, vector) in `df`."""
    distinct = df.groupBy("label", "vector")
    distinct = distinct.agg(
        count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))

    points = materialize(_project_vectors(nodes, subspaces))
    matches = materialize(_join_regions(points, subspaces, tile_rows))
    edges = matches.where("node != parent").select("node", "parent")
    components = with_component_ids(nodes.select("node", "least_id"), edges)
    neighbor_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    digests = nodes.select("node", "copies", _vector_digest())
    result = digests.join(components, "node").join(neighbor_counts, "node", "left")
    n_links = expr("copies - 1 + coalesce(partners, 0) AS n_links")
    return result.select("digest", n_links, "component_id")


def _vector_digest() -> Column:
    """Hash (label, vector) into a 128-bit join key to avoid shuffling the vector."""
    return array(*(xxhash64(lit(seed), "label", "vector") for seed in (0, 1))).alias(
        "digest"
    )


def _project_vectors(nodes: DataFrame, subspaces: _Subspaces) -> DataFrame:
    """Add each distinct vector's quantized `point` and `scope`, its (label, length) group id."""
    with_length = nodes.withColumn("length", size("vector"))
    scopes = with_length.groupBy("label", "length")
    scopes = scopes.agg(F.min("node").alias("scope"), count("*").alias("size"))
    with_scope = with_length.join(materialize(scopes), ["label", "length"])
    with_scope = with_scope.select(
        "node", "copies", "scope", "size", "length", "vector"
    )

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_value(batches, "length"):
            points = subspaces.project(list_array_to_matrix(batch["vector"]))
            yield batch.append_column(
                "point", pa.array(map(bytes, points), pa.binary())
            )

    fields = ", ".join(f"{name} {dtype}" for name, dtype in with_scope.dtypes)
    return map_batches(with_scope, project_batches, f"{fields}, point binary")


def _split_batches_by_value(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value in batch[column].unique():
            yield batch.filter(pc.equal(batch[column], value))


def _replicate_to_regions(
    points: DataFrame, subspaces: _Subspaces, tile_rows: int
) -> DataFrame:
    """Return one row per point, block and assigned region.

    A scope that fits in one tile is a single region. Larger scopes are partitioned using boundaries
    estimated from a sample, which affects load balancing but never the result.
    """

    def compute_boundaries(sample: pa.Table) -> pa.Table:
        boundaries_type = pa.list_(pa.list_(pa.list_(pa.int32())))
        boundaries = pa.array([subspaces.cuts(sample, tile_rows)], boundaries_type)
        return sample[:1].select(["scope"]).append_column("cuts", boundaries)

    def replicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_value(
            _split_batches_by_value(batches, "length"), "cut_like"
        ):
            blocks = _decode_points(batch["point"], subspaces.dims)
            boundaries = batch["cuts"][0].as_py()
            radius = subspaces.block_radius(blocks)
            for block, block_boundaries in enumerate(
                boundaries or [()] * blocks.shape[1]
            ):
                row_indices, *region_columns = assign_regions(
                    blocks[:, block], block_boundaries, radius
                )
                replicas = batch.select(["node", "point", "scope"]).take(row_indices)
                columns = (
                    *replicas.columns,
                    np.full(len(row_indices), block),
                    *region_columns,
                )
                yield pa.record_batch(
                    list(columns), ["node", "point", *_REGION_KEYS, "moves"]
                )

    pruned = points.drop("vector", "copies")
    sample = pruned.where(
        f"size > {tile_rows} AND pmod(xxhash64(node), size) < {_SAMPLE_ROWS}"
    )
    scope_boundaries = sample.groupBy("scope").applyInArrow(
        compute_boundaries, "scope long, cuts array<array<array<int>>>"
    )
    with_boundaries = pruned.join(materialize_lookup(scope_boundaries), "scope", "left")
    with_boundaries = with_boundaries.withColumn(
        "cut_like", expr("if(cuts IS NULL, -1, scope)")
    )
    schema = "node long, point binary, scope long, block long, region long, moves long"
    return map_batches(with_boundaries, replicate_batches, schema)


def _join_regions(
    points: DataFrame, subspaces: _Subspaces, tile_rows: int
) -> DataFrame:
    """Return (node, partners, parent) per tile: partial match counts and spanning forest edges."""
    replicas = _replicate_to_regions(points, subspaces, tile_rows)
    region_sizes = (
        replicas.groupBy(*_REGION_KEYS)
        .count()
        .withColumn("parts", ceil(col("count") / tile_rows))
    )
    regions = materialize(region_sizes)
    shuffle_rows = regions.agg(expr("sum(count * parts)")).first()[0] or 0
    num_cores = core_count(points)
    num_partitions = min(
        max(math.ceil(shuffle_rows / _ROWS_PER_TASK), num_cores), 64 * num_cores
    )

    # Hash oversized regions into buckets, with one tile per bucket pair (including self-pairs).
    tiled_points = (
        replicas.join(
            materialize_lookup(regions.where("parts > 1").drop("count")),
            _REGION_KEYS,
            "left",
        )
        .fillna({"parts": 1})
        .withColumn("part", expr("pmod(xxhash64(node), parts)"))
        .withColumn("other", expr("explode(sequence(0L, parts - 1))"))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("parts", "other")
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for left, right in subspaces.candidates(tile):
            has_candidate[left] = has_candidate[right] = True
        return tile.filter(has_candidate)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        union_find = UnionFind(len(tile))
        neighbor_counts = np.zeros(len(tile), np.int64)
        for left, right in subspaces.links(tile):
            union_find.link(left, right)
            np.add.at(neighbor_counts, left, copies[right])
            np.add.at(neighbor_counts, right, copies[left])
        result = pa.table(
            {
                "node": nodes,
                "partners": neighbor_counts,
                "parent": nodes[union_find.roots],
            }
        )
        return result.filter(neighbor_counts > 0)

    candidates = group_by_tile(tiled_points).applyInArrow(
        filter_candidates, tiled_points.schema
    )
    candidates = candidates.join(points.select("node", "copies", "vector"), "node")
    return group_by_tile(candidates).applyInArrow(
        verify_candidates, "node long, partners long, parent long"
    )
