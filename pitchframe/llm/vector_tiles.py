"""Shared helpers for exact vector search: quantisation, tiling and arbitrary-precision scores.

An index has one row per block of vectors, and queries are grouped into batches. A tile pairs
several blocks with the same number of batches in a single task, so each shuffled copy is reused
many times. Neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from pitchframe.llm.tasks import list_array_to_matrix, map_batches
from pitchframe.runtime import core_count, materialize

_TILE_BYTES = 64 << 20
_LEAST_TILES_PER_CORE = 4
_MOST_TASKS_PER_CORE = 64


def scale_vectors(
    vectors: DataFrame, scale: float, *extra_columns: Column
) -> DataFrame:
    """Select `id` and the `scaled` embedding, dropping rows with nulls or non-finite components."""
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    id_ = col("vec_id").cast("long")
    rows = vectors.select(id_.alias("id"), scaled.alias("scaled"), *extra_columns)
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    return rows.where("id IS NOT NULL AND forall(scaled, x -> abs(x) < double('inf'))")


def quantise_vectors(
    rows: pa.Table | pa.RecordBatch, width: int | None = None
) -> np.ndarray:
    """Return the floor of the `scaled` vectors as doubles, zero-padded or truncated to `width`."""
    return np.floor(list_array_to_matrix(rows["scaled"], width or 0)[:, :width])


def unbounded_integers(values: np.ndarray) -> np.ndarray:
    """Convert integral values to Python ints so that sums and products cannot overflow."""
    return np.frompyfunc(int, 1, 1)(values)


def score_key(score: int) -> bytes:
    """Encode an arbitrary-precision integer as an order-preserving binary sort key."""
    num_bytes = score.bit_length() // 8 + 1
    length_prefix = 0x8000 + (num_bytes if score >= 0 else -num_bytes)
    return length_prefix.to_bytes(2) + score.to_bytes(num_bytes, signed=True)


def score_of_key(key: bytes) -> int:
    """Decode a sort key produced by `score_key`."""
    return int.from_bytes(key[2:], signed=True)


def long_or_null(score: int) -> int | None:
    """Return the score if it fits in a signed 64-bit long, otherwise None."""
    return score if -(2**63) <= score < 2**63 else None


def build_index(
    rows: DataFrame,
    block_rows: int,
    pack: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Materialize an index with one row, built by `pack`, per `block` of about `block_rows` rows."""

    def build_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            yield pack(pa.concat_batches(non_empty_batches))

    partitioned = rows.repartition(max(math.ceil(rows.count() / block_rows), 1))
    packed = map_batches(partitioned, build_block, schema)
    return materialize(packed.withColumn("block", spark_partition_id()))


def materialize_queries(rows: DataFrame) -> DataFrame:
    """Assign each row a unique `query` id and materialize the result."""
    return materialize(rows.withColumn("query", monotonically_increasing_id()))


def search_tiles(
    index: DataFrame,
    queries: DataFrame,
    batch_rows: int,
    search: Callable[[pa.Table, pa.Table], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Return the rows yielded by `search(block, batch)` for every index block and query batch.

    Each batch has about `batch_rows` queries, or fewer if cores would otherwise be idle.
    """
    num_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    num_cores = core_count(index)
    num_batches = max(
        math.ceil(queries.count() / batch_rows), math.ceil(num_cores / num_blocks)
    )
    tile_size = _choose_tile_size(index, queries, num_blocks, num_batches)
    grid_cols = math.ceil(num_blocks / tile_size)
    grid_rows = math.ceil(num_batches / tile_size)
    num_tasks = min(grid_cols * grid_rows, _MOST_TASKS_PER_CORE * num_cores)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        sides = tile["stored"].drop_null(), tile["asked"].drop_null()
        if not all(map(len, sides)):
            return
        tile_blocks, tile_queries = map(pa.Table.from_struct_array, sides)
        batch_size = math.ceil(
            len(tile_queries) / max(round(len(tile_queries) / batch_rows), 1)
        )
        for block, offset in product(
            range(len(tile_blocks)), range(0, len(tile_queries), batch_size)
        ):
            if hits := list(
                search(
                    tile_blocks.slice(block, 1), tile_queries.slice(offset, batch_size)
                )
            ):
                yield pa.record_batch(list(map(list, zip(*hits))), schema=arrow_schema)

    def replicate(
        rows: DataFrame, alias: str, first_tile: str, count: int, step: int
    ) -> DataFrame:
        tile_ids = (
            f"sequence({first_tile}, {first_tile} + {(count - 1) * step}L, {step}L)"
        )
        return rows.selectExpr(f"explode({tile_ids}) AS tile", f"struct(*) AS {alias}")

    tiled = replicate(
        index, "stored", f"block % {grid_cols}L", grid_rows, grid_cols
    ).unionByName(
        replicate(
            queries,
            "asked",
            f"pmod(xxhash64(query), {grid_rows}) * {grid_cols}",
            grid_cols,
            1,
        ),
        allowMissingColumns=True,
    )
    # Tiles are few and compute-heavy, so assign them to tasks round-robin, not by size or hash.
    partitioned = tiled.withColumn(
        "task", expr(f"int(tile % {num_tasks})")
    ).repartitionById(num_tasks, "task")
    return partitioned.groupBy("task", "tile").applyInArrow(search_tile, schema)


def _choose_tile_size(
    index: DataFrame, queries: DataFrame, num_blocks: int, num_batches: int
) -> int:
    """Choose the blocks (and batches) per tile so tiles fit in task memory and use every core."""
    parallelism_limit = math.isqrt(
        num_blocks * num_batches // (_LEAST_TILES_PER_CORE * core_count(index))
    )
    if parallelism_limit < 2:
        return 1
    row_bytes = octet_length(to_json(struct("*")))
    [block_bytes], [query_bytes] = (
        index.agg(F.max(row_bytes)).first(),
        queries.agg(F.sum(row_bytes)).first(),
    )
    # A vector component takes at least four bytes as JSON, and eight in task memory.
    pair_bytes = (block_bytes or 1) + 2 * (query_bytes or 0) // num_batches
    return max(min(parallelism_limit, _TILE_BYTES // pair_bytes), 1)


def top_k_hits(hits: DataFrame, k: int, *group_keys: str) -> DataFrame:
    """Return the top `k` hits per group with their `rank`, by descending `key`, then lowest vec_id.

    Spark also applies the limit before the shuffle.
    """
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("key"), "vec_id")
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
