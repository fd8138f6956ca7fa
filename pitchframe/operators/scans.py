"""Late materialization: filter rows on narrow columns before reading the wide ones."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, pmod, xxhash64

from pitchframe.operators.reshape import quote_path
from pitchframe.runtime import (
    has_low_scan_parallelism,
    materialize,
    can_broadcast,
    release,
    stage_path,
)
from pitchframe.sources.folder_tasks import is_reachable, opener_of

# The size of Spark's bitmaps, in bits.
_ROWS_PER_BITMAP = 32_768
_BITMAPS_PER_FETCH = 64

_ROW_BLOCK_KEYS = ["_file", "_stretch"]
_INTERNAL_COLUMNS = ("_metadata", *_ROW_BLOCK_KEYS, "_bit", "_chosen")


def filter_at_scan(
    df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_fn` to `df` without shuffling columns that it does not reference.

    `filter_fn` may shuffle, but must only drop rows. A first pass records the Parquet positions of
    the selected rows in bitmaps, one bit per row. A second scan reads full rows and keeps those
    whose bit is set. The bitmaps are broadcast if small enough. Otherwise each task reads those for
    its own files from a staging directory, or a sort-merge join is used if PyArrow cannot reach it.

    Applies `filter_fn` directly if `df` is not read straight from Parquet and so has no row
    positions, or if it is small enough to need the shuffle to keep all cores busy.
    """
    indexed_df = _with_row_positions(df)
    columns = [quote_path([name]) for name in df.columns]
    if indexed_df is None:
        return filter_fn(df).select(*columns)
    bitmap_sql = (
        "substring(bitmap_construct_agg(_bit), 1, max(_bit) div 8 + 1) AS _chosen"
    )
    bitmaps = materialize(
        filter_fn(indexed_df).groupBy(_ROW_BLOCK_KEYS).agg(expr(bitmap_sql))
    )
    if can_broadcast(bitmaps):
        filtered_df = _filter_by_bitmap_join(indexed_df, bitmaps.hint("broadcast"))
    elif is_reachable(df.sparkSession, staging_dir := stage_path(df.sparkSession)):
        filtered_df = indexed_df.where(_lookup_bitmap_bit(bitmaps, staging_dir))
        release(bitmaps)
    else:
        filtered_df = _filter_by_bitmap_join(indexed_df, bitmaps.hint("merge"))
    return filtered_df.select(*columns)


def can_filter_at_scan(df: DataFrame) -> bool:
    """Return whether `filter_at_scan` can avoid shuffling the full rows of `df`."""
    return _with_row_positions(df) is not None


def _filter_by_bitmap_join(indexed_df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    byte_sql = "int(conv(hex(substring(_chosen, _bit div 8 + 1, 1)), 16, 10))"
    return indexed_df.join(bitmaps, _ROW_BLOCK_KEYS).where(
        f"getbit({byte_sql}, _bit % 8) = 1"
    )


def _lookup_bitmap_bit(bitmaps: DataFrame, staging_dir: str) -> Column:
    """Stage the bitmaps in small hash partitions and return a column that looks up each row's bit.

    Only row positions pass through Python. Every partition gets a file, so a missing one raises.
    """
    spark = bitmaps.sparkSession
    num_partitions = math.ceil(bitmaps.count() / _BITMAPS_PER_FETCH)
    partition_expr = pmod(xxhash64(*_ROW_BLOCK_KEYS), num_partitions)
    open_filesystem = opener_of(spark, staging_dir)
    placeholders = spark.range(num_partitions).toDF("part")
    partitioned = bitmaps.withColumn("part", partition_expr).unionByName(
        placeholders, allowMissingColumns=True
    )
    partitioned.repartition("part").write.parquet(staging_dir, partitionBy="part")

    def read_bitmap(partition_id: int, file: str, block_id: int) -> np.ndarray:
        filesystem, base_path = open_filesystem()
        filters = [("_file", "=", file), ("_stretch", "=", block_id)]
        table = pq.read_table(
            f"{base_path}/part={partition_id}", filesystem=filesystem, filters=filters
        )
        bitmap = b"".join(table["_chosen"].to_pylist()).ljust(
            _ROWS_PER_BITMAP // 8, b"\0"
        )
        return np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")

    @arrow_udf("boolean")
    def is_set(
        partition_ids: pa.Array, files: pa.Array, block_ids: pa.Array, bits: pa.Array
    ) -> pa.Array:
        block_keys = pa.table(
            [partition_ids, files, block_ids], ["part", *_ROW_BLOCK_KEYS]
        ).to_pandas()
        mask = np.zeros(len(bits), bool)
        bits = bits.to_numpy()
        for block_key, row_indices in block_keys.groupby(
            list(block_keys)
        ).indices.items():
            mask[row_indices] = read_bitmap(*block_key)[bits[row_indices]]
        return pa.array(mask)

    return is_set(partition_expr, *_ROW_BLOCK_KEYS, "_bit")


def _with_row_positions(df: DataFrame) -> DataFrame | None:
    """Add each row's file position, or return None if unavailable, not unique or not worthwhile."""
    if has_low_scan_parallelism(df) or any(
        name.lower() in _INTERNAL_COLUMNS for name in df.columns
    ):
        return None
    if not _is_filtered_scan(df._jdf.queryExecution().analyzed()):
        return None
    try:
        return df.selectExpr(
            "*",
            "_metadata.file_path AS _file",
            f"_metadata.row_index div {_ROWS_PER_BITMAP} AS _stretch",
            f"_metadata.row_index % {_ROWS_PER_BITMAP} AS _bit",
        )
    except AnalysisException:
        return None


def _is_filtered_scan(plan) -> bool:
    """Return whether `plan` only filters or projects a file scan, so it cannot duplicate rows."""
    name = plan.nodeName()
    is_filtering_join = name == "Join" and plan.joinType().sql() in (
        "LEFT SEMI",
        "LEFT ANTI",
    )
    if is_filtering_join or name in ("Filter", "Project"):
        return _is_filtered_scan(plan.children().head())
    return name == "LogicalRelation"
