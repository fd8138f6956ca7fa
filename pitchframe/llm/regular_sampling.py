"""Exact ranks by parallel sorting with regular sampling (Shi and Schaeffer, 1992).

Tasks sort their rows into runs. Splitters are chosen from samples taken at a regular stride through
every run. Each run is range-partitioned on the splitters, and one task merges the segments of each
partition. A row's rank is its position in that merge plus the size of all preceding partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, monotonically_increasing_id

from pitchframe.llm.tasks import (
    rebatch_by_row_count,
    map_batches,
    sizes_to_offsets,
    temp_column_name,
    sum_over_batches,
    get_text_buffers,
)
from pitchframe.runtime import core_count, materialize, release

_SIGN_BIT = np.int64(-(2**63))


def rank_rows(df: DataFrame, max_run_rows: int = 1 << 19) -> DataFrame:
    """Add a 1-based `rank`, sorting ascending by each column in turn. All must be non-null longs.

    Tied rows get consecutive ranks. A run has at most `max_run_rows` rows. Regardless of skew or
    duplicates, no task merges much more than twice the average number of rows.
    """
    if max_run_rows < 2:
        raise ValueError("A run needs room for at least two rows.")
    tiebreaker_col = temp_column_name()
    unique_df = df.withColumn(tiebreaker_col, monotonically_increasing_id())
    runs = _build_sorted_runs(unique_df, max_run_rows)
    return _merged(runs, unique_df.columns, max_run_rows, core_count(df)).drop(
        tiebreaker_col
    )


def _build_sorted_runs(df: DataFrame, max_run_rows: int) -> DataFrame:
    """Materialize one row per sorted run, so that every later step sees the same runs."""

    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_row_count(batches, max_run_rows):
            keys = np.sort(_encode_sort_keys(batch))
            yield pa.record_batch({"size": [len(keys)], "keys": [keys.tobytes()]})

    return materialize(map_batches(df, sort_batches, "size long, keys binary"))


def _merged(
    runs: DataFrame, columns: Sequence[str], max_run_rows: int, least_parts: int
) -> DataFrame:
    """Merge the sorted `runs` and rank their rows, which must all be distinct."""
    n_runs, n_rows = runs.agg(count("*"), coalesce(F.sum("size"), lit(0))).first()
    n_partitions = max(math.ceil(n_rows / max_run_rows), least_parts)
    # A splitter's error is less than one stride per run, so less than one partition in total.
    stride = max(n_rows // max(n_runs * n_partitions, 1), 2)
    splitters = _select_splitters(
        runs,
        columns,
        stride,
        math.ceil(n_rows / n_partitions / stride),
        n_partitions,
        max_run_rows,
    )
    n_partitions = len(splitters) + 1

    def find_bounds(keys: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [[0], np.searchsorted(keys, splitters, "right"), [len(keys)]]
        )

    def count_partition_rows(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.diff(find_bounds(keys)) for keys in _iter_runs([batch], columns))

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _iter_runs(batches, columns):
            bounds = find_bounds(keys)
            nonempty_partitions = np.flatnonzero(np.diff(bounds)).astype(np.int32)
            segments = [
                keys[bounds[i] : bounds[i + 1]].tobytes() for i in nonempty_partitions
            ]
            yield pa.record_batch({"part": nonempty_partitions, "keys": segments})

    offsets = (
        sizes_to_offsets(
            sum_over_batches(runs, count_partition_rows, (1, n_partitions))[0]
        )
        if n_partitions > 1
        else [0]
    )

    def merge_segments(segments: pa.Table) -> pa.Table:
        # The stable sort of byte strings detects the presorted segments and only has to merge them.
        keys = np.sort(
            _read_keys(segments["keys"].combine_chunks(), columns), kind="stable"
        )
        ranks = offsets[segments["part"][0].as_py()] + 1 + np.arange(len(keys))
        return pa.table(_decode_sort_keys(keys, columns)).append_column("rank", [ranks])

    partitioned_df = map_batches(
        runs, split_runs, "part int, keys binary"
    ).repartitionById(n_partitions, "part")
    return partitioned_df.groupBy("part").applyInArrow(
        merge_segments, _long_schema_ddl([*columns, "rank"])
    )


def _select_splitters(
    runs: DataFrame,
    columns: Sequence[str],
    stride: int,
    spacing: int,
    n_partitions: int,
    max_run_rows: int,
) -> np.ndarray:
    """Sample every `stride`-th row of each run and select every `spacing`-th sample as a splitter.

    The sample size is the number of runs times `n_partitions`, so the samples are ranked
    recursively with the same sort instead of being collected to the driver.
    """
    if n_partitions == 1 or spacing == 0:
        return np.zeros(0, _key_dtype(columns))

    def sample_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _decode_sort_keys(keys[stride // 2 :: stride], columns)
            for keys in _iter_runs(batches, columns)
        )

    samples = _build_sorted_runs(
        map_batches(runs, sample_runs, _long_schema_ddl(columns)), max_run_rows
    )
    ranked_df = _merged(samples, columns, max_run_rows, least_parts=1)
    splitters_df = ranked_df.where(
        f"rank % {spacing} = 0 AND rank < {spacing * n_partitions}"
    ).drop("rank")
    splitters = np.sort(_encode_sort_keys(splitters_df.toArrow()))
    release(samples)
    return splitters


def _long_schema_ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}` long" for name in columns)


def _key_dtype(columns: Sequence[str]) -> str:
    return f"S{8 * len(columns)}"


def _encode_sort_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Encode each row as an order-preserving byte string."""
    values = np.column_stack([column.to_numpy() for column in rows.columns])
    return (
        (values ^ _SIGN_BIT).astype(">i8").view(_key_dtype(rows.column_names)).ravel()
    )


def _decode_sort_keys(keys: np.ndarray, columns: Sequence[str]) -> pa.RecordBatch:
    values = (
        np.ascontiguousarray(keys).view(">i8").reshape(-1, len(columns)) ^ _SIGN_BIT
    )
    return pa.record_batch(list(values.T), names=list(columns))


def _read_keys(packed: pa.Array, columns: Sequence[str]) -> np.ndarray:
    return get_text_buffers(packed)[0].view(_key_dtype(columns))


def _iter_runs(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[np.ndarray]:
    for batch in batches:
        yield from (
            _read_keys(batch["keys"][i : i + 1], columns) for i in range(len(batch))
        )
