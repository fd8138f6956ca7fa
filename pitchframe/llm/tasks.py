"""Shared utilities for running NumPy over Arrow batches with bounded memory."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from pitchframe.runtime import scratch_path
from pitchframe.sources.files import write_bytes

# Limit the batch size, since intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 4 << 20

_contexts_with_library = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, in case it is installed only on the driver."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{scratch_path(spark, package_dir.name)}.zip"
        write_bytes(spark, path, archive.getvalue())
        sc.addPyFile(path)
    _contexts_with_library.add(sc)


def sanitize_text(column: str | Column) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid name collisions with operator columns."""
    return docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow` after distributing this package to the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF that applies `func` to size-bounded slices of sanitized, non-null text."""
    ship_library(spark)

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts, 1 << 20)]
        )

    return lambda column: apply_to_slices(sanitize_text(column))


def slices_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_size` items, or a single oversized row."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `target_bytes` each, without splitting any text."""
    return slices_by_size(get_text_buffers(texts)[1], target_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about `target_bytes` in its `text` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def rebatch_by_row_count(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly `batch_size`. The last batch may be smaller."""
    pending, pending_rows = [], 0
    for batch in batches:
        pending.append(batch)
        pending_rows += len(batch)
        if pending_rows >= batch_size:
            combined, pending_rows = (
                pa.concat_batches(pending),
                pending_rows % batch_size,
            )
            yield from (
                combined[i : i + batch_size]
                for i in range(0, len(combined) - pending_rows, batch_size)
            )
            pending = [combined[len(combined) - pending_rows :]]
    if pending_rows:
        yield pa.concat_batches(pending)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the per-text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending at the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return np.cumsum(offsets, out=offsets)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with at least `min_width` columns."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Apply `func` to each batch of `df` and sum the resulting matrices.

    Per-partition sums are combined in a shuffle, so the driver collects only one matrix regardless
    of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(func, batches), np.zeros(shape)).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total[cells]})

    partial_sums = map_batches(df, sum_partition, "cell long, value double")
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total


def pack_ids(ids: np.ndarray) -> bytes:
    """Compress token ids for scratch tables and shuffles.

    Each byte plane is compressed as a separate block because the high bytes have low entropy.
    """
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def unpack_ids(packed: bytes) -> np.ndarray:
    """Decompress token ids produced by `pack_ids`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<i4").ravel()
