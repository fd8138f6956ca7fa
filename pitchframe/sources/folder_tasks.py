"""List, stat, read and write large numbers of small files on the executors.

Spark's built-in file source holds the whole listing on the driver, skips empty files and fails on
names containing a colon, so tasks use PyArrow instead. All paths are relative to a root folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import cache, partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, lit, when

from pitchframe.runtime import core_count, materialize, setting
from pitchframe.sources import files

# Factory that a task calls to get the file system and the root path within it.
Opener = Callable[[], tuple[fs.FileSystem, str]]

_TASKS_PER_CORE = 2
_STATUS_SCHEMA = "STRUCT<bytes: BIGINT, micros: BIGINT>"
_ARROW_STATUS_TYPE = pa.struct({"bytes": pa.int64(), "micros": pa.int64()})

# Target batch size for file contents sent between Spark and Python. A large file may exceed it.
_BATCH_BYTES = 4 << 20


def opener_of(spark: SparkSession, root: str) -> Opener:
    """Return an `Opener` for a folder on any file system supported by both Spark and PyArrow."""
    return partial(fs.FileSystem.from_uri, files.task_uri(spark, str(root)))


def is_reachable(spark: SparkSession, root: str) -> bool:
    """Return whether PyArrow can create a client for the file system of `root`."""
    try:
        opener_of(spark, root)()
    except (pa.ArrowException, OSError):
        return False
    return True


def list_files(
    spark: SparkSession, opener: Opener, folders: Sequence[str], descend_into: str
) -> DataFrame:
    """List each file's `path` in `folders`, recursing into subfolders prefixed with `descend_into`.

    The traversal is breadth-first, with each level's folders distributed across tasks. A task holds
    at most one folder's listing in memory, and listings of locally mounted folders are streamed.
    `status` is null unless the listing includes it, as it does for remote stores.
    """
    schema = pa.schema(
        {"path": pa.string(), "isFolder": pa.bool_(), "status": _ARROW_STATUS_TYPE}
    )

    def iter_entries(filesystem: fs.FileSystem, folder: str) -> Iterator[tuple]:
        if filesystem.get_file_info(folder).type != fs.FileType.Directory:
            return
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(folder) as dir_entries:
                valid_entries = (
                    entry for entry in dir_entries if entry.is_file() or entry.is_dir()
                )
                yield from (
                    (entry.name, entry.is_dir(), None) for entry in valid_entries
                )
            return
        for entry in filesystem.get_file_info(fs.FileSelector(folder)):
            status = (entry.size, entry.mtime_ns // 1000) if entry.is_file else None
            yield entry.base_name, not entry.is_file, status

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = opener()
        entries = (
            (f"{folder}/{name}", is_folder, status)
            for batch in batches
            for folder in batch["path"].to_pylist()
            for name, is_folder, status in iter_entries(filesystem, f"{root}/{folder}")
            if (
                name.startswith(descend_into) if is_folder else not name.startswith(".")
            )
        )
        for chunk in batched(entries, 10_000):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    start_path = lit(list(folders))[col("id").cast("int")].alias("path")
    pending_df = spark.range(0, len(folders), 1, len(folders)).select(start_path)
    file_dfs = []
    while True:
        listing_df = pending_df.mapInArrow(
            list_folders, f"path STRING, isFolder BOOLEAN, status {_STATUS_SCHEMA}"
        )
        level_df = materialize(listing_df)
        file_dfs.append(level_df.where("NOT isFolder").drop("isFolder"))
        subfolders_df = level_df.where("isFolder").select("path")
        if not (count := subfolders_df.count()):
            return reduce(DataFrame.union, file_dfs)
        pending_df = subfolders_df.repartition(
            min(count, _TASKS_PER_CORE * core_count(subfolders_df))
        )


def with_status(listed: DataFrame, opener: Opener) -> DataFrame:
    """Replace `status` with `bytes` and `fetchedAt`, the file's last modification time.

    A missing status costs one file system call. The lookup is a column expression, so it runs only
    for rows that pass the query plan's filters, and only if the plan uses its result.
    """

    @arrow_udf(_STATUS_SCHEMA)
    def fetch_status(paths: pa.Array) -> pa.Array:
        filesystem, root = opener()
        file_infos = (
            path and filesystem.get_file_info(f"{root}/{path}")
            for path in paths.to_pylist()
        )
        statuses = [
            (f.size, f.mtime_ns // 1000) if f and f.is_file else None
            for f in file_infos
        ]
        return pa.array(statuses, _ARROW_STATUS_TYPE)

    status = coalesce("status", fetch_status(when(isnull("status"), col("path"))))
    return listed.withColumn("status", status).selectExpr(
        "* EXCEPT (status)",
        "status.bytes",
        "timestamp_micros(status.micros) AS fetchedAt",
    )


def read_file_text(path: Column, opener: Opener, missing_ok: bool = False) -> Column:
    """Read the whole file at each path as a string. Null paths yield null without any I/O."""

    def read_bytes(
        filesystem: fs.FileSystem, root: str, relative_path: str
    ) -> bytes | None:
        try:
            with filesystem.open_input_stream(
                f"{root}/{relative_path}", compression=None
            ) as file:
                return file.read()
        except FileNotFoundError:
            if missing_ok:
                return None
            raise

    @arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_opener = cache(opener)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for relative_path in paths.to_pylist():
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
                contents.append(
                    relative_path and read_bytes(*cached_opener(), relative_path)
                )
                buffered_bytes += len(contents[-1] or b"")
            yield pa.array(contents, pa.binary())

    return read_contents(path).cast("string")


def write_files(rows: DataFrame, opener: Opener) -> None:
    """Write each row's `text` to its `path`, preserving row order within a task.

    Each file is written atomically. On a locally mounted file system, its modification time is set
    to `micros`.

    File systems serialize file creation within a folder, so each task writes temporary files to its
    own hidden staging folder. Tasks then contend only when moving files into place.
    """

    def write_file(
        filesystem: fs.FileSystem, path: str, text: pa.Buffer, mtime_micros: int
    ) -> None:
        with filesystem.open_output_stream(path, compression=None) as file:
            file.write(text)
        if isinstance(filesystem, fs.LocalFileSystem):
            os.utime(path, ns=(mtime_micros * 1000,) * 2)

    def iter_files(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer, int]]:
        buffers = (text.as_buffer() for text in batch["text"])
        return zip(batch["path"].to_pylist(), buffers, batch["micros"].to_pylist())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = opener()
        ensure_dir = cache(filesystem.create_dir)
        cleanup_stack = ExitStack()
        # Object store writes are already atomic, and a rename would copy the object.
        use_staging = filesystem.type_name in ("local", "hdfs")

        @cache
        def get_staging_path(*folders: str) -> str:
            staging_dir = "/".join([root, *folders, f".{uuid.uuid4().hex}"])
            filesystem.create_dir(staging_dir)
            cleanup_stack.callback(filesystem.delete_dir, staging_dir)
            return f"{staging_dir}/.draft"

        with cleanup_stack:
            for path, text, mtime_micros in (
                file for batch in batches for file in iter_files(batch)
            ):
                target_path, folders = f"{root}/{path}", path.split("/")[:-1]
                ensure_dir(target_path.rpartition("/")[0])
                # A kind can have many shards, so they share one staging folder.
                write_path = (
                    get_staging_path(*folders[:2]) if use_staging else target_path
                )
                write_file(filesystem, write_path, text, mtime_micros)
                if use_staging:
                    filesystem.move(write_path, target_path)
        return iter(())

    with setting(
        rows.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    ):
        rows.mapInArrow(write_partition, "path STRING").write.save(
            format="noop", mode="append"
        )
