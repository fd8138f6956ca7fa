"""Session defaults, shared scratch storage, and size checks for join and partition tuning."""

from __future__ import annotations

import math
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitchframe.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_GROUP_ROWS = "spark.pitchframe.maxGroupRows"
MAX_LOOKUP_BYTES = "spark.pitchframe.maxLookupBytes"
MIN_BYTES_PER_CORE = "spark.pitchframe.minBytesPerCore"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A row holds a whole document, so the default batch of 4,096 rows can reach gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Parsing compressed documents and writing many small partitions are both expensive per byte.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Listing league and season partitions on the driver is faster than running a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streaming and iterative jobs rerun the same plans; the default codegen cache is too small.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per expression costs more than planning the wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# This Parquet codec compresses JSON text to about half the size that Spark's default does.
DOCUMENT_CODEC = "zstd"

# Spark does not create input splits smaller than this, regardless of the compression ratio.
_MIN_SPLIT_BYTES = 4 << 20

# A scan task reads at most this many files, given Spark's default split size and open cost.
_MAX_CONCURRENT_WRITERS = 32

# Maps each intermediate DataFrame to the scratch directory this process wrote for it.
_stage_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("pitchframe")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Set a Spark config for jobs and streams started in this context, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers so a task can write a few partitions without sorting.

    Parsed documents are many times the size of their files, so the sort would spill them to disk.
    """
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_CONCURRENT_WRITERS
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task may process; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "1000000"))


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under `spark.checkpoint.dir`, the directory shared by all nodes."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchframe-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: `out_dir` if given, otherwise a new scratch path."""
    return str(out_dir) if out_dir else scratch_path(spark, "output")


def stage_path(spark: SparkSession) -> str:
    """Return a new scratch table path, registered for cleanup with any enclosing scope."""
    path = scratch_path(spark, "stage")
    _step_folders.get([]).append(path)
    return path


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write `df` to a table in shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    path = stage_path(spark)
    df.write.parquet(path, compression=codec)
    materialized = spark.read.schema(df.schema).parquet(path)
    _stage_folders[materialized] = path
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables of unneeded DataFrames from `materialize` or `materialize_lookup`.

    Other DataFrames are ignored, so only this process's own scratch tables can be deleted.
    """
    for df in dfs:
        if df in _stage_folders:
            files.remove(df.sparkSession, _stage_folders.pop(df))


@contextmanager
def lasting() -> Iterator[list[str]]:
    """Exempt scratch tables created in this context from cleanup by enclosing scopes.

    Required for cached values, which outlive those scopes.
    """
    scratch_dirs = []
    token = _step_folders.set(scratch_dirs)
    try:
        yield scratch_dirs
    finally:
        _step_folders.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created in this context on exit, even if an exception is raised."""
    with lasting() as scratch_dirs:
        try:
            yield
        finally:
            for path in scratch_dirs:
                files.remove(spark, path)


def materialize_and_release(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize `build_df()`, then delete the intermediate scratch tables it created."""
    with lasting() as scratch_dirs:
        df = build_df()
    materialized = materialize(df)
    for path in scratch_dirs:
        files.remove(materialized.sparkSession, path)
    return materialized


def advance_state(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize `step(state)`, then release its intermediate tables and the previous `state`."""
    next_state = materialize_and_release(lambda: step(state))
    release(state)
    return next_state


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize `df` for joins to large tables, with a broadcast hint only if it is small.

    Above the size limit a sort-merge join is used, and having this side materialized lets Spark
    split skewed partitions.
    """
    materialized = materialize(df)
    lookup = materialized.hint("broadcast" if can_broadcast(materialized) else "merge")
    _stage_folders[lookup] = _stage_folders.pop(materialized)
    return lookup


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is within the broadcast size limit for lookups.

    Row sizes are measured directly because Spark cannot estimate the size of parsed documents,
    and uses the compressed size for stored tables.
    """
    max_bytes = int(df.sparkSession.conf.get(MAX_LOOKUP_BYTES, str(32 << 20)))
    # An `Observation` would avoid this job, but leaves a session that MLlib cannot serialize.
    coalesced = df.coalesce(int(input_bytes(df)) // _MIN_SPLIT_BYTES + 1)
    [(size_bytes,)] = coalesced.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).collect()
    return size_bytes <= max_bytes


def input_bytes(df: DataFrame) -> float:
    """Return the total size in bytes of the input files of `df`, or infinity for a stream."""
    if df.isStreaming:
        return math.inf
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).computeStats().sizeInBytes()))
        for i in range(scans.size())
    )


def has_low_scan_parallelism(df: DataFrame) -> bool:
    """Return whether the input files of `df` are too small to give every core an input split."""
    min_bytes_per_core = int(
        df.sparkSession.conf.get(MIN_BYTES_PER_CORE, str(_MIN_SPLIT_BYTES))
    )
    return input_bytes(df) < core_count(df) * min_bytes_per_core


def spread(documents: DataFrame, *keys: str) -> DataFrame:
    """Repartition documents before parsing, evenly or by `keys`, if their scan leaves cores idle.

    Spark sizes tasks by compressed bytes, which underestimates JSON parsing cost about tenfold.
    """
    if not has_low_scan_parallelism(documents):
        return documents
    return documents.repartition(core_count(documents), *keys)


def core_count(df: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's session."""
    return df.sparkSession.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run a few independent Spark actions concurrently so stragglers do not leave cores idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        inherit = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit(action)) for action in actions
        ]
        return [future.result() for future in futures]
