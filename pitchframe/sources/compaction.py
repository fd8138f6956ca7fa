"""Small-file compaction and log snapshots that keep reads fast after many small batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace

from pitchframe.sources.tables import BatchLog, Table

# Spark estimates that opening a file costs as much as scanning this many bytes.
SMALL_FILE_BYTES = 4 << 20

_BATCHES_PER_SNAPSHOT = 32


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the file count (`parts`) and total `bytes` per `folder`, without opening any file."""
    files_df = table.spark.read.load(table.path, "binaryFile", recursiveFileLookup=True)
    folder = regexp_replace("path", r"/[^/]*\z", "").alias("folder")
    return files_df.groupBy(folder).agg(
        expr("count(*) AS parts"), expr("sum(length) AS bytes")
    )


def compact(table: Table, small_bytes: int = SMALL_FILE_BYTES) -> int:
    """Compact partitions fragmented by appends and return how many were compacted.

    A partition qualifies if it has multiple files averaging under `small_bytes`. This avoids
    rewriting a large partition for a few small files and bounds the work by the number of files
    merged. No other partition is read. The table's next writer completes an interrupted compaction.

    Raises ValueError for an unpartitioned table: it may be a streaming source, as a manifest is,
    and rewriting its files would make the stream reprocess every row.
    """
    if not table.partition_by:
        raise ValueError(f"{table.path} has no partitions, so it cannot be compacted.")
    fragmented_df = get_partition_file_stats(table).where(
        f"parts > 1 AND bytes < parts * {int(small_bytes)}L"
    )
    folders = [folder for (folder,) in fragmented_df.select("folder").collect()]
    if folders:
        table.repack(folders)
    return len(folders)


class LogSummary:
    """Incremental aggregate of a log, computed from the latest snapshot plus subsequent batches.

    `combine` aggregates rows matching `schema` into rows of the same schema. It must give the same
    result on partially aggregated input, as sums, minima and set unions do.

    Snapshots are stored in `{log}.summary`, keyed by the last batch they include. They are
    immutable, so reads are safe during writes, and only the latest is read. They are derived from
    the log: without that folder, reads are slower but return the same result.
    """

    def __init__(
        self, log: BatchLog, schema: str, combine: Callable[[DataFrame], DataFrame]
    ):
        self.log = log
        self._schema = schema
        self._combine = combine
        self._snapshots = BatchLog(log.spark, f"{log.path}.summary")

    def read(self) -> DataFrame:
        """Return the aggregate of all committed batches."""
        return self._combine(self._parts(self._covered()).drop("batch"))

    def catch_up(self) -> None:
        """Write a snapshot if enough new batches have accumulated. For the log's writer only.

        The snapshot stops before the first missing batch, which may still be committed later.
        """
        snapshot_batch = last_batch = self._covered()
        committed_batches = set(self.log.batches(after=snapshot_batch))
        while last_batch + 1 in committed_batches:
            last_batch += 1
        if last_batch - snapshot_batch >= _BATCHES_PER_SNAPSHOT:
            input_df = (
                self._parts(snapshot_batch)
                .where(f"batch <= {last_batch}")
                .drop("batch")
            )
            self._snapshots.append(
                self._combine(input_df).hint("rebalance"), last_batch
            )

    def _covered(self) -> int:
        return self._snapshots.next_batch() - 1

    def _parts(self, snapshot_batch: int) -> DataFrame:
        snapshot_df = self._snapshots.read(
            self._schema, after=snapshot_batch - 1
        ).where(f"batch = {snapshot_batch}")
        return snapshot_df.unionByName(
            self.log.read(self._schema, after=snapshot_batch)
        )
