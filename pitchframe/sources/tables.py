"""Tables stored as plain partitioned folders, with overwrite, append and merge support.

Any engine can read them. A single writer is assumed. If the target folder has a different layout,
the writer fails before writing anything.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial
from itertools import batched
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, floor, pmod, to_json, xxhash64
from pyspark.sql.types import StructType

from pitchframe.operators.joins import null_safe_semi_join, null_safe_anti_join
from pitchframe.operators.reshape import quote_path
from pitchframe.runtime import (
    DOCUMENT_CODEC,
    run_concurrently,
    input_bytes,
    materialize,
    max_group_rows,
    scratch_scope,
    unsorted_writes,
)
from pitchframe.sources import files
from pitchframe.sources.key_index import KeyIndex

Scope = DataFrame | Literal["all"] | None

# Spark writes empty strings to the null partition, so they are stored as this sentinel instead.
_EMPTY_TEXT = "__EMPTY_TEXT__"

# Up to this many partitions are read directly by path, without listing the whole table.
_MAX_PRUNING_PARTITIONS = 256

_MAX_CONCURRENT_JOBS = 16

# At or above this size, writing a partition twice costs more than running a separate job for it.
_LARGE_PARTITION_BYTES = 1 << 20


class LayoutError(FileExistsError, ValueError):
    """Raised when a folder's contents are incompatible with what a job is about to write."""


class Table:
    """A folder of Parquet or JSON files that is updated one partition at a time.

    The schema is stored with the data in `_table.json`, so an empty table keeps its types and a
    partition such as `season=2024` is read back as a string. Rows are shuffled by partition before
    writing. Disabling `cluster` avoids the shuffle but produces more files.

    Spark swaps overwritten partitions one by one, so a failure mid-commit could lose some.
    Changes to an existing table are therefore fully staged in `{path}.pending` first, and the
    next writer completes any interrupted commit. Large partitions updated by key are written only
    once: they are staged in the table's layout and their part files are then moved into place.

    Key lookups use a `KeyIndex` in `{path}.keys`, which maps each key to its partitions. It is
    built on the first lookup by those columns and then maintained by keyed updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        cluster: bool = True,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.cluster = cluster
        self._pending = f"{self.path}.pending"
        self._indexes = f"{self.path}.keys"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table with its stored partitioning and file format."""
        metadata = cls(spark, path)._description()
        return cls(spark, path, metadata["partitionBy"], metadata["format"])

    def exists(self) -> bool:
        """Return whether the table's initial write has completed."""
        return bool(files.read_text(self.spark, f"{self.path}/_table.json"))

    def check_layout(self, rows: DataFrame | None = None) -> None:
        """Raise LayoutError unless the folder is unused or matches this layout and `rows`."""
        if not self.exists():
            found = files.child_names(self.spark, self.path)
            if found and not files.exists(self.spark, f"{self._pending}/_CLAIMED"):
                raise LayoutError(
                    f"{self.path} is not a table: it holds {max(found)!r}."
                )
            return
        metadata = self._description()
        found = metadata["format"], metadata["partitionBy"]
        if found != (self.file_format, self.partition_by):
            raise LayoutError(f"{self.path} is {found[0]} partitioned by {found[1]}.")
        column_types = {
            field.name: field.dataType.simpleString() for field in self._schema()
        }
        if rows is not None and dict(rows.dtypes) != column_types:
            raise LayoutError(
                f"{self.path} has the columns {column_types}, not {dict(rows.dtypes)}."
            )

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._load([self.path])

    def read_for_update(self, like: DataFrame | None = None) -> DataFrame:
        """Read the table after completing any interrupted commit.

        If `like` is given and the table does not exist, return an empty DataFrame with its schema.
        """
        self._recover()
        return self.read() if like is None or self.exists() else like.limit(0)

    def rows_with(self, keys: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Like `read_for_update`, but return only the rows that match `keys`.

        Matching is null-safe and reads only the relevant partitions. `keys` is evaluated twice.
        """
        self._recover()
        if like is not None and not self.exists():
            return like.limit(0)
        return null_safe_semi_join(self._read_partitions(self._locate(keys)), keys)

    def remember(self, name: str, value: object) -> None:
        """Cache a small JSON value for the current table version."""
        files.write_text(
            self.spark, f"{self.path}/_{name}", json.dumps([self._version(), value])
        )

    def recall(self, name: str) -> object:
        """Return a value cached by `remember`, or None if it is missing or stale."""
        self._recover()
        cached_json = files.read_text(self.spark, f"{self.path}/_{name}")
        version, value = json.loads(cached_json or "[null, null]")
        return value if version == self._version() else None

    def with_shelf(
        self, rows: DataFrame, key_columns: Sequence[str], row_weight: int = 1
    ) -> DataFrame:
        """Add the `shelf` partition column, a bucket number, to the materialized DataFrame `rows`.

        Buckets are filled sequentially, each sized for one task, so partition size stays bounded
        as the table grows and rows that arrive together are colocated. Rows with equal
        `key_columns` share a bucket, and each counts as `row_weight` ordinary rows. The bucket
        number affects only physical placement.
        """
        counter_path = f"{self._indexes}/_shelved"
        weighted_count = row_weight * rows.count()
        offset = int(files.read_text(self.spark, counter_path) or 0)
        files.write_text(self.spark, counter_path, str(offset + weighted_count))
        position = pmod(xxhash64(*key_columns), max(weighted_count, 1)) + offset
        return rows.withColumn("shelf", floor(position / max_group_rows(self.spark)))

    def replace(self, rows: DataFrame, scope: Scope = None) -> None:
        """Overwrite the partitions present in `rows` and truncate the other partitions in `scope`.

        `scope` holds values of some or all partition columns, or is "all" for the whole table.
        Files in the remaining partitions are untouched.
        """
        if not self.exists():
            self._create(rows)
            return
        if not self.partition_by:
            # An unpartitioned overwrite deletes the old data first, so materialize the new rows.
            with scratch_scope(self.spark):
                self._create(materialize(rows))
            return
        self._recover()
        stale_partitions = (
            [] if scope is None else self._partitions_of(self._within(scope))
        )
        self._stage(rows, stale_partitions, others_too=True)
        self._publish_pending()

    def append(self, rows: DataFrame) -> None:
        """Append `rows` without rewriting existing files. Each index also evaluates `rows`."""
        if not self.exists():
            self._create(rows)
            return
        self.check_layout(rows)
        self._publish_pending()
        with self._indexing(rows):
            self._write(rows, "append")

    def upsert(self, rows: DataFrame, keys: DataFrame) -> None:
        """Delete the existing rows that match `keys` and insert `rows`.

        Matching is null-safe. Only affected partitions are read and rewritten. If `keys` includes
        the partition columns, it determines those partitions, and `rows` must fall within them.
        """
        if not self.exists():
            self._create(rows)
            return
        self._recover()
        partitions = self._locate(keys, None if self._names_partitions(keys) else rows)
        self._revise(
            partitions, lambda df: null_safe_anti_join(df, keys).unionByName(rows)
        )

    def merge(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge `rows` into the existing rows with the same keys.

        `combine` reduces the union of existing and new rows to one row per key, which must stay in
        the partition of one of its input rows. `rows` is evaluated more than once.
        """
        if not self.exists():
            self._create(combine(rows))
            return
        self._recover()
        partitions = self._locate(rows.select(*key_columns), rows)
        self._revise(partitions, lambda df: combine(df.unionByName(rows)))

    def repack(self, folders: Sequence[str]) -> None:
        """Compact the given partition folders into as few files as their size allows.

        The data is unchanged, so indexes and cached values stay valid.
        """
        self._recover()
        version = self._version()
        rows = self._load(
            files.filter_existing_paths(self.spark, folders), basePath=self.path
        )
        Table(self.spark, self.path, self.partition_by, self.file_format).replace(rows)
        files.write_text(self.spark, f"{self.path}/_version", version)

    def _recover(self) -> None:
        self.check_layout()
        self._publish_pending()

    def _version(self) -> str:
        """Return the version token, which every write regenerates before modifying a file."""
        return files.read_text(self.spark, f"{self.path}/_version") or ""

    def _description(self) -> dict:
        text = files.read_text(self.spark, f"{self.path}/_table.json")
        if not text:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return json.loads(text)

    def _schema(self) -> StructType:
        return StructType.fromJson(self._description()["schema"])

    def _describe(self, schema: StructType) -> None:
        metadata = {
            "format": self.file_format,
            "partitionBy": self.partition_by,
            "schema": schema.jsonValue(),
        }
        files.write_text(self.spark, f"{self.path}/_table.json", json.dumps(metadata))

    def _partition(self) -> Column:
        """Encode a row's partition values as a JSON array. Filtering on it prunes partitions."""
        return to_json(array(*(col(name).cast("string") for name in self.partition_by)))

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        return _collect_partitions(
            self._entries(rows.select(*self.partition_by).distinct())
        )

    def _within(self, scope: DataFrame | Literal["all"]) -> DataFrame:
        if not isinstance(scope, DataFrame):
            return self.read()
        if self._names_partitions(scope):
            return self.rows_with(scope)
        return self.read().join(scope, scope.columns, "left_semi")

    def _entries(self, rows: DataFrame, key_columns: Sequence[str] = ()) -> DataFrame:
        """Select each row's `key_columns` and its partition."""
        if not self.partition_by:
            raise ValueError(
                f"{self.path} has no partitions, so it can only be replaced whole."
            )
        return rows.select(*key_columns, self._partition().alias("_partition"))

    def _names_partitions(self, keys: DataFrame) -> bool:
        return set(self.partition_by) <= set(keys.columns)

    def _locate(
        self, keys: DataFrame, incoming_df: DataFrame | None = None
    ) -> list[str]:
        """Return the partitions that may contain `keys`, plus the partitions of `incoming_df`."""
        with scratch_scope(self.spark):
            if self._names_partitions(keys):
                partitions_df = self._entries(keys)
            else:
                index = KeyIndex(self.spark, self._indexes, keys.columns)
                if index.version() != self._version():
                    entries = self._entries(self.read(), index.keys)
                    index.rebuild(materialize(entries.distinct()), self._version())
                partitions_df = index.find(keys).select("_partition")
            if incoming_df is not None:
                partitions_df = partitions_df.union(self._entries(incoming_df))
            return _collect_partitions(partitions_df)

    @contextmanager
    def _indexing(
        self, rows: DataFrame, existing_df: DataFrame | None = None
    ) -> Iterator[None]:
        """Keep up-to-date indexes in sync with a write that replaces `existing_df` with `rows`."""
        indexes = KeyIndex.all_in(self.spark, self._indexes)
        current_indexes = [
            index for index in indexes if index.version() == self._version()
        ]
        for index in current_indexes:
            old_entries = (
                None if existing_df is None else self._entries(existing_df, index.keys)
            )
            index.extend(self._entries(rows, index.keys), old_entries)
        yield
        for index in current_indexes:
            index.stamp(self._version())

    def _load(self, folders: list[str], **options: str) -> DataFrame:
        schema = self._schema()
        stored_df = self.spark.read.load(
            folders, format=self.file_format, schema=schema, **options
        )
        reordered_df = stored_df.select(*(quote_path([name]) for name in schema.names))
        return self._respell_partitions(reordered_df, _EMPTY_TEXT, "")

    def _read_partitions(self, partitions: list[str]) -> DataFrame:
        if len(partitions) > _MAX_PRUNING_PARTITIONS:
            return self.read().where(self._partition().isin(partitions))
        folders = files.filter_existing_paths(
            self.spark, map(self._folder_of, partitions)
        )
        return self._load(folders, basePath=self.path)

    def _folder_of(self, partition: str, root: str | None = None) -> str:
        catalog_utils = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        values = (
            _EMPTY_TEXT if value == "" else value for value in json.loads(partition)
        )
        path_segments = map(
            catalog_utils.getPartitionPathString, self.partition_by, values
        )
        return "/".join([root or self.path, *path_segments])

    def _create(self, rows: DataFrame) -> None:
        self.check_layout()
        files.write_text(self.spark, f"{self._pending}/_CLAIMED")
        self._write(rows, "overwrite")
        self._describe(rows.schema)

    def _respell_partitions(self, rows: DataFrame, old: str, new: str) -> DataFrame:
        string_columns = [
            name for name in self.partition_by if (name, "string") in rows.dtypes
        ]
        return rows.withColumns(
            {n: expr(f"if(`{n}` = '{old}', '{new}', `{n}`)") for n in string_columns}
        )

    def _renew_version(self) -> None:
        files.write_text(self.spark, f"{self.path}/_version", secrets.token_hex(16))

    def _write(self, rows: DataFrame, mode: str) -> None:
        self._renew_version()
        self._lay_out(rows, self.path, mode, partitionOverwriteMode="dynamic")

    def _lay_out(self, rows: DataFrame, root: str, mode: str, **options: str) -> None:
        rows = self._respell_partitions(rows, "", _EMPTY_TEXT)
        if self.cluster and self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        # A unique attempt directory prevents committing files left behind by a killed job.
        writer = rows.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(30)
        )
        if self.file_format == "parquet":
            writer.option("compression", DOCUMENT_CODEC)
        with nullcontext() if self.cluster else unsorted_writes(rows.sparkSession):
            writer.save(root, self.file_format, mode, self.partition_by, **options)

    def _revise(
        self, partitions: list[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given partitions by applying `transform` to their rows."""
        if partitions:
            existing_df = self._read_partitions(partitions)
            has_large_partitions = input_bytes(
                existing_df
            ) >= _LARGE_PARTITION_BYTES * len(partitions)
            self._stage(
                transform(existing_df), partitions, movable=has_large_partitions
            )
            with self._indexing(self._pending_rows(), existing_df):
                self._publish_pending()

    def _stage(
        self,
        rows: DataFrame,
        partitions: list[str],
        others_too: bool = False,
        movable: bool = False,
    ) -> None:
        """Stage `rows` to replace `partitions`. Rows in other partitions require `others_too`."""
        self.check_layout(rows)
        if movable:
            self._lay_out(
                rows, self._pending, "overwrite", partitionOverwriteMode="static"
            )
            staged_partitions = set(self._partitions_of(self._load([self._pending])))
            files.write_text(
                self.spark,
                f"{self._pending}/_MOVABLE",
                json.dumps(sorted(staged_partitions)),
            )
        else:
            rows.write.parquet(
                self._pending, mode="overwrite", compression=DOCUMENT_CODEC
            )
            staged_partitions = set(self._partitions_of(self._pending_rows()))
        if not others_too and not staged_partitions <= set(partitions):
            raise ValueError(
                f"Rows fall outside their keys' partitions: {staged_partitions - set(partitions)}."
            )
        partitions_to_truncate = sorted(set(partitions) - staged_partitions)
        files.write_text(
            self.spark, f"{self._pending}/_READY", json.dumps(partitions_to_truncate)
        )

    def _pending_rows(self) -> DataFrame:
        if files.exists(self.spark, f"{self._pending}/_MOVABLE"):
            return self._load([self._pending])
        return self.spark.read.schema(self._schema()).parquet(self._pending)

    def _publish_pending(self) -> None:
        ready_marker = files.read_text(self.spark, f"{self._pending}/_READY")
        if not ready_marker or files.exists(self.spark, f"{self._pending}/_PUBLISHED"):
            return
        if movable_marker := files.read_text(self.spark, f"{self._pending}/_MOVABLE"):
            self._renew_version()
            self._for_each(json.loads(movable_marker), self._move_in)
        else:
            self._write(self._pending_rows(), "overwrite")
        self._empty(json.loads(ready_marker))
        files.write_text(self.spark, f"{self._pending}/_PUBLISHED")

    def _move_in(self, partition: str) -> None:
        """Replace a partition's data with its staged part files, resuming an interrupted move."""
        source = self._folder_of(partition, self._pending)
        target = self._folder_of(partition)
        part_files = [
            name
            for name in files.child_names(self.spark, source)
            if name[0] not in "._"
        ]
        if part_files and not files.exists(self.spark, f"{source}/_MOVING"):
            self._write_nothing(partition)
            files.write_text(self.spark, f"{source}/_MOVING")
        for name in part_files:
            files.move(self.spark, f"{source}/{name}", f"{target}/{name}")

    def _empty(self, partitions: list[str]) -> None:
        """Truncate each partition to an empty file; dynamic overwrite skips those without rows."""
        self._for_each(partitions, self._write_nothing)

    def _write_nothing(self, partition: str) -> None:
        empty_df = self._load([]).drop(*self.partition_by).limit(0)
        empty_df.write.save(self._folder_of(partition), self.file_format, "overwrite")

    def _for_each(self, partitions: list[str], action: Callable[[str], None]) -> None:
        for chunk in batched(partitions, _MAX_CONCURRENT_JOBS):
            run_concurrently(
                self.spark, *(partial(action, partition) for partition in chunk)
            )


def _collect_partitions(entries: DataFrame) -> list[str]:
    """Collect distinct partitions. The result is no larger than the table's directory listing."""
    return [value for (value,) in entries.distinct().collect()]


class BatchLog:
    """An append-only log of numbered batches, each committed atomically.

    Appends, key lookups and reads of the latest batches avoid listing earlier batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = list(partition_by)
        self._markers = f"{self.path}/_committed"

    def check_layout(self) -> None:
        """Raise LayoutError if the folder contains anything but batches and their metadata."""
        for name in files.child_names(self.spark, self.path):
            if name not in ("_committed", "_keys") and not name.startswith("batch="):
                raise LayoutError(
                    f"{self.path} is not a log of batches: it holds {name!r}."
                )

    def batches(self, after: int = -1) -> list[int]:
        """Return the committed batch ids greater than `after`, in ascending order."""
        if after >= 0:
            return list(filter(self._is_complete, range(after + 1, self.next_batch())))
        names = files.child_names(self.spark, self._markers)
        return sorted(int(name) for name in names if name.isdigit())

    def next_batch(self) -> int:
        """Return the next batch id, starting from 0.

        The highest id is recorded just before its batch commits, so a directory listing is only
        needed after a crash between the two writes.
        """
        highest_batch = int(
            files.read_text(self.spark, f"{self._markers}/highest") or -1
        )
        if self._is_complete(highest_batch) and not self._is_complete(
            highest_batch + 1
        ):
            return highest_batch + 1
        return max(self.batches(), default=-1) + 1

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Write `rows` as a batch, unless it is already committed, and return the batch's rows."""
        if (next_batch := self.next_batch()) == 0:
            self.check_layout()
        batch = next_batch if batch is None else batch
        folder = f"{self.path}/batch={batch}"
        if not self._is_complete(batch):
            writer = rows.write.option("partitionOverwriteMode", "static")
            writer.parquet(folder, mode="overwrite", partitionBy=self.partition_by)
            if batch >= next_batch:
                files.write_bytes(self.spark, f"{self._markers}/highest", b"%d" % batch)
            files.write_text(self.spark, f"{self._markers}/{batch}")
        return self.spark.read.schema(rows.schema).parquet(folder)

    def read(self, schema: StructType | str, after: int = -1) -> DataFrame:
        """Read the committed batches with ids above `after`, as `schema` plus a `batch` column."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        reader = self.spark.read.schema(StructType([*struct_type]).add("batch", "long"))
        folders = [f"{self.path}/batch={batch}" for batch in self.batches(after)]
        return (reader.option("basePath", self.path) if folders else reader).parquet(
            *folders
        )

    def rows_with(self, keys: DataFrame, schema: StructType | str) -> DataFrame:
        """Like `read`, but return only the distinct rows that match `keys`.

        Rows come from a `KeyIndex`, which is first updated with batches added since its last use.
        The first lookup fixes its columns, so all lookups by these keys must use the same `schema`.
        """
        last_batch = self.next_batch() - 1
        if last_batch < 0:
            return self.read(schema)
        index = KeyIndex(self.spark, f"{self.path}/_keys", keys.columns)
        if (indexed_batch := index.version()) is None:
            index.rebuild(self.read(schema).distinct(), last_batch)
        elif indexed_batch < last_batch:
            index.extend(self.read(schema, after=indexed_batch))
            index.stamp(last_batch)
        return null_safe_semi_join(index.find(keys), keys)

    def _is_complete(self, batch: int) -> bool:
        return files.exists(self.spark, f"{self._markers}/{batch}")


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    scope: Scope = None,
    **table_options,
) -> DataFrame:
    """Write `rows` using `Table.replace` and return the whole table."""
    table = Table(rows.sparkSession, path, partition_by, **table_options)
    table.replace(rows, scope)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table with the column order and types it was written with."""
    return Table.open(spark, path).read()
