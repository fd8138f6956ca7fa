"""Hash index for selective key lookups in a large table or log without a full scan."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from pitchframe.runtime import input_bytes, materialize, max_group_rows, scratch_scope
from pitchframe.sources import files

# Up to this many hashes are pushed down as a predicate, so Parquet reads one small page per hash.
_MAX_PUSHDOWN_KEYS = 256
_MAX_PUSHDOWN_KEY_BYTES = 16 << 10
_ROWS_PER_PAGE = 128

# A bucket over the file limit is compacted into one file. Oversized buckets trigger a rebuild.
_MOST_FILES_PER_BUCKET = 32
_MAX_BYTES_PER_BUCKET = 64 << 20


class KeyIndex:
    """An index of narrow *entries* in plain Parquet, bucketed and sorted by a hash of `keys`.

    Bucket size is bounded and the bucket count grows with the entries, so lookup cost depends on
    the requested keys rather than the index size. Changes are appended with a weight, 1 for an
    insert and -1 for a delete, and the weights are summed on read.

    The index is derived from a source table or log and records which source version it reflects.
    The source rebuilds a stale index, so it is crash-safe and can be deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.spark = spark
        self.keys = sorted(keys)
        self.path = f"{folder}/{'+'.join(self.keys)}"

    @classmethod
    def all_in(cls, spark: SparkSession, folder: str) -> list[KeyIndex]:
        """Return all indexes that have been built in `folder`."""
        names = (
            name for name in files.child_names(spark, folder) if name[0] not in "._"
        )
        return [cls(spark, folder, name.split("+")) for name in names]

    def version(self) -> str | int | None:
        """Return the source version that the index reflects, or None if it needs a `rebuild`."""
        return self._state().get("version")

    def stamp(self, version: str | int | None) -> None:
        """Record that the index now reflects `version`."""
        self._save(self._state() | {"version": version})

    def rebuild(self, entries: DataFrame, version: str | int) -> None:
        """Rebuild the index with half-full buckets. `entries` must be complete and distinct."""
        num_buckets = max(
            math.ceil(2 * entries.count() / max_group_rows(self.spark)), 1
        )
        self._save({"buckets": num_buckets, "schema": entries.schema.jsonValue()})
        self._overwrite(self.spark.range(num_buckets), _with_weight(entries, 1))
        self.stamp(version)

    def can_take(self, num_entries: int) -> bool:
        """Return whether `extend`, which runs one task per bucket, can handle `num_entries`."""
        return num_entries <= self._state()["buckets"] * max_group_rows(self.spark)

    def extend(self, entries: DataFrame, replaced: DataFrame | None = None) -> None:
        """Insert `entries` and delete the `replaced` entries. Call `stamp` afterwards.

        Only the delta is written, as one new file in each affected bucket.
        """
        changes_df = _with_weight(entries, 1)
        if replaced is not None:
            changes_df = changes_df.unionByName(_with_weight(replaced, -1))
        net_weight = expr("(min(_weight) + max(_weight)) div 2 AS _weight")
        delta_df = (
            changes_df.groupBy(*entries.columns).agg(net_weight).where("_weight != 0")
        )
        self.stamp(None)
        self._write(delta_df.select("*", self._hash()), "append")

    def find(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the distinct entries matching `lookup_keys`, including any hash collisions."""
        num_buckets = self._state()["buckets"]
        hashes_df = materialize(lookup_keys.select(self._hash()).distinct())
        # Hashes are incompressible, so file size gives an upper bound on the row count.
        hash_rows = (
            hashes_df.collect()
            if input_bytes(hashes_df) <= _MAX_PUSHDOWN_KEY_BYTES
            else None
        )
        if hash_rows is not None and len(hash_rows) <= _MAX_PUSHDOWN_KEYS:
            predicate = (
                " OR ".join(f"_hash = {value}L" for (value,) in hash_rows) or "false"
            )
            matched_df = self._tidied(
                {value % num_buckets for (value,) in hash_rows}
            ).where(predicate)
        else:
            buckets_df = hashes_df.select(pmod("_hash", num_buckets)).distinct()
            buckets = (
                [0]
                if num_buckets == 1
                else [bucket for (bucket,) in buckets_df.collect()]
            )
            matched_df = self._tidied(buckets).join(hashes_df, "_hash", "left_semi")
        return self._remaining(matched_df).drop("_weight")

    def _remaining(self, changes_df: DataFrame) -> DataFrame:
        totals_df = changes_df.groupBy(*self._schema().names).agg(
            F.sum("_weight").alias("_weight")
        )
        return totals_df.where("_weight > 0")

    def _hash(self) -> Column:
        schema = self._schema()
        key_columns = (col(key).cast(schema[key].dataType) for key in self.keys)
        return xxhash64(*key_columns).alias("_hash")

    def _overwrite(self, buckets_df: DataFrame, entries: DataFrame) -> None:
        """Overwrite the given buckets with `entries`.

        Dynamic partition overwrite only replaces partitions that receive rows, so each bucket gets
        a zero-weight placeholder row.
        """
        placeholders_df = _with_weight(buckets_df.toDF("_hash"), 0)
        hashed_df = entries.select("*", self._hash())
        self._write(
            hashed_df.unionByName(placeholders_df, allowMissingColumns=True),
            "overwrite",
        )

    def _write(self, hashed_df: DataFrame, mode: str) -> None:
        bucketed_df = hashed_df.withColumn(
            "_bucket", pmod("_hash", self._state()["buckets"])
        )
        writer = (
            bucketed_df.repartition("_bucket")
            .sortWithinPartitions("_bucket", "_hash")
            .write
        )
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode=mode, partitionBy="_bucket")

    def _read(self, buckets: Collection[int]) -> DataFrame:
        folders = files.filter_existing_paths(
            self.spark, (f"{self.path}/_bucket={bucket}" for bucket in buckets)
        )
        file_schema = self._schema().add("_weight", "long").add("_hash", "long")
        return self.spark.read.schema(file_schema).parquet(*folders)

    def _tidied(self, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets, first compacting any that have too many files.

        The buckets are a representative sample, so the index is marked for a rebuild if their
        average size exceeds the limit.
        """
        changes_df = self._read(buckets)
        file_counts = Counter(
            int(path.split("/")[-2].partition("=")[2])
            for path in changes_df.inputFiles()
        )
        if fragmented := [
            bucket
            for bucket in file_counts
            if file_counts[bucket] > _MOST_FILES_PER_BUCKET
        ]:
            self._compact(fragmented)
            changes_df = self._read(buckets)
        if input_bytes(changes_df) > _MAX_BYTES_PER_BUCKET * max(len(file_counts), 1):
            self.stamp(None)
        return changes_df

    def _compact(self, buckets: list[int]) -> None:
        with scratch_scope(self.spark):
            live_df = materialize(self._remaining(self._read(buckets)))
            version = self.version()
            self.stamp(None)
            self._overwrite(self.spark.tvf.explode(lit(buckets)), live_df)
            self.stamp(version)

    def _schema(self) -> StructType:
        return StructType.fromJson(self._state()["schema"])

    def _state(self) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{self.path}/_index.json") or "{}"
        )

    def _save(self, state: dict) -> None:
        files.write_text(self.spark, f"{self.path}/_index.json", json.dumps(state))


def _with_weight(entries: DataFrame, weight: int) -> DataFrame:
    return entries.withColumn("_weight", lit(weight).cast("long"))
