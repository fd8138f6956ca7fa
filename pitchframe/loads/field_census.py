"""A persistent profile of event fields, so that each file is scanned for its schema only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from pitchframe.operators.landings import find_unprocessed_files
from pitchframe.operators.open_schema import (
    FieldPath,
    profile_field_kinds,
    json_type,
    resolve_field_types,
)
from pitchframe.operators.reshape import union_batches
from pitchframe.runtime import scratch_scope
from pitchframe.sources.compaction import LogSummary
from pitchframe.sources.tables import BatchLog

# The `part` column distinguishes field entries from file entries.
_FIELD_SCHEMA = "league STRING, steps STRING, path STRING, kind STRING, fetchedAt TIMESTAMP, part STRING"
_FILE_SCHEMA = "fileKey STRING, fetchedAt TIMESTAMP"
_VERSION_KEYS = ["fileKey", "fetchedAt"]


class FieldCensus:
    """Tracks the value types observed per field and league, and which files have been profiled.

    Types are merged by set union, so batching and order do not affect the result. A batch's file
    and field entries are committed atomically. A refetched file is profiled again, and the fields
    of its earlier version are retained, so columns are never dropped.

    Files are looked up by key and fields are read from a summary, so neither scans the whole log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path, ["part"])
        self._fields = LogSummary(self._log, _FIELD_SCHEMA, _aggregate_first_seen)

    def update(self, files: DataFrame) -> None:
        """Profile any event `files` not seen before. The input must include their match keys."""
        with scratch_scope(files.sparkSession):
            profiled_files = self._log.rows_with(files.select("fileKey"), _FILE_SCHEMA)
            new_files = find_unprocessed_files(
                files, profiled_files.select(*_VERSION_KEYS)
            )
            if new_files is not None:
                field_entries = profile_field_kinds(new_files).selectExpr(
                    "*", "'fields' AS part"
                )
                self._log.append(
                    union_batches(
                        field_entries,
                        new_files.selectExpr(*_VERSION_KEYS, "'files' AS part"),
                    )
                )
        self._fields.catch_up()

    def fields(self, files: DataFrame) -> dict[FieldPath, DataType]:
        """Update the profile with `files` and return the field types for their leagues."""
        self.update(files)
        leagues = files.select("league").distinct()
        return resolve_field_types(
            self._fields.read().join(leagues, "league", "left_semi")
        )

    def first_uses(self) -> DataFrame:
        """Return the earliest fetch time for each league, dotted field path and JSON type."""
        named_fields = self._fields.read().where("path IS NOT NULL")
        grouped = named_fields.groupBy(
            "league", "path", expr(f"{json_type('kind')} AS jsonType")
        )
        return grouped.agg(F.min("fetchedAt").alias("firstFetchedAt"))


def _aggregate_first_seen(entries: DataFrame) -> DataFrame:
    grouped = entries.where("part = 'fields'").groupBy(
        "league", "steps", "path", "kind", "part"
    )
    return grouped.agg(F.min("fetchedAt").alias("fetchedAt"))
