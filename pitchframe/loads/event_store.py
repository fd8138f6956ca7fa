"""The stored event table, plus the metadata tables that let loads avoid scanning it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from pitchframe.functions.documents import json_list_length
from pitchframe.operators.events import EVENT_LIST
from pitchframe.operators.landings import find_unprocessed_files
from pitchframe.readers import SwReader
from pitchframe.runtime import materialize, scratch_scope
from pitchframe.sources.compaction import SMALL_FILE_BYTES, compact
from pitchframe.sources.tables import Table

_FILE_KEYS = ("league", "fileKey", "matchDate")


class EventStore:
    """Manages `{out_dir}/events`, a ledger of its loaded files, and per-league high-water marks.

    The ledger and marks are updated with each appended batch. If the table changes in any other way
    (a rebuild, a complete log upsert or an interrupted batch), they are recomputed from it. Each
    part file holds all events of its source files, so a recount shows exactly what is missing.
    """

    def __init__(self, reader: SwReader, out_dir: str):
        self.reader = reader
        self.table = Table(reader.spark, f"{out_dir}/events", ["league"], cluster=False)
        self._ledger = Table(reader.spark, f"{out_dir}/events.files")
        self._marks = Table(reader.spark, f"{out_dir}/events.marks")

    def ledger(self) -> DataFrame:
        """Return each loaded file's league, fileKey, matchDate and `events` count (possibly 0)."""
        return self._ledger.read()

    def marks(self) -> DataFrame:
        """Return each league's `latestDate` of a loaded match and its `files` and `events` counts."""
        return self._marks.read()

    def add(self, files: DataFrame) -> None:
        """Append the events of any `files` that have not been loaded yet."""
        with scratch_scope(self.reader.spark):
            selected_files = self.reader.event_files(files)
            if not self.table.exists():
                self.table.replace(self.reader.events(files))
                self._recount(also_loaded=selected_files)
                return
            has_metadata = self._ledger.exists() and self._marks.exists()
            if not (self.table.recall("counted") and has_metadata):
                self._recount(also_loaded=selected_files.limit(0))
            if (
                new_files := find_unprocessed_files(
                    selected_files, self.ledger().select("fileKey")
                )
            ) is not None:
                self._append(new_files)

    def compact(self, small_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact the small files left by loads, without forcing a recount on the next load."""
        if compact(self.table, small_bytes) and self._ledger.exists():
            self._ledger.replace(self.ledger().hint("rebalance"))

    def _append(self, files: DataFrame) -> None:
        event_count = (
            zeroifnull(json_list_length("body", EVENT_LIST))
            .cast("long")
            .alias("events")
        )
        entries = materialize(files.select(*_FILE_KEYS, event_count))
        self.table.append(self.reader.events(files))
        self._ledger.append(entries.hint("rebalance"))
        self._settle(self.marks().unionByName(_to_high_water_marks(entries)))

    def _recount(self, also_loaded: DataFrame) -> None:
        stored_events = self.table.read().selectExpr(*_FILE_KEYS, "1L AS events")
        combined = stored_events.union(also_loaded.selectExpr(*_FILE_KEYS, "0L"))
        self._ledger.replace(
            combined.groupBy(*_FILE_KEYS).agg(F.sum("events").alias("events"))
        )
        self._settle(_to_high_water_marks(self.ledger()))

    def _settle(self, partial_marks: DataFrame) -> None:
        """Aggregate and store `partial_marks` by league, then flag the metadata as up to date."""
        totals = (F.sum(name).alias(name) for name in ("files", "events"))
        latest_date = F.max("latestDate").alias("latestDate")
        self._marks.replace(partial_marks.groupBy("league").agg(latest_date, *totals))
        self.table.remember("counted", True)


def _to_high_water_marks(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "league", "matchDate AS latestDate", "1L AS files", "events"
    )
