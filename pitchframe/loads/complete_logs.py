"""Upsert complete match logs into the stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.loads.event_store import EventStore
from pitchframe.operators.landings import (
    LANDING_ORDER,
    current_landings,
    filter_newer_landings,
)
from pitchframe.operators.scans import filter_at_scan
from pitchframe.readers import SwReader
from pitchframe.runtime import materialize_lookup, scratch_scope
from pitchframe.sources import files
from pitchframe.sources.landing import MERGED_LOG_SCHEMA, open_merged_logs

_VERSION_SCHEMA = "fileKey STRING, fetchedAt TIMESTAMP, landingId BIGINT"


class CompleteLogLoad:
    """Replaces each file's events in `{out_dir}/events` with its latest complete log, if any.

    A log can land many times, and an early landing may cover only part of the match. Landings newer
    than every known version are first persisted as a batch in `{out_dir}/logs`, then applied.
    Applying a batch is idempotent, and a table rebuild also reads the persisted logs.
    """

    def __init__(self, reader: SwReader, out_dir: str):
        self.reader = reader
        self._out_dir = out_dir
        self._table = EventStore(reader, out_dir).table
        self._logs = open_merged_logs(reader.spark, out_dir)
        self._progress = f"{self._logs.path}/_committed/applied"

    def merge(self, landings: DataFrame) -> None:
        """Merge log landings in any order, rewriting only leagues that have a newer landing.

        A newer landing replaces all events of its file, even if it contains none. If the table does
        not exist yet, it is first built from the reader's event files.
        """
        if not self._table.exists():
            event_files = self.reader.landing.with_downloads(self._out_dir)[
                "event_files"
            ]
            self._table.replace(self.reader.events(event_files))
        self._table.check_layout(self.reader.events(landings))
        with scratch_scope(self.reader.spark):
            known_versions = self._logs.rows_with(
                landings.select("fileKey"), _VERSION_SCHEMA
            )
            newer_landings = filter_at_scan(
                landings,
                lambda df: filter_newer_landings(current_landings(df), known_versions),
            )
            self._logs.append(newer_landings.select("fileKey", *LANDING_ORDER, "body"))
            self._apply_kept_logs()

    def events(self) -> DataFrame:
        """Return the stored events, each with the `landingId` of its source log, if any."""
        sources = current_landings(self._logs.read(_VERSION_SCHEMA)).select(
            "fileKey", "landingId"
        )
        stored_events = self._table.read()
        with_lineage = stored_events.join(
            materialize_lookup(sources), "fileKey", "left"
        )
        return with_lineage.select(*stored_events.columns, "landingId")

    def _apply_kept_logs(self) -> None:
        spark = self.reader.spark
        last_applied_batch = int(files.read_text(spark, self._progress) or -1)
        logs = filter_at_scan(
            self._logs.read(MERGED_LOG_SCHEMA, after=last_applied_batch),
            current_landings,
        )
        upsert_keys = materialize_lookup(
            self.reader.event_files(logs).select("league", "fileKey")
        )
        self._table.upsert(self.reader.events(logs), upsert_keys)
        files.write_text(spark, self._progress, str(self._logs.next_batch() - 1))
