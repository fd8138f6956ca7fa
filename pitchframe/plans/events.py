"""Jobs that build the event tables for the sw feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pitchframe.loads.complete_logs import CompleteLogLoad
from pitchframe.loads.event_store import EventStore
from pitchframe.loads.field_census import FieldCensus
from pitchframe.operators.events import unnest_qualifiers
from pitchframe.operators.incremental import (
    build_event_manifest,
    high_water_marks,
    with_high_water_marks,
)
from pitchframe.operators.landings import batch_by_fetch_time
from pitchframe.operators.open_schema import profile_schema
from pitchframe.operators.registry import Selection
from pitchframe.readers import SwReader
from pitchframe.runtime import resolve_output_dir
from pitchframe.sources.compaction import SMALL_FILE_BYTES
from pitchframe.sources.landing import Landing

# Fetch-time boundaries that split a long history so it can be committed in batches.
BATCH_ENDS = (datetime(2024, 1, 1, tzinfo=UTC),)


def sw_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    leagues: Selection = None,
    store: bool = True,
) -> DataFrame:
    """Return all landed events, with keys parsed from their file names.

    The stored `events` table also retains each raw event. Files landed in `out_dir` by incremental
    loads are included, so a rebuild does not lose events.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    reader = SwReader(
        Landing.open(spark, data_dir).with_downloads(out_dir), leagues, store=store
    )
    return reader.store_table("events", reader.events(), out_dir).drop("event")


def complete_log_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_ends: Sequence[datetime] = BATCH_ENDS,
) -> DataFrame:
    """Merge complete match logs into the `events` table and return the full table.

    The latest version of a log replaces all events from that file, and `landingId` identifies the
    version used. Logs are merged in batches, split at the fetch times in `batch_ends`.
    """
    reader = SwReader.open(spark, data_dir)
    loader = CompleteLogLoad(reader, resolve_output_dir(spark, out_dir))
    for batch in batch_by_fetch_time(reader.landing["full_event_files"], batch_ends):
        loader.merge(batch)
    return loader.events().drop("event")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed, ordered log per match, dropping duplicate files and superseded events."""
    return SwReader.open(spark, data_dir).clean_events()


def event_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode event qualifiers into a long-format table for filtering and joins."""
    return unnest_qualifiers(SwReader.open(spark, data_dir).event_files())


def events_flattened(
    spark: SparkSession, data_dir: str, census_dir: str | None = None
) -> DataFrame:
    """Flatten events into one typed column per field found in any file, named by dotted path.

    If `census_dir` is set, the fields are saved there and later runs scan only new files for more.
    """
    return SwReader.open(spark, data_dir).flat_events(census_dir)


def event_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event field's types, frequency and first occurrence to detect schema drift."""
    return profile_schema(SwReader.open(spark, data_dir).event_files())


def event_field_census(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_ends: Sequence[datetime] = BATCH_ENDS,
) -> DataFrame:
    """Report when each event field and type first appeared per league, including complete logs.

    Results are saved in `census`, so later runs scan only new files.
    """
    files = SwReader(Landing.open(spark, data_dir).with_complete_logs()).event_files()
    census = FieldCensus(spark, f"{resolve_output_dir(spark, out_dir)}/census")
    for batch in batch_by_fetch_time(files, batch_ends):
        census.update(batch)
    return census.first_uses()


def event_file_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_ends: Sequence[datetime] = BATCH_ENDS,
) -> DataFrame:
    """Append newly landed files to `events` and return the event count for each loaded file.

    `latestDate` is the league's high-water mark. Both values are stored alongside the table.
    """
    store = _load_event_store(spark, data_dir, out_dir, batch_ends)
    return with_high_water_marks(store.ledger(), store.marks())


def compacted_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_ends: Sequence[datetime] = BATCH_ENDS,
    small_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Append newly landed files to `events`, compact its small files, and return the table.

    Each load adds a part file to every affected league partition. A partition is rewritten only if
    its average file size is below `small_bytes`.
    """
    store = _load_event_store(spark, data_dir, out_dir, batch_ends)
    store.compact(small_bytes)
    return store.table.read().drop("event")


def event_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed event files with keys parsed from their names and the league high-water mark."""
    manifest = build_event_manifest(Landing.open(spark, data_dir)["event_files"])
    enriched = with_high_water_marks(manifest, high_water_marks(manifest))
    return enriched.select(
        "fileKey", "league", "matchDate", "match", "matchId", "latestDate"
    )


def _load_event_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    batch_ends: Sequence[datetime],
) -> EventStore:
    out_dir = resolve_output_dir(spark, out_dir)
    landing = Landing.open(spark, data_dir).with_downloads(out_dir)
    store = EventStore(SwReader(landing), out_dir)
    for batch in batch_by_fetch_time(landing["event_files"], batch_ends):
        store.add(batch)
    return store
