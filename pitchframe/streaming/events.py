"""Streaming jobs for incoming event files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitchframe.operators.incremental import build_event_manifest, high_water_marks
from pitchframe.readers import SwReader
from pitchframe.runtime import DOCUMENT_CODEC
from pitchframe.sources.files import child_names
from pitchframe.sources.tables import LayoutError, Table
from pitchframe.streaming.base import start, start_batches


def ingest_events(
    reader: SwReader, files: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append the events of each incoming file to `{out_dir}/events`, exactly once.

    `files` comes from `stream_table` or `stream_payloads`. The job is stateless and never shuffles
    file bodies; the file sink's commit log hides output from failed batches. That log would also
    hide an event table written by a batch job, so a folder containing one raises LayoutError.
    """
    path = f"{out_dir}/events"
    entries = child_names(reader.spark, path)
    if entries and "_spark_metadata" not in entries:
        raise LayoutError(
            f"{path} was not written by this stream: it holds {max(entries)!r}."
        )
    writer = reader.events(files).writeStream.format("parquet").partitionBy("league")
    return start(writer.options(path=path, compression=DOCUMENT_CODEC), path, every)


def read_ingested_events(reader: SwReader, out_dir: str) -> DataFrame:
    """Read the events that `ingest_events` has committed so far."""
    schema = reader.events().schema
    return (
        reader.spark.read.schema(schema)
        .parquet(f"{out_dir}/events")
        .select(*schema.names)
    )


def track_marks(
    files: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Publish each league's high-water mark to `{out_dir}/marks` after every batch.

    The streaming state is one row per league, and file bodies are never read.
    """
    table = Table(files.sparkSession, f"{out_dir}/marks")
    writer = high_water_marks(build_event_manifest(files)).writeStream.outputMode(
        "complete"
    )
    return start_batches(
        writer, lambda batch_df, _: table.replace(batch_df), table.path, every
    )
