"""Maintain the fm schedule from updated, late, duplicate or out-of-order season pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitchframe.operators.matches import CORE_COLUMNS
from pitchframe.readers import FmReader
from pitchframe.sources.tables import BatchLog, Table
from pitchframe.streaming.base import (
    PAGE,
    PAGE_PARTITION,
    accept_newer_pages,
    page_keys,
    start_batches,
    with_page_range,
)


def maintain_schedule(
    reader: FmReader, landings: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Keep `{out_dir}/schedule` in sync with all fm season landings received so far."""
    Table(reader.spark, f"{out_dir}/schedule", PAGE_PARTITION).check_layout()
    process_batch = partial(apply_landings, reader, out_dir)
    return start_batches(
        landings.writeStream, process_batch, f"{out_dir}/schedule", every
    )


def apply_landings(
    reader: FmReader, out_dir: str, landings: DataFrame, batch: int
) -> None:
    """Replace all rows of each page that has a newer landing. A malformed landing deletes them."""
    pages = accept_newer_pages(
        landings, BatchLog(reader.spark, f"{out_dir}/schedule.pages"), batch
    )
    newer_landings = landings.join(pages, "landingId", "left_semi")
    updates_df = with_page_range(
        reader.schedule([*CORE_COLUMNS, *PAGE], newer_landings)
    )
    table = Table(reader.spark, f"{out_dir}/schedule", PAGE_PARTITION)
    table.upsert(updates_df, page_keys(pages, reader.keyed_seasons))
