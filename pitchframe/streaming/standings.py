"""Incrementally maintain league standings as results are added, corrected and retracted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitchframe.analytics.competitions import STANDINGS_KEYS, compute_standings
from pitchframe.operators.joins import null_safe_semi_join
from pitchframe.operators.results import RESULT_INPUTS, get_valid_results
from pitchframe.readers import SwReader
from pitchframe.runtime import materialize
from pitchframe.sources.tables import BatchLog, Table
from pitchframe.streaming.base import (
    PAGE,
    PAGE_PARTITION,
    accept_newer_pages,
    page_keys,
    start_batches,
    with_page_range,
)


def maintain_standings(
    reader: SwReader, landings: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that keeps `{out_dir}/standings` in sync with all sw season landings."""
    process_batch = partial(apply_landings, reader, out_dir)
    return start_batches(
        landings.writeStream, process_batch, f"{out_dir}/standings", every
    )


def apply_landings(
    reader: SwReader, out_dir: str, landings: DataFrame, batch: int
) -> None:
    """Recompute and upsert the standings of the groups affected by a micro-batch of landings.

    Parsed records of all current pages are stored alongside the standings to avoid reparsing, and
    are looked up by page, match and group. The affected groups are logged before those records are
    upserted, because a replayed batch could not derive them afterwards.
    """
    spark, path = reader.spark, f"{out_dir}/standings"
    pages = accept_newer_pages(landings, BatchLog(spark, f"{path}.pages"), batch)
    keys = page_keys(pages, reader.keyed_seasons)
    new_landings = landings.join(pages, "landingId", "left_semi")
    updates = materialize(
        with_page_range(reader.matches([*RESULT_INPUTS, *PAGE], new_landings))
    )
    records = Table(spark, f"{path}.records", PAGE_PARTITION)

    def get_match_records(matches: DataFrame) -> DataFrame:
        # A match can appear in several groups; only its latest record across all groups is used.
        return records.rows_with(matches.select("matchId").dropna(), like=updates)

    changed_records = get_match_records(
        records.rows_with(keys, like=updates).unionByName(updates)
    )
    groups = changed_records.unionByName(updates).select(*STANDINGS_KEYS).distinct()
    affected_groups = BatchLog(spark, f"{path}.groups").append(groups, batch)
    records.upsert(updates, keys)

    results = null_safe_semi_join(
        get_valid_results(get_match_records(records.rows_with(affected_groups))),
        affected_groups,
    )
    table = Table(spark, path, ["league", "season", "shelf"])
    table.upsert(
        table.with_shelf(materialize(compute_standings(results)), STANDINGS_KEYS),
        affected_groups,
    )
