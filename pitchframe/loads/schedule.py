"""Refresh the stored fm schedule by overwriting individual (league, season) partitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from pitchframe.functions.matches import is_completed
from pitchframe.functions.values import timestamp_literal
from pitchframe.operators.landings import filter_requested_landings
from pitchframe.operators.reshape import union_batches
from pitchframe.readers import FmReader
from pitchframe.runtime import materialize_lookup, materialize
from pitchframe.sources.tables import Table

_SEASON_KEYS = ("league", "season")


def refresh_schedule(reader: FmReader, out_dir: str, since: datetime) -> DataFrame:
    """Rebuild the seasons in `{out_dir}/schedule` with a page that landed at or after `since`.

    Each affected season is rebuilt from all its pages, or emptied if they contain no matches. Other
    seasons' files are left untouched. Returns each season's row counts before and after.
    """
    table = Table(reader.spark, f"{out_dir}/schedule", _SEASON_KEYS)
    landings = reader.landing["fm_season_files"]
    updated_keys = (
        landings.where(col("fetchedAt") >= timestamp_literal(since))
        .select("fileKey")
        .distinct()
    )
    affected_seasons = materialize_lookup(
        reader.keyed_seasons.join(updated_keys, "fileKey").select(
            "fileKey", *_SEASON_KEYS
        )
    )
    rebuilt = reader.schedule(
        landings=filter_requested_landings(landings, affected_seasons)
    )

    counts_before = materialize(
        _count_matches_by_season(table.read_for_update(like=rebuilt), "Before")
    )
    table.replace(rebuilt, scope=affected_seasons.select(*_SEASON_KEYS))
    metrics = union_batches(
        counts_before,
        _count_matches_by_season(table.read(), "After"),
        affected_seasons.selectExpr(*_SEASON_KEYS, "true AS touched"),
    )
    count_columns = ("rowsBefore", "rowsAfter", "completedBefore", "completedAfter")
    return (
        metrics.groupBy(*_SEASON_KEYS)
        .agg(
            expr("count(touched) > 0 AS refreshed"),
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
        )
        .where("rowsBefore + rowsAfter > 0")
    )


def _count_matches_by_season(schedule: DataFrame, suffix: str) -> DataFrame:
    return schedule.groupBy(*_SEASON_KEYS).agg(
        expr(f"count(*) AS rows{suffix}"),
        count_if(is_completed("matchStatus", "fm")).alias(f"completed{suffix}"),
    )
