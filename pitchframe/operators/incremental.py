"""Incremental download planning based on event coverage, high-water marks and file freshness."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from pitchframe.functions.keys import event_key
from pitchframe.functions.values import timestamp_literal
from pitchframe.operators.events import with_match_keys
from pitchframe.operators.matches import filter_completed_matches
from pitchframe.runtime import materialize_lookup

# Columns that identify a backlog match. Sorting by them gives the fetch order.
BACKLOG_KEYS = ("league", "season", "matchDate", "matchTime", "match", "matchId")

# Source feed IDs used to request a file.
REQUEST_IDS = ("leagueId", "seasonId", "matchId")


def build_event_manifest(event_files: DataFrame) -> DataFrame:
    """List landed event files with the keys parsed from their names, without reading payloads."""
    return with_match_keys(event_files.select("fileKey", "fetchedAt"))


def high_water_marks(manifest: DataFrame) -> DataFrame:
    """Return the latest match date, file count and last fetch time per league in the manifest."""
    return (
        manifest.where("league IS NOT NULL")
        .groupBy("league")
        .agg(
            expr("max(matchDate) AS latestDate"),
            expr("count(*) AS files"),
            expr("max(fetchedAt) AS lastFetchedAt"),
        )
    )


def with_high_water_marks(df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add each league's high-water mark as `latestDate`, or null if it has none."""
    return df.join(
        materialize_lookup(watermarks.select("league", "latestDate")), "league", "left"
    )


def filter_since_high_water_mark(
    matches: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Keep matches on or after their league's high-water mark, or all dated ones if it has none."""
    recent = with_high_water_marks(matches, watermarks).where(
        "matchDate >= coalesce(latestDate, matchDate)"
    )
    return recent.drop("latestDate")


def filter_by_event_coverage(matches: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep matches from seasons with event coverage, according to the registry's `eventsFrom`.

    Season labels are compared as strings, so `2022` sorts before `2022-2023`. A league without
    `eventsFrom` has no coverage.
    """
    coverage = registry.selectExpr("league AS _league", "eventsFrom AS _from")
    return matches.join(
        coverage, expr("league = _league AND season >= _from"), "left_semi"
    )


def skip_landed(matches: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the matches whose exact `fileKey` is not in the manifest."""
    return matches.join(manifest, "fileKey", "left_anti").select(*matches.columns)


def event_candidates(
    matches: DataFrame, registry: DataFrame, columns: Sequence[str] = BACKLOG_KEYS
) -> DataFrame:
    """Return distinct completed matches that have event coverage, with their event `fileKey`."""
    covered = filter_by_event_coverage(
        filter_completed_matches(matches, "sw"), registry
    )
    keyed = covered.select(
        *columns, event_key("league", "matchDate", "match", "matchId").alias("fileKey")
    )
    return keyed.dropna(subset=["matchDate", "match", "matchId"]).distinct()


def find_event_backlog(
    candidates: DataFrame, manifest: DataFrame, backfill: bool = False
) -> DataFrame:
    """Return the candidates whose event files have not landed.

    Matches before their league's high-water mark are skipped unless `backfill` is set, in which
    case they are included and flagged with `behindMark`.
    """
    missing = skip_landed(candidates, manifest)
    watermarks = high_water_marks(manifest)
    if not backfill:
        return filter_since_high_water_mark(missing, watermarks)
    is_backfill = expr("coalesce(matchDate < latestDate, false)")
    return (
        with_high_water_marks(missing, watermarks)
        .withColumn("behindMark", is_backfill)
        .drop("latestDate")
    )


def classify_freshness(
    requested_files: DataFrame,
    landed_files: DataFrame,
    as_of: datetime,
    max_age: int | timedelta | None = None,
    refresh: bool | Column = False,
) -> DataFrame:
    """Add `fetchedAt` and a `state` (missing, forced, stale or fresh) to each requested file.

    `landed_files` has `fetchedAt` and the key columns of a file. A file is stale once it is
    strictly older than `max_age`, given in days or as a duration; None disables expiry. `refresh`
    forces a refetch of all landed files or, given a Column, those for which it is true.
    """
    if isinstance(max_age, bool) or not isinstance(max_age, int | timedelta | None):
        raise TypeError(
            f"max_age must be a number of days, a timedelta or None, not {max_age!r}."
        )
    expired = lit(False)
    if max_age is not None:
        ttl = timedelta(days=max_age) if isinstance(max_age, int) else max_age
        elapsed = unix_micros(timestamp_literal(as_of)) - unix_micros("fetchedAt")
        expired = elapsed > ttl // timedelta(microseconds=1)
    state = (
        when(isnull("fetchedAt"), "missing")
        .when(lit(refresh), "forced")
        .when(expired, "stale")
        .otherwise("fresh")
    )
    join_keys = [name for name in landed_files.columns if name != "fetchedAt"]
    latest = landed_files.groupBy(*join_keys).agg(expr("max(fetchedAt) AS fetchedAt"))
    return requested_files.join(latest, join_keys, "left").withColumn("state", state)


def min_struct_nulls_last(names: Iterable[str]) -> Column:
    """Aggregate to the lexicographically smallest struct of the named columns, with nulls last."""
    columns = list(map(col, names))
    sort_keys = [key for column in columns for key in (column.isNull(), column)]
    return min_by(struct(*columns), struct(*sort_keys))


def build_requests(
    pending: DataFrame, templates: Mapping[str, tuple[str, str | None]]
) -> DataFrame:
    """Add `request` and `varName` from each file kind's template, and missing ID columns as null."""
    missing_columns = [
        name for name in (*REQUEST_IDS, "url") if name not in pending.columns
    ]
    request = var_name = lit(None).cast("string")
    padded = pending.withColumns(dict.fromkeys(missing_columns, request))
    for kind, (request_sql, name) in templates.items():
        request = when(col("kind") == kind, expr(request_sql)).otherwise(request)
        var_name = when(col("kind") == kind, name).otherwise(var_name)
    return padded.withColumns({"request": request, "varName": var_name}).drop("url")
