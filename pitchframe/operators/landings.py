"""Operators for resolving the current version of each file from its landing history."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    first,
    row_number,
    substring_index,
    unix_micros,
)

from pitchframe.functions.values import ColumnOrName, timestamp_literal
from pitchframe.operators.groups import split_by_size
from pitchframe.operators.scans import can_filter_at_scan, filter_at_scan
from pitchframe.runtime import materialize_lookup, run_concurrently

FILE_IDENTITY = ("feed", "fileKey", "pageNo")
LANDING_ORDER = ("fetchedAt", "landingId")

# Sort order for records across landings: by landing, then by position within it.
RECORD_ORDER = (*LANDING_ORDER, "position")

_DOCUMENTS_PER_PART = 50_000


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `order_by` values.

    Spark also applies the window group limit before the shuffle, so even a heavily skewed key
    shuffles only one row per task.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    ranked = df.withColumn("_recency", row_number().over(newest_first))
    return ranked.where("_recency = 1").drop("_recency")


def current_landings(landings: DataFrame) -> DataFrame:
    """Return the single latest landing of each file or page, with no fallback to older ones."""
    key_columns = [name for name in FILE_IDENTITY if name in landings.columns]
    return keep_latest(landings, key_columns, LANDING_ORDER)


def batch_by_fetch_time(
    landings: DataFrame, cutoffs: Iterable[datetime]
) -> Iterator[DataFrame]:
    """Yield one batch of landings per exclusive `fetchedAt` cutoff, then the remaining landings."""
    for cutoff in sorted(cutoffs):
        in_batch = col("fetchedAt") < timestamp_literal(cutoff)
        yield landings.where(in_batch)
        landings = landings.where(~in_batch)
    yield landings


def filter_newer_landings(landings: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the landings that are newer than every `existing` landing of the same file or page."""
    same_file = (
        f"{name} = other.{name}" for name in FILE_IDENTITY if name in landings.columns
    )
    not_newer = "(fetchedAt, landingId) <= (other.fetchedAt, other.landingId)"
    outdated = expr(" AND ".join([*same_file, not_newer]))
    return landings.join(
        existing.selectExpr("struct(*) AS other"), outdated, "left_anti"
    )


def filter_requested_landings(landings: DataFrame, parents: DataFrame) -> DataFrame:
    """Keep the landings whose `fileKey` appears in `parents`.

    If `parents` is small this is a broadcast join, which keeps other payloads out of later shuffles.
    """
    requested_keys = parents.selectExpr("fileKey AS _wanted")
    return landings.join(requested_keys, expr("fileKey = _wanted"), "left_semi")


def find_unprocessed_files(files: DataFrame, processed: DataFrame) -> DataFrame | None:
    """Return the files with no match in `processed` on its columns, or None if there are none.

    The anti join reads only key columns. The earliest unprocessed fetch time is then pushed down to
    the payload scan, which skips the parts of the table that contain only older files.
    """
    new_keys = materialize_lookup(
        files.join(processed, processed.columns, "left_anti").select(
            "fileKey", "fetchedAt"
        )
    )
    min_fetched_at = new_keys.agg(F.min(unix_micros("fetchedAt"))).first()[0]
    if min_fetched_at is None:
        return None
    return filter_requested_landings(
        files.where(f"fetchedAt >= timestamp_micros({min_fetched_at})"), new_keys
    )


def attach_payloads(parents: DataFrame, landings: DataFrame) -> DataFrame:
    """Join each league, season or match to the current landing of every page of its `fileKey`.

    Parents without a landed file are dropped, and duplicate parents produce duplicate rows.
    Landings are selected by key and timestamp only, so no payload is shuffled if `parents` is small.
    """
    return filter_at_scan(landings, current_landings).join(parents, "fileKey")


def attach_by_season(matches: DataFrame, landings: DataFrame) -> DataFrame:
    """Join the stored `matches` table to each `fileKey`'s current `body`, dropping unmatched rows.

    Each payload is shuffled once. Matches and landings are unioned and partitioned by league
    season, with large seasons split into several buckets. A single window then selects the latest
    landing and propagates it to the matches, leaving the rows already clustered for writing.
    Skewed keys are joined separately, and large tables have outdated landings filtered out at scan
    time, so a file can land any number of times.
    """
    if can_filter_at_scan(landings):
        landings = filter_at_scan(landings, current_landings)
    season_key = substring_index("fileKey", "_", 2).alias("shelf")
    num_buckets = ceil(count("*") / _DOCUMENTS_PER_PART).alias("parts")
    (unskewed, skewed), season_buckets = run_concurrently(
        matches.sparkSession,
        lambda: split_by_size(matches, "fileKey"),
        lambda: materialize_lookup(matches.groupBy(season_key).agg(num_buckets)),
    )
    unioned = landings.select("fileKey", *LANDING_ORDER, "body").unionByName(
        unskewed.selectExpr("fileKey", "struct(*) AS parent"), allowMissingColumns=True
    )
    bucketed = unioned.select("*", season_key).join(season_buckets, "shelf")
    bucketed = bucketed.withColumn("part", expr("pmod(xxhash64(fileKey), parts)"))
    file_window = Window.partitionBy("shelf", "part", "fileKey")
    newest_first = file_window.orderBy(*map(desc, LANDING_ORDER))
    running_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    attached = bucketed.repartition("shelf", "part").select(
        "parent",
        *(
            first(name).over(running_window).alias(name)
            for name in ("landingId", "body")
        ),
    )
    joined = attached.dropna(subset=["parent", "landingId"]).select("parent.*", "body")
    if skewed is None:
        return joined
    hot_keys = materialize_lookup(skewed.select("fileKey").distinct())
    payloads = current_landings(filter_requested_landings(landings, hot_keys))
    return joined.unionByName(
        skewed.join(materialize_lookup(payloads.select("fileKey", "body")), "fileKey")
    )
