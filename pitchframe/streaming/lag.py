"""Monitor the lag between each match and the arrival of its event file, using two streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr, lit
from pyspark.sql.streaming import StreamingQuery

from pitchframe.functions.keys import league_from_key
from pitchframe.functions.values import utc_date
from pitchframe.operators.incremental import build_event_manifest
from pitchframe.operators.matches import filter_completed_matches
from pitchframe.operators.reshape import union_batches
from pitchframe.readers.sw_matches import parse_matches
from pitchframe.runtime import materialize
from pitchframe.sources.tables import Table, read_table
from pitchframe.streaming.base import start_batches

# A match stays in the partition where it was first written.
_PARTITION_COLUMNS = ("league", "shelf")


def watch_event_lag(
    landings: DataFrame,
    files: DataFrame,
    out_dir: str,
    every: str | None = None,
    max_lag_days: int = 7,
) -> StreamingQuery:
    """Maintain one row per match in `{out_dir}/event_lag` from sw season landings and event files.

    Either side may arrive first, with any delay, so a stream-stream join would need unbounded
    state. The streams are unioned and merged into the stored table instead. The merge uses only
    min and max aggregates, so replaying a batch is idempotent.
    """
    fields = ["matchId", "matchStatus", "matchDate", "fetchedAt", "fileKey"]
    results = filter_completed_matches(
        parse_matches(landings, fields), "sw"
    ).selectExpr("matchId", "fileKey", "matchDate", "fetchedAt AS resultAt")
    arrivals = build_event_manifest(files).selectExpr(
        "matchId", "fileKey", "fetchedAt AS eventsAt"
    )
    table = Table(landings.sparkSession, f"{out_dir}/event_lag", _PARTITION_COLUMNS)
    combine = partial(_combine, max_lag_days)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        matches = materialize(combine(batch_df.withColumn("shelf", lit(0))))
        table.merge(table.with_shelf(matches, ["matchId"]), ["matchId"], combine)

    unioned_df = union_batches(results.dropna(), arrivals.dropna())
    writer = unioned_df.withColumn("league", league_from_key("fileKey")).writeStream
    return start_batches(writer, merge_batch, table.path, every)


def event_lag(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return each completed match with its `lagDays` and event arrival `state`."""
    lag_df = read_table(spark, f"{out_dir}/event_lag")
    return lag_df.where("state != 'no_result'").drop(*_PARTITION_COLUMNS)


def _combine(max_lag_days: int, sides: DataFrame) -> DataFrame:
    state_sql = f"""CASE
        WHEN resultAt IS NULL THEN 'no_result'
        WHEN eventsAt IS NULL THEN 'missing'
        WHEN lagDays > {max_lag_days} THEN 'late'
        ELSE 'on_time' END"""
    return (
        sides.groupBy("matchId")
        .agg(
            expr("max(matchDate) AS matchDate"),
            expr("min(resultAt) AS resultAt"),
            expr("min(eventsAt) AS eventsAt"),
            expr("min(struct(shelf, league)) AS home"),
        )
        .withColumn("lagDays", datediff(utc_date("eventsAt"), "matchDate"))
        .withColumn("state", expr(state_sql))
        .selectExpr("* EXCEPT (home)", "home.*")
    )
