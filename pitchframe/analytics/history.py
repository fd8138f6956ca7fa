"""Latest state and change history of matches across all landings, including superseded ones.

A *snapshot* is the record of a match in a single landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, expr, lag, lead, lit, max_by, struct

from pitchframe.operators.landings import LANDING_ORDER, current_landings, keep_latest
from pitchframe.operators.ordering import SkewSafeWindow

TRACKED_COLUMNS = ("matchDate", "matchStatus", "scoreHomeFullTime", "scoreAwayFullTime")

MATCH_STATE_COLUMNS = (
    *("fileKey", "matchDate", "matchStatus", "homeTeamId", "awayTeamId"),
    *("scoreHomeFullTime", "scoreAwayFullTime"),
)


def deduplicate_snapshots(records: DataFrame) -> DataFrame:
    """Keep the last record by position per match and landing, dropping null match ids."""
    return keep_latest(
        records.where("matchId IS NOT NULL"), ["matchId", "landingId"], ["position"]
    )


def build_change_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 match history, with a new version whenever `TRACKED_COLUMNS` change.

    A version is valid from its first snapshot until the next version starts. The latest version
    has a null `validTo`.
    """
    state = struct(*TRACKED_COLUMNS)
    versions = (
        SkewSafeWindow.of(
            snapshots.select("matchId", *LANDING_ORDER, *TRACKED_COLUMNS),
            ["matchId"],
            LANDING_ORDER,
        )
        .with_window(lambda window: {"before": lag(state).over(window)}, reach=1)
        .where(~equal_null(state, col("before")))
        .with_window(
            lambda window: {"validTo": lead("fetchedAt").over(window)}, reach=1
        )
        .with_running_counts(version=lit(True))
    )
    return versions.frame().selectExpr(
        "matchId",
        "int(version) AS version",
        *TRACKED_COLUMNS,
        "fetchedAt AS validFrom",
        "validTo",
    )


def find_delisted_matches(snapshots: DataFrame, landings: DataFrame) -> DataFrame:
    """Return the latest snapshot of each match that is missing from all current `landings`."""
    current = current_landings(landings).selectExpr("landingId", "true AS current")
    flagged = snapshots.join(current, "landingId", "left")
    latest = keep_latest(flagged, ["matchId"], ["current", *LANDING_ORDER])
    return latest.where("current IS NULL").selectExpr(
        "matchId", *MATCH_STATE_COLUMNS, "fetchedAt AS lastSeen"
    )


def to_match_states(snapshots: DataFrame) -> DataFrame:
    """Convert snapshots with a `batch` number to the input schema of `combine_match_states`."""
    return snapshots.selectExpr(
        *("matchId", *MATCH_STATE_COLUMNS),
        *("fetchedAt AS firstSeen", "fetchedAt AS lastSeen", "1L AS landings"),
        *("landingId", "batch"),
    )


def combine_match_states(states: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge states into one row per match, with its latest snapshot's values and `extra_aggs`.

    The merge is associative and commutative, so batching and arrival order do not affect it.
    """
    latest = max_by(
        struct(*MATCH_STATE_COLUMNS, "landingId"), struct("lastSeen", "landingId")
    )
    combined = states.groupBy("matchId").agg(
        latest.alias("latest"),
        expr("min(firstSeen) AS firstSeen"),
        expr("max(lastSeen) AS lastSeen"),
        expr("sum(landings) AS landings"),
        expr("max(batch) AS batch"),
        *extra_aggs,
    )
    return combined.selectExpr("matchId", "latest.*", "* EXCEPT (matchId, latest)")
