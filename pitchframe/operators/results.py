"""Derive results from match records, as the input to standings, ratings and models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchframe.operators.landings import RECORD_ORDER, keep_latest
from pitchframe.operators.matches import filter_completed_matches

POINTS_FOR_WIN, POINTS_FOR_DRAW = 3, 1

_MATCH_COLUMNS = (
    *("matchId", "league", "season", "stageGroup", "matchDate"),
    *("homeTeamId", "homeTeam", "awayTeamId", "awayTeam"),
)

# Match table columns required by `get_valid_results`.
RESULT_INPUTS = (
    *_MATCH_COLUMNS,
    *("matchStatus", "scoreHomeFullTime", "scoreAwayFullTime"),
    *RECORD_ORDER,
)


def get_valid_results(matches: DataFrame) -> DataFrame:
    """Return one row per match whose latest record is a complete result, keeping extra columns.

    Deduplication runs before validation, so an older record cannot restore a result that the feed
    retracted. Goals are the score after 90 minutes; `result` is H, D or A.
    """
    latest = keep_latest(
        matches.where("matchId IS NOT NULL"), ["matchId"], RECORD_ORDER
    )
    valid_matches = filter_completed_matches(latest, "sw").where(
        "matchDate IS NOT NULL AND homeTeamId != awayTeamId "
        "AND scoreHomeFullTime >= 0 AND scoreAwayFullTime >= 0"
    )
    return valid_matches.selectExpr(
        *_MATCH_COLUMNS,
        "scoreHomeFullTime AS homeGoals",
        "scoreAwayFullTime AS awayGoals",
        """CASE WHEN scoreHomeFullTime > scoreAwayFullTime THEN 'H'
                WHEN scoreHomeFullTime = scoreAwayFullTime THEN 'D' ELSE 'A' END AS result""",
        *(name for name in matches.columns if name not in RESULT_INPUTS),
    )


def explode_team_results(results: DataFrame) -> DataFrame:
    """Unpivot each result into two rows, one per team, in a single pass.

    Adds teamId, team, opponentId, isHome, goalsFor, goalsAgainst, won, lost and points.
    """
    stack_sql = """stack(2,
        homeTeamId, homeTeam, awayTeamId, true, homeGoals, awayGoals,
        awayTeamId, awayTeam, homeTeamId, false, awayGoals, homeGoals
    ) AS (teamId, team, opponentId, isHome, goalsFor, goalsAgainst)"""
    return results.selectExpr("*", stack_sql).selectExpr(
        "*",
        "goalsFor > goalsAgainst AS won",
        "goalsFor < goalsAgainst AS lost",
        f"""CASE WHEN goalsFor > goalsAgainst THEN {POINTS_FOR_WIN}
                 WHEN goalsFor = goalsAgainst THEN {POINTS_FOR_DRAW} ELSE 0 END AS points""",
    )
