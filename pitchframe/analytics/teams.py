"""Team analytics: recent form, streaks, head-to-head records and season statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lag,
    lit,
    regexp_substr,
    to_json,
    zeroifnull,
)

from pitchframe.functions.documents import ANY, TEXT, array_of, read_json
from pitchframe.operators.ordering import SkewSafeWindow
from pitchframe.operators.results import explode_team_results

MATCH_ORDER = ("matchDate", "matchId")

# Matches a JSON number, or a JSON string containing a plain decimal number.
_NUMBER_PATTERN = r'\A-?\d[\d.eE+-]*\z|(?<=\A")-?\d+(\.\d+)?(?="\z)'


def compute_recent_form(results: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute points, pre-match form and rest days for each team and match.

    Form covers up to `window_size` preceding matches in any competition, excluding the current one.
    """

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        lookback = window.rowsBetween(-window_size, -1)
        sum_cols = {
            "formPoints": "points",
            "formGoalsFor": "goalsFor",
            "formGoalsAgainst": "goalsAgainst",
        }
        return {
            "formMatches": count("points").over(lookback).cast("int"),
            **{
                name: zeroifnull(F.sum(source).over(lookback))
                for name, source in sum_cols.items()
            },
            "restDays": datediff("matchDate", lag("matchDate").over(window)),
        }

    team_results = explode_team_results(results).select(
        "teamId", "matchId", "matchDate", "isHome", "points", "goalsFor", "goalsAgainst"
    )
    windowed = SkewSafeWindow.of(team_results, ["teamId"], MATCH_ORDER).with_window(
        build_form_columns, reach=window_size
    )
    return windowed.frame().drop("goalsFor", "goalsAgainst")


def find_longest_streaks(results: DataFrame) -> DataFrame:
    """Find each team's longest winning, unbeaten and losing streak, taking the earliest on ties.

    `ongoing` indicates whether the streak includes the team's latest match.
    """
    team_results = explode_team_results(results).select(
        "teamId", *MATCH_ORDER, "won", "lost"
    )
    running_counts = SkewSafeWindow.of(
        team_results, ["teamId"], MATCH_ORDER
    ).with_running_counts(played=lit(True), wins=col("won"), losses=col("lost"))
    # Gaps and islands: the running count of streak-breaking matches is constant within a streak.
    streak_kinds_sql = """stack(3,
        'winning', won, played - wins,
        'unbeaten', NOT lost, losses,
        'losing', lost, played - losses) AS (kind, belongs, breaks)"""
    streaks = (
        running_counts.frame()
        .selectExpr("teamId", "matchDate", "played", streak_kinds_sql)
        .where("belongs")
        .groupBy("teamId", "kind", "breaks")
        .agg(
            expr("count(*) AS matches"),
            expr("min(matchDate) AS startDate"),
            expr("max(matchDate) AS endDate"),
            expr("max(played) AS until"),
        )
    )
    longest = streaks.groupBy("teamId", "kind").agg(
        expr("max(struct(matches, -breaks, startDate, endDate, until)) AS run"),
        expr("max(until) AS latest"),
    )
    return longest.selectExpr(
        *("teamId", "kind", "run.matches", "run.startDate", "run.endDate"),
        "run.until = max(latest) OVER (PARTITION BY teamId) AS ongoing",
    )


def compute_head_to_head(results: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of opponents. teamA has the lower id."""
    return (
        explode_team_results(results)
        .where("teamId < opponentId")
        .groupBy(expr("teamId AS teamA"), expr("opponentId AS teamB"))
        .agg(
            expr("count(*) AS matches"),
            expr("count_if(won) AS winsA"),
            expr("count_if(goalsFor = goalsAgainst) AS draws"),
            expr("count_if(lost) AS winsB"),
            expr("sum(goalsFor) AS goalsA"),
            expr("sum(goalsAgainst) AS goalsB"),
            expr("max(struct(matchDate, matchId)).matchId AS lastMatchId"),
            expr("max(matchDate) AS lastDate"),
        )
    )


def aggregate_detail_statistics(games: DataFrame) -> DataFrame:
    """Compute the mean and maximum of each statistic in the detail documents, per team and season.

    `games` needs league, season, both team ids and the document as `body`. Duplicate keys keep
    the last entry. Values that are not plain numbers, such as `55%`, are ignored.
    """
    stats = read_json("body", "stats", array_of(key=TEXT, home=ANY, away=ANY))
    deduplicate_sql = """filter(stats, (entry, i) -> entry.key IS NOT NULL
        AND array_position(slice(stats.key, i + 2, size(stats)), entry.key) = 0)"""
    team_stats = (
        games.withColumn("stats", stats)
        .selectExpr("*", f"inline({deduplicate_sql})")
        .selectExpr(
            "*", "stack(2, homeTeamId, home, awayTeamId, away) AS (teamId, written)"
        )
    )
    value = regexp_substr(to_json("written"), lit(_NUMBER_PATTERN)).try_cast("double")
    return (
        team_stats.where("teamId IS NOT NULL")
        .withColumn("value", value)
        .groupBy("league", "season", "teamId", expr("key AS stat"))
        .agg(
            expr("count(value) AS games"),
            expr("avg(value) AS mean"),
            expr("max(value) AS highest"),
        )
        .where("games > 0")
    )
