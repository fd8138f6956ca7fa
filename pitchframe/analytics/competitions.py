"""League standings, season summaries and cup ties, built from `get_valid_results` output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchframe.operators.ordering import rank_by_scores
from pitchframe.operators.results import explode_team_results
from pitchframe.runtime import materialize

STANDINGS_KEYS = ("league", "season", "stageGroup")

# Additional match columns required by `resolve_cup_ties`.
CUP_TIE_INPUTS = (
    *("matchLeg", "matchRelatedMatchId", "matchAggregateWinnerId"),
    *("scoreHomeTotal", "scoreAwayTotal", "scoreHomePenalty", "scoreAwayPenalty"),
)


def compute_standings(results: DataFrame) -> DataFrame:
    """Compute standings per league, season and group, treating a null group as its own group.

    Teams rank by points, goal difference and goals scored, and share a rank if all three are
    equal. Each team's name comes from its latest match in the group.
    """
    totals = (
        explode_team_results(results)
        .groupBy(*STANDINGS_KEYS, "teamId")
        .agg(
            expr("max_by(team, struct(matchDate, matchId)) AS team"),
            expr("count(*) AS played"),
            expr("count_if(won) AS won"),
            expr("count_if(goalsFor = goalsAgainst) AS drawn"),
            expr("count_if(lost) AS lost"),
            expr("sum(goalsFor) AS goalsFor"),
            expr("sum(goalsAgainst) AS goalsAgainst"),
            expr("sum(points) AS points"),
        )
        .withColumn("margin", expr("goalsFor - goalsAgainst"))
    )
    return rank_by_scores(
        totals, STANDINGS_KEYS, ["points", "margin", "goalsFor"]
    ).drop("margin")


def summarize_seasons(results: DataFrame) -> DataFrame:
    """Roll up goals, home advantage and attendance by season, by league and overall.

    `results` must include matchAttendance; only positive values are used. Matches are
    pre-aggregated by attendance, so the exact medians process distinct values, not every match.
    """
    histogram = results.groupBy(
        "league",
        "season",
        expr("if(matchAttendance > 0, matchAttendance, NULL) AS crowd"),
    ).agg(
        expr("count(*) AS matches"),
        expr("sum(bigint(homeGoals) + awayGoals) AS goals"),
        expr("count_if(result = 'H') AS homeWins"),
        expr("count_if(result = 'D') AS draws"),
    )
    level_expr = (
        "CASE grouping_id() WHEN 0 THEN 'season' WHEN 1 THEN 'league' ELSE 'all' END"
    )
    summary = histogram.rollup("league", "season").agg(
        expr(f"{level_expr} AS level"),
        expr("sum(matches) AS matches"),
        expr("sum(goals) / sum(matches) AS goalsPerMatch"),
        expr("sum(homeWins) / sum(matches) AS homeWinShare"),
        expr("sum(draws) / sum(matches) AS drawShare"),
        expr(
            "sum(crowd * matches) / sum(matches) FILTER (WHERE crowd > 0) AS meanAttendance"
        ),
        expr("percentile(crowd, 0.5, matches) AS medianAttendance"),
    )
    return summary.selectExpr("level", "* EXCEPT (level)")


def resolve_cup_ties(results: DataFrame) -> DataFrame:
    """Return the aggregate score and winner of each two-legged tie.

    Home and away refer to the second leg. Extra-time goals count, the away goals rule does not
    apply, and a level aggregate is decided by the second leg's penalty shootout. `agrees` indicates
    whether the feed reports the same winner.
    """
    legs = materialize(
        results.where("matchLeg IN ('1', '2')").selectExpr(
            *(
                "matchId",
                "league",
                "season",
                "homeTeamId",
                "awayTeamId",
                *CUP_TIE_INPUTS,
            ),
            "bigint(coalesce(scoreHomeTotal, homeGoals)) AS home",
            "bigint(coalesce(scoreAwayTotal, awayGoals)) AS away",
            "sort_array(array(homeTeamId, awayTeamId)) AS teams",
        )
    )
    first_legs = legs.where("matchLeg = '1'").selectExpr(
        "matchId AS matchRelatedMatchId",
        "teams",
        "struct(homeTeamId, home, away) AS first",
    )
    ties = (
        legs.where("matchLeg = '2'")
        .join(first_legs, ["matchRelatedMatchId", "teams"])
        .selectExpr(
            "*",
            "home + if(first.homeTeamId = homeTeamId, first.home, first.away) AS homeAggregate",
            "away + if(first.homeTeamId = homeTeamId, first.away, first.home) AS awayAggregate",
        )
    )
    winner_expr = """CASE
        WHEN homeAggregate > awayAggregate THEN homeTeamId
        WHEN homeAggregate < awayAggregate THEN awayTeamId
        WHEN scoreHomePenalty > scoreAwayPenalty THEN homeTeamId
        WHEN scoreHomePenalty < scoreAwayPenalty THEN awayTeamId END"""
    return ties.selectExpr(
        "matchId AS secondLegId",
        "matchRelatedMatchId AS firstLegId",
        *(
            "league",
            "season",
            "homeTeamId",
            "awayTeamId",
            "homeAggregate",
            "awayAggregate",
        ),
        f"{winner_expr} AS winnerId",
        f"{winner_expr} = matchAggregateWinnerId AS agrees",
    )
