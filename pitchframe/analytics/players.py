"""Player season totals, career history and playing profiles.

Each `*_INPUTS` constant lists the cleaned event log columns required by the code that follows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    hll_sketch_agg,
    lag,
    row_number,
    trunc,
    when,
)

from pitchframe.analytics.teams import MATCH_ORDER
from pitchframe.functions.pitch import (
    ACTIONS,
    FOUL,
    PASS,
    SHOTS,
    TACKLE,
    event_count_aggs,
)
from pitchframe.functions.values import month_label
from pitchframe.operators.graph import page_rank
from pitchframe.operators.ordering import SkewSafeWindow
from pitchframe.runtime import materialize

TOTAL_INPUTS = ("playerId", "teamId", "typeId", "outcome", "card")

_COUNT_COLUMNS = (
    *("passes", "completedPasses", "tackles", "fouls"),
    *("shots", "goals", "yellowCards", "redCards"),
)


def compute_match_totals(events: DataFrame) -> DataFrame:
    """Compute event counts per match, player and team."""
    by_player = events.where("playerId IS NOT NULL").groupBy(
        "matchId", "playerId", "teamId"
    )
    return by_player.agg(*event_count_aggs(*_COUNT_COLUMNS))


def compute_season_totals(events: DataFrame, results: DataFrame) -> DataFrame:
    """Count each player's matches, teams and events by the league and season in `results`."""
    # Flag one row per match and player to avoid a second distinct count in the final aggregation.
    first_in_match_expr = (
        "row_number() OVER (PARTITION BY matchId, playerId ORDER BY teamId) = 1"
    )
    appearances = compute_match_totals(events).withColumn(
        "first", expr(first_in_match_expr)
    )
    return (
        appearances.join(results.select("matchId", "league", "season"), "matchId")
        .groupBy("league", "season", "playerId")
        .agg(
            expr("count_if(first) AS matches"),
            expr("count(DISTINCT teamId) AS teams"),
            *(expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS),
        )
    )


def get_top_scorers(totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` scorers per league and season, ranked by goals, then by fewest matches."""
    rank_window = Window.partitionBy("league", "season").orderBy(
        desc("goals"), "matches", "playerId"
    )
    ranked = totals.where("goals > 0").withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.where(col("rank") <= top_n).selectExpr(
        *("league", "season", "rank", "playerId", "goals", "shots", "matches"),
        "goals / shots AS conversion",
    )


SPELL_INPUTS = ("matchDate", "seq", "playerId", "teamId")


def compute_team_spells(events: DataFrame) -> DataFrame:
    """Group each player's consecutive appearances for a team into spells, split at transfers."""
    appearances = (
        events.dropna(subset=["playerId", "teamId"])
        .groupBy("playerId", *MATCH_ORDER)
        .agg(expr("min_by(teamId, seq) AS teamId"))
    )
    team_changed = expr("NOT teamId <=> before")
    careers = (
        SkewSafeWindow.of(appearances, ["playerId"], MATCH_ORDER)
        .with_window(lambda window: {"before": lag("teamId").over(window)}, reach=1)
        .with_running_counts(spell=team_changed)
    )
    return (
        careers.frame()
        .groupBy("playerId", expr("int(spell) AS spell"), "teamId")
        .agg(
            F.max(when(team_changed, col("before"))).alias("previousTeamId"),
            expr("min(matchDate) AS firstDate"),
            expr("max(matchDate) AS lastDate"),
            expr("count(*) AS matches"),
        )
    )


def estimate_distinct_players(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct players by month, by league and overall, with exact event counts.

    Each league and month gets a HyperLogLog sketch of 2 ** `precision` registers, with about 1%
    error by default. Higher rollup levels merge those sketches instead of rescanning the events.
    """
    monthly = (
        events.where("playerId IS NOT NULL")
        .groupBy("league", trunc("matchDate", "month").alias("start"))
        .agg(
            expr("count(*) AS events"),
            hll_sketch_agg("playerId", precision).alias("sketch"),
        )
        .withColumn("month", month_label("start"))
    )
    level_expr = (
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'league' ELSE 'all' END"
    )
    summary = monthly.rollup("league", "month").agg(
        expr(f"{level_expr} AS level"),
        expr("sum(events) AS events"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS players"),
    )
    return summary.select("level", "league", "month", "events", "players")


def compute_pass_centrality(
    pass_network: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each player's pass-weighted PageRank in their team's `build_pass_network` graph."""
    edges = materialize(
        pass_network.select("teamId", "passerId", "receiverId", "passes").toDF(
            "graph", "source", "target", "weight"
        )
    )
    unpivot_expr = (
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, made, received)"
    )
    totals = (
        edges.selectExpr("graph", unpivot_expr)
        .groupBy("graph", "node")
        .sum("made", "received")
    )
    return totals.join(page_rank(edges, damping), ["graph", "node"]).toDF(
        "teamId", "playerId", "passesMade", "passesReceived", "centrality"
    )


PROFILE_INPUTS = ("playerId", "typeId", "x")
PROFILE_FEATURES = ("meanX", "passShare", "defenceShare", "shotShare")


def build_player_profiles(events: DataFrame, min_actions: int = 10) -> DataFrame:
    """Compute each player's `PROFILE_FEATURES`: mean x position and action shares, from 0 to 1."""
    return (
        events.where(f"typeId IN {ACTIONS} AND x IS NOT NULL AND playerId IS NOT NULL")
        .groupBy("playerId")
        .agg(
            expr("count(*) AS actions"),
            expr("avg(x / 100) AS meanX"),
            expr(f"count_if(typeId = {PASS}) / count(*) AS passShare"),
            expr(f"count_if(typeId IN {(TACKLE, FOUL)}) / count(*) AS defenceShare"),
            expr(f"count_if(typeId IN {SHOTS}) / count(*) AS shotShare"),
        )
        .where(col("actions") >= min_actions)
    )
