"""Team ratings from match results: Elo within each league, and Colley across all leagues."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pitchframe.analytics.teams import MATCH_ORDER
from pitchframe.operators.graph import connected_components
from pitchframe.operators.groups import apply_to_bundles, split_by_size
from pitchframe.operators.landings import keep_latest
from pitchframe.operators.linear import solve_laplacian
from pitchframe.operators.ordering import SkewSafeWindow
from pitchframe.operators.results import explode_team_results
from pitchframe.runtime import materialize, max_group_rows, release

START_RATING, HOME_ADVANTAGE = 1500.0, 60.0

_MATCH_COLUMNS = ("matchId", "league", "homeTeamId", "awayTeamId")
_RATING_COLUMNS = ("homeBefore", "awayBefore", "expectedHome", "homeAfter", "awayAfter")

ReplayFunction = Callable[[DataFrame], DataFrame]


def compute_elo_ratings(
    results: DataFrame,
    start_rating: float = START_RATING,
    k_factor: float = 20.0,
    home_advantage: float = HOME_ADVANTAGE,
) -> DataFrame:
    """Compute both teams' Elo ratings before and after each match, independently per league.

    Elo updates are sequential, so work is parallelized across *pools* of teams with no matches
    between pools. A league that fits in one task is a single pool. Larger leagues are split into
    connected components, and components that are still too large are replayed in bounded batches.
    """
    replay = _make_replay_function(start_rating, k_factor, home_advantage)
    matches = materialize(results.select(*_MATCH_COLUMNS, "matchDate", "result"))
    small_leagues, large_leagues = split_by_size(matches, "league")
    rating_dfs = [replay(small_leagues.withColumn("pool", col("league")))]
    if large_leagues is not None:
        small_pools, large_pools = split_by_size(
            _with_team_pools(large_leagues), "pool"
        )
        rating_dfs.append(replay(small_pools))
        if large_pools is not None:
            rating_dfs.extend(_replay_in_batches(large_pools, replay))
    return reduce(DataFrame.union, rating_dfs).select(*_MATCH_COLUMNS, *_RATING_COLUMNS)


def _with_team_pools(matches: DataFrame) -> DataFrame:
    """Add the teams' connected component as `pool`. Hash collisions harmlessly merge pools."""
    edges = matches.selectExpr(
        "*",
        "xxhash64(league, homeTeamId) AS node",
        "xxhash64(league, awayTeamId) AS other",
    )
    components = connected_components(edges.select("node", "other"))
    joined = edges.join(components, "node", "left")
    return materialize(
        joined.selectExpr(*matches.columns, "coalesce(component, node) AS pool")
    )


def _replay_in_batches(matches: DataFrame, replay: ReplayFunction) -> list[DataFrame]:
    """Replay all pools in sequential batches, carrying the ratings forward in a DataFrame."""
    batch_size = max_group_rows(matches.sparkSession)
    numbered = SkewSafeWindow.of(matches, ["pool"], MATCH_ORDER).with_running_counts(
        number=lit(True)
    )
    schedule = materialize(numbered.frame())
    unpivot_sql = (
        "stack(2, homeTeamId, homeAfter, awayTeamId, awayAfter) AS (teamId, rating)"
    )
    rated_batches, ratings = [], None
    for batch_start in range(
        1, schedule.agg(F.max("number")).first()[0] + 1, batch_size
    ):
        batch = schedule.where(
            col("number").between(batch_start, batch_start + batch_size - 1)
        )
        if ratings is not None:
            for side in ("home", "away"):
                prior_ratings = ratings.selectExpr(
                    "league", f"teamId AS {side}TeamId", f"rating AS {side}Carried"
                )
                batch = batch.join(prior_ratings, ["league", f"{side}TeamId"], "left")
        rated_batches.append(materialize(replay(batch)))
        updates = rated_batches[-1].selectExpr("league", *MATCH_ORDER, unpivot_sql)
        combined = updates if ratings is None else updates.union(ratings)
        stale_dfs = [] if ratings is None else [ratings]
        ratings = materialize(keep_latest(combined, ["league", "teamId"], MATCH_ORDER))
        release(*stale_dfs)
    return rated_batches


def _make_replay_function(
    start_rating: float, k_factor: float, home_advantage: float
) -> ReplayFunction:
    """Build a function that computes Elo per pool, seeded by homeCarried/awayCarried if present."""
    match_cols = [*_MATCH_COLUMNS, "matchDate"]
    sort_cols = list(MATCH_ORDER)
    rating_cols = list(_RATING_COLUMNS)

    def compute_ratings(pdf: pd.DataFrame) -> pd.DataFrame:
        matches = pdf.sort_values(sort_cols, ignore_index=True)
        league_codes = np.tile(pd.factorize(matches["league"])[0], 2)
        team_codes, team_ids = pd.factorize(
            pd.concat([matches["homeTeamId"], matches["awayTeamId"]])
        )
        indices = pd.factorize(league_codes * len(team_ids) + team_codes)[0]
        initial_ratings = np.full(indices.max() + 1, float(start_rating))
        if "homeCarried" in matches:
            initial_ratings[indices] = pd.concat(
                [matches["homeCarried"], matches["awayCarried"]]
            ).fillna(start_rating)
        ratings, rows = initial_ratings.tolist(), []
        scores = matches["result"].map({"H": 1.0, "D": 0.5, "A": 0.0})
        for home, away, score in zip(*indices.reshape(2, -1).tolist(), scores.tolist()):
            home_before = ratings[home]
            away_before = ratings[away]
            expected = 1 / (
                1 + 10 ** ((away_before - home_before - home_advantage) / 400)
            )
            delta = k_factor * (score - expected)
            ratings[home], ratings[away] = home_before + delta, away_before - delta
            rows.append(
                (home_before, away_before, expected, ratings[home], ratings[away])
            )
        return matches[match_cols].join(pd.DataFrame(rows, columns=rating_cols))

    schema = ", ".join(
        [
            *(f"{name} STRING" for name in _MATCH_COLUMNS),
            "matchDate DATE",
            *(f"{n} DOUBLE" for n in rating_cols),
        ]
    )
    return lambda pools: apply_to_bundles(pools, "pool", compute_ratings, schema)


def compute_colley_ratings(results: DataFrame) -> DataFrame:
    """Compute each team's Colley rating (Colley, 2002) and the mean rating of its opponents.

    The ratings solve a linear system with one equation per team:
    (2 + matches) * rating - sum of opponents' ratings = 1 + (wins - losses) / 2.
    """
    head_to_head = materialize(
        explode_team_results(results)
        .groupBy("teamId", "opponentId")
        .agg(
            expr("count(*) AS matches"),
            expr("count_if(won) AS wins"),
            expr("count_if(lost) AS losses"),
        )
    )
    edges = head_to_head.selectExpr(
        "teamId AS node",
        "opponentId AS neighbour",
        "matches AS weight",
        "(wins - losses) / 2 AS load",
    )
    # Centring the ratings on their mean of 0.5 eliminates the constant term.
    ratings = solve_laplacian(edges, ridge=2).selectExpr(
        "node AS teamId", "value + 0.5 AS rating"
    )
    totals = head_to_head.groupBy("teamId").agg(
        *(expr(f"sum({name}) AS {name}") for name in ("matches", "wins", "losses"))
    )
    opponent_sum_sql = "(2 + matches) * rating - 1 - (wins - losses) / 2"
    return totals.join(ratings, "teamId").selectExpr(
        "*", f"({opponent_sum_sql}) / matches AS scheduleStrength"
    )
