"""Monte Carlo forecasts for unfinished league seasons, based on standings and Elo ratings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, least, lit, xxhash64

from pitchframe.analytics.competitions import STANDINGS_KEYS
from pitchframe.analytics.ratings import (
    HOME_ADVANTAGE,
    START_RATING,
    compute_elo_ratings,
)
from pitchframe.analytics.teams import MATCH_ORDER
from pitchframe.operators.groups import apply_to_bundles
from pitchframe.operators.landings import RECORD_ORDER, keep_latest
from pitchframe.operators.reshape import union_batches
from pitchframe.operators.results import (
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    explode_team_results,
    get_valid_results,
)
from pitchframe.runtime import materialize_lookup, materialize

_DRAWS_PER_BLOCK = 10_000_000
# A group's fixtures are replicated to every block, so smaller blocks are not worth the overhead.
_MIN_SEASONS_PER_BLOCK = 250


def forecast_season(matches: DataFrame, num_simulations: int = 25_000) -> DataFrame:
    """Forecast each team's expected points and probabilities of finishing first and last.

    Only groups with remaining matches are included. `matches` must include `RESULT_INPUTS`. The
    draw probability is the league's observed draw rate, and the rest is split by the teams' latest
    Elo ratings. Expected points are exact. Finishing probabilities are simulated, with a standard
    error of at most 0.5 / sqrt(`num_simulations`); teams tied on points share a position. Tasks
    receive one row per home/away pair rather than per match, and simulations for a group with many
    matches are split into blocks that run in parallel.
    """
    matches_with_id = matches.where("matchId IS NOT NULL")
    latest_matches = materialize(
        keep_latest(matches_with_id, ["matchId"], RECORD_ORDER)
    )
    results = materialize(get_valid_results(latest_matches))
    fixtures = materialize(_get_remaining_fixtures(latest_matches, results))

    unpivot_expr = (
        "stack(2, homeTeamId, homeWin, awayTeamId, 1 - draw - homeWin) AS (teamId, win)"
    )
    unplayed = fixtures.selectExpr(
        *STANDINGS_KEYS, "remaining", "draw", unpivot_expr
    ).selectExpr(
        "*", f"remaining * ({POINTS_FOR_WIN} * win + {POINTS_FOR_DRAW} * draw) AS gain"
    )
    played = explode_team_results(
        results.join(fixtures, list(STANDINGS_KEYS), "left_semi")
    )
    teams = union_batches(unplayed, played.select(*STANDINGS_KEYS, "teamId", "points"))
    teams = teams.groupBy(*STANDINGS_KEYS, "teamId").agg(
        expr("coalesce(sum(points), 0) AS points"),
        expr("coalesce(sum(remaining), 0) AS remaining"),
        expr("coalesce(sum(points), 0) + coalesce(sum(gain), 0) AS expectedPoints"),
    )
    blocks = materialize_lookup(_build_simulation_blocks(fixtures, num_simulations))
    block_inputs = union_batches(teams, fixtures).join(blocks, list(STANDINGS_KEYS))
    columns_ddl = ", ".join(f"{name} {dtype}" for name, dtype in teams.dtypes)
    schema = f"{columns_ddl}, firstChance DOUBLE, lastChance DOUBLE"
    partial_probs = apply_to_bundles(
        materialize(block_inputs),
        "seed",
        _make_simulator(teams, num_simulations),
        schema,
    )
    return partial_probs.groupBy(*STANDINGS_KEYS, "teamId").agg(
        *(
            F.max(name).alias(name)
            for name in ("points", "remaining", "expectedPoints")
        ),
        *(F.sum(name).alias(name) for name in ("firstChance", "lastChance")),
    )


def _build_simulation_blocks(fixtures: DataFrame, num_simulations: int) -> DataFrame:
    """Split each group's `num_simulations` into blocks, each with a `seed` and `seasons` count."""
    target_blocks = ceil(F.sum("remaining") * num_simulations / _DRAWS_PER_BLOCK)
    max_blocks = lit(max(num_simulations // _MIN_SEASONS_PER_BLOCK, 1))
    groups = fixtures.groupBy(*STANDINGS_KEYS).agg(
        least(target_blocks, max_blocks).alias("blocks")
    )
    return groups.selectExpr("*", "explode(sequence(0, blocks - 1)) AS block").select(
        *STANDINGS_KEYS,
        xxhash64(*STANDINGS_KEYS, "block").alias("seed"),
        expr(f"({num_simulations} + block) DIV blocks AS seasons"),
    )


def _get_remaining_fixtures(latest_matches: DataFrame, results: DataFrame) -> DataFrame:
    """Count unplayed matches per home/away pair and add `draw` and `homeWin` probabilities."""
    unplayed = latest_matches.where(
        "matchStatus IN ('Fixture', 'Postponed') AND stageGroup IS NOT NULL"
        " AND homeTeamId != awayTeamId"
    )
    fixtures = unplayed.groupBy(*STANDINGS_KEYS, "homeTeamId", "awayTeamId").agg(
        count("*").alias("remaining")
    )
    unpivot_expr = (
        "stack(2, homeTeamId, homeAfter, awayTeamId, awayAfter) AS (teamId, rating)"
    )
    history = compute_elo_ratings(results).join(results.select(*MATCH_ORDER), "matchId")
    history = history.selectExpr("league", *MATCH_ORDER, unpivot_expr)
    ratings = materialize(keep_latest(history, ["league", "teamId"], MATCH_ORDER))
    for side in ("home", "away"):
        side_ratings = ratings.selectExpr(
            "league", f"teamId AS {side}TeamId", f"rating AS {side}"
        )
        fixtures = fixtures.join(side_ratings, ["league", f"{side}TeamId"], "left")
    draw_rates = results.groupBy("league").agg(expr("avg(int(result = 'D')) AS draw"))
    enriched = fixtures.join(materialize_lookup(draw_rates), "league", "left")
    return enriched.fillna(
        {"home": START_RATING, "away": START_RATING, "draw": 0.0}
    ).selectExpr(
        *(*STANDINGS_KEYS, "homeTeamId", "awayTeamId", "remaining", "draw"),
        f"(1 - draw) / (1 + pow(10, (away - home - {HOME_ADVANTAGE}D) / 400)) AS homeWin",
    )


def _make_simulator(teams: DataFrame, num_simulations: int):
    """Build the pandas function that simulates a bundle of unioned team and fixture rows."""
    keys = [*STANDINGS_KEYS, "seed"]
    columns = teams.columns
    win_points = POINTS_FOR_WIN
    draw_points = POINTS_FOR_DRAW

    def simulate_block(block: pd.DataFrame) -> pd.DataFrame:
        standings = block[block["teamId"].notna()].sort_values("teamId")[columns]
        fixtures = block[block["teamId"].isna()].sort_values(
            ["homeTeamId", "awayTeamId"]
        )
        team_index = {team_id: i for i, team_id in enumerate(standings["teamId"])}
        rng = np.random.default_rng(int(block["seed"].iloc[0]) % 2**64)
        first_probs, last_probs = np.zeros((2, len(standings)))
        block_size = int(block["seasons"].iloc[0])
        max_batch_size = max(4_000_000 // len(standings), 1)
        for offset in range(0, block_size, max_batch_size):
            batch_size = min(max_batch_size, block_size - offset)
            points = np.repeat(
                standings["points"].to_numpy(np.int64)[:, None], batch_size, axis=1
            )
            for fixture in fixtures.itertuples():
                for _ in range(fixture.remaining):
                    samples = rng.random(batch_size)
                    home_won = samples < fixture.homeWin
                    drawn = samples >= 1 - fixture.draw
                    points[team_index[fixture.homeTeamId]] += (
                        win_points * home_won + draw_points * drawn
                    )
                    points[team_index[fixture.awayTeamId]] += (
                        win_points * ~(home_won | drawn) + draw_points * drawn
                    )
            for probs, target_points in (
                (first_probs, points.max(axis=0)),
                (last_probs, points.min(axis=0)),
            ):
                position_mask = points == target_points
                probs += (
                    position_mask @ (1 / position_mask.sum(axis=0)) / num_simulations
                )
        return standings.assign(firstChance=first_probs, lastChance=last_probs)

    def simulate_bundle(bundle: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(simulate_block(block) for _, block in bundle.groupby(keys))

    return simulate_bundle
