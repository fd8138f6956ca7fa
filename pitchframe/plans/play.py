"""Jobs that compute team and player analytics from event logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchframe.analytics import play, players
from pitchframe.operators.events import EVENT_FIELDS, unnest_events
from pitchframe.operators.neighbours import nearest_neighbours
from pitchframe.readers import SwReader
from pitchframe.sources.landing import Landing


def team_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes, tackles, fouls, shots, goals and cards per team and match."""
    return play.compute_team_totals(_log(spark, data_dir, play.TEAM_TOTAL_INPUTS))


def possession_sequences(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 30
) -> DataFrame:
    """Sessionize each match's events into possessions and label their outcomes."""
    return play.sessionize_possessions(
        _log(spark, data_dir, play.POSSESSION_INPUTS), max_gap_seconds
    )


def attack_patterns(
    spark: SparkSession, data_dir: str, min_routes: int = 5, one_in: int = 5000
) -> DataFrame:
    """Mine frequent route patterns from possessions and compute how often each leads to a shot.

    Uses complete logs where available.
    """
    landing = Landing.open(spark, data_dir).with_complete_logs()
    return play.mine_route_patterns(
        _log(spark, landing, play.ROUTE_INPUTS), min_routes, one_in
    )


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each team's passing network, with pass count and distance per passer and receiver."""
    return play.build_pass_network(_log(spark, data_dir, play.PASS_LINK_INPUTS))


def player_pass_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's centrality in their team's passing network."""
    return players.compute_pass_centrality(pass_network(spark, data_dir))


def approx_pass_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate length quantiles for completed and failed passes in each league."""
    return play.compute_pass_length_quantiles(
        _log(spark, data_dir, play.PASS_LENGTH_INPUTS)
    )


def pitch_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by league, type and pitch zone for heat maps."""
    return play.compute_zone_activity(_log(spark, data_dir, play.ZONE_INPUTS))


def expected_threat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected threat per league: the probability that play from a zone leads to a goal."""
    return play.compute_expected_threat(_log(spark, data_dir, play.THREAT_INPUTS))


def shots_with_game_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each shot with its distance, its assist and the score at the time."""
    return play.enrich_shots(_log(spark, data_dir, play.SHOT_INPUTS))


def player_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes, shots, goals and cards per player, team and match."""
    return players.compute_match_totals(_log(spark, data_dir, players.TOTAL_INPUTS))


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's totals per league season."""
    reader = SwReader.open(spark, data_dir)
    return players.compute_season_totals(
        reader.clean_events(players.TOTAL_INPUTS), reader.results()
    )


def top_scorers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top scorers for each league season."""
    return players.get_top_scorers(player_season_stats(spark, data_dir), count)


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each player's career into consecutive spells by team to identify transfers."""
    return players.compute_team_spells(_log(spark, data_dir, players.SPELL_INPUTS))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player counts per league and month, per league and overall."""
    files = SwReader.open(spark, data_dir).event_files()
    return players.estimate_distinct_players(
        unnest_events(files, {"playerId": EVENT_FIELDS["playerId"]})
    )


def similar_players(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each player's nearest neighbours by playing profile across all leagues, for scouting."""
    profiles = players.build_player_profiles(
        _log(spark, data_dir, players.PROFILE_INPUTS)
    )
    return nearest_neighbours(profiles, "playerId", players.PROFILE_FEATURES, count)


def _log(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    return SwReader.open(spark, data_dir).clean_events(columns)
