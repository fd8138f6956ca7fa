"""Jobs that compute standings, records, ratings and referee statistics from match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.analytics import competitions, forecast, officiating, ratings, teams
from pitchframe.operators.events import clean_event_log
from pitchframe.operators.results import RESULT_INPUTS
from pitchframe.readers import SwReader
from pitchframe.runtime import materialize


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid result per played match, as input for standings, ratings and models."""
    return SwReader.open(spark, data_dir).results()


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each league season and group."""
    return competitions.compute_standings(match_results(spark, data_dir))


def league_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up goals, home advantage and attendance by league season, by league and overall."""
    reader = SwReader.open(spark, data_dir)
    return competitions.summarize_seasons(reader.results("matchAttendance"))


def cup_tie_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the winner of each two-legged cup tie and validate it against the feed."""
    reader = SwReader.open(spark, data_dir)
    return competitions.resolve_cup_ties(reader.results(*competitions.CUP_TIE_INPUTS))


def team_form(spark: SparkSession, data_dir: str, matches: int = 5) -> DataFrame:
    """Compute each team's recent form and rest time before each match, across all competitions."""
    return teams.compute_recent_form(match_results(spark, data_dir), matches)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest winning, unbeaten and losing streaks."""
    return teams.find_longest_streaks(match_results(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time record for every pair of teams that have played each other."""
    return teams.compute_head_to_head(match_results(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's match-by-match Elo rating within its league."""
    return ratings.compute_elo_ratings(match_results(spark, data_dir))


def season_forecast(
    spark: SparkSession, data_dir: str, simulations: int = 25_000
) -> DataFrame:
    """Simulate unfinished seasons for each team's expected points and first/last place probability."""
    matches = SwReader.open(spark, data_dir).matches(RESULT_INPUTS)
    return forecast.forecast_season(matches, simulations)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted Colley ratings, using cup matches to compare across leagues."""
    return ratings.compute_colley_ratings(match_results(spark, data_dir))


def referee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate match results, fouls and cards by main referee."""
    reader = SwReader.open(spark, data_dir)
    events = reader.clean_events(officiating.DISCIPLINE_INPUTS)
    return officiating.compute_referee_stats(reader.results("refMainId"), events)


def var_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VAR review and overturn rates for each league season."""
    columns = ["league", "season", "matchId", "matchStatus", "matchVar", "reviews"]
    return officiating.compute_review_rates(
        SwReader.open(spark, data_dir).matches(columns)
    )


def var_reviewed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each VAR review with its duration and the reviewed event."""
    reader = SwReader.open(spark, data_dir)
    reviews = materialize(officiating.get_linked_reviews(reader.reviews()))
    files = reader.event_files().join(reviews, "matchId", "left_semi")
    events = clean_event_log(files, officiating.REVIEWED_EVENT_INPUTS)
    return officiating.with_reviewed_events(reviews, events)
