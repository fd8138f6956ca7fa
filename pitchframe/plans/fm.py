"""Jobs that build the tables for the fm feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.analytics.teams import aggregate_detail_statistics
from pitchframe.operators.matches import filter_completed_matches
from pitchframe.operators.ordering import SCHEDULE_ORDER, number_rows
from pitchframe.operators.registry import Selection
from pitchframe.readers.fm import GAME_KEYS, FmReader
from pitchframe.runtime import resolve_output_dir

# Default team selection for `fm_team_games`.
FOLLOWED_TEAMS = ("Gridedavik Rovers", "Sporting Cormivagate", "Wynrimuminde_Works")


def fm_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered leagues in the fm catalogue with their canonical ids."""
    return FmReader.open(spark, data_dir).league_table()


def fm_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available fm seasons for each registered league."""
    return FmReader.open(spark, data_dir).season_table()


def fm_schedule(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, store: bool = True
) -> DataFrame:
    """Return fixtures and results with canonical names, writing `schedule` if `store` is true."""
    reader = FmReader.open(spark, data_dir, store=store)
    return reader.store_table(
        "schedule", reader.schedule(), resolve_output_dir(spark, out_dir)
    )


def fm_schedule_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number matches chronologically across all leagues, with null dates last."""
    schedule = FmReader.open(spark, data_dir).schedule(columns=SCHEDULE_ORDER)
    return number_rows(schedule, SCHEDULE_ORDER)


def fm_games(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, store: bool = True
) -> DataFrame:
    """Return each completed match's detail document, which `games` also stores as a VARIANT."""
    reader = FmReader.open(spark, data_dir, store=store)
    games = reader.store_table(
        "games", reader.games(), resolve_output_dir(spark, out_dir)
    )
    return games.select(*GAME_KEYS, "details")


def fm_team_games(
    spark: SparkSession, data_dir: str, teams: Selection = FOLLOWED_TEAMS
) -> DataFrame:
    """Return completed games with details for `teams`, across all leagues and team aliases."""
    return FmReader.open(spark, data_dir).games(teams).drop("document")


def fm_team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average every statistic in the match detail documents by team and season."""
    reader = FmReader.open(spark, data_dir)
    completed = filter_completed_matches(reader.records(), reader.feed)
    games = completed.select("league", "season", "matchId", "homeTeamId", "awayTeamId")
    return aggregate_detail_statistics(reader.with_details(games))
