"""Jobs that combine and link records across the fm and sw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.analytics import linking
from pitchframe.readers import FmReader, SwReader
from pitchframe.runtime import run_concurrently
from pitchframe.sources.landing import Landing


def all_matches_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the matches from both feeds, filling missing columns with nulls."""
    key_columns = ("league", "season", "match", "matchId", "matchDate")
    detail_columns = (
        *("homeTeam", "awayTeam", "scoreHomeFullTime", "scoreAwayFullTime"),
        *("stage", "venue", "matchAttendance", "matchVar"),
    )
    feeds = _read_both_feeds(
        spark, data_dir, *key_columns, "matchTime", "matchStatus", *detail_columns
    )
    return linking.union_feeds(*feeds).select(
        "feed",
        *key_columns,
        "kickoff",
        "matchTime",
        "matchStatus",
        "completed",
        *detail_columns,
    )


def cross_feed_match_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link fm matches to their sw records, flagging unmatched rows and score conflicts."""
    columns = (*linking.FIXTURE_KEYS, "matchId", "scoreHomeTotal", "scoreAwayTotal")
    return linking.link_fixtures(*_read_both_feeds(spark, data_dir, *columns))


def date_shifted_links(
    spark: SparkSession, data_dir: str, max_days: int = 3
) -> DataFrame:
    """Link matches that exact linking misses because their dates differ by up to `max_days`."""
    return linking.link_date_shifted_fixtures(
        cross_feed_match_links(spark, data_dir), max_days
    )


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new aliases from fixtures where the feeds differ only in one team's name."""
    return linking.suggest_aliases(cross_feed_match_links(spark, data_dir))


def similar_team_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Fuzzy match fm team names that no alias resolves to sw names, using name similarity only."""
    return linking.find_similar_team_names(
        _read_team_listings(spark, data_dir), threshold
    )


def team_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each club to one entity across both feeds, despite aliases and name or id changes."""
    return linking.resolve_club_identities(_read_team_listings(spark, data_dir))


def _read_team_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("league", "homeTeam", "homeTeamId", "awayTeam", "awayTeamId")
    return linking.get_team_listings(*_read_both_feeds(spark, data_dir, *columns))


def _read_both_feeds(
    spark: SparkSession, data_dir: str, *sw_columns: str
) -> list[DataFrame]:
    landing = Landing.open(spark, data_dir)
    fm_reader = FmReader(landing)
    sw_reader = SwReader(landing)
    return run_concurrently(
        spark, fm_reader.schedule, lambda: sw_reader.matches(sw_columns)
    )
