"""Jobs that build the league, season and match tables of the sw feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pitchframe.analytics.history import build_change_history, find_delisted_matches
from pitchframe.loads.matches import MatchStore, extract_match_observations
from pitchframe.operators.landings import batch_by_fetch_time
from pitchframe.operators.matches import CORE_COLUMNS, unnest_officials, unnest_periods
from pitchframe.readers import SwReader
from pitchframe.runtime import resolve_output_dir
from pitchframe.sources.landing import Landing
from pitchframe.sources.tables import write_table

_MATCH_KEYS = ("league", "season", "matchId")


def sw_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered leagues in the sw catalog, disambiguating duplicate names by country."""
    return SwReader.open(spark, data_dir).league_table()


def sw_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available sw seasons for each registered league, parsed from their URLs."""
    return SwReader.open(spark, data_dir).season_table()


def sw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 93-column match table: teams, scores, periods, venue, stage and officials."""
    return SwReader.open(spark, data_dir).matches()


def sw_matches_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match table with only the 16 columns it shares with the fm schedule."""
    return SwReader.open(spark, data_dir).matches(CORE_COLUMNS)


def sw_var_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all VAR reviews, with a placeholder row for VAR matches that have no review list."""
    return SwReader.open(spark, data_dir).reviews()


def sw_match_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's officials by role, including roles omitted from the wide table."""
    return unnest_officials(
        SwReader.open(spark, data_dir).matches([*_MATCH_KEYS, "officials"])
    )


def sw_match_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's periods and their times, including those beyond the wide table's four."""
    return unnest_periods(
        SwReader.open(spark, data_dir).matches([*_MATCH_KEYS, "periods"])
    )


def sw_matches_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_ends: Sequence[datetime] = (datetime(2024, 1, 1, tzinfo=UTC),),
) -> DataFrame:
    """Upsert one row per match ever listed, retaining matches dropped from later pages.

    Landings are merged in batches split at the fetch times in `batch_ends`, so a long history is
    committed incrementally.
    """
    store = MatchStore(spark, resolve_output_dir(spark, out_dir))
    for batch in batch_by_fetch_time(
        Landing.open(spark, data_dir)["sw_season_files"], batch_ends
    ):
        store.merge(batch)
    return store.read()


def match_change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each match's date, status and score to `match_history`."""
    observations = extract_match_observations(
        Landing.open(spark, data_dir)["sw_season_files"]
    )
    return write_table(
        build_change_history(observations),
        f"{resolve_output_dir(spark, out_dir)}/match_history",
    )


def vanished_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches missing from the match table because a newer or malformed page omits them."""
    landings = Landing.open(spark, data_dir)["sw_season_files"]
    return find_delisted_matches(extract_match_observations(landings), landings)
