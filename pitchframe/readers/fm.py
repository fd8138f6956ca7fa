"""Reader for the fm feed: leagues, seasons, the schedule and details of completed matches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from pitchframe.functions.documents import parse_json_document
from pitchframe.functions.keys import payload_key
from pitchframe.functions.matches import (
    KICKOFF_PATTERNS,
    game_id,
    parse_kickoff,
    season_label,
    season_url,
    site_url,
    split_score,
)
from pitchframe.operators.catalog import unnest_fm_catalog
from pitchframe.operators.joins import force_shuffle_join
from pitchframe.operators.landings import (
    attach_by_season,
    attach_payloads,
    filter_requested_landings,
)
from pitchframe.operators.matches import (
    CORE_COLUMNS,
    filter_completed_matches,
    filter_by_team,
)
from pitchframe.operators.ordering import order_table
from pitchframe.operators.registry import (
    Selection,
    normalize_teams,
    build_team_alias_lookup,
    translate_league,
)
from pitchframe.operators.reshape import (
    Field,
    conform_columns,
    build_record_schema,
    union_batches,
    unnest_records,
)
from pitchframe.readers.base import Reader
from pitchframe.runtime import (
    materialize_lookup,
    run_concurrently,
    lasting,
    materialize,
)
from pitchframe.sources.landing import Landing

MATCH_LIST_PATH = "matches.allMatches"

MATCH_FIELDS = {
    "matchId": Field("id"),
    "matchRound": Field("roundName"),
    "matchStatus": Field("status.reason.short"),
    "homeTeam": Field("home.name"),
    "homeTeamId": Field("home.id"),
    "awayTeam": Field("away.name"),
    "awayTeamId": Field("away.id"),
    "utcTime": Field("status.utcTime"),
    "scoreStr": Field("status.scoreStr"),
    "pageUrl": Field("pageUrl"),
}

GAME_KEYS = ("league", "season", "match", "matchId")
GAME_COLUMNS = (*GAME_KEYS, "matchDate", "homeTeam", "awayTeam")


class FmReader(Reader):
    """Reads the fm feed.

    `site` is the base URL and defaults to `landing.site`. `kickoff_patterns` are fallback timestamp
    formats, tried after ISO 8601.
    """

    feed = "fm"
    bulk_tables = ("games",)
    request_forms = {
        "catalog": ("'allLeagues'", None),
        "league": ("'leagues?id=' || leagueId", None),
        "season": ("'leagues?id=' || leagueId || '&season=' || seasonId", None),
        "match": ("'matchDetails?matchId=' || matchId", None),
    }

    def __init__(
        self,
        landing: Landing,
        leagues: Selection = None,
        seasons: Selection = None,
        site: str | None = None,
        kickoff_patterns: Sequence[str] = KICKOFF_PATTERNS,
        *,
        store: bool = True,
    ):
        super().__init__(landing, leagues, seasons, store=store)
        self.site = site or landing.site
        self.kickoff_patterns = kickoff_patterns

    def read_leagues(self) -> DataFrame:
        """Return the selected leagues, sorted by id."""
        return order_table(self.league_table(), "leagues")

    def read_seasons(self) -> DataFrame:
        """Return the selected seasons, sorted by league and id."""
        return order_table(self.season_table(), "fm_seasons")

    def read_schedule(self) -> DataFrame:
        """Return fixtures and results, sorted by kickoff time across all leagues."""
        return order_table(self.schedule(), "schedule")

    def read_games(self, team: Selection = None) -> DataFrame:
        """Return completed matches in kickoff order, with details as text and a variant `document`.

        `team` is one or more canonical names. Raises ValueError if they have no completed matches.
        """
        schedule = self.schedule()
        if team is not None and _filter_completed_matches(schedule, team).isEmpty():
            raise ValueError(
                f"The chosen leagues and seasons have no completed match of {team!r}."
            )
        return order_table(self.games(team, schedule), "schedule")

    def catalog(self) -> DataFrame:
        entries = unnest_fm_catalog(self._catalog_payload(), self.site)
        return translate_league(entries, self.registry, level="code")

    @cached_property
    @lasting()
    def aliases(self) -> DataFrame:
        """The (alias, team) pairs from all alias files, materialized for joins to large tables."""
        return materialize_lookup(build_team_alias_lookup(self.landing["alias_files"]))

    def records(self, landings: DataFrame | None = None) -> DataFrame:
        """Return one row per listed match, with its season, page and raw string fields."""
        schema = build_record_schema(MATCH_FIELDS.values())
        records = unnest_records(self.season_pages(landings), MATCH_LIST_PATH, schema)
        return conform_columns(records, MATCH_FIELDS)

    def schedule(
        self, columns: Sequence[str] = CORE_COLUMNS, landings: DataFrame | None = None
    ) -> DataFrame:
        """Return fixtures and results with canonical team names.

        `columns` may include any column from `records`.
        """
        records, aliases = run_concurrently(
            self.spark, lambda: self.records(landings), lambda: self.aliases
        )
        normalized = normalize_teams(records, aliases)
        home_goals, away_goals = split_score("scoreStr")
        typed = normalized.withColumns(
            {
                "matchDate": parse_kickoff("utcTime", self.kickoff_patterns),
                "scoreHomeFullTime": home_goals,
                "scoreAwayFullTime": away_goals,
                "url": site_url("pageUrl", self.site),
            }
        )
        matches = typed.withColumn(
            "match", game_id("matchDate", "homeTeam", "awayTeam")
        )
        return matches.select(*columns)

    def games(
        self,
        team: Selection = None,
        schedule: DataFrame | None = None,
        columns: Sequence[str] = GAME_COLUMNS,
    ) -> DataFrame:
        """Return `columns` for completed matches whose file has landed, using `schedule` if given.

        `details` is the raw file body and `document` is the parsed variant, whose fields can be
        queried with `variant_get`. Both are null unless the body is valid JSON.
        """
        completed = _filter_completed_matches(
            self.schedule() if schedule is None else schedule, team
        )
        keyed_matches = materialize(
            _with_file_key(completed).select(*columns, "fileKey")
        )
        landings = self._match_files()
        if team is not None:
            landings = filter_requested_landings(
                landings, materialize_lookup(keyed_matches.select("fileKey"))
            )
        games = attach_by_season(keyed_matches, landings).withColumn(
            "document", parse_json_document("body")
        )
        details = when(isnotnull("document"), col("body"))
        return games.select(*columns, details.alias("details"), "document")

    def with_details(self, matches: DataFrame) -> DataFrame:
        """Deduplicate `matches` and inner join each row to its detail file's latest `body`."""
        keyed_matches = force_shuffle_join(_with_file_key(matches.distinct()))
        return attach_payloads(keyed_matches, self._match_files())

    def wanted_files(self) -> DataFrame:
        completed = _with_file_key(filter_completed_matches(self.records(), self.feed))
        detail_files = completed.selectExpr(
            "'match' AS kind",
            "fileKey",
            "league",
            "season",
            "leagueId",
            "seasonId",
            "matchId",
        )
        return union_batches(super().wanted_files(), detail_files)

    def _match_files(self) -> DataFrame:
        return self._by_key_prefix(self.landing["match_files"], "match")

    def _parsed_tables(self) -> dict[str, DataFrame]:
        return {"schedule": self.schedule()}

    def _derived_tables(
        self, stored_tables: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        return {"games": self.games(schedule=stored_tables["schedule"])}

    def _describe_seasons(self, season_entries: DataFrame) -> DataFrame:
        return season_entries.select(
            "league",
            "listed",
            "leagueId",
            season_label("listed"),
            season_url("leagueUrl", "listed"),
        ).toDF("league", "seasonId", "leagueId", "season", "seasonUrl")


def _filter_completed_matches(schedule: DataFrame, team: Selection) -> DataFrame:
    return filter_by_team(filter_completed_matches(schedule, FmReader.feed), team)


def _with_file_key(matches: DataFrame) -> DataFrame:
    return matches.withColumn(
        "fileKey", payload_key("match", "league", "season", "matchId")
    )
