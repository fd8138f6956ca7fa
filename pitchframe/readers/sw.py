"""Reader for the sw feed: leagues, seasons, matches, VAR reviews and match events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from pitchframe.functions.matches import parse_season_url
from pitchframe.loads.field_census import FieldCensus
from pitchframe.operators.catalog import dedupe_leagues, unnest_sw_catalog
from pitchframe.operators.events import (
    CLEAN_COLUMNS,
    clean_event_log,
    unnest_events,
    with_match_keys,
)
from pitchframe.operators.incremental import (
    BACKLOG_KEYS,
    REQUEST_IDS,
    build_requests,
    find_event_backlog,
    event_candidates,
    build_event_manifest,
    min_struct_nulls_last,
)
from pitchframe.operators.matches import CORE_COLUMNS, truncate_games, unnest_var
from pitchframe.operators.open_schema import flatten_events
from pitchframe.operators.ordering import order_table
from pitchframe.operators.registry import select_leagues, translate_league
from pitchframe.operators.results import RESULT_INPUTS, get_valid_results
from pitchframe.readers.base import Reader
from pitchframe.readers.sw_matches import WIDE_COLUMNS, parse_matches
from pitchframe.runtime import materialize, spread

REVIEW_KEYS = (
    "league",
    "leagueId",
    "season",
    "seasonId",
    "match",
    "matchId",
    "matchDate",
)
_REVIEW_INPUT_COLUMNS = (*REVIEW_KEYS, "matchVar", "reviews")


class SwReader(Reader):
    """Reads the sw feed. Team names are not normalized."""

    feed = "sw"
    bulk_tables = ("events",)
    request_forms = {
        "catalog": ("'/en_GB/soccer/competitions'", "continents"),
        "league": ("replace(url, 'fixtures', 'results')", "allAvailableSeasons"),
        "season": ("'match?tmcl=' || seasonId", "allMatches"),
        "events": ("'matchevent/' || matchId", "allEvents"),
    }

    truncate_games = staticmethod(truncate_games)

    def read_leagues(self) -> DataFrame:
        """Return the selected leagues in selection order, or all leagues sorted by id."""
        if self._chosen is None:
            return order_table(self.league_table(), "leagues")
        selection_order = array_position(lit(self._chosen), col("league"))
        return self.league_table().orderBy(selection_order, "leagueId")

    def read_seasons(self) -> DataFrame:
        """Return the selected seasons, sorted by league and end year."""
        return order_table(self.season_table(), "sw_seasons")

    def read_matches(self, truncated: bool = False, var: bool = False) -> DataFrame:
        """Return matches sorted by league, season, date and time.

        `truncated` keeps only the core columns. `var` returns the VAR reviews instead.
        """
        if var:
            return order_table(self.reviews(), "reviews")
        if truncated:
            matches = self.matches([*CORE_COLUMNS, "matchTime"])
            return truncate_games(order_table(matches, "matches"))
        return order_table(self.matches(), "matches")

    def read_backlog(
        self, matches: DataFrame | None = None, backfill: bool = False
    ) -> DataFrame:
        """Return the event files to download, in fetch order."""
        return order_table(self.backlog(matches, backfill), "backlog")

    def read_events(self, census_dir: str | None = None) -> DataFrame:
        """Return `flat_events` for the selected leagues, sorted by file and position."""
        return order_table(self.flat_events(census_dir), "events")

    def catalog(self) -> DataFrame:
        entries = dedupe_leagues(unnest_sw_catalog(self._catalog_payload()))
        return translate_league(entries, self.registry, level="name")

    def matches(
        self, columns: Sequence[str] = WIDE_COLUMNS, landings: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per match in the latest version of each page, parsing only `columns`."""
        return parse_matches(self.season_pages(landings), columns)

    def results(self, *extra_columns: str) -> DataFrame:
        """Return one valid result per played match, with `extra_columns` from the match table."""
        return get_valid_results(self.matches([*RESULT_INPUTS, *extra_columns]))

    def reviews(self) -> DataFrame:
        """Return one row per VAR review, or a placeholder for a VAR match with no review list."""
        return unnest_var(self.matches(_REVIEW_INPUT_COLUMNS))

    def event_candidates(self, matches: DataFrame | None = None) -> DataFrame:
        """Return the played matches that should have an event file, using `matches` if given."""
        if matches is None:
            matches = self.matches([*BACKLOG_KEYS, "matchStatus"])
        return event_candidates(matches, self.registry)

    def backlog(
        self, matches: DataFrame | None = None, backfill: bool = False
    ) -> DataFrame:
        """Return candidates at or after their league's watermark whose events have not landed.

        `backfill` also includes gaps before the watermark.
        """
        return find_event_backlog(
            self.event_candidates(matches), self.manifest(), backfill
        )

    def event_requests(self) -> DataFrame:
        """Build a request for each backlog file, as in `requests`. `turn` holds the sort keys."""
        columns = list(dict.fromkeys([*BACKLOG_KEYS, *REQUEST_IDS]))
        matches = self.matches([*columns, "matchStatus"])
        backlog = find_event_backlog(
            event_candidates(matches, self.registry, columns), self.manifest()
        )
        pending = backlog.groupBy("fileKey").agg(
            min_struct_nulls_last(REQUEST_IDS).alias("asker"),
            min_struct_nulls_last(BACKLOG_KEYS).alias("turn"),
        )
        literals = f"'{self.feed}' AS feed", "'events' AS kind", "'missing' AS state"
        return build_requests(
            pending.selectExpr("fileKey", *literals, "asker.*", "turn"),
            self.request_forms,
        )

    def manifest(self) -> DataFrame:
        """Return the landed event files of all leagues, with keys parsed from their names."""
        return build_event_manifest(self.landing["event_files"])

    def event_files(self, files: DataFrame | None = None) -> DataFrame:
        """Return event files with match keys for the selected leagues, across all seasons.

        `files` overrides the landed files and may be a streaming DataFrame.
        """
        return spread(self._chosen_files(files))

    def events(self, files: DataFrame | None = None) -> DataFrame:
        """Return the event table: the declared fields plus the full `event` as JSON.

        Files are rebalanced by league, with large leagues split across tasks. This keeps the number
        of part files per league low, and all events of a source file in the same part file.
        """
        selected = self._chosen_files(files)
        rebalanced = (
            selected if selected.isStreaming else selected.hint("rebalance", "league")
        )
        return unnest_events(rebalanced, keep_json=True)

    def flat_events(self, census_dir: str | None = None) -> DataFrame:
        """Return flattened events, with a column for every field found in any event.

        Field discovery requires a scan of the files. If `census_dir` is given, the fields are
        cached there and later calls scan only newly landed files.
        """
        files = self.event_files()
        if census_dir is None:
            return flatten_events(files)
        return flatten_events(files, FieldCensus(self.spark, census_dir).fields(files))

    def clean_events(self, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
        """Return one ordered event log per match, with files and events deduplicated."""
        return clean_event_log(self.event_files(), columns)

    def _parsed_tables(self) -> dict[str, DataFrame]:
        # Matches and reviews come from the same pages, so materialize to shuffle and parse once.
        parsed = materialize(self.matches([*WIDE_COLUMNS, "reviews"]))
        reviews = unnest_var(parsed.select(*_REVIEW_INPUT_COLUMNS))
        return {
            "matches": parsed.drop("reviews"),
            "reviews": reviews,
            "events": self.events(),
        }

    def _derived_tables(
        self, stored_tables: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        return {"backlog": self.backlog(stored_tables["matches"])}

    def _chosen_files(self, files: DataFrame | None) -> DataFrame:
        if files is None:
            files = self.landing["event_files"]
        keyed_files = with_match_keys(self._by_key_prefix(files, "events"))
        return select_leagues(keyed_files, self.chosen_registry())

    def _leagues_behind(self, table: str) -> DataFrame:
        leagues = super()._leagues_behind(table)
        if table != "events":
            return leagues
        return leagues.join(self.manifest().select("league").distinct(), "league")

    def _describe_seasons(self, season_entries: DataFrame) -> DataFrame:
        seasons = season_entries.withColumns(parse_season_url("listed"))
        return seasons.select("league", "seasonId", "leagueId", "season", "url")
