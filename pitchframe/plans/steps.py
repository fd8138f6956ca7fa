"""Jobs that run individual reader steps on full tables and return both inputs and outputs.

Use these to trace incorrect values in a final table to the step that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, struct

from pitchframe.functions import keys
from pitchframe.functions import matches as derive
from pitchframe.functions.values import utc_date
from pitchframe.operators import (
    catalog,
    extract,
    incremental,
    matches,
    registry,
    reshape,
)
from pitchframe.operators.registry import Selection
from pitchframe.plans.fm import FOLLOWED_TEAMS
from pitchframe.plans.runs import FOLLOWED_SEASONS
from pitchframe.readers import FmReader, SwReader, fm
from pitchframe.sources.landing import Landing

_MATCH_KEYS = ("league", "season", "matchId")


def unnest_sw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all competitions on downloaded sw catalogue pages, to preview them before ingestion."""
    return _read_downloaded_competitions(spark, data_dir).drop("place")


def dedupe_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate competitions across downloaded catalogue pages, keeping the first occurrence."""
    competitions = _read_downloaded_competitions(spark, data_dir)
    return catalog.dedupe_leagues(
        competitions.withColumn("place", struct("responseId", "place"))
    )


def translate_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each downloaded catalogue entry to its canonical league id, if any."""
    league_registry = SwReader.open(spark, data_dir).registry
    translated = registry.translate_league(
        _read_downloaded_competitions(spark, data_dir), league_registry
    )
    return translated.select(
        "responseId", "leagueId", "sourceName", "country", "league"
    )


def unnest_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each downloaded sw league page into one row per season."""
    return catalog.unnest_seasons(
        _read_downloaded_payloads(spark, data_dir, "allAvailableSeasons")
    )


def parse_season_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the id, label and end year from each downloaded season URL."""
    return unnest_seasons(spark, data_dir).withColumns(
        derive.parse_season_url("listed")
    )


def attach_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source pages and their landing ids for each sw season."""
    return (
        SwReader.open(spark, data_dir)
        .season_pages()
        .selectExpr(
            *("league", "season", "fileKey", "pageNo", "landingId", "fetchedAt"),
            "octet_length(body) AS bytes",
        )
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten fm match records, using the source's dotted field paths as column names."""
    pages = (
        FmReader.open(spark, data_dir)
        .season_pages()
        .select("fileKey", "pageNo", "body")
    )
    return reshape.flatten_records(
        pages, fm.MATCH_LIST_PATH, reshape.build_record_schema(fm.MATCH_FIELDS.values())
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fm match records with their public column names and unparsed values."""
    return _read_fm_records(spark, data_dir).select(
        "league", "season", *fm.MATCH_FIELDS
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the fm schedule onto the wide sw schema, for tools that depend on that schema."""
    landing = Landing.open(spark, data_dir)
    schedule = (
        FmReader(landing).schedule().withColumn("matchDate", utc_date("matchDate"))
    )
    return reshape.project_columns(schedule, SwReader(landing).matches().schema)


def normalize_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fm match's team names before and after alias resolution."""
    reader = FmReader.open(spark, data_dir)
    team_names = reader.records().selectExpr(
        *_MATCH_KEYS,
        "homeTeam AS listedHome",
        "awayTeam AS listedAway",
        "homeTeam",
        "awayTeam",
    )
    return registry.normalize_teams(team_names, reader.aliases)


def parse_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and parsed fm kick-off times, to identify unsupported timestamp formats."""
    kickoff = derive.parse_kickoff("utcTime").alias("kickoff")
    return _read_fm_records(spark, data_dir).select(*_MATCH_KEYS, "utcTime", kickoff)


def split_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw fm score string with the parsed home and away scores."""
    home, away = derive.split_score("scoreStr")
    return _read_fm_records(spark, data_dir).select(
        *_MATCH_KEYS, "scoreStr", home.alias("home"), away.alias("away")
    )


def game_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fm match's title with the kick-off time and team names it is derived from."""
    reader = FmReader.open(spark, data_dir)
    return reader.schedule([*_MATCH_KEYS, "matchDate", "homeTeam", "awayTeam", "match"])


def season_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fm season id in use with its selection label and match count."""
    match_counts = (
        _read_fm_records(spark, data_dir)
        .groupBy("seasonId")
        .agg(expr("count(*) AS matches"))
    )
    return match_counts.select(
        "seasonId", derive.season_label("seasonId").alias("season"), "matches"
    )


def qualify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute URLs for each fm match and its season."""
    url = derive.site_url("pageUrl").alias("url")
    return _read_fm_records(spark, data_dir).select(
        *_MATCH_KEYS, "seasonUrl", "pageUrl", url
    )


def payload_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fm match's source file key and the expected key of its details file."""
    details_key = keys.payload_key("match", *_MATCH_KEYS).alias("detailsKey")
    return _read_fm_records(spark, data_dir).select(
        *_MATCH_KEYS, "fileKey", details_key
    )


def completed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the fm schedule to completed matches."""
    return matches.filter_completed_matches(
        FmReader.open(spark, data_dir).schedule(), "fm"
    )


def filter_by_team(
    spark: SparkSession, data_dir: str, teams: Selection = FOLLOWED_TEAMS
) -> DataFrame:
    """Filter the fm schedule to the given teams, including unplayed fixtures."""
    return matches.filter_by_team(FmReader.open(spark, data_dir).schedule(), teams)


def select_seasons(
    spark: SparkSession, data_dir: str, seasons: Selection = FOLLOWED_SEASONS
) -> DataFrame:
    """Return the core columns of sw matches in the given seasons, across all leagues."""
    return SwReader.open(spark, data_dir, seasons=seasons).matches(matches.CORE_COLUMNS)


def select_leagues(
    spark: SparkSession, data_dir: str, leagues: Selection = None
) -> DataFrame:
    """List the event files that would be loaded for `leagues` (default: all registered leagues)."""
    reader = SwReader.open(spark, data_dir)
    selected_files = registry.select_leagues(
        reader.manifest(), reader.registry, leagues
    )
    return selected_files.select("league", "fileKey")


def match_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a description for each sw match from its date and title."""
    description = derive.match_description("matchDate", "match")
    return _read_sw_matches(spark, data_dir, "matchDate", "match").withColumn(
        "matchDescription", description
    )


def split_contestants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all home and away team fields for each sw match."""
    columns = (
        side + name for side in matches.SIDES for name in matches.CONTESTANT_FIELDS
    )
    return _read_sw_matches(spark, data_dir, *columns)


def pivot_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each sw match's officials into columns for the six known roles."""
    return matches.pivot_officials(_read_sw_matches(spark, data_dir, "officials")).drop(
        "officials"
    )


def pivot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the first four periods of each sw match into columns."""
    return matches.pivot_periods(_read_sw_matches(spark, data_dir, "periods")).drop(
        "periods"
    )


def flag_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each sw match had VAR, with the three indicators used to derive the flag."""
    var_indicators = _read_sw_matches(
        spark, data_dir, "varFlag", "reviews", "refAssVarId"
    )
    return matches.flag_var(var_indicators).withColumn("reviews", array_size("reviews"))


def parse_event_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields parsed from each event file name."""
    return SwReader.open(spark, data_dir).manifest()


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each league's latest match with an event file."""
    return incremental.high_water_marks(parse_event_key(spark, data_dir))


def event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter sw matches to seasons with event coverage according to the registry."""
    reader = SwReader.open(spark, data_dir)
    return incremental.filter_by_event_coverage(
        reader.matches([*_MATCH_KEYS, "matchStatus"]), reader.registry
    )


def since_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sw matches dated on or after their league's high-water mark."""
    match_dates = _read_sw_matches(spark, data_dir, "matchDate")
    return incremental.filter_since_high_water_mark(
        match_dates, high_water_marks(spark, data_dir)
    )


def skip_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played sw matches with no event file of the exact expected name, ignoring coverage."""
    sw_matches = _read_sw_matches(spark, data_dir, "matchDate", "match", "matchStatus")
    expected_key = keys.event_key("league", "matchDate", "match", "matchId").alias(
        "fileKey"
    )
    completed = matches.filter_completed_matches(sw_matches, "sw").select(
        *_MATCH_KEYS, expected_key
    )
    return incremental.skip_landed(completed, parse_event_key(spark, data_dir))


def _read_fm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return FmReader.open(spark, data_dir).records()


def _read_sw_matches(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return SwReader.open(spark, data_dir).matches([*_MATCH_KEYS, *columns])


def _read_downloaded_payloads(
    spark: SparkSession, data_dir: str, var_name: str
) -> DataFrame:
    responses = Landing.open(spark, data_dir)["raw_responses"]
    extracted = extract.extract_payloads(responses.where(col("varName") == var_name))
    return extracted.selectExpr("responseId", "payload AS body")


def _read_downloaded_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.unnest_sw_catalog(
        _read_downloaded_payloads(spark, data_dir, "continents")
    )
