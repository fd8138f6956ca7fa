"""Data quality checks for payloads, catalogues, match records and event files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when, zeroifnull

from pitchframe.functions.documents import is_valid_json, json_list_length
from pitchframe.functions.keys import sanitize_match_name
from pitchframe.functions.pitch import event_count_aggs
from pitchframe.operators.events import EVENT_LIST
from pitchframe.operators.joins import with_group_aggregates
from pitchframe.operators.landings import current_landings, keep_latest
from pitchframe.operators.matches import filter_completed_matches
from pitchframe.operators.reshape import union_batches
from pitchframe.runtime import materialize, spread

UNUSABLE_STATES = ("empty", "malformed", "no_list")

# Violation predicate for each match validation rule. A null result is not a violation.
MATCH_RULES = {
    "no_id": "matchId IS NULL",
    "repeated_id": "listings > 1",
    "no_date": "matchDate IS NULL",
    "bad_teams": "(homeTeamId != awayTeamId) IS NOT TRUE",
    "no_score": (
        "matchStatus = 'Played' AND (scoreHomeFullTime IS NULL OR scoreAwayFullTime IS NULL)"
    ),
    "half_time_above_full_time": (
        "scoreHomeHalfTime > scoreHomeFullTime OR scoreAwayHalfTime > scoreAwayFullTime"
    ),
    "wrong_winner": (
        "scoreHomeTotal != scoreAwayTotal "
        "AND matchWinner != if(scoreHomeTotal > scoreAwayTotal, 'home', 'away')"
    ),
    "negative_attendance": "matchAttendance < 0",
}

# Match columns required by the validation rules.
RULE_INPUTS = (
    *(
        "league",
        "season",
        "matchId",
        "matchDate",
        "matchStatus",
        "matchWinner",
        "matchAttendance",
    ),
    *("homeTeamId", "awayTeamId", "scoreHomeFullTime", "scoreAwayFullTime"),
    *("scoreHomeHalfTime", "scoreAwayHalfTime", "scoreHomeTotal", "scoreAwayTotal"),
)


def find_registry_gaps(catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """Return catalogue entries missing from the registry, and vice versa.

    Both inputs must cover the same feed and have league, sourceName and country columns. The
    catalogue also requires leagueId.
    """
    not_in_registry = catalog.where("league IS NULL").selectExpr(
        "'not_in_registry' AS problem", "league", "leagueId", "sourceName", "country"
    )
    not_in_catalog = registry.join(catalog, "league", "left_anti").selectExpr(
        "'not_in_catalog' AS problem", "league", "sourceName", "country"
    )
    return union_batches(not_in_registry, not_in_catalog).distinct()


def validate_payloads(landings: DataFrame, list_path: str) -> DataFrame:
    """Validate each distinct landing, replacing its body with `state`, `bytes` and `records`.

    States, in order of precedence: superseded, empty, malformed, no_list (at `list_path`),
    empty_list and ok. Bodies are validated map-side, so only the validation results are shuffled.
    """
    state = (
        when(expr("records > 0"), "ok")
        .when(expr("records = 0"), "empty_list")
        .when(expr("bytes = 0"), "empty")
        .when(is_valid_json("body"), "no_list")
        .otherwise("malformed")
    )
    metrics = {
        "bytes": expr("bigint(coalesce(octet_length(body), 0))"),
        "records": json_list_length("body", list_path),
    }
    validated = (
        spread(landings).withColumns(metrics).withColumn("state", state).drop("body")
    )
    if "landingId" in landings.columns:
        current = current_landings(landings).selectExpr("landingId", "true AS current")
        validated = (
            validated.dropDuplicates(["landingId"])
            .join(current, "landingId", "left")
            .withColumn("state", expr("if(current, state, 'superseded')"))
            .drop("current")
        )
    return validated.withColumn("records", expr("if(state = 'ok', records, 0)"))


def with_rule_violations(matches: DataFrame) -> DataFrame:
    """Add a `brokenRules` column listing the `MATCH_RULES` that each row violates.

    `matches` is read twice, so it should be materialized.
    """
    with_counts = with_group_aggregates(
        matches, ["matchId"], expr("count(*) AS listings")
    )
    checks_sql = ", ".join(
        f"if({predicate}, '{rule}', NULL)" for rule, predicate in MATCH_RULES.items()
    )
    return with_counts.selectExpr(
        *matches.columns, f"array_compact(array({checks_sql})) AS brokenRules"
    )


def count_rule_violations(matches: DataFrame, invalid_matches: DataFrame) -> DataFrame:
    """Count `violations` per league, season and rule, alongside the number of rows `checked`."""
    season_keys = ["league", "season"]
    exploded = invalid_matches.selectExpr(*season_keys, "explode(brokenRules) AS rule")
    violations = exploded.groupBy(*season_keys, "rule").agg(
        expr("count(*) AS violations")
    )
    return violations.join(
        matches.groupBy(*season_keys).agg(expr("count(*) AS checked")), season_keys
    )


def compute_season_coverage(
    matches: DataFrame, files: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count played matches, those with an event file and those with events, per league season.

    `expected` indicates whether the season should have events according to the registry.
    """
    completed_matches = filter_completed_matches(matches, "sw").where(
        "matchId IS NOT NULL"
    )
    event_counts = files.groupBy("league", "matchId").agg(
        F.max(zeroifnull(json_list_length("body", EVENT_LIST))).alias("events")
    )
    season_counts = (
        completed_matches.select("league", "season", "matchId")
        .distinct()
        .join(event_counts, ["league", "matchId"], "left")
        .groupBy("league", "season")
        .agg(
            expr("count(*) AS played"),
            expr("count(events) AS withFile"),
            expr("count_if(events > 0) AS withEvents"),
        )
    )
    return season_counts.join(registry, "league", "left").selectExpr(
        *("league", "season", "coalesce(season >= eventsFrom, false) AS expected"),
        *("played", "withFile", "withEvents", "withEvents / played AS coverage"),
    )


def audit_event_files(
    manifest: DataFrame, matches: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return event files that fail the audit, with the first failed check as `problem`.

    The checks, in order: unparsed_name, unknown_league, superseded (the match has a newer file),
    unknown_match and name_differs (the file name agrees with no record of the match).
    """
    name_keys = ["matchId", "league", "matchDate", "match"]
    match_names = materialize(
        matches.withColumn("match", sanitize_match_name("match")).select(*name_keys)
    )
    files = manifest.join(
        registry.selectExpr("league", "true AS registered"), "league", "left"
    )
    latest_files = (
        keep_latest(files.where("registered"), ["matchId"], ["fetchedAt", "fileKey"])
        .join(
            match_names.selectExpr("matchId", "true AS known").distinct(),
            "matchId",
            "left",
        )
        .join(
            match_names.selectExpr(*name_keys, "true AS named").distinct(),
            name_keys,
            "left",
        )
        .selectExpr("fileKey", "true AS newest", "known", "named")
    )
    problem_sql = """CASE
        WHEN league IS NULL THEN 'unparsed_name'
        WHEN registered IS NULL THEN 'unknown_league'
        WHEN newest IS NULL THEN 'superseded'
        WHEN known IS NULL THEN 'unknown_match'
        WHEN named IS NULL THEN 'name_differs' END"""
    return (
        files.join(latest_files, "fileKey", "left")
        .selectExpr("fileKey", "league", "matchId", f"{problem_sql} AS problem")
        .where("problem IS NOT NULL")
    )


def reconcile_goals(results: DataFrame, events: DataFrame) -> DataFrame:
    """Compare the published score with the logged goals for each result that has an event log.

    `results` needs the total scores, which include extra time; `events` needs typeId and teamId.
    """
    scores = results.selectExpr(
        *("matchId", "league", "season", "homeTeamId", "awayTeamId"),
        "coalesce(scoreHomeTotal, homeGoals) AS homeScore",
        "coalesce(scoreAwayTotal, awayGoals) AS awayScore",
    )
    event_goals = events.groupBy("matchId", "teamId").agg(*event_count_aggs("goals"))
    agrees_sql = "homeEventGoals = homeScore AND awayEventGoals = awayScore AND unassignedGoals = 0"
    return (
        scores.join(event_goals, "matchId")
        .groupBy("matchId", "league", "season", "homeScore", "awayScore")
        .agg(
            expr("sum(if(teamId = homeTeamId, goals, 0)) AS homeEventGoals"),
            expr("sum(if(teamId = awayTeamId, goals, 0)) AS awayEventGoals"),
            expr(
                "sum(if(teamId IN (homeTeamId, awayTeamId), 0, goals)) AS unassignedGoals"
            ),
        )
        .withColumn("agrees", expr(agrees_sql))
    )


def find_invalid_event_files(
    manifest: DataFrame, results: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the latest event file of each result with an invalid event log, and the `reason`.

    The reason is no_events if none of the match's files contains events, otherwise goals_differ.
    See `reconcile_goals` for the required input columns.
    """
    results = materialize(results)
    latest_files = keep_latest(manifest, ["matchId"], ["fetchedAt", "fileKey"])
    reconciled = reconcile_goals(results, events).select("matchId", "agrees")
    return (
        latest_files.join(results, "matchId", "left_semi")
        .join(reconciled, "matchId", "left")
        .where("agrees IS NOT TRUE")
        .selectExpr(
            *("matchId", "league", "fileKey", "fetchedAt"),
            "if(agrees IS NULL, 'no_events', 'goals_differ') AS reason",
        )
    )
