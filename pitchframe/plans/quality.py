"""Jobs that run data quality checks before publishing and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from pitchframe.analytics import quality
from pitchframe.operators.events import EVENT_LIST
from pitchframe.operators.registry import select_leagues
from pitchframe.operators.reshape import union_batches
from pitchframe.readers import SwReader, fm, sw_matches
from pitchframe.runtime import materialize, resolve_output_dir
from pitchframe.sources.landing import Landing
from pitchframe.sources.tables import write_table

_EXPECTED_LISTS = {
    "fm_season_files": fm.MATCH_LIST_PATH,
    "sw_season_files": sw_matches.MATCH_LIST,
    "event_files": EVENT_LIST,
}


def payload_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count season and event payloads by state and write invalid ones to `payload_quarantine`."""
    landing = Landing.open(spark, data_dir)
    table_results = (
        quality.validate_payloads(landing[table], path).withColumn(
            "tableName", lit(table)
        )
        for table, path in _EXPECTED_LISTS.items()
    )
    validation_results = materialize(union_batches(*table_results))
    invalid_payloads = validation_results.where(
        col("state").isin(*quality.UNUSABLE_STATES)
    )
    write_table(
        invalid_payloads.selectExpr(
            "tableName", "fileKey", "pageNo", "fetchedAt", "state AS reason"
        ),
        f"{resolve_output_dir(spark, out_dir)}/payload_quarantine",
    )
    return validation_results.groupBy("tableName", "state").agg(
        expr("count(*) AS files"),
        expr("sum(bytes) AS bytes"),
        expr("sum(records) AS records"),
    )


def match_quality_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count missing or inconsistent values by rule; write invalid matches to `match_quarantine`."""
    reader = SwReader.open(spark, data_dir)
    matches = materialize(
        reader.matches([*quality.RULE_INPUTS, "fileKey", "pageNo", "position"])
    )
    invalid_matches = write_table(
        quality.with_rule_violations(matches).where("size(brokenRules) > 0"),
        f"{resolve_output_dir(spark, out_dir)}/match_quarantine",
    )
    return quality.count_rule_violations(matches, invalid_matches)


def event_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many played matches per season have an event file and how many have events."""
    reader = SwReader.open(spark, data_dir)
    matches = reader.matches(["league", "season", "matchId", "matchStatus"])
    return quality.compute_season_coverage(
        matches, reader.event_files(), reader.registry
    )


def event_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misnamed, duplicate and orphaned event files, which distort high-water marks and counts."""
    reader = SwReader.open(spark, data_dir)
    matches = reader.matches(["league", "matchId", "matchDate", "match"])
    return quality.audit_event_files(reader.manifest(), matches, reader.registry)


def goal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the goals in each match's event log with its published score."""
    reader = SwReader.open(spark, data_dir)
    results = reader.results("scoreHomeTotal", "scoreAwayTotal")
    return quality.reconcile_goals(results, reader.clean_events(["typeId", "teamId"]))


def event_redownloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List empty or incomplete event files to re-download, since the backlog never retries them."""
    reader = SwReader.open(spark, data_dir)
    manifest = select_leagues(reader.manifest(), reader.registry)
    results = reader.results("scoreHomeTotal", "scoreAwayTotal")
    return quality.find_invalid_event_files(
        manifest, results, reader.clean_events(["typeId", "teamId"])
    )
