"""Jobs that plan downloads and process the downloader's responses."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, lit

from pitchframe.loads.events import EventLoad
from pitchframe.loads.payloads import PayloadStore
from pitchframe.operators import extract
from pitchframe.operators.incremental import BACKLOG_KEYS, REQUEST_IDS
from pitchframe.operators.landings import FILE_IDENTITY
from pitchframe.operators.ordering import number_rows
from pitchframe.operators.registry import Selection, normalize_selection
from pitchframe.operators.reshape import union_batches
from pitchframe.readers import FmReader, SwReader, readers_of
from pitchframe.runtime import run_concurrently, materialize, resolve_output_dir, spread
from pitchframe.sources.folder import KINDS
from pitchframe.sources.landing import Landing
from pitchframe.sources.tables import read_table, write_table

# Default `as_of` timestamps. The jobs never read the system clock, and the CLI requires an
# explicit timestamp.
PLANNING_TIME = datetime(2025, 3, 1, tzinfo=UTC)
CYCLE_TIME = datetime(2025, 3, 15, tzinfo=UTC)


def fetch_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PLANNING_TIME,
    max_age: int | timedelta | None = 30,
    running_seasons: Selection = "2024-2025",
) -> DataFrame:
    """Classify catalogue, league, season and match files as missing, forced, stale or fresh.

    Files for `running_seasons` are forced to refresh because their results can still change.
    """
    return _plan_downloads(
        Landing.open(spark, data_dir), as_of, max_age, _season_filter(running_seasons)
    )


def download_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    leagues: Selection = None,
    seasons: Selection = None,
    as_of: datetime = PLANNING_TIME,
    max_age: int | timedelta | None = 30,
    running_seasons: Selection = "2024-2025",
    force_all: bool = False,
) -> DataFrame:
    """Build one download request per pending file, with its ids and the variable to extract.

    Requests are written to `download_queue`, numbered so that parent files precede their children
    and event files follow backlog order. Files with a missing id or link have a null `request` and
    are written to `unrequestable` instead. This job does not fetch anything.
    """
    landing = Landing.open(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    readers = readers_of(landing, leagues, seasons)
    force_refresh = force_all or _season_filter(running_seasons)
    tasks = [
        partial(reader.requests, as_of, max_age, force_refresh) for reader in readers
    ]
    tasks += [
        reader.event_requests for reader in readers if isinstance(reader, SwReader)
    ]
    pending = materialize(union_batches(*run_concurrently(spark, *tasks)))

    columns = ("feed", "fileKey", "kind", "state", *REQUEST_IDS, "request", "varName")
    depth = array_position(lit(list(KINDS)), col("kind")).alias("depth")
    backlog_order = [
        f"turn.{name}" for name in BACKLOG_KEYS if "turn" in pending.columns
    ]
    requestable = pending.where("request IS NOT NULL").select("*", depth)
    queue = number_rows(
        requestable, ["depth", *backlog_order, "feed", "fileKey"]
    ).select("position", *columns)
    unrequestable = write_table(
        pending.where("request IS NULL").select(*columns), f"{out_dir}/unrequestable"
    )
    return (
        write_table(queue, f"{out_dir}/download_queue")
        .drop("position")
        .union(unrequestable)
    )


def sw_event_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing event files since each league's high-water mark, numbered in fetch order."""
    return number_rows(SwReader.open(spark, data_dir).backlog(), BACKLOG_KEYS)


def sw_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all missing event files, including older gaps that the incremental backlog skips."""
    return SwReader.open(spark, data_dir).backlog(backfill=True)


def sw_events_incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest downloaded backlog files, append their events, and report progress per league."""
    reader = SwReader.open(spark, data_dir)
    return EventLoad(reader, resolve_output_dir(spark, out_dir)).run(
        reader.landing["raw_responses"]
    )


def own_matches_event_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    matches: DataFrame | str | None = None,
) -> DataFrame:
    """Load missing events for a user-supplied match table and return the full stored event table.

    `matches` is a DataFrame or a table path, and defaults to the matches with VAR. The `added`
    column flags events from downloaded files.
    """
    reader = SwReader.open(spark, data_dir)
    if matches is None:
        matches = reader.matches([*BACKLOG_KEYS, "matchStatus", "matchVar"]).where(
            "matchVar"
        )
    elif not isinstance(matches, DataFrame):
        matches = read_table(spark, matches)
    loader = EventLoad(reader, resolve_output_dir(spark, out_dir))
    loader.load(reader.landing["raw_responses"], matches)
    return loader.events().drop("event")


def extract_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the JSON payload from each response, or record why extraction failed.

    The `payloads` table is partitioned by outcome, which quarantines rejected responses.
    """
    extracted = extract.with_outcome(
        extract.extract_payloads(_read_responses(spark, data_dir))
    )
    path = f"{resolve_output_dir(spark, out_dir)}/payloads"
    stored = write_table(extracted, path, ["outcome"], scope="all", cluster=False)
    return stored.drop("body", "outcome")


def extract_embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON embedded in HTML script elements and merge it per page."""
    return extract.extract_embedded_json(_read_responses(spark, data_dir))


def extract_season_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from each web page's season selector."""
    return extract.extract_season_links(_read_responses(spark, data_dir))


def unwrap_jsonp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract match lists and event lists from JSONP responses."""
    return extract.unwrap_jsonp(_read_responses(spark, data_dir))


def land_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new downloads into `payload_store` and return the action taken for each file."""
    store = PayloadStore(spark, f"{resolve_output_dir(spark, out_dir)}/payload_store")
    store.seed(Landing.open(spark, data_dir))
    store.land(
        extract.get_latest_downloads(
            extract.extract_payloads(_read_responses(spark, data_dir))
        )
    )
    return store.table.read().select(
        *FILE_IDENTITY, "action", "fetchedAt", "responseId"
    )


def download_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = CYCLE_TIME,
    max_age: int | timedelta | None = 30,
) -> DataFrame:
    """Plan downloads, ingest all responses, replan, and report each file's state change.

    Writes `payload_store`, `response_quarantine` and `download_plan` (the updated plan for the
    downloader) to `out_dir`. The store serves as input to the next cycle or any other job.
    """
    landing = Landing.open(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    plan_before, extracted = run_concurrently(
        spark,
        lambda: materialize(_plan_downloads(landing, as_of, max_age, with_events=True)),
        lambda: materialize(extract.extract_payloads(_read_responses(spark, landing))),
    )
    store = PayloadStore(spark, f"{out_dir}/payload_store")
    store.seed(landing)
    rejected = extracted.where("error IS NOT NULL").drop("method", "items", "payload")
    write_table(rejected, f"{out_dir}/response_quarantine")
    store.land(extract.get_latest_downloads(extracted))
    plan_after = _plan_downloads(
        Landing.open(spark, store.table.path), as_of, max_age, with_events=True
    )
    plan_after = write_table(plan_after, f"{out_dir}/download_plan")

    key_columns = ["feed", "fileKey"]
    cycle_responses = extracted.selectExpr("responseId", "true AS isNew")
    landed = (
        store.table.read()
        .where("responseId IS NOT NULL")
        .join(cycle_responses, "responseId")
    )
    file_records = union_batches(
        plan_before.selectExpr(*key_columns, "kind", "state AS stateBefore"),
        plan_after.selectExpr(*key_columns, "kind", "state AS stateAfter"),
        landed.select(*key_columns, "isNew"),
        store.table.read().select(*key_columns, "fetchedAt"),
    )
    summary = file_records.groupBy(*key_columns).agg(
        *(F.max(name).alias(name) for name in ("kind", "stateBefore", "stateAfter")),
        count("isNew").alias("landed"),
        F.max("fetchedAt").alias("fetchedAt"),
    )
    return summary.where("kind IS NOT NULL")


def _season_filter(seasons: Selection) -> Column:
    return expr("kind = 'season'") & col("season").isin(
        normalize_selection(seasons) or []
    )


def _plan_downloads(
    landing: Landing,
    as_of: datetime,
    max_age: int | timedelta | None,
    force_refresh: bool | Column = False,
    with_events: bool = False,
) -> DataFrame:
    sw_reader = SwReader(landing)
    plans = run_concurrently(
        landing.spark,
        lambda: FmReader(landing).fetch_plan(as_of, max_age, force_refresh),
        lambda: sw_reader.fetch_plan(as_of, max_age, force_refresh),
    )
    if with_events:
        pending = sw_reader.backlog().select("fileKey").distinct()
        plans.append(
            pending.selectExpr(
                "*", "'sw' AS feed", "'events' AS kind", "'missing' AS state"
            )
        )
    return union_batches(*plans)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Landing.open(spark, data_dir)["raw_responses"], "responseId")
