"""Tests for streaming queries restarted between late, duplicate or malformed inputs."""

from __future__ import annotations

import itertools
import json
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from pitchframe import FmReader, Landing, SwReader, read_table
from pitchframe.plans import jobs
from pitchframe.plans.definitions import get_job_sql
from pitchframe.runtime import CHECKPOINT_DIR
from pitchframe.sources import files
from pitchframe.sources.folder import stream_payloads
from pitchframe.sources.landing import stream_table
from pitchframe.sources.tables import LayoutError, Table
from pitchframe.streaming import events, lag, responses, schedule, standings
from tests import brute_force
from tests.builders import (
    CROWN,
    CROWN_2,
    day,
    event,
    event_file,
    event_file_key,
    event_response,
    fm_page,
    fm_record,
    read_rows,
    sw_page,
    sw_record,
    write_rows,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.crashes import crash
from tests.stored import rewrites_only


class Inbox:
    """A file-based streaming source with one directory per table and one file per delivery."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = itertools.count()

    def deliver(self, table: str, *records):
        """Write the records to a new file and return the table's streaming DataFrame."""
        write_rows(
            self.folder / table / f"{next(self.numbers)}.parquet", table, records
        )
        return stream_table(self.spark, str(self.folder / table), table)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")


def split_rows(tables: str, table: str) -> list[list[tuple]]:
    records = [tuple(row.values()) for row in read_rows(tables, table)]
    return [records[0::2], records[1::2]]


def test_ingested_events_match_batch_table(spark, odd_tables, inbox, tmp_path):
    reader = SwReader.from_tables(spark, odd_tables)
    for records in [*split_rows(odd_tables, "event_files"), []]:
        events.ingest_events(
            reader, inbox.deliver("event_files", *records), tmp_path
        ).awaitTermination()
    ingested_df = events.read_ingested_events(reader, tmp_path).drop("event")
    assert_matches_sql(ingested_df, odd_tables, get_job_sql("sw_events"))


def test_ingests_events_directly_from_landing_folder(spark, tmp_path):
    reader = SwReader.from_tables(spark, write_tables(tmp_path))
    (tmp_path / "sw/events").mkdir(parents=True)
    for match_id in ("m1", "m2", "m2"):
        key = event_file_key(match_id, match="A+ 100%: É_B")
        (tmp_path / "sw" / key).write_text(json.dumps({"allEvents": [event(1)]}))
        event_stream = stream_payloads(spark, str(tmp_path), "sw", "events")
        events.ingest_events(reader, event_stream, tmp_path).awaitTermination()
    actual = rows(events.read_ingested_events(reader, tmp_path), "matchId", "match")
    assert sorted(actual) == [("m1", "A+ 100%: É_B"), ("m2", "A+ 100%: É_B")]


def test_late_file_is_counted_without_lowering_high_water_mark(spark, inbox, tmp_path):
    def run_stream(*records):
        events.track_marks(
            inbox.deliver("event_files", *records), tmp_path
        ).awaitTermination()

    run_stream(
        event_file("m1", None),
        event_file("m2", None, league=CROWN_2, date="2024-05-01"),
    )
    with crash(Table, "replace"):
        run_stream(
            event_file("m3", None, date="2020-01-01"), ("events/junk", None, day(0))
        )
    run_stream()
    marks = rows(read_table(spark, tmp_path / "marks"), "league", "latestDate", "files")
    assert sorted(marks) == [
        (CROWN, date(2024, 3, 1), 2),
        (CROWN_2, date(2024, 5, 1), 1),
    ]


def test_only_newer_landings_replace_a_page(spark, inbox, tmp_path):
    initial_pages = [
        fm_page(5, [fm_record(1), fm_record(2)]),
        fm_page(6, [fm_record(3)], season="2023-2024"),
    ]
    tables = write_tables(tmp_path, fm_season_files=initial_pages)
    reader = FmReader.from_tables(spark, tables)

    def read_match_ids():
        return sorted(
            id_ for (id_,) in rows(read_table(spark, tmp_path / "schedule"), "matchId")
        )

    def run_stream(*pages):
        schedule.maintain_schedule(
            reader, inbox.deliver("fm_season_files", *pages), tmp_path
        ).awaitTermination()
        return read_match_ids()

    assert run_stream(*initial_pages, initial_pages[0]) == ["1", "2", "3"]
    with crash(Table, "upsert"):
        run_stream(
            fm_page(7, [fm_record(2), fm_record(2)], at=day(5)),
            fm_page(8, "cut {", season="2023-2024"),
        )
    assert run_stream(fm_page(9, [fm_record(9)], at=day(1)), *initial_pages) == [
        "2",
        "2",
    ]
    schedule.apply_landings(
        reader, tmp_path, Landing.from_tables(spark, tables)["fm_season_files"], 0
    )
    assert read_match_ids() == ["2", "2"]


def test_standings_retract_corrected_and_deleted_results(spark, inbox, tmp_path):
    reader = SwReader.from_tables(spark, write_tables(tmp_path))

    def run_stream(*pages):
        standings.maintain_standings(
            reader, inbox.deliver("sw_season_files", *pages), tmp_path
        ).awaitTermination()
        return sorted(
            rows(
                read_table(spark, tmp_path / "standings"), "season", "teamId", "points"
            )
        )

    original_page = sw_page(1, [sw_record("m1", "A", "B"), sw_record("m2", "C", "A")])
    moved_match_page = sw_page(
        2, [sw_record("m1", "A", "B", (0, 0))], season="2024-2025"
    )
    assert run_stream(original_page, moved_match_page) == [
        ("2024", "a", 0),
        ("2024", "c", 3),
        ("2024-2025", "a", 1),
        ("2024-2025", "b", 1),
    ]
    with crash(Table, "upsert", call=2):
        run_stream(sw_page(3, [], season="2024-2025"))
    assert run_stream(moved_match_page) == [
        ("2024", "a", 3),
        ("2024", "b", 0),
        ("2024", "c", 3),
    ]
    assert run_stream(sw_page(4, [sw_record("m1", "A", "B", (0, 1))])) == [
        ("2024", "a", 0),
        ("2024", "b", 3),
    ]


def test_responses_are_counted_exactly_once_across_batches(
    spark, odd_tables, inbox, tmp_path
):
    def run_stream(*records):
        responses.extract_responses(
            inbox.deliver("raw_responses", *records), tmp_path
        ).awaitTermination()

    first_batch, second_batch = split_rows(odd_tables, "raw_responses")
    with crash(files, "write_text", call=2):
        run_stream(*first_batch)
    run_stream(*second_batch, *first_batch[:10])
    run_stream()

    by_hour = defaultdict(list)
    for response in brute_force.responses(odd_tables):
        hour_start = response["fetched_at"].replace(minute=0, second=0, tzinfo=None)
        by_hour[response["feed"], hour_start].append(
            brute_force.extract_response(response)
        )
    expected = []
    for key, results in by_hour.items():
        total = len(results)
        failed = sum(method == "rejected" for method, _, _ in results)
        expected.append(
            (
                *key,
                total,
                total - failed,
                failed,
                failed / total,
                sum(n or 0 for *_, n in results),
            )
        )
    assert_same_rows(rows(responses.hourly_failure_rates(spark, tmp_path)), expected)
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == sum(
        map(len, by_hour.values())
    )


def test_event_lag_updates_when_other_join_side_arrives(spark, inbox, tmp_path):
    def run_stream(pages, event_files):
        streams = inbox.deliver("sw_season_files", *pages), inbox.deliver(
            "event_files", *event_files
        )
        lag.watch_event_lag(*streams, tmp_path).awaitTermination()
        return sorted(
            rows(lag.event_lag(spark, tmp_path), "matchId", "lagDays", "state")
        )

    def make_match(match_id, status="Played"):
        return sw_record(match_id, date="2024-01-01", status=status)

    page = sw_page(
        400, [make_match("m1"), make_match("m2", "Fixture"), make_match("m3")]
    )
    assert run_stream([page], [event_file("m2", None, day(7.99))]) == [
        ("m1", None, "missing"),
        ("m3", None, "missing"),
    ]
    updated_rows = run_stream(
        [page, sw_page(2, [make_match("m2")])],
        [event_file("m1", "", day(8)), event_file("m3", [], day(-1))],
    )
    assert updated_rows == [
        ("m1", 8, "late"),
        ("m2", 7, "on_time"),
        ("m3", -1, "on_time"),
    ]


def test_relanded_page_does_not_rewrite_other_league_partitions(spark, inbox, tmp_path):
    landing = Landing.open(spark, write_tables(tmp_path))
    fm, sw = FmReader(landing), SwReader(landing)

    def run_streams(*landings):
        fm_pages = [
            fm_page(id_, [fm_record(league)], league) for id_, league in landings
        ]
        sw_pages = [
            sw_page(id_, [sw_record(league)], league) for id_, league in landings
        ]
        sw_stream = inbox.deliver("sw_season_files", *sw_pages)
        for query in (
            schedule.maintain_schedule(
                fm, inbox.deliver("fm_season_files", *fm_pages), tmp_path
            ),
            standings.maintain_standings(sw, sw_stream, tmp_path),
            lag.watch_event_lag(sw_stream, inbox.deliver("event_files"), tmp_path),
        ):
            query.awaitTermination()

    run_streams((1, CROWN), (2, CROWN_2))
    tables = ("schedule", "standings", "standings.records", "event_lag")
    with rewrites_only(CROWN, *(tmp_path / name for name in tables)):
        run_streams((3, CROWN))


def test_streams_do_not_leak_staging_tables(spark, inbox, tmp_path):
    landing = Landing.open(spark, write_tables(tmp_path))
    fm = FmReader(landing)
    sw = SwReader(landing)
    staging_dir = Path(spark.conf.get(CHECKPOINT_DIR))

    def run_and_list_staging(batch: int) -> set[Path]:
        fm_stream = inbox.deliver("fm_season_files", fm_page(batch, [fm_record(batch)]))
        sw_stream = inbox.deliver("sw_season_files", sw_page(batch, [sw_record(batch)]))
        event_stream = inbox.deliver("event_files", event_file(batch, []))
        response_stream = inbox.deliver(
            "raw_responses", event_response(batch, "key", [])
        )
        for query in (
            schedule.maintain_schedule(fm, fm_stream, tmp_path),
            standings.maintain_standings(sw, sw_stream, tmp_path),
            lag.watch_event_lag(sw_stream, event_stream, tmp_path),
            events.track_marks(event_stream, tmp_path),
            responses.extract_responses(response_stream, tmp_path),
        ):
            query.awaitTermination()
        return set(staging_dir.glob("stage-*"))

    assert run_and_list_staging(1) == run_and_list_staging(2) == run_and_list_staging(3)


def test_streams_and_batch_jobs_reject_each_others_tables(
    spark, odd_tables, inbox, tmp_path
):
    fm = FmReader.open(spark, odd_tables)
    sw = SwReader.open(spark, odd_tables)
    event_stream = inbox.deliver("event_files", event_file("m1", [event(1)]))
    for job, start_stream, inputs in (
        ("sw_events", events.ingest_events, (sw, event_stream)),
        (
            "fm_schedule",
            schedule.maintain_schedule,
            (fm, inbox.deliver("fm_season_files")),
        ),
        (
            "extract_payloads",
            responses.extract_responses,
            (inbox.deliver("raw_responses"),),
        ),
    ):
        jobs()[job](spark, odd_tables, tmp_path / "batch")
        with pytest.raises(LayoutError):
            start_stream(*inputs, tmp_path / "batch")
    events.ingest_events(sw, event_stream, tmp_path / "stream").awaitTermination()
    for job in ("sw_events", "sw_events_incremental_load"):
        with pytest.raises(LayoutError):
            jobs()[job](spark, odd_tables, tmp_path / "stream")
    assert events.read_ingested_events(sw, tmp_path / "stream").count() == 1
