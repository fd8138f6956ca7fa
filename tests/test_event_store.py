"""Tests for the event store's ledger, high-water marks, complete logs and schema inference."""

from __future__ import annotations

import json
from datetime import date

import pytest

from pitchframe import Landing, SwReader, read_table
from pitchframe.loads.complete_logs import CompleteLogLoad
from pitchframe.loads.event_store import EventStore
from pitchframe.plans import downloads, events, play
from pitchframe.plans.definitions import build_standalone_query
from pitchframe.sources.tables import BatchLog, Table
from tests.builders import (
    CROWN,
    CROWN_2,
    day,
    event,
    event_file,
    event_file_key,
    write_tables,
)
from tests.compare import assert_matches_sql, rows
from tests.crashes import crash
from tests.stored import rewrites_only, unreadable

FIRST_FILES = [
    event_file("m1", [event(1), event(2)]),
    event_file("m2", [event(3)], league=CROWN_2),
]


def log(landing_id: int, match_id: str, body, at=None) -> tuple:
    return landing_id, *event_file(match_id, body, at or day(landing_id))


def test_merges_high_water_marks_and_counts_without_reading_stored_events(
    spark, tmp_path
):
    def run_load(name: str, files: list[tuple]) -> list[tuple]:
        tables = write_tables(tmp_path / name, event_files=files)
        report_df = downloads.sw_events_incremental_load(spark, tables, tmp_path)
        return rows(
            report_df.where(report_df.league == CROWN), "eventsAfter", "markAfter"
        )

    assert run_load("first", FIRST_FILES) == [(2, date(2024, 3, 1))]
    all_files = [
        *FIRST_FILES,
        event_file("m3", [event(4)]),
        event_file("m4", "", date="2024-04-01"),
    ]
    with unreadable(tmp_path / "events"):
        assert run_load("same", FIRST_FILES) == [(2, date(2024, 3, 1))]
        assert run_load("later", all_files) == [(3, date(2024, 4, 1))]
    high_water_marks = sorted(rows(read_table(spark, tmp_path / "events.marks")))
    assert high_water_marks == [
        (CROWN, date(2024, 4, 1), 3, 3),
        (CROWN_2, date(2024, 3, 1), 1, 1),
    ]


@pytest.mark.parametrize("step, call", [("append", 2), ("remember", 1)])
def test_interrupted_batch_is_counted_once_on_retry(spark, tmp_path, step, call):
    reader = SwReader.open(spark, write_tables(tmp_path, event_files=FIRST_FILES))
    store = EventStore(reader, tmp_path)
    files_df = reader.landing["event_files"]
    store.add(files_df.limit(0))
    with crash(Table, step, call):
        store.add(files_df)
    store.add(files_df)
    assert store.table.read().count() == 3
    assert sorted(rows(store.marks(), "files", "events")) == [(1, 1), (1, 2)]


def test_only_newer_log_replaces_events_for_its_file(spark, tmp_path):
    full_log = [
        event("a", zone=1, Zone="far"),
        event("b", shirt="9"),
        event("c", shirt=9),
    ]
    logs = [
        log(1, "m1", full_log[:2]),
        log(2, "m1", full_log),
        log(3, "m1", full_log[2:], at=day(2)),
    ]
    logs += [log(4, "m1", "cut {"), log(5, "m9", [event("z")]), logs[1]]
    tables = write_tables(
        tmp_path / "in", event_files=FIRST_FILES, full_event_files=logs
    )
    reader = SwReader.open(spark, tables)
    loader = CompleteLogLoad(reader, tmp_path)

    def merge_and_read(*landing_ids: int) -> list[tuple]:
        landings_df = reader.landing["full_event_files"]
        loader.merge(landings_df.where(landings_df.landingId.isin(*landing_ids)))
        return sorted(
            rows(loader.events().where(f"league = '{CROWN}'"), "id", "landingId")
        )

    events.sw_events(spark, tables, tmp_path)
    with rewrites_only(CROWN, tmp_path / "events"):
        assert (
            merge_and_read(2) == merge_and_read(1, 2) == [("a", 2), ("b", 2), ("c", 2)]
        )
    stored_df = loader.events().where("landingId = 2").orderBy("position")
    assert [json.loads(text) for (text,) in rows(stored_df, "event")] == full_log
    with crash(Table, "upsert"):
        merge_and_read(3)
    assert merge_and_read(1) == [("c", 3)]
    with crash(Table, "_empty"):
        merge_and_read(4, 5)
    assert merge_and_read(4, 5) == [("z", 5)]
    for job in (events.sw_events, downloads.sw_events_incremental_load):
        job(spark, tables, tmp_path)
        assert sorted(rows(loader.events(), "id", "landingId")) == [
            ("3", None),
            ("z", 5),
        ]


def test_player_team_spells_include_unidentified_player_from_complete_logs(
    cramped, odd_tables
):
    landing = Landing.open(cramped, odd_tables).with_complete_logs()
    actual = play.player_team_spells(cramped, landing).toArrow()
    assert "p0" in actual["playerId"].to_pylist()
    assert_matches_sql(
        actual,
        odd_tables,
        build_standalone_query("FROM player_team_spells_of_all_files"),
    )


def test_schema_inference_scans_only_new_files_and_matches_full_scan(
    spark, tmp_path, monkeypatch
):
    other_league_file = event_file("m2", [event(2, altitude=1)], league=CROWN_2)
    initial_files = [event_file("m1", [event(1, spin=3)]), other_league_file]
    all_files = [
        *initial_files,
        event_file("m3", [event(3, spin=2.5, wind={"km/h": 4})], day(-5)),
    ]
    scanned_keys = []
    original_append = BatchLog.append

    def spy_append(self, batch):
        scanned_keys.append(
            sorted(key for (key,) in rows(batch.select("fileKey").dropna()))
        )
        return original_append(self, batch)

    monkeypatch.setattr(BatchLog, "append", spy_append)
    for i, (files, leagues) in enumerate(
        [(initial_files, None), (all_files, None), (all_files, CROWN)]
    ):
        tables = write_tables(tmp_path / str(i), event_files=files)
        reader = SwReader.open(spark, tables, leagues=leagues)
        incremental_result = reader.read_events(f"{tmp_path}/census").toArrow()
        assert incremental_result.equals(reader.read_events().toArrow())
    assert scanned_keys == [
        sorted(file[0] for file in initial_files),
        [event_file_key("m3")],
    ]
    assert "altitude" not in incremental_result.schema.names
    assert incremental_result["spin"].to_pylist() == [3.0, 2.5]
