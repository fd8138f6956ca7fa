"""Tests for incremental loads: correctness, idempotency and crash recovery."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from pitchframe import FmReader, Landing, SwReader, read_table
from pitchframe.functions.keys import KEY_FORMATS
from pitchframe.loads.events import EventLoad
from pitchframe.loads.matches import MatchStore
from pitchframe.loads.schedule import refresh_schedule
from pitchframe.plans import downloads, events, fm, quality, sw
from pitchframe.plans.definitions import get_job_sql
from pitchframe.sources import files
from pitchframe.sources.landing import FILE_TABLES, TABLE_SCHEMAS
from pitchframe.sources.tables import Table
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
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, rows, run_sql
from tests.crashes import crash
from tests.stored import rewrites_only


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables"])
def test_event_load_report_matches_full_scans_before_and_after(
    spark, request, tables, tmp_path
):
    before = request.getfixturevalue(tables)
    backlog = dict(
        rows(run_sql(before, get_job_sql("sw_event_backlog")), "fileKey", "league")
    )
    added = {
        row["file_key"]: (row["file_key"], row["payload"], row["fetched_at"])
        for row in brute_force.accepted_downloads(before)
        if row["feed"] == "sw" and row["file_key"] in backlog
    }
    table_rows = {
        name: [tuple(row.values()) for row in read_rows(before, name)]
        for name in TABLE_SCHEMAS
    }
    table_rows["event_files"] += added.values()
    snapshots = before, write_tables(tmp_path / "after", **table_rows)

    counts = [Counter(backlog[key] for key in added)]
    for name in ("sw_events", "sw_event_backlog"):
        counts += [
            Counter(run_sql(snapshot, get_job_sql(name))["league"].to_pylist())
            for snapshot in snapshots
        ]
    high_water_marks = [
        dict(
            rows(
                run_sql(snapshot, get_job_sql("high_water_marks")),
                "league",
                "latestDate",
            )
        )
        for snapshot in snapshots
    ]
    leagues = [
        row["league"]
        for row in read_rows(before, "league_registry")
        if row["sw_name"] is not None
    ]
    expected = [
        (
            league,
            *(c[league] for c in counts),
            *(m.get(league) for m in high_water_marks),
        )
        for league in leagues
    ]
    assert added
    assert_same_rows(
        rows(downloads.sw_events_incremental_load(spark, before)), expected
    )


@pytest.fixture
def pending_events(tmp_path) -> str:
    """Write tables for five matches: m2 has a landed event file, and all but m3 have a download."""
    dates = {f"m{n}": f"2024-03-0{n}" for n in range(1, 6)}
    keys = {
        match: event_file_key(match, date=match_date)
        for match, match_date in dates.items()
    }
    return write_tables(
        tmp_path / "in",
        sw_season_files=[
            sw_page(
                1,
                [
                    sw_record(match, date=match_date)
                    for match, match_date in dates.items()
                ],
            )
        ],
        event_files=[event_file("m2", [event("landed")], date=dates["m2"])],
        raw_responses=[
            event_response(1, keys["m1"], [event("behind the mark")]),
            event_response(2, keys["m2"], [event("would overwrite")]),
            event_response(3, keys["m4"], [event("older")]),
            event_response(4, keys["m4"], [event("new"), event("newer")]),
            event_response(5, keys["m5"], []),
        ],
    )


def stored_event_ids(spark, tables: str, out_dir) -> list[str]:
    stored_df = EventLoad(SwReader.from_tables(spark, tables), out_dir).events()
    return sorted(id_ for (id_,) in rows(stored_df, "id"))


def test_event_load_is_idempotent(spark, pending_events, tmp_path):
    def run_load():
        report = downloads.sw_events_incremental_load(spark, pending_events, tmp_path)
        return rows(report.where(report.league == CROWN).drop("league"))

    assert run_load() == [(2, 1, 3, 3, 0, date(2024, 3, 2), date(2024, 3, 5))]
    initial_files = set(tmp_path.glob("events/**/part-*"))
    assert run_load() == [(0, 3, 3, 0, 0, date(2024, 3, 5), date(2024, 3, 5))]
    assert set(tmp_path.glob("events/**/part-*")) == initial_files


@pytest.mark.parametrize("commit", [1, 2, 3, 4])
def test_event_load_recovers_from_crash_before_each_commit(
    spark, pending_events, tmp_path, commit
):
    with crash(files, "write_text", call=commit):
        downloads.sw_events_incremental_load(spark, pending_events, tmp_path)
    downloads.sw_events_incremental_load(spark, pending_events, tmp_path)
    assert stored_event_ids(spark, pending_events, tmp_path) == [
        "landed",
        "new",
        "newer",
    ]


def test_full_rebuild_and_incremental_load_share_event_table(
    spark, pending_events, tmp_path
):
    def run_and_get_ids(job) -> list[str]:
        job(spark, pending_events, tmp_path)
        return sorted(
            id_ for (id_,) in rows(read_table(spark, tmp_path / "events"), "id")
        )

    assert run_and_get_ids(events.sw_events) == ["landed"]
    rebuilt_files = set(tmp_path.glob("events/**/part-*"))
    with crash(Table, "append"):
        run_and_get_ids(downloads.sw_events_incremental_load)
    assert run_and_get_ids(downloads.sw_events_incremental_load) == [
        "landed",
        "new",
        "newer",
    ]
    assert rebuilt_files < set(tmp_path.glob("events/**/part-*"))
    assert run_and_get_ids(events.sw_events) == ["landed", "new", "newer"]
    assert run_and_get_ids(downloads.sw_events_incremental_load) == [
        "landed",
        "new",
        "newer",
    ]


def test_custom_match_table_filters_only_downloads(spark, pending_events, tmp_path):
    matches_df = SwReader.open(spark, pending_events).matches()
    landing = Landing.open(spark, pending_events)
    without_seasons = landing.replacing(sw_season_files=spark.range(0))

    def run_load(selected_df):
        stored_df = downloads.own_matches_event_load(
            spark, without_seasons, tmp_path, selected_df
        )
        return sorted(rows(stored_df, "id", "added"))

    assert run_load(matches_df.limit(0)) == [("landed", False)]
    m4_df = matches_df.where("matchId = 'm4'")
    assert run_load(m4_df.union(m4_df)) == [
        ("landed", False),
        ("new", True),
        ("newer", True),
    ]


def test_download_cycle_replans_from_landed_files(spark, tmp_path):
    _, season_key, page, body, fetched_at = fm_page(40, [fm_record("new")])
    stale_key = fm_page(0, [], season="2023-2024")[1]
    events_key = event_file_key("m1")
    tables = write_tables(
        tmp_path / "in",
        fm_season_files=[fm_page(0, [], season="2023-2024")],
        sw_season_files=[sw_page(35, [sw_record("m1")])],
        raw_responses=[
            (1, "fm", season_key, page, None, None, body, fetched_at),
            (2, "fm", season_key, page + 1, None, None, "{}", day(39)),
            (3, "fm", stale_key, page, None, None, "", fetched_at),
            event_response(4, events_key, []),
        ],
    )
    for _ in range(2):
        report = downloads.download_cycle(spark, tables, tmp_path, as_of=day(41))
        states = {(feed, key): rest[1:4] for feed, key, *rest in rows(report)}
        assert states["fm", season_key] == ["missing", "fresh", 2]
        assert states["fm", f"matches/{CROWN}_2024_new.html"] == [None, "missing", 0]
        assert states["fm", stale_key] == ["stale", "stale", 0]
        assert states["sw", events_key] == ["missing", None, 1]
    assert rows(read_table(spark, tmp_path / "response_quarantine"), "error") == [
        ("empty",)
    ]
    store_plan_df = downloads.fetch_plan(
        spark, tmp_path / "payload_store", day(41), 30, None
    )
    assert_same_rows(
        rows(store_plan_df), rows(read_table(spark, tmp_path / "download_plan"))
    )


def reference_plan(tables: str, as_of: datetime) -> dict[tuple, tuple]:
    """Return the expected kind and state of each planned file, assuming no forced downloads."""
    plan = {}
    for feed, key, kind, fetched_at, _ in rows(
        run_sql(tables, get_job_sql("fetch_plan"))
    ):
        is_stale = fetched_at and as_of - fetched_at > timedelta(days=30)
        plan[feed, key] = kind, (
            "stale" if is_stale else "fresh" if fetched_at else "missing"
        )
    backlog = rows(run_sql(tables, get_job_sql("sw_event_backlog")), "fileKey")
    return plan | {("sw", key): ("events", "missing") for (key,) in backlog}


def test_download_cycle_matches_reference_plans_before_and_after(
    spark, small_tables, tmp_path
):
    table_rows = {name: read_rows(small_tables, name) for name in TABLE_SCHEMAS}
    retained_ids = {id_ for *_, id_ in expected_store(small_tables)}
    for row in brute_force.accepted_downloads(small_tables):
        prefix = row["file_key"].partition("/")[0] + "/"
        kind = next(
            (kind for kind, fmt in KEY_FORMATS.items() if fmt[0] == prefix), "catalog"
        )
        for name, feed_kind in FILE_TABLES.items():
            if row["response_id"] in retained_ids and feed_kind in (
                (None, kind),
                (row["feed"], kind),
            ):
                landed = row | {
                    "landing_id": 2**60 + row["response_id"],
                    "body": row["payload"],
                }
                table_rows[name].append(
                    {column: landed[column] for column in table_rows[name][0]}
                )
    table_tuples = {
        name: [tuple(row.values()) for row in records]
        for name, records in table_rows.items()
    }
    as_of = datetime(2025, 3, 15)
    updated_tables = write_tables(tmp_path / "later", **table_tuples)

    def run_cycle(source) -> list[dict]:
        report = rows(downloads.download_cycle(spark, source, tmp_path, as_of))
        return [
            {row[:2]: (row[2], row[state_idx]) for row in report if row[state_idx]}
            for state_idx in (3, 4)
        ]

    plan_after = reference_plan(updated_tables, as_of)
    assert run_cycle(small_tables) == [reference_plan(small_tables, as_of), plan_after]
    assert run_cycle(tmp_path / "payload_store") == [plan_after, plan_after]


def test_reingested_page_does_not_rewrite_other_league_partitions(spark, tmp_path):
    pages = [
        sw_page(1, [sw_record("m1")]),
        sw_page(2, [sw_record("m2")], league=CROWN_2),
    ]
    tables = write_tables(
        tmp_path, sw_season_files=[*pages, sw_page(3, [sw_record("m1")])]
    )
    landings = Landing.open(spark, tables)["sw_season_files"]
    store = MatchStore(spark, tmp_path)
    store.merge(landings.where("landingId < 3"))
    with rewrites_only(CROWN, tmp_path / "matches"):
        store.merge(landings)


def expected_store(tables: str) -> list[tuple]:
    store, immutable = {}, set()
    for name, (feed, kind) in FILE_TABLES.items():
        for row in read_rows(tables, name):
            key = (feed or row["feed"], row["file_key"], row.get("page_no"))
            store[key] = max(store.get(key, ()), ("kept", row["fetched_at"], None))
            immutable |= {key} if kind == "events" else set()
    existing = dict(store)
    for row in brute_force.accepted_downloads(tables):
        key = (row["feed"], row["file_key"], row["page_no"])
        if key not in existing or (
            key not in immutable and row["fetched_at"] >= existing[key][1]
        ):
            store[key] = (
                "replaced" if key in existing else "inserted",
                row["fetched_at"],
                row["response_id"],
            )
    return [
        (*key, action, ts.replace(tzinfo=None), id_)
        for key, (action, ts, id_) in store.items()
    ]


def test_land_responses_is_idempotent(spark, small_tables, tmp_path):
    expected = expected_store(small_tables)
    assert_same_rows(
        rows(downloads.land_responses(spark, small_tables, tmp_path)), expected
    )
    initial_files = set(tmp_path.glob("payload_store/**/part-*"))
    assert_same_rows(
        rows(downloads.land_responses(spark, small_tables, tmp_path)), expected
    )
    assert set(tmp_path.glob("payload_store/**/part-*")) == initial_files


@pytest.mark.parametrize("step", ["_describe", "_empty", "append"])
def test_land_responses_recovers_from_crash(spark, odd_tables, tmp_path, step):
    with crash(Table, step):
        downloads.land_responses(spark, odd_tables, tmp_path)
    assert_same_rows(
        rows(downloads.land_responses(spark, odd_tables, tmp_path)),
        expected_store(odd_tables),
    )


def test_payload_store_keeps_latest_body(spark, tmp_path):
    existing = [(n, f"matches/{n}.html", "old", day(5)) for n in (4, 5)]
    responses = [
        (n, "fm", f"matches/{n}.html", None, None, None, "new", day(n))
        for n in (4, 5, 6)
    ]
    downloads.land_responses(
        spark,
        write_tables(tmp_path, match_files=existing, raw_responses=responses),
        tmp_path,
    )
    store_df = read_table(spark, tmp_path / "payload_store")
    match_payloads_df = store_df.where("kind = 'match'").orderBy("fileKey")
    assert rows(match_payloads_df, "action", "body") == [
        ("kept", "old"),
        ("replaced", "new"),
        ("inserted", "new"),
    ]


def test_landed_downloads_are_visible_to_readers(spark, tmp_path):
    _, key, page, body, fetched_at = fm_page(2, [fm_record("new")])
    tables = write_tables(
        tmp_path,
        fm_season_files=[
            fm_page(1, [fm_record("old")]),
            fm_page(0, [fm_record("kept")], page=2),
        ],
        raw_responses=[(1, "fm", key, page, None, None, body, fetched_at)],
    )
    downloads.land_responses(spark, tables, tmp_path)
    landing = Landing.from_payloads(read_table(spark, tmp_path / "payload_store"))
    registry = Landing.from_tables(spark, tables)["league_registry"]
    schedule = FmReader(landing.replacing(league_registry=registry)).read_schedule()
    assert rows(schedule, "matchId") == [("kept",), ("new",)]


def test_match_store_tolerates_reordering_overlap_replays_and_crashes(
    spark, odd_tables, tmp_path
):
    landings = Landing.from_tables(spark, odd_tables)["sw_season_files"]
    store = MatchStore(spark, tmp_path)
    store.merge(landings.where(landings.fetchedAt > day(100)))
    with crash(Table, "merge"):
        store.merge(landings.where("landingId < 20"))
    with crash(Table, "_empty"):
        store.merge(landings.where("landingId < 40"))
    for _ in range(2):
        store.merge(landings)
        assert_matches_sql(store.read(), odd_tables, get_job_sql("sw_matches_upsert"))


def test_refresh_overwrites_only_reingested_seasons(spark, tmp_path):
    initial = [
        fm_page(1, [fm_record(1)], season="2023-2024"),
        fm_page(2, [fm_record(2)], page=1),
        fm_page(3, [fm_record(3, status="PP")], page=2),
        fm_page(4, [fm_record(4)], season="2024-2025"),
    ]
    updates = [
        fm_page(10, [fm_record(3), fm_record(5)], page=2),
        fm_page(11, "<html>", season="2024-2025"),
    ]
    fm.fm_schedule(
        spark, write_tables(tmp_path / "first", fm_season_files=initial), tmp_path
    )
    unchanged_files = set(tmp_path.glob("schedule/*/season=2023-2024/part-*"))

    tables = write_tables(tmp_path / "later", fm_season_files=initial + updates)
    report = refresh_schedule(
        FmReader.from_tables(spark, tables), tmp_path, since=day(10)
    )
    assert sorted(rows(report.drop("league"))) == [
        ("2023-2024", False, 1, 1, 1, 1),
        ("2024", True, 2, 3, 1, 3),
        ("2024-2025", True, 1, 0, 1, 0),
    ]
    refresh_schedule(FmReader.from_tables(spark, tables), tmp_path, since=day(10))
    assert_matches_sql(
        read_table(spark, tmp_path / "schedule"), tables, get_job_sql("fm_schedule")
    )
    assert (
        unchanged_files
        and set(tmp_path.glob("schedule/*/season=2023-2024/part-*")) == unchanged_files
    )


def test_schedule_is_written_unless_store_is_false(spark, odd_tables, tmp_path):
    fm.fm_schedule(spark, odd_tables, tmp_path, store=False).count()
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        fm.fm_schedule(spark, odd_tables, tmp_path)
    assert_matches_sql(
        read_table(spark, tmp_path / "schedule"), odd_tables, get_job_sql("fm_schedule")
    )


def test_event_rebuild_preserves_other_leagues_and_undeclared_fields(spark, tmp_path):
    initial_files = [
        event_file("m1", [event("old")]),
        event_file("m2", [event("kept", spin={"rpm": 9})], league=CROWN_2),
    ]
    events.sw_events(
        spark, write_tables(tmp_path / "both", event_files=initial_files), tmp_path
    )
    events.sw_events(
        spark,
        write_tables(tmp_path / "one", event_files=[event_file("m1", [event("new")])]),
        tmp_path,
    )
    stored_df = read_table(spark, tmp_path / "events").selectExpr(
        "id", "get_json_object(event, '$.spin.rpm')"
    )
    assert sorted(rows(stored_df)) == [("kept", "9"), ("new", None)]


def test_invalid_payloads_and_matches_are_quarantined(spark, tmp_path):
    pages = [
        sw_page(1, "cut {"),
        sw_page(2, [sw_record("ok"), sw_record(None, date="TBC")]),
        sw_page(3, "{}", page=2),
    ]
    tables = write_tables(
        tmp_path, sw_season_files=pages, event_files=[event_file("m1", "")]
    )
    quality.payload_health(spark, tables, tmp_path)
    quality.match_quality_checks(spark, tables, tmp_path)
    payloads = rows(
        read_table(spark, tmp_path / "payload_quarantine"),
        "fileKey",
        "pageNo",
        "reason",
    )
    assert set(payloads) == {
        (pages[2][1], 2, "no_list"),
        (event_file_key("m1"), None, "empty"),
    }
    assert rows(
        read_table(spark, tmp_path / "match_quarantine"), "position", "brokenRules"
    ) == [(2, ["no_id", "no_date"])]
