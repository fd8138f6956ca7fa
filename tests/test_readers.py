"""Test the public reader API: filters, ordering, persisted runs, and hand-written edge cases."""

from __future__ import annotations

import json
import os
from datetime import timedelta

import pytest

from pitchframe import FmReader, SwReader, read_table
from pitchframe.operators.matches import CORE_COLUMNS
from pitchframe.operators.registry import translate_league
from pitchframe.operators.reshape import project_columns, union_batches
from pitchframe.plans import events
from pitchframe.plans.definitions import get_job_sql
from pitchframe.sources.folder import scan_event_files
from tests.builders import (
    CROWN,
    CROWN_2,
    CUP,
    day,
    event_file,
    event_file_key,
    fm_page,
    fm_record,
    frame,
    sw_page,
    sw_record,
    write_tables,
)
from tests.compare import assert_same_rows, records, rows, run_sql


def collect_column(df, name: str) -> list:
    return [value for (value,) in rows(df.select(f"`{name}`"))]


@pytest.fixture
def fm(spark, tmp_path):
    return lambda **tables: FmReader.from_tables(
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture
def sw(spark, tmp_path):
    return lambda **tables: SwReader.from_tables(
        spark, write_tables(tmp_path, **tables)
    )


@pytest.mark.parametrize("leagues", [[], "AVL-Crown", [CROWN, "nowhere"]])
def test_invalid_league_filter_error_lists_valid_leagues(spark, odd_tables, leagues):
    with pytest.raises(ValueError, match=f"{CROWN}, {CROWN_2}, {CUP}"):
        FmReader.from_tables(spark, odd_tables, leagues=leagues)


def test_filters_use_exact_string_match(spark, odd_tables):
    reader = FmReader.from_tables(spark, odd_tables, leagues=CROWN, seasons=2024)
    assert reader.leagues == [CROWN]
    assert rows(reader.read_seasons(), "league", "season") == [(CROWN, "2024")]


def test_sw_leagues_preserve_requested_order_and_skip_unlisted(spark, odd_tables):
    reader = SwReader.from_tables(spark, odd_tables, leagues=[CUP, "ZZ-Gone", CROWN])
    assert collect_column(reader.read_leagues(), "league") == [CUP, CROWN]
    assert (
        collect_column(reader.read_seasons(), "season")
        == ["2023-2024", "2024", "2024-2025"] * 2
    )


def test_fm_catalog_skips_excluded_and_malformed_sections(fm):
    def make_country(league_id, ccode="AVL"):
        return {"ccode": ccode, "leagues": [{"id": league_id, "name": "Crown League"}]}

    catalog = {
        "popular": [make_country("popular")],
        "favourite": [make_country("favourite")],
        "userSettings": {"lang": "en"},
        "international": [make_country("first"), make_country("second")],
        "brandNew": [
            make_country("new"),
            7,
            make_country("new"),
            make_country("abroad", "avl"),
        ],
        "notAList": make_country("object"),
    }
    reader = fm(catalog_files=[(1, "fm", "allLeagues.json", catalog, day(0))])
    assert rows(reader.read_leagues(), "leagueId", "leagueUrl") == [
        ("first", None),
        ("new", None),
        ("new", None),
    ]


def test_invalid_latest_catalog_does_not_fall_back_to_older_version(fm):
    catalog = {"countries": [{"ccode": "AVL", "leagues": [{"name": "Crown League"}]}]}
    landings = [
        (1, "fm", "allLeagues.json", catalog, day(0)),
        (2, "fm", "allLeagues.json", None, day(0)),
    ]
    assert fm(catalog_files=landings).read_leagues().isEmpty()


def test_sw_competition_uses_country_from_first_occurrence(sw):
    crown = {"id": "c0", "name": "Crown League"}
    cup = {"id": "c2", "name": "Lantern Cup"}
    countries = [
        {"name": "Abroad", "comps": [crown]},
        {"name": "Avelmark", "comps": [crown, cup, cup | {"id": None}]},
    ]
    reader = sw(
        catalog_files=[
            (
                1,
                "sw",
                "leagues.json",
                {"continents": [{"countries": countries}]},
                day(0),
            )
        ]
    )
    assert rows(reader.read_leagues(), "league", "leagueId") == [(CUP, "c2")]
    with pytest.raises(ValueError, match="level"):
        translate_league(reader.catalog(), reader.registry, level="continent")


def test_games_are_sorted_by_kickoff_and_use_canonical_team_names(fm):
    match_records = [
        fm_record(1, "The Port", time="TBD"),
        fm_record(2, "Vale", "The Port"),
        fm_record(3, "Vale", "Dale", time="2024-01-01 12:00"),
        fm_record(4, "Idle", status="PP"),
    ]
    reader = fm(
        fm_season_files=[fm_page(1, match_records)],
        alias_files=[
            (
                1,
                {
                    "Wrong": ["The Port"],
                    "Harbour": ["The Port"],
                    "Further": ["Harbour"],
                },
            )
        ],
        match_files=[
            (n, f"matches/{CROWN}_2024_{n}.html", {"a": {"b": n}}, day(0))
            for n in range(1, 5)
        ],
    )
    assert collect_column(reader.read_schedule(), "matchId") == ["3", "2", "4", "1"]
    games_df = reader.read_games("Harbour").selectExpr(
        "match", "variant_get(document, '$.a.b', 'int')"
    )
    assert rows(games_df) == [("2024-03-01 Vale-Harbour", 2), ("Harbour-Hill", 1)]
    assert collect_column(reader.read_games(["Harbour", "Vale"]), "matchId") == [
        "3",
        "2",
        "1",
    ]
    with pytest.raises(ValueError, match="Idle"):
        reader.read_games("Idle")


def test_read_games_preserves_duplicates_for_skewed_match(cramped, tmp_path):
    data_dir = write_tables(
        tmp_path,
        fm_season_files=[
            fm_page(1, [fm_record(1)] * 40 + [fm_record(2), fm_record(3)])
        ],
        match_files=[
            (n, f"matches/{CROWN}_2024_{n}.html", f"[{n}]", day(0)) for n in (1, 2)
        ],
    )
    games_df = FmReader.from_tables(cramped, data_dir).read_games()
    assert collect_column(games_df, "details") == ["[1]"] * 40 + ["[2]"]


def make_match_record(match_id, info=None, live=None, **options) -> dict:
    record = sw_record(match_id, **options)
    return {
        "matchInfo": record["matchInfo"] | (info or {}),
        "liveData": record["liveData"] | (live or {}),
    }


def make_officials(*officials) -> dict:
    return {"matchDetailsExtra": {"matchOfficial": list(officials)}}


def test_read_matches_returns_wide_and_truncated_tables(sw):
    duplicate_refs = make_officials(
        {"type": "Main", "id": "r1", "firstName": "Kim"}, {"type": "Main", "id": "r2"}
    )
    periods = {
        "matchDetails": {"period": [{"id": 9 - n, "lengthMin": n} for n in range(1, 6)]}
    }
    extra = {"matchDetailsExtra": {"attendance": "900"}}
    match_records = [
        make_match_record(
            "late", extra | {"contestant": [{"id": "solo"}]}, duplicate_refs | periods
        ),
        make_match_record("early", extra | {"time": "12:00:00Z"}),
    ]
    reader = sw(sw_season_files=[sw_page(1, match_records)])
    early, late = records(reader.read_matches())
    assert len(early) == 93
    assert (
        early["matchId"],
        early["matchAttendance"],
        early["matchPeriod1LengthMin"],
    ) == ("early", 900, None)
    assert (late["homeTeamId"], late["awayTeamId"], late["matchAttendance"]) == (
        "solo",
        None,
        None,
    )
    assert (
        late["refMainId"],
        late["refMainFirstName"],
        late["matchPeriod4LengthMin"],
    ) == ("r2", "Kim", 4)

    core_df = reader.read_matches(truncated=True)
    assert tuple(core_df.columns) == CORE_COLUMNS and collect_column(
        core_df, "matchId"
    ) == ["early", "late"]
    with pytest.raises(ValueError, match="url"):
        reader.truncate_games(core_df.drop("url"))


def test_var_reviews_are_sorted_and_include_placeholders(sw):
    match_records = [
        make_match_record(
            "a",
            live={
                "VAR": [{"timeMinSec": clock} for clock in ("100:05", "45:10", "45:9")]
            },
            home="A",
        ),
        make_match_record("empty list", {"var": "1"}, {"VAR": []}),
        make_match_record("b", live={"var": "0"}, home="B"),
        make_match_record(
            "c",
            live=make_officials({"type": "Assistant VAR Official", "id": "r1"}),
            home="C",
        ),
        make_match_record(
            "no sign",
            live=make_officials({"type": "Video Assistant Referee", "id": "r1"}),
        ),
    ]
    reviews_df = sw(sw_season_files=[sw_page(1, match_records)]).read_matches(
        truncated=True, var=True
    )
    expected = [
        ("a", "45:9"),
        ("a", "45:10"),
        ("a", "100:05"),
        ("b", None),
        ("c", None),
    ]
    assert rows(reviews_df, "matchId", "matchTimestamp") == expected


def test_backlog_starts_at_per_league_watermark(sw):
    match_records = [sw_record(f"m{n}", "A/B", date=f"2024-03-0{n}") for n in (3, 2, 1)]
    landed_files = [
        event_file("other", None, date="2024-03-02"),
        event_file("x", None, league=CROWN_2, date="2025-01-01"),
    ]
    reader = sw(sw_season_files=[sw_page(1, match_records)], event_files=landed_files)
    keys = [
        event_file_key(f"m{n}", date=f"2024-03-0{n}", match="AB vs Hill")
        for n in (2, 3)
    ]
    assert collect_column(reader.read_backlog(), "fileKey") == keys
    matches_df = reader.matches([*CORE_COLUMNS, "matchTime"]).where("matchId != 'm3'")
    assert rows(
        reader.read_backlog(matches_df, backfill=True), "matchId", "behindMark"
    ) == [("m1", True), ("m2", False)]


@pytest.mark.parametrize(
    "max_age, refresh, state",
    [
        (30, False, "fresh"),
        (timedelta(days=30, seconds=-1), False, "stale"),
        (None, False, "fresh"),
        (0, True, "forced"),
    ],
)
def test_files_are_stale_only_when_older_than_max_age(sw, max_age, refresh, state):
    plan_df = sw().fetch_plan(day(30), max_age, refresh)
    assert set(rows(plan_df, "kind", "state")) == {
        ("catalog", state),
        ("league", state),
        ("season", "missing"),
    }


def test_fetch_plan_rejects_invalid_max_age_types(sw):
    reader = sw()
    for max_age in ("30", 1.5, True):
        with pytest.raises(TypeError, match="max_age"):
            reader.fetch_plan(day(0), max_age)


def test_every_event_field_gets_a_typed_column(sw):
    first = {
        "id": 2**40,
        "x": "1.5",
        "X": True,
        "league": "own",
        "a": {"b c": 1, "d`": [1]},
        "n": 1,
        "mixed": 1,
    }
    second = {
        "x": "n/a",
        "a": 5,
        "n": 0.5,
        "mixed": "one",
        "none": None,
        "huge": 2**70,
        "empty": {},
        "tags": [{"k": 0.5, "v": [1, "a"]}],
    }
    df = sw(
        event_files=[event_file("m2", [second, 7]), event_file("m1", [first])]
    ).read_events()
    assert df.columns[:6] == [
        "league",
        "match",
        "matchId",
        "matchDate",
        "fileKey",
        "position",
    ]
    actual = records(df)
    assert {
        name: (dtype, *(row[name] for row in actual)) for name, dtype in df.dtypes[6:]
    } == {
        "id": ("string", str(2**40), None, None),
        "x": ("double", 1.5, None, None),
        "X_2": ("boolean", True, None, None),
        "league_2": ("string", "own", None, None),
        "a": ("bigint", None, 5, None),
        "a.b c": ("bigint", 1, None, None),
        "a.d`": ("array<bigint>", [1], None, None),
        "tags": (
            "array<struct<k:double,v:array<string>>>",
            None,
            [{"k": 0.5, "v": ["1", "a"]}],
            None,
        ),
        "n": ("double", 1.0, 0.5, None),
        "mixed": ("string", "1", "one", None),
        "none": ("string", None, None, None),
        "huge": ("string", None, str(2**70), None),
    }


@pytest.mark.parametrize("name", ["odd_tables", "small_tables"])
def test_flattened_events_match_schema_profile_and_reference_sql(spark, request, name):
    data_dir = request.getfixturevalue(name)
    flat_df = events.events_flattened(spark, data_dir)
    paths = run_sql(data_dir, get_job_sql("event_schema_profile"))["path"].to_pylist()
    assert {column.removesuffix("_2") for column in flat_df.columns[6:]} == set(paths)
    expected = run_sql(data_dir, get_job_sql("sw_events")).drop_columns(
        "qualifierCount"
    )
    assert_same_rows(
        rows(
            flat_df.withColumnRenamed("player.id", "playerId"), *expected.schema.names
        ),
        rows(expected),
    )


def test_read_events_supports_very_wide_schemas(sw):
    wide_event = {f"f{i:04}": i for i in range(2_500)}
    flat_df = sw(event_files=[event_file("m1", [wide_event])]).read_events()
    assert dict(list(records(flat_df)[0].items())[6:]) == wide_event


def test_flattening_preserves_fields_with_special_characters(spark, tmp_path):
    special_fields = {
        "${system:java.version}": 7,
        "a, b: <c>": 8,
        "aZ": 9,
        "it's\\": 10,
    }
    extra_fields = {"list": [{"${env:HOME}": 1}], "a\ud83d": 11, "😀": 12}
    data_dir = write_tables(
        tmp_path, event_files=[event_file("m1", [special_fields | extra_fields])]
    )
    expected = special_fields | {"list": [{"${env:HOME}": 1}], "a\ufffd": 11, "😀": 12}
    [record] = records(events.events_flattened(spark, data_dir))
    assert dict(list(record.items())[6:]) == expected
    assert set(
        collect_column(events.event_schema_profile(spark, data_dir), "path")
    ) == set(expected)


def test_projection_and_union_fill_missing_columns_with_nulls(spark):
    df = frame(spark, "`a.b` STRING, n STRING", ("x", "3"))
    assert records(project_columns(df, "n INT, gap DATE", keep_rest=True)) == [
        {"n": 3, "gap": None, "a.b": "x"}
    ]
    assert rows(union_batches(df, df, df.select("n"))) == [
        ("x", "3"),
        ("x", "3"),
        (None, "3"),
    ]


STORED_TABLES = {
    "fm": {
        "leagues": "fm_leagues",
        "seasons": "fm_seasons",
        "schedule": "fm_schedule",
        "games": "fm_games",
    },
    "sw": {
        **{"leagues": "sw_leagues", "seasons": "sw_seasons", "matches": "sw_matches"},
        **{
            "reviews": "sw_var_reviews",
            "backlog": "sw_event_backlog",
            "events": "sw_events",
        },
    },
}


@pytest.fixture
def landing_folder(tmp_path):
    """Create a landing folder with synthetic payloads for real leagues in the default registry."""
    countries = [
        {"name": name, "comps": [{"id": name, "name": "Bundesliga"}]}
        for name in ("Germany", "Austria", "Denmark")
    ]
    payloads = {
        "sw/leagues.json": {"continents": [{"countries": countries}]},
        "sw/events/POR-Liga Portugal_2024-07-19 A_B vs C+ 100%_m1.html": {
            "allEvents": [{"id": 1}]
        },
        "sw/events/POR-Liga Portugal 2_2024-07-20 É vs F_m2.html": {
            "allEvents": [{"id": 2}]
        },
        "fm/allLeagues.json": {
            "countries": [
                {"ccode": "DEN", "leagues": [{"id": 1, "name": "Superligaen"}]}
            ]
        },
        "fm/leagues/DEN-Superliga.json": {"allAvailableSeasons": ["2023/2024"]},
        "fm/seasons/DEN-Superliga_2023-2024.html": {
            "matches": {"allMatches": [fm_record(1)]}
        },
        "aliases.json": {"Harbour FC": ["Harbour"]},
    }
    root = tmp_path / "fm" / "landing"
    for name, payload in payloads.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(json.dumps(payload, indent=1))
        os.utime(root / name, (0, day(3).timestamp()))
    return root


def test_readers_load_landing_folder_with_default_registry(spark, landing_folder):
    fm_reader = FmReader.from_folder(
        spark,
        landing_folder,
        [landing_folder / "aliases.json", landing_folder / "absent.json"],
    )
    sw_reader = SwReader.from_folder(spark, landing_folder)
    assert (len(fm_reader.available_leagues()), len(sw_reader.available_leagues())) == (
        28,
        33,
    )
    assert rows(fm_reader.read_schedule(), "league", "match") == [
        ("DEN-Superliga", "2024-03-01 Harbour FC-Hill")
    ]
    assert fm_reader.read_games().isEmpty()
    assert collect_column(sw_reader.read_leagues(), "league") == [
        "AUT-Bundesliga",
        "GER-Bundesliga",
    ]
    filtered_reader = SwReader.from_folder(
        spark, landing_folder, leagues="POR-Liga Portugal"
    )
    assert rows(filtered_reader.read_events(), "match", "id") == [
        ("A_B vs C+ 100%", "1")
    ]


def test_manifest_includes_empty_files_and_unusual_filenames(spark, landing_folder):
    prefix = "POR-Liga Portugal_2024-"
    events_dir = landing_folder / "sw/events"
    long_key = f"events/{prefix}08-02 {'Long ' * 80}_m4.html"
    (events_dir / f"{prefix}08-01 Final: A vs B_m3.html").write_text(
        '{"allEvents": [{"id": 3}]}'
    )
    (events_dir / "stand-in.body").write_text('{"allEvents": [{"id": 4}]}')
    (events_dir / "stand-in.key").write_text(long_key)
    (events_dir / f"{prefix}09-09 Empty vs File_m5.html").touch()
    (events_dir / "_no league.html").touch()
    reader = SwReader.open(spark, landing_folder, leagues="POR-Liga Portugal")
    assert collect_column(reader.read_events(), "id") == ["1", "3", "4"]
    manifest_df = reader.manifest()
    assert {long_key, "events/_no league.html"} < set(
        collect_column(manifest_df, "fileKey")
    )
    assert str(manifest_df.agg({"matchDate": "max"}).first()[0]) == "2024-09-09"


def test_landing_folder_supports_paginated_seasons(spark, landing_folder):
    page_path = landing_folder / "fm/seasons/DEN-Superliga_2023-2024.html.page-7"
    page_path.write_text(json.dumps({"matches": {"allMatches": [fm_record(2)]}}))
    schedule_df = FmReader.open(spark, landing_folder).schedule(["pageNo", "matchId"])
    assert sorted(rows(schedule_df)) == [(1, "1"), (7, "2")]
