"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from pitchframe import cli, read_table
from pitchframe.plans import jobs
from pitchframe.sources.inventory import key_prefix
from tests.builders import (
    CROWN,
    CUP,
    event_file,
    event_file_key,
    fm_record,
    frame,
    sw_page,
    sw_record,
    write_rows,
)
from tests.compare import rows


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_list_describes_every_job(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(jobs())


def test_run_prints_or_writes_result(run, spark, odd_tables, tmp_path):
    assert CROWN in run("run", "fm_leagues", "--input", odd_tables)
    run(
        "run",
        "select_leagues",
        "--input",
        odd_tables,
        "--output",
        tmp_path,
        "--set",
        f'leagues=["{CUP}"]',
    )
    assert set(rows(read_table(spark, tmp_path / "select_leagues"), "league")) == {
        (CUP,)
    }


def test_rejects_unknown_parameter(run, odd_tables):
    with pytest.raises(SystemExit):
        run("run", "fm_leagues", "--input", odd_tables, "--set", "colour=red")


def test_fetch_plan_requires_timestamp(run, odd_tables):
    with pytest.raises(SystemExit):
        run("run", "fetch_plan", "--input", odd_tables)


def test_jobs_run_on_landing_folder_with_custom_registry_and_site(run, spark, tmp_path):
    contents = {
        "allLeagues.json": {
            "all": [{"ccode": "XY", "leagues": [{"id": 1, "name": "First, Top"}]}]
        },
        "leagues/Mine.json": {"allAvailableSeasons": ["2024"]},
        "seasons/Mine_2024.html": {"matches": {"allMatches": [fm_record(1)]}},
        "matches/Mine_2024_1.html": {"weather": "fair"},
    }
    for key, document in contents.items():
        (tmp_path / "in/fm" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in/fm" / key).write_text(json.dumps(document))
    (tmp_path / "leagues.csv").write_text(
        'league,fm_name,country_code\nMine,"XY-First, Top",XY\n'
    )
    path_args = "--input", tmp_path / "in", "--output", tmp_path / "out"
    override_args = (
        "--registry",
        tmp_path / "leagues.csv",
        "--site",
        "https://mirror.example",
    )
    assert "true" in run("run", "both_feeds_run", *path_args, *override_args)
    schedule = rows(read_table(spark, tmp_path / "out/fm/schedule"), "league", "url")
    assert schedule == [("Mine", "https://mirror.example/matches/1")]


def test_empty_landing_folder_produces_empty_tables(run, tmp_path):
    stdout = run(
        "read",
        "fm",
        "--input",
        tmp_path,
        "--output",
        tmp_path,
        "--leagues",
        "DEN-Superliga",
    )
    assert stdout.splitlines() == [
        f"{name}: 0 rows" for name in ("leagues", "seasons", "schedule", "games")
    ]


def test_stream_stops_after_processing_available_data(run, spark, tmp_path):
    write_rows(
        tmp_path / "event_files.parquet/1.parquet",
        "event_files",
        [event_file("m1", None)],
    )
    run("stream", "marks", "--input", tmp_path, "--output", tmp_path)
    assert rows(read_table(spark, tmp_path / "marks"), "league", "files") == [
        (CROWN, 1)
    ]


def test_stream_reads_from_landing_folder(run, spark, tmp_path):
    (tmp_path / "in/sw/events").mkdir(parents=True)
    (tmp_path / "in/sw" / event_file_key("m1")).touch()
    run("stream", "marks", "--input", tmp_path / "in", "--output", tmp_path)
    assert rows(read_table(spark, tmp_path / "marks"), "league", "files") == [
        (CROWN, 1)
    ]


def test_inventory_and_notifications_replace_directory_listing(run, spark, tmp_path):
    (tmp_path / "in/sw/events").mkdir(parents=True)
    for source in ("inventory", "notices", "unread"):
        (tmp_path / "in/sw" / event_file_key(source)).touch()
        key = key_prefix(spark, tmp_path / "in/sw") + event_file_key(source)
        frame(spark, "key STRING", (key,)).write.parquet(f"{tmp_path}/{source}")
    args = (
        "--input",
        tmp_path / "in",
        "--inventory",
        tmp_path / "inventory",
        "--output",
        tmp_path,
    )
    run("run", "event_file_manifest", *args)
    assert rows(read_table(spark, tmp_path / "event_file_manifest"), "matchId") == [
        ("inventory",)
    ]
    run("stream", "marks", *args, "--notices", tmp_path / "notices")
    assert rows(read_table(spark, tmp_path / "marks"), "league", "files") == [
        (CROWN, 2)
    ]


def test_streams_read_multiple_file_kinds_from_landing_folder(run, spark, tmp_path):
    _, season_key, _, page, _ = sw_page(1, [sw_record("m1"), sw_record("m2")])
    for key, document in ((season_key, page), (event_file_key("m1"), {})):
        (tmp_path / "in/sw" / key).parent.mkdir(parents=True)
        (tmp_path / "in/sw" / key).write_text(json.dumps(document))
    path_args = "--input", tmp_path / "in", "--output", tmp_path
    run("stream", "lag", *path_args)
    states = dict(rows(read_table(spark, tmp_path / "event_lag"), "matchId", "state"))
    assert states == {"m1": "late", "m2": "missing"}
    run("stream", "store", *path_args)
    assert read_table(spark, tmp_path / "payload_store").count() == 2
    with pytest.raises(SystemExit):
        run("stream", "responses", *path_args)


def test_no_store_writes_nothing_and_is_rejected_by_load_jobs(
    run, odd_tables, tmp_path
):
    args = "--input", odd_tables, "--output", tmp_path / "out", "--no-store"
    assert CROWN in run("run", "fm_leagues", *args)
    assert "fileKey" in run("run", "sw_events", *args, "--complete-logs")
    with pytest.raises(SystemExit):
        run("run", "land_responses", *args)
    assert not list(tmp_path.iterdir())
