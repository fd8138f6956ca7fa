"""Tests for flat and sharded landing folders: writes, scans, manifests and streaming."""

from __future__ import annotations

import json
import os
import shutil
import tracemalloc
import weakref
from collections import Counter

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql.functions import col, input_file_name

from pitchframe import FmReader, Landing, SwReader, read_table
from pitchframe.operators.landings import current_landings, batch_by_fetch_time
from pitchframe.operators.matches import CORE_COLUMNS
from pitchframe.plans.definitions import get_job_sql
from pitchframe.sources import folder_tasks
from pitchframe.sources.folder import (
    Manifest,
    scan_event_files,
    scan_payloads,
    stream_payloads,
    write_folder,
)
from pitchframe.sources.landing import as_landings
from pitchframe.sources.tables import Table
from pitchframe.streaming import events
from pitchframe.streaming.schedule import maintain_schedule
from pitchframe.streaming.standings import maintain_standings
from tests.builders import (
    CROWN,
    CROWN_2,
    day,
    event,
    event_file_key,
    frame,
    write_rows,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.crashes import crash

SEASON_KEY = "seasons/AVL-Crown League_2024.html"
LONG_SEASON_KEY = f"seasons/AVL-{'Très ' * 60}Long/League_2024.html"


def land(root, contents: dict[str, str], second: int = 0) -> str:
    for name, content in contents.items():
        file = root / "sw" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content, encoding="utf-8")
        os.utime(file, (second, second))
    return str(root)


def test_resolves_file_keys_from_page_suffixes_and_sidecar_files(spark, tmp_path):
    contents = {
        SEASON_KEY: "first",
        f"{SEASON_KEY}.page-7": "seventh",
        "seasons/abc.key": LONG_SEASON_KEY,
        "seasons/abc.body.page-2": "second",
        "seasons/stray.body": "keyless",
    }
    expected = [
        (SEASON_KEY, 1, "first"),
        (SEASON_KEY, 7, "seventh"),
        (LONG_SEASON_KEY, 2, "second"),
        ("seasons/stray.body", None, "keyless"),
    ]
    root = land(tmp_path / "landed", contents)
    scanned_df = scan_payloads(spark, root, "sw", "season")
    assert_same_rows(rows(scanned_df, "fileKey", "pageNo", "body"), expected)

    writer = stream_payloads(spark, root, "sw", "season").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    streamed_df = spark.read.parquet(f"{tmp_path}/out")
    assert streamed_df.dtypes == scanned_df.dtypes
    assert_same_rows(rows(streamed_df, "fileKey", "pageNo", "body"), expected)


def test_scan_includes_only_catalogues_at_feed_root(spark, tmp_path):
    contents = {
        "leagues.json": "{}",
        "notes.txt": "",
        "a.key": "other.json",
        "a.body": "[]",
    }
    scanned_df = scan_payloads(spark, land(tmp_path, contents), "sw")
    assert dict(rows(scanned_df, "fileKey", "body")) == {
        "leagues.json": "{}",
        "other.json": "[]",
    }


def test_file_sizes_are_fetched_lazily_after_listing(spark, tmp_path):
    root = land(tmp_path, {"events/a": "1", "events/empty": "", "events/nested/b": "2"})
    (tmp_path / "sw/events/dangling").symlink_to(tmp_path / "nowhere")
    scanned_df = scan_payloads(spark, root, "sw", "events")
    land(tmp_path, {"events/a": "12345"})
    assert dict(rows(scanned_df, "fileKey", "bytes")) == {
        "events/a": 5,
        "events/empty": 0,
    }


@pytest.mark.parametrize("remote", [False, True], ids=["mounted", "remote"])
def test_shards_are_listed_in_parallel_alongside_flat_files(
    spark, tmp_path, monkeypatch, remote
):
    sharded = {f"events/shard={n % 5}/shard={n % 12}/{n}": "new" for n in range(120)}
    root = land(
        tmp_path,
        {**sharded, "events/0": "moved", "events/flat": "", "events/.draft": ""},
    )

    def open_fake_object_store():
        return fs.SubTreeFileSystem("/", fs.LocalFileSystem()), root.lstrip("/")

    if remote:
        monkeypatch.setattr(
            folder_tasks, "opener_of", lambda *_: open_fake_object_store
        )
    opener = folder_tasks.opener_of(spark, root)
    listing_df = folder_tasks.list_files(
        spark, opener, ["sw/events"], descend_into="shard="
    )
    files_per_task = Counter(rows(listing_df.select(input_file_name())))
    assert files_per_task.total() == 122 and max(files_per_task.values()) <= 61
    actual = rows(
        scan_payloads(spark, root, "sw", "events"), "fileKey", "bytes", "body"
    )
    expected = [(f"events/{n}", 3, "new") for n in range(120)]
    assert_same_rows(actual, [*expected, ("events/flat", 0, "")])


@pytest.mark.parametrize("shard_digits", [0, 3])
def test_write_folder_round_trips_edge_case_file_keys(
    spark, large_tables, tmp_path, shard_digits
):
    files_df = spark.read.parquet(
        f"{large_tables}/stray_event_files.parquet"
    ).selectExpr(
        *(
            "'sw' AS feed",
            "'events' AS kind",
            "file_key AS fileKey",
            "coalesce(body, '') AS body",
        ),
        *("timestamp(fetched_at) AS fetchedAt", "landing_id AS landingId"),
    )
    write_folder(current_landings(files_df), tmp_path, shard_digits)
    columns = "feed", "fileKey", "body", "fetchedAt"
    expected = rows(current_landings(files_df), *columns)
    assert_same_rows(rows(scan_payloads(spark, tmp_path), *columns), expected)
    assert any(tmp_path.glob("sw/events/shard=??/shard=?/*.key")) == bool(shard_digits)


def test_file_status_is_fetched_only_for_selected_new_files(
    spark, tmp_path, monkeypatch
):
    keys = [
        event_file_key(f"m{n}", league)
        for n, league in enumerate([CROWN, CROWN_2, CROWN])
    ]
    root = land(tmp_path / "landed", dict.fromkeys(keys[:2], ""))
    call_log = tmp_path / "calls"

    def open_recording_filesystem():
        class RecordingFileSystem(fs.LocalFileSystem):
            def get_file_info(self, path):
                with call_log.open("a") as log:
                    log.write(f"{path}\n")
                return super().get_file_info(path)

        return RecordingFileSystem(), root

    def scan(*args) -> tuple[list[str], list[str]]:
        call_log.write_text("")
        actual = rows(scan_event_files(spark, root, *args), "fileKey")
        stat_keys = [
            path.rpartition("/sw/")[2] for path in call_log.read_text().splitlines()
        ]
        return [key for key in keys if (key,) in actual], [
            key for key in stat_keys if key != "events"
        ]

    monkeypatch.setattr(folder_tasks, "opener_of", lambda *_: open_recording_filesystem)
    assert scan([CROWN]) == scan([CROWN], tmp_path) == (keys[:1], keys[:1])
    assert scan(None, tmp_path) == (keys[:2], keys[1:2])
    land(tmp_path / "landed", {keys[2]: ""})
    with crash(Table, "append"):
        scan(None, tmp_path)
    assert scan(None, tmp_path) == (keys, keys[2:])
    assert scan(None, tmp_path) == (keys, [])


def test_streams_over_growing_folder_match_batch_jobs(spark, odd_tables, tmp_path):
    reader = SwReader.open(spark, odd_tables)
    root = tmp_path / "landed"
    files_df = reader.landing["event_files"].selectExpr(
        "*", "'sw' AS feed", "'events' AS kind"
    )
    for predicate, shard_digits in (
        ("hash(fileKey) % 2 = 0", 0),
        ("true", 1),
        ("false", 0),
    ):
        write_folder(files_df.where(predicate), root, shard_digits)
        stream_df = stream_payloads(spark, root, "sw", "events", tmp_path)
        events.ingest_events(reader, stream_df, tmp_path).awaitTermination()
        events.track_marks(stream_df, tmp_path).awaitTermination()
    stored_df = events.read_ingested_events(reader, tmp_path).drop("event")
    assert_matches_sql(stored_df, odd_tables, get_job_sql("sw_events"))
    high_water_marks_df = read_table(spark, tmp_path / "marks")
    assert_matches_sql(high_water_marks_df, odd_tables, get_job_sql("high_water_marks"))


def test_stream_ingests_events_for_very_long_match_name(spark, tmp_path):
    match = "Long " * 60 + "Name vs B"
    contents = {
        "events/abc.key": event_file_key("m1", match=match),
        "events/abc.body": json.dumps({"allEvents": [event(1)]}),
    }
    stream_df = stream_payloads(
        spark, land(tmp_path / "landed", contents), "sw", "events"
    )
    reader = SwReader.from_tables(spark, write_tables(tmp_path))
    events.ingest_events(reader, stream_df, tmp_path).awaitTermination()
    assert rows(events.read_ingested_events(reader, tmp_path), "matchId", "match") == [
        ("m1", match)
    ]


def test_manifest_refresh_picks_up_overwrites_except_for_event_files(spark, tmp_path):
    manifest = Manifest(spark, tmp_path)
    names = [SEASON_KEY, "leagues.json", event_file_key("m1")]
    land(tmp_path, dict.fromkeys(names, "old"))
    assert manifest.refresh() == 3
    land(tmp_path, {names[0]: "newer", names[2]: "newer"}, second=1)
    assert (manifest.refresh(), manifest.refresh()) == (1, 0)
    assert_same_rows(
        rows(manifest.payloads(), "fileKey", "bytes"), list(zip(names, [5, 3, 3]))
    )


@pytest.mark.parametrize(
    "reader_type, stream, table, job",
    [
        (FmReader, maintain_schedule, "schedule", "fm_schedule"),
        (SwReader, maintain_standings, "standings", "league_standings"),
    ],
)
def test_streams_over_overwritten_pages_match_batch_jobs(
    spark, odd_tables, tmp_path, reader_type, stream, table, job
):
    reader = reader_type.open(spark, odd_tables)
    source = f"{reader_type.feed}_season_files"
    pages = reader.landing[source].selectExpr(
        "*", f"'{reader.feed}' AS feed", "'season' AS kind"
    )
    manifest = Manifest(spark, tmp_path / "landed", reader.feed, "season")
    num_entries = 0
    for batch_df in batch_by_fetch_time(pages, [day(2)]):
        write_folder(current_landings(batch_df), tmp_path / "landed")
        num_entries += manifest.refresh()
        stream(
            reader, as_landings(manifest.stream(), source), tmp_path
        ).awaitTermination()
    assert num_entries > current_landings(pages).count()
    stored_df = read_table(spark, tmp_path / table).drop("shelf")
    actual_df = stored_df.select(*CORE_COLUMNS) if table == "schedule" else stored_df

    # Landing IDs break ties between pages with the same timestamp; a folder assigns its own IDs.
    tables = shutil.copytree(odd_tables, tmp_path / "tables")
    landed_df = Landing.from_folder(spark, tmp_path / "landed")[source]
    write_rows(tables / f"{source}.parquet", source, rows(landed_df))
    assert_matches_sql(actual_df, tables, get_job_sql(job))


def test_temp_files_are_staged_outside_shared_folder_and_cleaned_up(spark, tmp_path):
    def open_path_checking_filesystem():
        class PathCheckingFileSystem(fs.LocalFileSystem):
            def open_output_stream(self, path, **options):
                assert os.path.dirname(path) != f"{tmp_path}/sw/events"
                return super().open_output_stream(path, **options)

        return PathCheckingFileSystem(), str(tmp_path)

    columns = (
        "concat('sw/events/', id) AS path",
        "string(id) AS text",
        "id * 1000000 AS micros",
    )
    folder_tasks.write_files(
        spark.range(50).selectExpr(*columns), open_path_checking_filesystem
    )
    written_files = (tmp_path / "sw/events").iterdir()
    actual = {
        (file.name, file.read_text(), file.stat().st_mtime) for file in written_files
    }
    assert actual == {(str(n), str(n), n) for n in range(50)}


def test_refresh_task_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pitchframe.sources.folder._FILES_PER_TASK", 1)
    task_counts = []
    original_with_status = folder_tasks.with_status

    def spy_with_status(listing_df, opener):
        task_counts.append(listing_df.rdd.getNumPartitions())
        return original_with_status(listing_df, opener)

    monkeypatch.setattr(folder_tasks, "with_status", spy_with_status)
    for files_per_core in (5, 15):
        names = [
            f"events/{n}"
            for n in range(files_per_core * spark.sparkContext.defaultParallelism)
        ]
        root = land(tmp_path / str(files_per_core), dict.fromkeys(names, ""))
        assert Manifest(spark, root, "sw", "events").refresh() == len(names)
    assert task_counts[0] == task_counts[1]


def test_task_memory_is_bounded_when_writing_and_reading_files(spark, tmp_path):
    def open_memory_checking_filesystem():
        class MemoryCheckingFileSystem(fs.LocalFileSystem):
            def open_output_stream(self, path, **options):
                assert 0 < tracemalloc.get_traced_memory()[0] < 16 << 20
                return super().open_output_stream(path, **options)

            def open_input_stream(self, path, **options):
                assert 0 < tracemalloc.get_traced_memory()[0] < 16 << 20
                return super().open_input_stream(path, **options)

        # PyArrow lazily imports modules for its first array; keep those out of the memory trace.
        pa.array([])
        tracemalloc.start()
        weakref.finalize(filesystem := MemoryCheckingFileSystem(), tracemalloc.stop)
        return filesystem, str(tmp_path)

    text_expr = "concat(id, repeat('é😀', 50000)) AS text"
    files_df = spark.range(0, 160, 1, 1).selectExpr(
        "string(id) AS path", text_expr, "0L AS micros"
    )
    folder_tasks.write_files(files_df, open_memory_checking_filesystem)
    is_same = folder_tasks.read_file_text(
        col("path"), open_memory_checking_filesystem
    ) == col("text")
    assert rows(files_df.select(is_same.alias("same"))) == [(True,)] * 160
