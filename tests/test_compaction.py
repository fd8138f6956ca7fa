"""Tests that table compaction and log summaries preserve rows while bounding the file count."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitchframe import SwReader, cli
from pitchframe.loads.event_store import EventStore
from pitchframe.sources import compaction, files
from pitchframe.sources.compaction import LogSummary, compact, get_partition_file_stats
from pitchframe.sources.key_index import KeyIndex
from pitchframe.sources.tables import BatchLog, Table
from pitchframe.streaming.responses import apply_responses, hourly_failure_rates
from tests.builders import day, event, event_file, frame, write_tables
from tests.compare import assert_same_rows, rows
from tests.crashes import crash
from tests.stored import unreadable

SCHEMA = "place STRING, id INT"
PARTITION_VALUES = ["007", "", None, "a}b{c*", "it's 100%/é"]
COUNTS_SCHEMA = "name STRING, count BIGINT"


def make_fragmented_table(spark, path: Path, file_format: str = "parquet") -> Table:
    """Create a table with two part files for each of `PARTITION_VALUES` and one for `whole`."""
    table = Table(spark, path, ["place"], file_format, cluster=False)
    table.append(
        frame(spark, SCHEMA, ("whole", 0), *((value, 1) for value in PARTITION_VALUES))
    )
    table.append(
        frame(spark, SCHEMA, *((value, 1) for value in PARTITION_VALUES), ("007", 2))
    )
    return table


@pytest.fixture
def frequent_snapshots(monkeypatch) -> None:
    monkeypatch.setattr(compaction, "_BATCHES_PER_SNAPSHOT", 2)


@pytest.fixture
def summary(spark, tmp_path, frequent_snapshots) -> LogSummary:
    def sum_counts(counts_df):
        return counts_df.groupBy("name").agg(F.sum("count").alias("count"))

    return LogSummary(BatchLog(spark, tmp_path / "log"), COUNTS_SCHEMA, sum_counts)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_compact_merges_only_fragmented_partitions_and_is_idempotent(
    spark, tmp_path, file_format
):
    table = make_fragmented_table(spark, tmp_path / "my table", file_format)
    original_rows = rows(table.read())
    with unreadable(tmp_path / "my table/place=whole"):
        assert [compact(table, small_bytes=1), compact(table), compact(table)] == [
            0,
            5,
            0,
        ]
    assert rows(get_partition_file_stats(table), "parts") == [(1,)] * 6
    assert_same_rows(rows(table.read()), original_rows)


def test_compact_preserves_indexes_and_metadata(spark, tmp_path, monkeypatch, capsys):
    table = make_fragmented_table(spark, tmp_path / "table")
    key_df = frame(spark, "id INT", (2,))
    table.rows_with(key_df)
    table.remember("note", 7)
    monkeypatch.setattr(
        KeyIndex, "rebuild", lambda *_: pytest.fail("The index was built again.")
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["compact", table.path])
    assert "5 partitions merged" in capsys.readouterr().out
    assert rows(table.rows_with(key_df)) == [("007", 2)] and table.recall("note") == 7


@pytest.mark.parametrize("step", ["_write", "_empty"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path, step):
    table = make_fragmented_table(spark, tmp_path / "table")
    original_rows = rows(table.read())
    with crash(Table, step):
        compact(table)
    table.append(frame(spark, SCHEMA, ("007", 3)))
    assert_same_rows(rows(table.read()), [*original_rows, ("007", 3)])


def test_hot_partition_is_compacted_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "300k")
    table = Table(session, tmp_path / "table", ["place"], cluster=False)
    table.append(
        session.range(0, 32_000, 1, 32).selectExpr(
            "'hot' AS place", "md5(string(id)) id"
        )
    )
    compact(table)
    [(num_files,)] = rows(get_partition_file_stats(table), "parts")
    assert (
        1 < num_files <= 8
        and table.read().distinct().count() == table.read().count() == 32_000
    )


def test_compact_rejects_unpartitioned_table_that_may_be_a_stream_source(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="no partitions"):
        compact(Table(spark, tmp_path))


def test_load_after_compaction_does_not_read_stored_events(spark, tmp_path):
    event_files = [event_file(f"m{n}", [event(n)] * n, day(n)) for n in range(4)]
    reader = SwReader.open(
        spark, write_tables(tmp_path / "in", event_files=event_files)
    )
    store = EventStore(reader, tmp_path)
    files_df = reader.landing["event_files"]
    for cutoff_day in (1, 2):
        store.add(files_df.where(files_df.fetchedAt <= day(cutoff_day)))
    store.compact()
    assert len(store.table.read().inputFiles()) == len(store.ledger().inputFiles()) == 1
    with unreadable(tmp_path / "events"):
        store.add(files_df)
    assert (
        rows(store.marks(), "files", "events") == [(4, 6)]
        and store.table.read().count() == 6
    )


def test_summary_reads_one_snapshot_and_subsequent_batches(spark, summary):
    assert summary.read().isEmpty()
    for batch_id in range(5):
        summary.log.append(
            frame(spark, COUNTS_SCHEMA, ("a", 1), (None, batch_id)).coalesce(1)
        )
        if batch_id == 3:
            earlier_df = summary.read()
            with crash(files, "write_text"):
                summary.catch_up()
            assert dict(rows(summary.read())) == {"a": 4, None: 6}
        summary.catch_up()
    assert dict(rows(summary.read())) == {"a": 5, None: 10}
    input_dirs = sorted(path.split("/")[-3:-1] for path in summary.read().inputFiles())
    assert input_dirs == [["log", "batch=4"], ["log.summary", "batch=3"]]
    assert dict(rows(earlier_df)) == {"a": 4, None: 6}


def test_late_or_replayed_batch_is_counted_once(spark, summary):
    for batch_id in (0, 1, 3, 4, 1, 2):
        summary.log.append(frame(spark, COUNTS_SCHEMA, ("a", 10**batch_id)), batch_id)
        summary.catch_up()
    assert rows(summary.read()) == [("a", 11_111)]


def test_schema_inference_skips_summarised_batches(spark, tmp_path, frequent_snapshots):
    file_rows = [
        event_file(f"m{n}", [event(n, **{f"field{n}": n})], day(n)) for n in range(3)
    ]

    def read_events(count: int, *args: str):
        tables = write_tables(
            tmp_path / f"in{count}{len(args)}", event_files=file_rows[:count]
        )
        return SwReader.open(spark, tables).read_events(*args)

    for count in (1, 2):
        read_events(count, f"{tmp_path}/census")
    with unreadable(tmp_path / "census/batch=0"):
        assert (
            read_events(3, f"{tmp_path}/census")
            .toArrow()
            .equals(read_events(3).toArrow())
        )


def test_failure_rates_skip_summarised_batches(
    spark, odd_tables, tmp_path, frequent_snapshots
):
    responses = SwReader.open(spark, odd_tables).landing["raw_responses"]
    apply_responses(f"{tmp_path}/at_once", responses, 0)
    for batch_id in range(3):
        apply_responses(
            tmp_path, responses.where(f"pmod(responseId, 3) <= {batch_id}"), batch_id
        )
    with unreadable(tmp_path / "hourly/batch=0"), unreadable(
        tmp_path / "hourly/batch=1"
    ):
        actual = rows(hourly_failure_rates(spark, tmp_path))
    assert_same_rows(actual, rows(hourly_failure_rates(spark, f"{tmp_path}/at_once")))
