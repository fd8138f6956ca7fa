"""Tests for table write scoping and crash recovery."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from pitchframe import read_table
from pitchframe.sources import files
from pitchframe.sources.tables import BatchLog, Table, write_table
from tests.builders import frame
from tests.compare import assert_same_rows, rows
from tests.crashes import crash
from tests.stored import unreadable
from tests.work import measured

SCHEMA = "season STRING, id INT, note STRING"


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    target = Table(spark, tmp_path / "table", ["season"])
    target.replace(
        frame(
            spark,
            SCHEMA,
            ("2023", 1, "a"),
            ("2024", 2, "a"),
            ("it's 20/25", None, "a"),
            (None, 4, "a"),
        )
    )
    return target


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_round_trip_preserves_types_and_column_order(spark, tmp_path, file_format):
    write_table(
        frame(spark, SCHEMA, ("007", 1, "a")),
        tmp_path,
        ["season"],
        file_format=file_format,
    )
    assert rows(read_table(spark, tmp_path)) == [("007", 1, "a")]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_partitions_of_any_type_and_name_can_be_cleared(spark, tmp_path, file_format):
    input_df = spark.range(20).selectExpr(
        "id",
        "array('a}b{c*', '', NULL, '../..', 'é 100%')[id % 5] AS name",
        "id % 2 = 0 AS even",
        "timestamp_millis(id) AS time",
    )
    target = Table(spark, tmp_path / "table", ["name", "even", "time"], file_format)
    target.replace(input_df)
    target.upsert(input_df.limit(0), input_df.where("id > 0").select("id"))
    assert rows(target.read()) == rows(input_df.where("id = 0"))
    target.append(input_df.where("id > 0"))
    assert sorted(rows(target.read())) == rows(input_df)


def test_scoped_replace_does_not_read_other_partitions(spark, table):
    scope_df = frame(spark, "season STRING", ("2024",), ("2025",), (None,))
    with unreadable(Path(table.path, "season=2023")):
        table.replace(frame(spark, SCHEMA, ("2024", 5, "b")), scope_df)
    assert dict(rows(table.read(), "season", "id")) == {
        "2023": 1,
        "2024": 5,
        "it's 20/25": None,
    }


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path)


def test_unpartitioned_table_can_be_overwritten_repeatedly(spark, tmp_path):
    for i in range(3):
        assert rows(write_table(frame(spark, "id INT", (i,)), tmp_path)) == [(i,)]
    with pytest.raises(Exception, match="planned failure"):
        write_table(
            spark.range(1).selectExpr("int(raise_error('planned failure')) AS id"),
            tmp_path,
        )
    assert rows(read_table(spark, tmp_path)) == [(2,)]


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "part-of-another-table").write_text("keep me")
    with pytest.raises(FileExistsError, match="part-of-another-table"):
        write_table(frame(spark, "id INT", (1,)), tmp_path)
    assert (tmp_path / "part-of-another-table").exists()


def test_replace_clears_only_partitions_in_scope(spark, table):
    original_files = list_data_files(Path(table.path, "season=2023"))
    scope_df = frame(spark, "season STRING", ("2024",), ("it's 20/25",))
    table.replace(frame(spark, SCHEMA, ("2024", 9, "b")), scope_df)
    assert set(rows(table.read())) == {
        ("2023", 1, "a"),
        ("2024", 9, "b"),
        (None, 4, "a"),
    }
    assert list_data_files(Path(table.path, "season=2023")) == original_files


def test_empty_string_and_null_are_distinct_partitions(spark, table):
    for _ in range(2):
        table.replace(
            frame(spark, SCHEMA, ("", 1, "empty"), (None, 2, "null")), scope="all"
        )
        assert set(rows(table.read())) == {("", 1, "empty"), (None, 2, "null")}
    table.replace(frame(spark, SCHEMA), frame(spark, "season STRING", ("",)))
    assert rows(table.read()) == [(None, 2, "null")]


def test_partition_column_filter_prunes_partitions(table, capsys):
    table.read().where("season = '2024'").explain("formatted")
    assert re.search(r"PartitionFilters: .*2024", capsys.readouterr().out)


def test_empty_replace_truncates_table_only_with_scope_all(spark, table):
    table.replace(frame(spark, SCHEMA))
    assert table.read().count() == 4
    table.replace(frame(spark, SCHEMA), scope="all")
    assert table.read().isEmpty() and table.read().columns == ["season", "id", "note"]


def test_upsert_moves_and_deletes_rows_with_null_safe_keys(spark, table):
    original_files = list_data_files(Path(table.path, "season=2023"))
    table.upsert(
        frame(spark, SCHEMA, ("2024", None, "moved")),
        frame(spark, "id INT", (None,), (4,)),
    )
    assert set(rows(table.read())) == {
        ("2023", 1, "a"),
        ("2024", 2, "a"),
        ("2024", None, "moved"),
    }
    assert list_data_files(Path(table.path, "season=2023")) == original_files


def test_upsert_is_restricted_to_partitions_in_keys(spark, table):
    keys_df = frame(spark, "season STRING, id INT", ("2024", 1))
    with pytest.raises(ValueError, match="2023"):
        table.upsert(frame(spark, SCHEMA, ("2023", 7, "stray")), keys_df)
    table.upsert(frame(spark, SCHEMA, ("2024", 1, "b")), keys_df)
    actual = set(rows(table.read().where("season IN ('2023', '2024')")))
    assert actual == {("2023", 1, "a"), ("2024", 1, "b"), ("2024", 2, "a")}


def test_replace_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="columns"):
        table.replace(frame(spark, "season STRING, id STRING", ("2024", "x")))


def test_next_writer_completes_interrupted_upsert(spark, table):
    with crash(Table, "_empty"):
        table.upsert(
            frame(spark, SCHEMA, ("2024", 1, "moved")), frame(spark, "id INT", (1,))
        )
    assert table.read().where("id = 1").count() == 2
    assert rows(table.read_for_update().where("id = 1")) == [("2024", 1, "moved")]


def test_large_partitions_are_written_once_and_not_sorted(spark, tmp_path):
    df = spark.range(100_000).selectExpr(
        "id % 2 AS half", "id", "sha2(string(id), 256) AS note"
    )
    target = Table(spark, tmp_path / "table", ["half"], cluster=False)
    with measured(spark) as create_metrics:
        target.replace(df)
    updates_df = df.where("id < 2").selectExpr("half", "id", "'new' AS note")
    with measured(spark) as upsert_metrics:
        target.upsert(updates_df, updates_df.select("half", "id"))
    assert upsert_metrics.bytes_written < 1.1 * create_metrics.bytes_written
    assert create_metrics.bytes_buffered == 0
    assert sorted(rows(target.read())) == sorted(
        rows(df.where("id >= 2").union(updates_df))
    )


@pytest.mark.parametrize(
    "file_format, step",
    [
        ("parquet", (Table, "_write_nothing", 2)),
        ("parquet", (files, "move", 4)),
        ("json", (Table, "_empty")),
    ],
)
def test_next_writer_completes_pending_file_moves(
    spark, tmp_path, monkeypatch, file_format, step
):
    monkeypatch.setattr("pitchframe.sources.tables._LARGE_PARTITION_BYTES", 0)
    target = Table(spark, tmp_path / "table", ["season"], file_format, cluster=False)
    unchanged_rows = [("2023", -1, "a"), ("", -2, "a")]
    target.replace(
        frame(spark, SCHEMA, *unchanged_rows, ("emptied", 0, "a"), (None, 1, "a"))
    )
    new_rows = [(["", None, "it's {20/25}*"][i % 3], i, "b") for i in range(12)]
    updates_df = frame(spark, SCHEMA, *new_rows).repartition(4)
    with crash(*step):
        target.upsert(updates_df, updates_df.select("id"))
    assert_same_rows(rows(target.read_for_update()), unchanged_rows + new_rows)
    assert_same_rows(rows(target.rows_with(updates_df.select("id"))), new_rows)
    target.replace(frame(spark, SCHEMA, *unchanged_rows), scope="all")
    assert_same_rows(rows(target.read()), unchanged_rows)


def test_batch_log_hides_uncommitted_and_preserves_committed_batches(spark, tmp_path):
    log = BatchLog(spark, tmp_path)
    assert log.read("id INT").isEmpty()
    log.append(frame(spark, "id INT", (1,)))
    frame(spark, "id INT", (99,)).write.parquet(f"{tmp_path}/batch=1")
    assert rows(log.read("id INT")) == [(1, 0)]
    log.append(frame(spark, "id INT", (2,)))
    assert rows(log.append(frame(spark, "id INT", (3,)), batch=0)) == [(1,)]
    assert sorted(rows(log.read("id INT"))) == [(1, 0), (2, 1)]


def test_batch_log_lists_batches_only_after_crash(spark, tmp_path, monkeypatch):
    log = BatchLog(spark, tmp_path)
    df = frame(spark, "id INT", (1,))
    log.append(df)
    log.rows_with(df, "id INT")
    with crash(files, "write_text"):
        log.append(df, batch=9)
    assert log.next_batch() == 1
    log.append(df, batch=4)

    monkeypatch.setattr(
        files, "child_names", lambda *_: pytest.fail("The log was listed.")
    )
    log.append(df, batch=2)
    log.append(df)
    assert sorted(rows(log.read("id INT", after=2), "batch")) == [(4,), (5,)]
    assert sorted(rows(log.rows_with(df, "id INT"), "batch")) == [
        (0,),
        (2,),
        (4,),
        (5,),
    ]
