"""Tests that key lookups return the correct rows at a cost independent of table size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from pitchframe import Landing
from pitchframe.loads.matches import MatchStore
from pitchframe.runtime import MAX_GROUP_ROWS
from pitchframe.sources.key_index import KeyIndex
from pitchframe.sources.tables import BatchLog, Table
from tests.builders import frame, sw_page, sw_record, write_tables
from tests.compare import assert_same_rows, rows
from tests.crashes import crash
from tests.stored import unreadable
from tests.work import measured

SCHEMA = "id INT, place STRING, version INT"
PARTITION_VALUES = ["plain", "", None, "a}b{c*", "it's 100%/é"]


def session_with_group_limit(spark, max_group_rows: int):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, str(max_group_rows))
    return session


def latest(versions):
    return versions.groupBy("id").agg(
        max_by("place", "version").alias("place"), F.max("version").alias("version")
    )


@pytest.fixture
def rebuilds(monkeypatch) -> list:
    """Spy on `KeyIndex.rebuild`, recording one entry per full index rebuild."""
    calls, original = [], KeyIndex.rebuild
    monkeypatch.setattr(
        KeyIndex, "rebuild", lambda *args: calls.append(1) or original(*args)
    )
    return calls


def test_keyed_writes_update_index_without_rebuild(spark, tmp_path, rebuilds):
    session, rng, expected = session_with_group_limit(spark, 8), random.Random(0), {}
    table = Table(session, tmp_path / "table", ["place"])
    for version, operation in enumerate(
        ["merge", "merge", "append", "upsert", "merge"]
    ):
        ids = (
            [100, 101] if operation == "append" else rng.sample([None, *range(20)], 12)
        )
        batch = [(id_, rng.choice(PARTITION_VALUES), version) for id_ in ids]
        batch_df = frame(session, SCHEMA, *batch)
        extra_args = {
            "merge": (["id"], latest),
            "upsert": (batch_df.select("id"),),
            "append": (),
        }
        getattr(table, operation)(batch_df, *extra_args[operation])
        expected |= {row[0]: row for row in batch}
    assert_same_rows(rows(table.read()), list(expected.values()))
    lookup_ids = [None, 3, 7, 100, 999]
    actual_df = table.rows_with(frame(session, "id BIGINT", *zip(lookup_ids)))
    assert_same_rows(
        rows(actual_df), [expected[id_] for id_ in lookup_ids if id_ in expected]
    )
    assert table.rows_with(session.range(1000)).count() == len(expected.keys() - {None})
    assert len(rebuilds) == 1


@pytest.mark.parametrize(
    "step",
    [
        (KeyIndex, "extend"),
        (Table, "_write"),
        (Table, "_empty"),
        (KeyIndex, "stamp", 2),
    ],
)
def test_lookup_finds_row_after_crash_or_external_write(spark, tmp_path, step):
    table = Table(spark, tmp_path / "table", ["place"])
    key_df = frame(spark, "id INT", (1,))
    table.replace(frame(spark, SCHEMA, (1, "first", 0)))
    assert rows(table.rows_with(key_df), "place") == [("first",)]
    with crash(*step):
        table.merge(frame(spark, SCHEMA, (1, "moved", 1)), ["id"], latest)
    assert rows(table.rows_with(key_df), "place") == [("moved",)]
    Table.open(spark, table.path).replace(
        frame(spark, SCHEMA, (1, "rebuilt", 2)), scope="all"
    )
    assert rows(table.rows_with(key_df), "place") == [("rebuilt",)]


def test_lookup_skips_previous_partitions_of_moved_row(
    spark, tmp_path, monkeypatch, rebuilds
):
    monkeypatch.setattr("pitchframe.sources.key_index._MOST_FILES_PER_BUCKET", 2)
    session = session_with_group_limit(spark, 2)
    table = Table(session, tmp_path / "table", ["place"])
    key_df = frame(session, "id INT", (1,))
    table.replace(
        frame(session, SCHEMA, (1, "a", 0), (2, "a", 0), (3, "b", 0), (4, "c", 0))
    )
    table.rows_with(key_df)
    initial_files = set(tmp_path.glob("table.keys/**/part-*"))
    for version, partition in enumerate("bcab"):
        table.upsert(frame(session, SCHEMA, (1, partition, version)), key_df)
    with unreadable(tmp_path / "table/place=a"), unreadable(tmp_path / "table/place=c"):
        assert rows(table.rows_with(key_df)) == [(1, "b", 3)]
    assert (
        len(rebuilds) == 1
        and [path.exists() for path in initial_files].count(False) == 1
    )


def test_batch_log_index_catches_up_and_is_compacted(
    spark, tmp_path, monkeypatch, rebuilds
):
    monkeypatch.setattr("pitchframe.sources.key_index._MOST_FILES_PER_BUCKET", 2)
    log = BatchLog(spark, tmp_path)
    key_df = frame(spark, "id INT", (1,))
    for batch_id in range(6):
        if batch_id == 3:
            with crash(KeyIndex, "_overwrite"):
                log.rows_with(key_df, "id INT")
        actual = rows(log.rows_with(key_df, "id INT"))
        assert sorted(actual) == [
            (1, prior_batch_id) for prior_batch_id in range(batch_id)
        ]
        log.append(frame(spark, "id INT", (1,), (1,), (10 + batch_id,)))
    assert len(rebuilds) == 2 and len(list(tmp_path.glob("_keys/**/part-*"))) == 1


def test_page_merge_cost_does_not_grow_with_store_size(spark, tmp_path):
    session = session_with_group_limit(spark, 500)

    def make_page(landing_id: int, page_no: int) -> tuple:
        return sw_page(
            landing_id, [sw_record(f"m{page_no}-{n}") for n in range(2)], page=page_no
        )

    def measure_rows_read(page_count: int) -> int:
        pages = [
            make_page(landing_id, abs(landing_id))
            for landing_id in range(-2, page_count)
        ]
        tables = write_tables(tmp_path / str(page_count), sw_season_files=pages)
        landings = Landing.open(session, tables)["sw_season_files"]
        store = MatchStore(session, tables)
        store.merge(landings.where("landingId >= 0"))
        store.merge(landings.where("landingId = -1"))
        page_df = session.createDataFrame(landings.where("landingId = -2").toArrow())
        with measured(session) as metrics:
            store.merge(page_df)
        assert store.read().where("landings = 2").count() == 4
        return metrics.rows_read

    assert measure_rows_read(7500) < 2 * measure_rows_read(750)
