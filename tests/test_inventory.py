"""Tests for file discovery from storage inventories and notifications, without directory listing."""

from __future__ import annotations

import pytest
from pyarrow import fs
from pyspark.sql.functions import concat, lit, octet_length, spark_partition_id
from pitchframe.operators.landings import current_landings
from pitchframe.runtime import MAX_GROUP_ROWS
from pitchframe.sources import folder_tasks
from pitchframe.sources.folder import Manifest, scan_payloads, write_folder
from pitchframe.sources.inventory import REPORT_SCHEMA, key_prefix, read_inventory
from pitchframe.sources.key_index import KeyIndex
from pitchframe.streaming import events
from tests.builders import day, frame
from tests.compare import assert_same_rows, rows
from tests.crashes import crash
from tests.work import measured


@pytest.fixture(autouse=True)
def no_listing(monkeypatch):
    monkeypatch.delattr(folder_tasks, "list_files")


def make_reports(spark, root, *entries: tuple):
    """Build inventory rows from (path relative to `root`, size, timestamp, is_deleted) tuples."""
    prefix = key_prefix(spark, root)
    return frame(
        spark, REPORT_SCHEMA, *((prefix + path, *status) for path, *status in entries)
    )


@pytest.mark.parametrize(
    "uri, prefix",
    [
        ("s3://bucket", ""),
        ("s3://bucket/a%20b/", "a b/"),
        ("file:/data/landed", "data/landed/"),
    ],
)
def test_key_prefix_is_relative_to_bucket_root(spark, monkeypatch, uri, prefix):
    monkeypatch.setattr("pitchframe.sources.files.task_uri", lambda _, path: path)
    assert key_prefix(spark, uri) == prefix


def test_flat_folder_is_read_in_parallel_without_file_status_calls(
    spark, large_tables, tmp_path, monkeypatch
):
    source_df = spark.read.parquet(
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
    landed_df = current_landings(source_df).withColumn("bytes", octet_length("body"))
    root = f"{tmp_path}/länd 😀+1"
    write_folder(landed_df, root).write.parquet(f"{tmp_path}/inventory")

    def open_no_stat_filesystem():
        class NoStatFileSystem(fs.LocalFileSystem):
            def get_file_info(self, path):
                raise AssertionError(f"The status of {path} was asked for.")

        return NoStatFileSystem(), root

    monkeypatch.setattr(folder_tasks, "opener_of", lambda *_: open_no_stat_filesystem)
    scanned_df = scan_payloads(
        spark, root, inventory=read_inventory(spark, tmp_path / "inventory")
    )
    actual = scanned_df.withColumn("task", spark_partition_id()).toArrow()
    columns = "feed", "fileKey", "bytes", "body", "fetchedAt"
    assert_same_rows(rows(actual, *columns), rows(landed_df, *columns))
    assert len(set(rows(actual, "task"))) == spark.sparkContext.defaultParallelism


def test_scan_uses_latest_report_and_applies_listing_filters(spark, tmp_path):
    (tmp_path / "sw/events").mkdir(parents=True)
    (tmp_path / "sw/events/bare").write_text("asked")
    versions = [
        *(("rewritten", 2, day(2), None), ("rewritten", 1, day(1), False)),
        *[("twice", 0, day(1), None)] * 2,
        *(("deleted", 1, day(1), False), ("deleted", None, day(2), True)),
        *(("restored", None, day(1), True), ("restored", 3, day(2), False)),
        *(("moved", 1, day(2), None), ("shard=a/shard=b/moved", 4, day(1), None)),
        *(("bare", None, None, None), ("bare", 1, day(1), None)),
    ]
    entries = [(f"sw/events/{name}", *status) for name, *status in versions]
    ignored = [
        "sw/events/",
        "sw/events/.draft",
        "sw/events/sub/a",
        "sw/events2/a",
        "x/sw/events/a",
    ]
    inventory_df = make_reports(
        spark, tmp_path, *entries, *((path, 9, day(1), None) for path in ignored)
    )
    other_root_df = make_reports(
        spark, f"{tmp_path}2", ("sw/events/a", 9, day(1), None)
    )
    inventory_df = inventory_df.union(other_root_df).union(
        frame(spark, REPORT_SCHEMA, (None,) * 4)
    )
    actual = rows(
        scan_payloads(spark, tmp_path, inventory=inventory_df).select(
            "fileKey", "bytes"
        )
    )
    sizes = {"rewritten": 2, "twice": 0, "restored": 3, "moved": 4, "bare": 5}
    assert_same_rows(actual, [(f"events/{name}", size) for name, size in sizes.items()])


def test_manifest_records_landing_exactly_once_across_sources_and_crashes(
    spark, tmp_path
):
    manifest = Manifest(spark, tmp_path)

    def make_batch(day_number: int, *names: str):
        return make_reports(
            spark,
            tmp_path,
            *((f"sw/{name}", 1, day(day_number), None) for name in names),
        )

    first_batch = make_batch(1, "events/a", "leagues.json")
    assert manifest.take_notices(first_batch) == 2
    assert manifest.take_notices(make_batch(2, "events/a", "leagues.json")) == 1
    with crash(KeyIndex, "extend"):
        manifest.take_notices(make_batch(3, "events/b"))
    assert manifest.take_notices(first_batch.union(make_batch(3, "events/b"))) == 0
    assert manifest.refresh(inventory=make_batch(3, "events/b", "events/late")) == 1
    assert manifest.take_notices(make_batch(3, "events/late")) == 0
    names = ["events/a", "events/b", "events/late", "leagues.json", "leagues.json"]
    assert sorted(rows(manifest.entries(), "name")) == list(zip(names))


def test_inventory_refresh_between_notifications_keeps_index_current(
    spark, tmp_path, monkeypatch
):
    manifest = Manifest(spark, tmp_path)
    catalog_path = "sw/leagues.json"
    assert (
        manifest.take_notices(
            make_reports(spark, tmp_path, (catalog_path, 1, day(1), None))
        )
        == 1
    )
    monkeypatch.setattr(
        KeyIndex, "rebuild", lambda *_: pytest.fail("The index was built again.")
    )
    updates_df = make_reports(
        spark,
        tmp_path,
        (catalog_path, 1, day(2), None),
        ("sw/events/a", 1, day(2), None),
    )
    assert (
        manifest.refresh(inventory=updates_df),
        manifest.take_notices(updates_df),
    ) == (2, 0)


def test_large_notification_batch_is_split_across_index_buckets(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "10")
    manifest = Manifest(session, tmp_path)
    batch_df = make_reports(
        session, tmp_path, *((f"sw/events/{n}", 1, day(1), None) for n in range(40))
    )
    assert (manifest.take_notices(batch_df), manifest.take_notices(batch_df)) == (40, 0)
    assert len(list(tmp_path.glob(".manifests/*.names/*/_bucket=*"))) == 8


def test_notification_cost_does_not_grow_with_file_count(spark, tmp_path):
    def make_batch(start: int, end: int):
        key = concat(lit(key_prefix(spark, tmp_path / "sw/events")), "id").alias("key")
        status = lit(1).alias("size"), lit(day(1)).alias("last_modified_date")
        return spark.range(start, end).select(key, *status)

    def measure_rows_read(file_count: int) -> int:
        manifest = Manifest(spark, tmp_path, "sw", "events", tmp_path / str(file_count))
        assert manifest.take_notices(make_batch(0, file_count)) == file_count
        with measured(spark) as metrics:
            assert manifest.take_notices(make_batch(-2, 1)) == 2
        return metrics.rows_read

    assert measure_rows_read(30_000) < 1.2 * measure_rows_read(3_000) < 3_000
