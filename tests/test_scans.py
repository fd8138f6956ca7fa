"""Test that scan-time filtering matches the shuffle-based result without shuffling bodies."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException

from pitchframe import FmReader, Landing, SwReader
from pitchframe.operators.extract import extract_payloads
from pitchframe.operators.landings import current_landings
from pitchframe.operators.scans import filter_at_scan
from pitchframe.runtime import MAX_LOOKUP_BYTES, MIN_BYTES_PER_CORE, scratch_scope
from pitchframe.sources.folder_tasks import is_reachable
from tests.builders import frame, write_tables
from tests.compare import assert_same_rows, rows
from tests.work import measured


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session that treats any input as large."""
    session = spark.newSession()
    session.conf.set(MIN_BYTES_PER_CORE, "0")
    return session


def make_skewed_landings(spark, num_rows: int):
    """Build landings with a third on one hot page, two per other page, and some duplicate rows."""
    ids_df = spark.range(0, num_rows, 1, 2).selectExpr(
        "id - int(id % 25 = 1) AS landingId"
    )
    return ids_df.selectExpr(
        "landingId",
        "'seasons/a' AS fileKey",
        "if(landingId % 3 = 0, 0, landingId div 3) AS pageNo",
        "timestamp_seconds(landingId * 7919 % 5) AS fetchedAt",
        "string(landingId) AS body",
    )


@pytest.mark.parametrize("file_format, count", [("parquet", 70_000), ("json", 300)])
def test_scan_filter_matches_shuffle_across_files_and_bitmaps(
    at_scale, tmp_path, file_format, count
):
    input_df = make_skewed_landings(at_scale, count)
    input_df.write.save(f"{tmp_path}/landings", file_format)
    stored_df = at_scale.read.load(f"{tmp_path}/landings", file_format, input_df.schema)
    result_df = filter_at_scan(stored_df.where("pageNo != 5"), current_landings)
    assert sorted(rows(result_df)) == sorted(
        rows(current_landings(input_df.where("pageNo != 5")))
    )


@pytest.mark.parametrize("reachable", [True, False])
def test_bitmaps_too_large_to_broadcast_are_fetched_or_joined(
    spark, tmp_path, monkeypatch, reachable
):
    monkeypatch.setattr("pitchframe.operators.scans._BITMAPS_PER_FETCH", 2)
    monkeypatch.setattr("pitchframe.operators.scans.is_reachable", lambda *_: reachable)
    session = spark.newSession()
    session.conf.set(MIN_BYTES_PER_CORE, "0")
    session.conf.set(MAX_LOOKUP_BYTES, "1000")
    make_skewed_landings(session, 140_000).write.parquet(f"{tmp_path}/land ings é")
    stored_df = session.read.parquet(f"{tmp_path}/land ings é")

    def select_rows(df):
        return current_landings(df).where("landingId > 40000")

    with scratch_scope(session):
        result_df = filter_at_scan(stored_df, select_rows)
        with measured(session) as metrics:
            actual = sorted(rows(result_df))
    assert (
        actual == sorted(rows(select_rows(stored_df)))
        and (metrics.bytes_shuffled == 0) == reachable
    )
    if reachable:
        with pytest.raises(PythonException, match="FileNotFoundError"):
            result_df.count()


def test_is_reachable_is_false_for_filesystems_pyarrow_cannot_access(
    spark, tmp_path, monkeypatch
):
    assert is_reachable(spark, tmp_path)
    monkeypatch.setattr("pitchframe.sources.files.task_uri", lambda _, path: path)
    assert not is_reachable(spark, "viewfs://cluster/scratch")


def test_scan_filter_deduplicates_rows_exploded_from_same_source_row(
    at_scale, tmp_path
):
    make_skewed_landings(at_scale, 60).write.parquet(f"{tmp_path}/landings")
    stored_df = at_scale.read.parquet(f"{tmp_path}/landings")
    duplicated_df = stored_df.selectExpr("*", "explode(array(1, 2)) AS copy").drop(
        "copy"
    )
    result_df = filter_at_scan(duplicated_df, current_landings)
    assert_same_rows(rows(result_df), rows(current_landings(stored_df)))


@pytest.mark.parametrize("reader_type", [FmReader, SwReader])
def test_season_pages_are_not_shuffled(spark, at_scale, small_tables, reader_type):
    pages_df = reader_type.open(at_scale, small_tables).season_pages()
    with measured(at_scale) as metrics:
        actual = rows(pages_df)
    assert metrics.rows_read > 0 and metrics.bytes_shuffled == 0
    assert_same_rows(actual, rows(reader_type.open(spark, small_tables).season_pages()))


def test_response_deduplication_shuffles_only_ids(spark, at_scale, large_tables):
    def run_extraction(session) -> tuple[list, int]:
        with measured(session) as metrics:
            payloads = rows(
                extract_payloads(Landing.open(session, large_tables)["raw_responses"])
            )
        return sorted(payloads), metrics.bytes_shuffled

    (actual, actual_bytes), (baseline, baseline_bytes) = run_extraction(
        at_scale
    ), run_extraction(spark)
    assert actual == baseline and actual_bytes < 0.04 * baseline_bytes
