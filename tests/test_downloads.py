"""Tests for the download queue and for jobs that read responses without persisting anything."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

import pytest

from pitchframe import read_table
from pitchframe.functions.keys import KEY_FORMATS
from pitchframe.plans import downloads, jobs
from pitchframe.plans.definitions import get_job_sql
from pitchframe.sources.landing import FILE_TABLES, TABLE_SCHEMAS
from tests import brute_force
from tests.builders import (
    CROWN,
    event,
    event_file_key,
    listings,
    read_rows,
    sw_page,
    sw_record,
    write_tables,
)
from tests.compare import assert_matches_sql, rows


def test_queue_orders_parents_first_and_separates_unrequestable_files(spark, tmp_path):
    catalogs = listings()["catalog_files"]
    del catalogs[1][3]["continents"][0]["countries"][0]["comps"][0]["url"]
    late_match = sw_record("m1", "A", "B")
    early_match = sw_record("m2", "Y", "Z")
    early_match["matchInfo"]["time"] = "12:00:00Z"
    pages = [sw_page(1, [late_match, early_match, late_match])]
    tables = write_tables(tmp_path, catalog_files=catalogs, sw_season_files=pages)
    options = {"leagues": CROWN, "seasons": 2024, "max_age": None, "force_all": True}
    assert downloads.download_requests(spark, tables, tmp_path, **options).count() == 8

    queue = sorted(
        rows(read_table(spark, tmp_path / "download_queue"), "position", "request")
    )
    assert queue == [
        *((1, "allLeagues"), (2, "/en_GB/soccer/competitions"), (3, "leagues?id=0")),
        *((4, "leagues?id=0&season=2024"), (5, "match?tmcl=s1")),
        *((6, "matchevent/m2"), (7, "matchevent/m1")),
    ]
    skipped = rows(
        read_table(spark, tmp_path / "unrequestable"), "fileKey", "state", "leagueId"
    )
    assert skipped == [(f"leagues/{CROWN}.json", "forced", "c0")]
    with pytest.raises(ValueError, match="Nowhere"):
        downloads.download_requests(spark, tables, leagues=[CROWN, "Nowhere"])


def write_refreshed_tables(tables: str, output_dir) -> str:
    """Copy the tables, adding accepted downloads for files that are missing or over 60 days old."""
    contents = {name: read_rows(tables, name) for name in TABLE_SCHEMAS}
    last_fetched = {}
    for name, (feed, _) in FILE_TABLES.items():
        for row in contents[name]:
            file = feed or row["feed"], row["file_key"], row.get("page_no")
            last_fetched[file] = max(
                last_fetched.get(file, row["fetched_at"]), row["fetched_at"]
            )
    cutoff = datetime(2025, 3, 15, tzinfo=UTC) - timedelta(days=60)
    for row in brute_force.accepted_downloads(tables):
        key, ts = row["file_key"], last_fetched.get(
            (row["feed"], row["file_key"], row["page_no"])
        )
        if ts and (ts.replace(tzinfo=UTC) >= cutoff or ts > row["fetched_at"]):
            continue
        key_kind = next(
            (kind for kind, fmt in KEY_FORMATS.items() if key.startswith(fmt[0])),
            "catalog",
        )
        for name, (feed, kind) in FILE_TABLES.items():
            if key_kind == kind != "events" and feed in (None, row["feed"]):
                landing_row = row | {
                    "landing_id": 2**60 + row["response_id"],
                    "body": row["payload"],
                }
                contents[name].append(
                    {column: landing_row[column] for column in contents[name][0]}
                )
    table_rows = {
        name: [tuple(row.values()) for row in table] for name, table in contents.items()
    }
    return write_tables(output_dir, **table_rows)


@pytest.mark.parametrize("name", ["fm_games", "sw_events", "both_feeds_run"])
def test_job_with_store_disabled_returns_same_rows_and_writes_nothing(
    spark, odd_tables, tmp_path, name
):
    result = jobs()[name](spark, odd_tables, tmp_path / "out", store=False)
    assert_matches_sql(result, odd_tables, get_job_sql(name))
    assert not list(tmp_path.iterdir())
