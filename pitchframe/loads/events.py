"""Incremental event load: compute the backlog, land its downloads and append to the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from pitchframe.loads.event_store import EventStore
from pitchframe.operators.extract import extract_payloads, get_latest_downloads
from pitchframe.operators.incremental import filter_since_high_water_mark, skip_landed
from pitchframe.operators.landings import filter_requested_landings
from pitchframe.operators.registry import select_leagues
from pitchframe.operators.reshape import union_batches
from pitchframe.readers import SwReader
from pitchframe.runtime import materialize_lookup, run_concurrently, materialize
from pitchframe.sources.landing import open_event_downloads


class EventLoad:
    """Appends missing events to `{out_dir}/events`, the same table that a full rebuild writes.

    Downloads land in `{out_dir}/files`, separate from the input. The backlog and report come from
    the `EventStore` ledger and high-water marks, so a load does not scan stored events. After a
    crash or a rebuild, the next run adds exactly what is missing.
    """

    def __init__(self, reader: SwReader, out_dir: str):
        self.reader = reader
        self._out_dir = out_dir
        self._downloads = open_event_downloads(reader.spark, out_dir)
        self._store = EventStore(reader, out_dir)

    def files(self) -> DataFrame:
        """Return the event files from the input and from all previous runs."""
        return self.reader.landing.with_downloads(self._out_dir)["event_files"]

    def events(self) -> DataFrame:
        """Return the stored events, with `added` flagging those from files downloaded by a load."""
        downloaded = self._downloads.read("fileKey STRING").selectExpr(
            "fileKey", "true AS added"
        )
        stored_events = self._store.table.read()
        flagged_events = stored_events.join(
            materialize_lookup(downloaded), "fileKey", "left"
        )
        return flagged_events.select(
            *stored_events.columns, isnotnull("added").alias("added")
        )

    def load(
        self, responses: DataFrame, matches: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Land the backlog's downloads, append their events, and return the backlog and new files.

        If `matches` is provided, the candidates are its rows for the selected leagues, and no
        season payloads are read.
        """
        self._store.table.check_layout()
        selected_leagues = self.reader.chosen_registry()
        _, candidates = run_concurrently(
            self.reader.spark,
            lambda: self._store.add(self.files()),
            lambda: materialize(
                select_leagues(self.reader.event_candidates(matches), selected_leagues)
            ),
        )
        backlog = materialize(self._still_due(candidates))
        payloads = extract_payloads(
            filter_requested_landings(responses.where("feed = 'sw'"), backlog)
        )
        requested_files = backlog.select("fileKey", "league").dropDuplicates(
            ["fileKey"]
        )
        downloads = get_latest_downloads(payloads, ["fileKey"]).join(
            requested_files, "fileKey"
        )
        new_files = self._downloads.append(
            downloads.select("league", "fileKey", "body", "fetchedAt")
        )
        self._store.add(new_files.drop("league"))
        return backlog, new_files

    def run(self, responses: DataFrame, matches: DataFrame | None = None) -> DataFrame:
        """Run `load` and report changes in each league's files, events, backlog and high-water mark."""
        backlog, new_files = self.load(responses, matches)
        previous_files = self._store.ledger().join(new_files, "fileKey", "left_anti")
        high_water_marks = self._store.marks()
        report = _build_load_report(
            self.reader.chosen_registry(),
            new_files.selectExpr("league", "1L AS filesAdded"),
            previous_files.selectExpr(
                "league", "events AS eventsBefore", "matchDate AS markBefore"
            ),
            high_water_marks.selectExpr(
                "league", "events AS eventsAfter", "latestDate AS markAfter"
            ),
            backlog.selectExpr("league", "1L AS backlogBefore"),
            self._still_due(backlog).selectExpr("league", "1L AS backlogAfter"),
        )
        # Materialize the report so that later writes to the table cannot change it.
        return materialize(report)

    def _still_due(self, matches: DataFrame) -> DataFrame:
        return skip_landed(
            filter_since_high_water_mark(matches, self._store.marks()),
            self._store.ledger(),
        )


def _build_load_report(leagues: DataFrame, *metrics: DataFrame) -> DataFrame:
    count_columns = (
        "filesAdded",
        "eventsBefore",
        "eventsAfter",
        "backlogBefore",
        "backlogAfter",
    )
    totals = (
        union_batches(leagues.select("league"), *metrics)
        .groupBy("league")
        .agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
            *(expr(f"max({name}) AS {name}") for name in ("markBefore", "markAfter")),
        )
    )
    return totals.join(leagues, "league", "left_semi")
