"""Base class for feed readers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cached_property, partial, reduce
from operator import or_
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, desc, explode, expr, lit

from pitchframe.functions.keys import CATALOG_KEYS, KEY_FORMATS, payload_key
from pitchframe.operators.catalog import unnest_seasons
from pitchframe.operators.incremental import (
    REQUEST_IDS,
    build_requests,
    min_struct_nulls_last,
    classify_freshness,
)
from pitchframe.operators.landings import (
    LANDING_ORDER,
    attach_payloads,
    filter_requested_landings,
)
from pitchframe.operators.registry import (
    Selection,
    normalize_selection,
    validate_leagues,
    collect_league_ids,
    league_registry,
    select_seasons,
)
from pitchframe.operators.reshape import union_batches
from pitchframe.runtime import materialize_lookup, run_concurrently, lasting
from pitchframe.sources.landing import FILE_TABLES, Landing, Source
from pitchframe.sources.tables import write_table


class Reader(ABC):
    """Reads one feed's tables for the selected leagues and seasons.

    Each selection is one or more values; None selects all. An empty league selection or an unknown
    league raises ValueError. Payloads of other leagues and seasons are neither shuffled nor parsed.

    The `read_*` methods return tables sorted for presentation. Each has an unsorted counterpart
    that downstream jobs should use. With `store=False`, the methods that store tables return the
    same rows without writing them.
    """

    feed: ClassVar[str]

    # Tables whose documents are partitioned before parsing, so writing needs no shuffle.
    bulk_tables: ClassVar[tuple[str, ...]] = ()

    # Maps each file kind to its request (a SQL expression over the ids) and the field to extract.
    request_forms: ClassVar[dict[str, tuple[str, str | None]]]

    def __init__(
        self,
        landing: Landing,
        leagues: Selection = None,
        seasons: Selection = None,
        *,
        store: bool = True,
    ):
        self.is_storing = store
        self.landing = landing
        self.spark = landing.spark
        self.registry = league_registry(landing["league_registry"], self.feed)
        self.seasons = normalize_selection(seasons)
        self._chosen = validate_leagues(self.registry, leagues)

    @classmethod
    def open(cls, spark: SparkSession, source: Source, **options) -> Self:
        """Create a reader from any source that `Landing.open` accepts."""
        return cls(Landing.open(spark, source), **options)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, **options) -> Self:
        """Create a reader from Parquet landing tables."""
        return cls(Landing.from_tables(spark, data_dir), **options)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, root: str, alias_paths: Sequence[str] = (), **options
    ) -> Self:
        """Create a reader from a landing directory with one file per payload."""
        return cls(Landing.from_folder(spark, root, alias_paths), **options)

    def available_leagues(self) -> list[str]:
        """Return the sorted ids of the leagues registered for this feed."""
        return collect_league_ids(self.registry)

    @property
    def leagues(self) -> list[str]:
        """The selected league ids."""
        return list(self._chosen or self.available_leagues())

    def chosen_registry(self) -> DataFrame:
        """Return the registry rows for the selected leagues."""
        return self._of_chosen_leagues(self.registry)

    @abstractmethod
    def catalog(self) -> DataFrame:
        """Return all entries in the feed's catalog; `league` is null for unregistered entries."""

    @abstractmethod
    def _describe_seasons(self, season_entries: DataFrame) -> DataFrame:
        """Build the season table from league rows with one season each in the `listed` column."""

    @abstractmethod
    def _parsed_tables(self) -> dict[str, DataFrame]:
        """Return the tables that `store` parses from payloads, excluding leagues and seasons."""

    @abstractmethod
    def _derived_tables(
        self, stored_tables: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Return the tables that `store` derives from stored tables to avoid reparsing payloads."""

    def league_table(self) -> DataFrame:
        """Return catalog entries for the selected leagues, omitting leagues not in the catalog."""
        registered = self.catalog().where("league IS NOT NULL")
        return self._of_chosen_leagues(registered).selectExpr(
            "league", "* EXCEPT (league, sourceName)"
        )

    def season_table(self) -> DataFrame:
        """Return the selected seasons listed in each league's latest file."""
        leagues = self.league_table().withColumn(
            "fileKey", payload_key("league", "league")
        )
        season_entries = unnest_seasons(
            attach_payloads(leagues, self._own("league_files"))
        )
        return select_seasons(self._describe_seasons(season_entries), self.seasons)

    def season_pages(self, landings: DataFrame | None = None) -> DataFrame:
        """Join each season to the latest landing of each of its pages.

        `landings` overrides the feed's season files, for example with a streaming micro-batch.
        """
        if landings is None:
            landings = self.landing[f"{self.feed}_season_files"]
        requested = filter_requested_landings(
            self._by_key_prefix(landings, "season"), self.keyed_seasons
        )
        return attach_payloads(self.keyed_seasons, requested)

    @cached_property
    @lasting()
    def keyed_seasons(self) -> DataFrame:
        """The season table with `fileKey`, materialized as a lookup for joins to large tables."""
        key = payload_key("season", "league", "season")
        return materialize_lookup(self.season_table().withColumn("fileKey", key))

    def wanted_files(self) -> DataFrame:
        """Return the kind, fileKey, league, season and ids of each file this reader requires."""
        catalog = self.spark.sql(
            "SELECT 'catalog' AS kind, :key AS fileKey",
            args={"key": CATALOG_KEYS[self.feed]},
        )
        leagues = self.league_table().select(
            expr("'league' AS kind"),
            payload_key("league", "league").alias("fileKey"),
            "*",
        )
        seasons = self.keyed_seasons.selectExpr(
            "'season' AS kind", "fileKey", "league", "season", "leagueId", "seasonId"
        )
        return union_batches(catalog, leagues, seasons)

    def fetch_plan(
        self,
        as_of: datetime,
        max_age: int | timedelta | None = None,
        refresh: bool | Column = False,
    ) -> DataFrame:
        """Classify each required file as missing, forced, stale or fresh at `as_of`.

        `refresh` forces a refetch: pass True for all files, or a predicate on kind, fileKey, league
        and season.
        """
        plan = self._file_states(as_of, max_age, refresh)
        return plan.select("feed", "fileKey", "kind", "fetchedAt", "state")

    def requests(
        self,
        as_of: datetime,
        max_age: int | timedelta | None = None,
        refresh: bool | Column = False,
    ) -> DataFrame:
        """Return the request and the field to extract for each planned file that is not fresh.

        When several rows reference a file, the one with the lowest ids is used. `request` is null
        if a required id or URL is null.
        """
        pending = self._file_states(as_of, max_age, refresh).where("state != 'fresh'")
        request_params = pending.select("feed", "fileKey", "kind", "state", "asker.*")
        return build_requests(request_params, self.request_forms)

    def store(self, out_dir: str) -> dict[str, DataFrame]:
        """Write all feed tables under `out_dir` and return them filtered to the selection."""
        tables = {
            "leagues": self.league_table(),
            "seasons": self.season_table(),
            **self._parsed_tables(),
        }
        writes = (
            partial(self.store_table, name, df, out_dir) for name, df in tables.items()
        )
        stored_tables = dict(zip(tables, run_concurrently(self.spark, *writes)))
        for name, df in self._derived_tables(stored_tables).items():
            stored_tables[name] = self.store_table(name, df, out_dir)
        return stored_tables

    def store_table(self, name: str, df: DataFrame, out_dir: str) -> DataFrame:
        """Write a table partitioned by league and season, overwriting only selected partitions."""
        if not self.is_storing:
            return df
        partition_by = [key for key in ("league", "season") if key in df.columns]
        scope = self._leagues_behind(name).select("league")
        if "season" in partition_by and self.seasons is not None:
            scope = scope.withColumn(
                "season", explode(lit(self.seasons).cast("array<string>"))
            )
        cluster = name not in self.bulk_tables
        stored_df = write_table(
            df, f"{out_dir}/{name}", partition_by, scope, cluster=cluster
        )
        seasons = self.seasons if "season" in partition_by else None
        return select_seasons(self._of_chosen_leagues(stored_df), seasons)

    def _file_states(
        self, as_of: datetime, max_age: int | timedelta | None, refresh: bool | Column
    ) -> DataFrame:
        """Return one row per required file, with its state and an `asker` struct of ids and URL."""
        file_refs = self.wanted_files().where("fileKey IS NOT NULL")
        request_params = min_struct_nulls_last(
            name for name in (*REQUEST_IDS, "url") if name in file_refs.columns
        )
        required_files = file_refs.groupBy("fileKey", "kind").agg(
            bool_or(lit(refresh)).alias("forced"), request_params.alias("asker")
        )
        landed_files = union_batches(
            *(
                self._own(table).selectExpr("fileKey", f"'{kind}' AS kind", "fetchedAt")
                for table, (feed, kind) in FILE_TABLES.items()
                if feed in (None, self.feed) and kind != "events"
            )
        )
        states = classify_freshness(
            required_files, landed_files, as_of, max_age, col("forced")
        )
        return states.withColumn("feed", lit(self.feed))

    def _leagues_behind(self, table: str) -> DataFrame:
        """Return the leagues whose partitions are overwritten when `table` is rebuilt."""
        return self.chosen_registry()

    def _of_chosen_leagues(self, df: DataFrame) -> DataFrame:
        return (
            df if self._chosen is None else df.where(col("league").isin(self._chosen))
        )

    def _by_key_prefix(self, files: DataFrame, kind: str) -> DataFrame:
        """Filter files by selected league key prefix. Unlike a join, this allows pushdown."""
        if self._chosen is None:
            return files
        prefix, _ = KEY_FORMATS[kind]
        key = col("fileKey")
        return files.where(
            reduce(or_, (key.startswith(f"{prefix}{id_}_") for id_ in self._chosen))
        )

    def _own(self, table: str) -> DataFrame:
        """Return a landing table filtered to this feed."""
        df = self.landing[table]
        return (
            df.where(f"feed = '{self.feed}'").drop("feed")
            if "feed" in df.columns
            else df
        )

    def _catalog_payload(self) -> DataFrame:
        """Return the body of the latest catalog landing."""
        landings = self._own("catalog_files").where(
            f"fileKey = '{CATALOG_KEYS[self.feed]}'"
        )
        return landings.orderBy(*map(desc, LANDING_ORDER)).limit(1).select("body")
