"""Input tables for all jobs, with declared schemas, read from Parquet, a folder or a payload store.

Each row of a `*_files` table is one *landing* (ingested version) of a file. A file can land many
times and a row can be delivered twice; `pitchframe.operators.landings` handles deduplication.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from pitchframe.functions.matches import FM_SITE
from pitchframe.operators.landings import current_landings
from pitchframe.operators.scans import filter_at_scan
from pitchframe.runtime import lasting, materialize
from pitchframe.sources import files
from pitchframe.sources.folder import FEEDS, Manifest, scan_payloads
from pitchframe.sources.registry_file import read_registry
from pitchframe.sources.tables import BatchLog, Table, read_table, write_table

_PER_FEED_SCHEMA = (
    "landing_id BIGINT, feed STRING, file_key STRING, body STRING, fetched_at TIMESTAMP"
)
_PAGED_SCHEMA = "landing_id BIGINT, file_key STRING, page_no BIGINT, body STRING, fetched_at TIMESTAMP"
_UNPAGED_SCHEMA = (
    "landing_id BIGINT, file_key STRING, body STRING, fetched_at TIMESTAMP"
)

# Schema of the `full_event_files` landings stored in the `open_merged_logs` batch log.
MERGED_LOG_SCHEMA = "landingId BIGINT, fileKey STRING, body STRING, fetchedAt TIMESTAMP"

TABLE_SCHEMAS = {
    "league_registry": (
        "league STRING, fm_name STRING, sw_name STRING, fb_name STRING, "
        "country_name STRING, country_code STRING, events_from STRING"
    ),
    "alias_files": "file_id BIGINT, body STRING",
    "catalog_files": _PER_FEED_SCHEMA,
    "league_files": _PER_FEED_SCHEMA,
    "fm_season_files": _PAGED_SCHEMA,
    "sw_season_files": _PAGED_SCHEMA,
    "match_files": _UNPAGED_SCHEMA,
    "event_files": "file_key STRING, body STRING, fetched_at TIMESTAMP",
    "full_event_files": _UNPAGED_SCHEMA,
    "raw_responses": (
        "response_id BIGINT, feed STRING, file_key STRING, page_no BIGINT, "
        "var_name STRING, callback STRING, body STRING, fetched_at TIMESTAMP"
    ),
}

# Maps each table of landed files to its feed (None for both) and payload kind.
FILE_TABLES = {
    "catalog_files": (None, "catalog"),
    "league_files": (None, "league"),
    "fm_season_files": ("fm", "season"),
    "sw_season_files": ("sw", "season"),
    "match_files": ("fm", "match"),
    "event_files": ("sw", "events"),
}

# Manually maintained tables, stored next to the payload store's folder.
_CONFIG_TABLES = ("league_registry", "alias_files")


class Landing:
    """Input tables by name, as lazy DataFrames with camelCase columns: `landing["event_files"]`.

    `site` is the base URL for the fm feed's relative links.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame],
        site: str = FM_SITE,
    ):
        self.spark = spark
        self.site = site
        self._load = loader
        self._loaded: dict[str, DataFrame] = {}

    @lasting()
    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._loaded:
            self._loaded[table] = self._load(table)
        return self._loaded[table]

    def replacing(self, **tables: DataFrame) -> Landing:
        """Return a copy with the named tables overridden by the given DataFrames."""
        unknown = sorted(set(tables) - set(TABLE_SCHEMAS))
        if unknown:
            raise ValueError(
                f"Unknown tables {unknown}; expected some of {sorted(TABLE_SCHEMAS)}."
            )

        def load_table(name: str) -> DataFrame:
            return _camel_case_columns(tables[name]) if name in tables else self[name]

        return Landing(self.spark, load_table, self.site)

    def with_settings(
        self,
        registry_path: str | None = None,
        alias_paths: Sequence[str] = (),
        site: str | None = None,
    ) -> Landing:
        """Return a copy with the registry file, alias files or site overridden, where given."""
        overrides = {}
        if registry_path:
            rows = read_registry(self.spark, registry_path)
            overrides["league_registry"] = _create_table_from_rows(
                self.spark, "league_registry", rows
            )
        if alias_paths:
            overrides["alias_files"] = _read_alias_files(self.spark, alias_paths)
        return Landing(
            self.spark, self.replacing(**overrides).__getitem__, site or self.site
        )

    def with_complete_logs(self, logs: DataFrame | None = None) -> Landing:
        """Return a copy with complete logs added to `event_files`, replacing files by key.

        `logs` defaults to `full_event_files`. Each log's current landing is used, even if it is
        malformed.
        """
        logs = self["full_event_files"] if logs is None else logs
        unmatched_files = _exclude_files(self["event_files"], logs)
        current_logs = filter_at_scan(logs, current_landings).select(
            *unmatched_files.columns
        )
        return self.replacing(event_files=unmatched_files.union(current_logs))

    def with_downloads(self, out_dir: str) -> Landing:
        """Return these inputs plus the event files and complete logs loaded into `out_dir`."""
        landing = self
        if (downloads := open_event_downloads(self.spark, out_dir)).batches():
            existing_files = self["event_files"]
            new_files = _exclude_files(
                downloads.read(existing_files.schema).drop("batch"), existing_files
            )
            landing = self.replacing(event_files=existing_files.unionByName(new_files))
        if (logs := open_merged_logs(self.spark, out_dir)).batches():
            landing = landing.with_complete_logs(logs.read(MERGED_LOG_SCHEMA))
        return landing

    def store_settings(self, store_path: str) -> None:
        """Write the registry and aliases next to the payload table at `store_path`, for `open`."""
        for name in _CONFIG_TABLES:
            write_table(self[name], f"{store_path}.{name}")

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        manifest_dir: str | None = None,
        inventory: DataFrame | None = None,
    ) -> Landing:
        """Open the inputs in a payload table, a landing folder or a folder of tables."""
        if isinstance(source, Landing):
            return source
        path = str(source).rstrip("/")
        if Table(spark, path).exists():
            config_names = [
                name
                for name in _CONFIG_TABLES
                if Table(spark, f"{path}.{name}").exists()
            ]
            # Materialize these tables because ingesting more responses overwrites them.
            settings = {
                name: materialize(read_table(spark, f"{path}.{name}"))
                for name in config_names
            }
            return cls.from_payloads(read_table(spark, path)).replacing(**settings)
        if is_landing_folder(spark, path):
            return cls.from_folder(
                spark, path, manifest_dir=manifest_dir, inventory=inventory
            )
        return cls.from_tables(spark, path)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Landing:
        """Open inputs stored as `{data_dir}/{table}.parquet`, each a file or a folder."""

        def load_table(table: str) -> DataFrame:
            reader = spark.read.schema(TABLE_SCHEMAS[table])
            return _camel_case_columns(reader.parquet(f"{data_dir}/{table}.parquet"))

        return cls(spark, load_table)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        root: str,
        alias_paths: Sequence[str] = (),
        manifest_dir: str | None = None,
        inventory: DataFrame | None = None,
    ) -> Landing:
        """Open inputs stored as one file per payload under `{root}/fm` and `{root}/sw`.

        Uses the default registry. Later `alias_paths` take precedence and missing ones are skipped.
        With `manifest_dir`, each event file's size and timestamp are fetched once and cached there.
        Passing the storage `inventory` avoids directory listings.
        """

        def scan(feed: str | None, kind: str) -> DataFrame:
            if kind != "events" or manifest_dir is None:
                return scan_payloads(spark, root, feed, kind, inventory)
            manifest = Manifest(spark, root, feed, kind, manifest_dir)
            manifest.refresh(inventory=inventory)
            return manifest.payloads()

        return cls(spark, partial(_from_payloads, spark, scan, alias_paths))

    @classmethod
    def from_payloads(
        cls, payloads: DataFrame, alias_paths: Sequence[str] = ()
    ) -> Landing:
        """Like `from_folder`, but read a table of files: a compacted folder or payload store."""

        def select(feed: str | None, kind: str) -> DataFrame:
            filtered_df = payloads.where(f"kind = '{kind}'")
            return filtered_df.where(f"feed = '{feed}'") if feed else filtered_df

        spark = payloads.sparkSession
        return cls(spark, partial(_from_payloads, spark, select, alias_paths))


# A job's input: a path for `Landing.open`, or a `Landing` instance.
Source = str | PathLike | Landing


def is_landing_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a folder contains one file per payload rather than the input tables."""
    has_tables = files.exists(spark, f"{path}/league_registry.parquet")
    return not has_tables and any(
        files.exists(spark, f"{path}/{feed}") for feed in FEEDS
    )


def open_event_downloads(spark: SparkSession, out_dir: str) -> BatchLog:
    """Open the batch log of event files landed by incremental loads into `out_dir`."""
    return BatchLog(spark, f"{out_dir}/files")


def open_merged_logs(spark: SparkSession, out_dir: str) -> BatchLog:
    """Open the batch log of complete event logs merged into the event table in `out_dir`."""
    return BatchLog(spark, f"{out_dir}/logs")


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of downloads with the `raw_responses` schema."""
    return _camel_case_columns(
        spark.read.schema(TABLE_SCHEMAS["raw_responses"]).parquet(str(path))
    )


def stream_table(
    spark: SparkSession, folder: str, table: str, max_bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream an input table from the Parquet files that arrive anywhere under `folder`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    configured_reader = reader.options(
        maxBytesPerTrigger=max_bytes_per_batch, recursiveFileLookup=True
    )
    return _camel_case_columns(configured_reader.parquet(folder))


def as_landings(payloads: DataFrame, table: str) -> DataFrame:
    """Conform a batch or streaming DataFrame of payload files to the columns of `table`."""
    if "pageNo" not in payloads.columns:
        payloads = payloads.withColumn("pageNo", expr("1L"))
    landings = payloads.withColumn(
        "landingId", xxhash64("fileKey", "pageNo", "fetchedAt")
    )
    return landings.select(*map(_to_camel_case, _column_names(table)))


def _exclude_files(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    excluded_keys = excluded_df.select("fileKey").distinct()
    return filter_at_scan(
        df, lambda scan_df: scan_df.join(excluded_keys, "fileKey", "left_anti")
    )


def _from_payloads(
    spark: SparkSession,
    select: Callable[[str | None, str], DataFrame],
    alias_paths: Sequence[str],
    table: str,
) -> DataFrame:
    """Build an input table, where `select(feed, kind)` returns one landing per file."""
    if table == "league_registry":
        return _create_table_from_rows(spark, table, read_registry(spark))
    if table == "alias_files":
        return _read_alias_files(spark, alias_paths)
    if table not in FILE_TABLES:
        return _create_table_from_rows(spark, table, ())
    return as_landings(select(*FILE_TABLES[table]), table)


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _camel_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*map(_to_camel_case, df.columns))


def _column_names(table: str) -> list[str]:
    return [field.split()[0] for field in TABLE_SCHEMAS[table].split(",")]


def _create_table_from_rows(
    spark: SparkSession, table: str, rows: Sequence[tuple]
) -> DataFrame:
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(_column_names(table))
    }
    return _camel_case_columns(
        spark.createDataFrame(pa.table(columns), TABLE_SCHEMAS[table])
    )


def _read_alias_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    aliases_df = _create_table_from_rows(spark, "alias_files", ())
    for file_id, path in enumerate(map(str, paths)):
        if files.exists(spark, path):
            file_df = spark.read.text(path, wholetext=True)
            aliases_df = aliases_df.union(file_df.select(lit(file_id), "value"))
    return aliases_df
