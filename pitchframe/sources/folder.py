"""Read and write landing folders, which store each payload at `{feed}/{file key}`.

Page n of a season has the suffix `.page-{n}`. If a key is not a safe file name, the payload is
stored in its kind's folder as `{surrogate name}.body`, and the key in the sidecar file
`{surrogate name}.key`. Downloaders write the sidecar first; a body without one is listed under its
own name. Dotfiles are ignored, so a file can be staged under a hidden name and then renamed.

Listing a single folder cannot be split across tasks. To allow parallel listing, a kind's files may
be placed in `shard={anything}` subfolders, nested to any depth. Shards are not part of the key, and
duplicate names resolve to the deepest file. `write_folder` assigns shards by hash.
Listing is skipped for any layout if the store provides file reports; see `inventory`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    isnotnull,
    left,
    length,
    lit,
    md5,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    stack,
    struct,
    substr,
    substring_index,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from pitchframe.functions.keys import (
    CATALOG_KEYS,
    KEY_FORMATS,
    league_from_key,
    parse_event_key,
    payload_kind,
)
from pitchframe.functions.values import matches_pattern
from pitchframe.operators.landings import keep_latest
from pitchframe.runtime import (
    materialize_and_release,
    core_count,
    materialize,
    scratch_scope,
    spread,
)
from pitchframe.sources import folder_tasks
from pitchframe.sources.folder_tasks import Opener, read_file_text
from pitchframe.sources.inventory import key_prefix, list_inventory_files
from pitchframe.sources.key_index import KeyIndex
from pitchframe.sources.tables import Table

# Folder for each payload kind, relative to the feed folder.
_FOLDERS_BY_KIND = {
    "catalog": "",
    **{kind: folder for kind, (folder, _) in KEY_FORMATS.items()},
}
FEEDS = tuple(CATALOG_KEYS)
KINDS = tuple(_FOLDERS_BY_KIND)

BODY_SUFFIX = ".body"
KEY_SUFFIX = ".key"
SHARD_PREFIX = "shard="
_PAGE_SUFFIX_PATTERN = r"\.page-(-?[0-9]+)\z"
_SURROGATE_NAME_PATTERN = r"(?s)\A(.+)\.body(?:\.page--?[0-9]+)?\z"
_SAFE_NAME_PATTERN = r"(?s)(?!shard=|.*\.(page--?[0-9]+|body|key)\z)[^./\x00][^/\x00]*"

_FILES_PER_TASK = 1024
_TASKS_PER_CORE = 4
_FILE_KEYS = ["feed", "name"]
_VERSION_KEYS = [*_FILE_KEYS, "fetchedAt"]
_PAYLOAD_COLUMNS = ("feed", "fileKey", "pageNo", "kind", "bytes", "body", "fetchedAt")

_MANIFEST_SCHEMA = (
    "feed STRING, name STRING, path STRING, fileKey STRING, pageNo BIGINT, kind STRING,"
    " bytes BIGINT, fetchedAt TIMESTAMP"
)
_FILES_PER_MANIFEST_PART = 32_768


def file_name(kind: Column, key: Column, page: Column) -> Column:
    """Build the path where a downloader should write a payload, relative to its feed folder."""
    folder = create_map(
        *(lit(item) for pair in _FOLDERS_BY_KIND.items() for item in pair)
    )[kind]
    name = substr(key, length(folder) + 1)
    is_safe_name = (
        key.startswith(folder)
        & matches_pattern(name, _SAFE_NAME_PATTERN)
        & (octet_length(name) <= 220)
    )
    use_key_as_name = when(
        kind == "catalog", key.isin(*CATALOG_KEYS.values())
    ).otherwise(is_safe_name)
    surrogate_name = concat(
        folder, sha2(to_json(struct(key, page)), 256), lit(BODY_SUFFIX)
    )
    return concat_ws(
        ".page-",
        when(use_key_as_name, key).otherwise(surrogate_name),
        page.cast("string"),
    )


def write_folder(payloads: DataFrame, root: str, shard_digits: int = 0) -> DataFrame:
    """Write each row of `payloads` (feed, kind, fileKey, body, fetchedAt, optional pageNo) to a file.

    A null body produces an empty file. Match and event files are hashed into 16^`shard_digits`
    shards, with two hex digits per folder level. Unknown feeds go to folders that scans ignore.
    Returns one notification per file written. Evaluating the result recomputes `payloads`.
    """
    page = col("pageNo") if "pageNo" in payloads.columns else lit(None).cast("long")
    name = file_name(col("kind"), col("fileKey"), page)
    hash_prefix = left(md5(name), lit(shard_digits))
    shard_dirs = regexp_replace(hash_prefix, "..?", f"{SHARD_PREFIX}$0/")
    sharded_path = replace(name, lit("/"), concat(lit("/"), shard_dirs))
    relative_path = when(col("kind").isin("match", "events"), sharded_path).otherwise(
        name
    )
    unknown_feed_dir = concat(lit("other-"), sha2("feed", 256))
    feed_dir = when(col("feed").isin(*FEEDS), col("feed")).otherwise(unknown_feed_dir)
    with_path_df = payloads.withColumn("path", concat_ws("/", feed_dir, relative_path))

    sidecar_then_body = stack(
        lit(2), _key_file_path(), "fileKey", "path", coalesce("body", lit(""))
    )
    contents_df = spread(with_path_df).select(
        sidecar_then_body, unix_micros("fetchedAt")
    )
    contents_df = contents_df.toDF("path", "text", "micros").dropna(subset="path")
    folder_tasks.write_files(
        contents_df, folder_tasks.opener_of(payloads.sparkSession, root)
    )
    return contents_df.select(
        concat(lit(key_prefix(payloads.sparkSession, root)), "path").alias("key"),
        octet_length("text").cast("long").alias("size"),
        timestamp_micros("micros").alias("last_modified_date"),
    )


def scan_payloads(
    spark: SparkSession,
    root: str,
    feed: str | None = None,
    kind: str | None = None,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Return one row per landed file: feed, fileKey, pageNo, kind, bytes, body and fetchedAt.

    Files are read whole, empty files are included, and fetchedAt is the modification time. `feed`
    and `kind` restrict which folders are listed; missing folders yield no rows. Only the listing
    is eager. File status and contents are fetched when the query plan needs them, after filtering.

    If `inventory` is given, it supplies the names, sizes and timestamps, and files missing from it
    are ignored. Reading a file that has since been deleted fails, to prevent silent data loss.
    """
    opener = folder_tasks.opener_of(spark, root)
    listing_df = materialize_and_release(
        lambda: _with_keys(
            _list_landed_files(spark, root, feed, kind, inventory), opener
        )
    )
    metadata_df = folder_tasks.with_status(_repartition_listing(listing_df), opener)
    return _with_bodies(metadata_df, opener)


def scan_event_files(
    spark: SparkSession,
    root: str,
    leagues: Iterable[str] | None = None,
    manifest_dir: str | None = None,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """List landed event files with the keys parsed from their names, without reading the bodies.

    Size and modification time are fetched only for files in `leagues`. With `manifest_dir`, that
    metadata is persisted and later scans fetch it only for new files. An `inventory` replaces both
    the listing and the metadata lookups.
    """
    league = parse_event_key("fileKey")["league"]
    league_filter = lit(True) if leagues is None else league.isin(*leagues)
    if manifest_dir is None:
        payloads_df = scan_payloads(spark, root, "sw", "events", inventory)
    else:
        manifest = Manifest(spark, root, "sw", "events", manifest_dir)
        manifest.refresh(league_filter, inventory)
        payloads_df = manifest.payloads()
    listing_df = payloads_df.where(league_filter).select(
        "fileKey", "fetchedAt", "bytes"
    )
    return listing_df.withColumns(parse_event_key("fileKey"))


def stream_payloads(
    spark: SparkSession,
    root: str,
    feed: str | None = None,
    kind: str | None = None,
    manifest_dir: str | None = None,
) -> DataFrame:
    """Refresh the folder's `Manifest` and return the streaming equivalent of `scan_payloads`."""
    manifest = Manifest(spark, root, feed, kind, manifest_dir)
    manifest.refresh()
    return manifest.stream()


class Manifest:
    """A persisted list of the files in a landing folder, optionally for one feed and kind.

    It is stored under `manifest_dir`, which defaults to a hidden subfolder of the landing folder.
    Event files make up most of the data and never change or move, so known names are not checked
    again. Any other file gets a new entry whenever its modification time changes, and all of its
    entries point to its current body.

    Empty files and arbitrary names are supported. The table holds all state, so a refresh can be
    safely interrupted, but only one may run at a time. Listings, inventories and notifications can
    be combined: for example, a daily inventory backfills any lost notifications.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: str | None = None,
        kind: str | None = None,
        manifest_dir: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.feed = feed
        self.kind = kind
        folder = manifest_dir or f"{root}/.manifests"
        self.table = Table(spark, f"{folder}/{feed or 'all'}_{kind or 'all'}")
        self._index = KeyIndex(spark, f"{self.table.path}.names", _FILE_KEYS)
        self._opener = folder_tasks.opener_of(spark, root)

    def entries(self) -> DataFrame:
        """Read the manifest table, creating an empty one if it does not exist."""
        if not self.table.exists():
            self.table.replace(self.spark.read.schema(_MANIFEST_SCHEMA).parquet())
        return self.table.read()

    def refresh(
        self, key_filter: Column | bool = True, inventory: DataFrame | None = None
    ) -> int:
        """Register new or modified files that match `key_filter` and return their count.

        Files are discovered from `inventory` if given, otherwise by listing the folder.
        """
        existing_df = self.entries()
        with scratch_scope(self.spark):
            listing_df = _list_landed_files(
                self.spark, self.root, self.feed, self.kind, inventory
            )
            return self._append(self._new_entries(listing_df, existing_df, key_filter))

    def take_notices(self, notifications: DataFrame) -> int:
        """Register the new or modified files in `notifications` and return their count.

        Names are looked up in the manifest's index without listing the folder, so cost scales with
        the number of notifications rather than the folder size. The operation is idempotent.
        `refresh` also maintains the index, which is rebuilt after a crash or when its buckets fill.
        """
        if not self._is_indexed():
            self._index.rebuild(self.entries().select(_VERSION_KEYS), "current")
            self.table.remember("indexed", True)
        with scratch_scope(self.spark):
            listing_df = materialize(
                _list_landed_files(
                    self.spark, self.root, self.feed, self.kind, notifications
                )
            )
            return self._append(
                self._new_entries(listing_df, materialize(self._index.find(listing_df)))
            )

    def payloads(self) -> DataFrame:
        """Return one row per registered file, with the schema of `scan_payloads`."""
        entries_df = self.table.read()
        if self.kind != "events":
            entries_df = keep_latest(entries_df, _FILE_KEYS, ["fetchedAt"])
        return _with_bodies(_repartition_listing(entries_df), self._opener)

    def stream(self) -> DataFrame:
        """Stream each entry once, after it is registered, with the schema of `scan_payloads`.

        Spark tracks only the manifest's few part files and never lists the landing folder. A
        micro-batch fails if one of its files has been deleted, to prevent silent data loss.

        Each micro-batch takes all pending entries. Overwritten files affect partitions throughout a
        table, so merging a backlog in chunks would rewrite the same partitions for every chunk.

        Before any file is opened, entries are range-partitioned by league, with large leagues split
        across tasks. A job that partitions its output by league therefore writes a few files
        instead of one per task and league.
        """
        stream_df = self.spark.readStream.schema(_MANIFEST_SCHEMA).parquet(
            self.table.path
        )
        num_partitions = _TASKS_PER_CORE * core_count(stream_df)
        partitioned_df = stream_df.repartitionByRange(
            num_partitions, league_from_key("fileKey"), xxhash64("path")
        )
        return _with_bodies(partitioned_df, self._opener)

    def _new_entries(
        self,
        listing_df: DataFrame,
        existing_df: DataFrame,
        key_filter: Column | bool = True,
    ) -> DataFrame:
        """Build entries for the file versions in `listing_df` that are not in `existing_df`."""
        empty_df = self.entries().limit(0)
        is_event_file = col("name").startswith(_FOLDERS_BY_KIND["events"])
        candidates_df = listing_df.join(
            existing_df.where(is_event_file), _FILE_KEYS, "left_anti"
        )
        filtered_df = materialize(
            _with_keys(candidates_df, self._opener).where(lit(key_filter))
        )
        if filtered_df.isEmpty():
            return empty_df
        partitioned_df = _repartition_listing(
            filtered_df, most_tasks=_TASKS_PER_CORE * core_count(filtered_df)
        )
        metadata_df = materialize(
            folder_tasks.with_status(partitioned_df, self._opener)
        )
        present_df = metadata_df.where("fetchedAt IS NOT NULL").select(empty_df.columns)
        return present_df.join(
            existing_df.where(~is_event_file), _VERSION_KEYS, "left_anti"
        )

    def _append(self, new_df: DataFrame) -> int:
        if count := new_df.count():
            was_indexed = self._is_indexed()
            self.table.append(
                new_df.repartition(math.ceil(count / _FILES_PER_MANIFEST_PART))
            )
            if was_indexed and self._index.can_take(count):
                self._index.extend(new_df.select(_VERSION_KEYS))
                self._index.stamp("current")
                self.table.remember("indexed", True)
        return count

    def _is_indexed(self) -> bool:
        return bool(self._index.version() and self.table.recall("indexed"))


def _list_landed_files(
    spark: SparkSession,
    root: str,
    feed: str | None,
    kind: str | None,
    reports: DataFrame | None,
) -> DataFrame:
    """List each file's feed, feed-relative `name` without shards, path and status, if known."""
    if feed not in (None, *FEEDS) or kind not in (None, *KINDS):
        raise ValueError(
            f"Expected a feed in {FEEDS} and a kind in {KINDS}: {feed!r}, {kind!r}."
        )
    folders = [
        f"{feed_name}/{folder}".rstrip("/")
        for feed_name in ([feed] if feed else FEEDS)
        for folder in ([_FOLDERS_BY_KIND[kind]] if kind else _FOLDERS_BY_KIND.values())
    ]
    if reports is None:
        opener = folder_tasks.opener_of(spark, root)
        listing_df = folder_tasks.list_files(spark, opener, folders, SHARD_PREFIX)
    else:
        listing_df = list_inventory_files(reports, root, folders, SHARD_PREFIX)
    parsed_df = listing_df.withColumns(
        {
            "feed": substring_index("path", "/", 1),
            "name": regexp_replace("path", rf"\A[^/]*/|(?<=/){SHARD_PREFIX}[^/]*/", ""),
        }
    )
    return keep_latest(parsed_df, _FILE_KEYS, [regexp_count("path", lit("/")), "path"])


def _key_file_path() -> Column:
    """Return the sidecar key file path for `path`, or null unless it has a surrogate name."""
    stem = regexp_extract("path", _SURROGATE_NAME_PATTERN, 1)
    return when(stem != "", concat(stem, lit(KEY_SUFFIX)))


def _with_keys(listing_df: DataFrame, opener: Opener) -> DataFrame:
    """Filter a listing to payload files and add the fileKey, pageNo and kind columns."""
    name = col("name")
    is_valid_location = (
        name.contains("/")
        | name.isin(*CATALOG_KEYS.values())
        | isnotnull(_key_file_path())
    )
    sidecar_key = read_file_text(_key_file_path(), opener, missing_ok=True)
    page = regexp_extract(name, _PAGE_SUFFIX_PATTERN, 1).try_cast("long")
    return (
        listing_df.where(is_valid_location & ~name.endswith(KEY_SUFFIX))
        .withColumn(
            "fileKey",
            coalesce(sidecar_key, regexp_replace(name, _PAGE_SUFFIX_PATTERN, "")),
        )
        .withColumn("kind", payload_kind(col("fileKey")))
        .withColumn("pageNo", coalesce(page, when(col("kind") == "season", 1)))
    )


def _repartition_listing(
    listing_df: DataFrame, most_tasks: float = math.inf
) -> DataFrame:
    """Repartition a materialized listing by file count, with at least one partition per core."""
    num_partitions = min(listing_df.count() // _FILES_PER_TASK, most_tasks)
    return listing_df.repartition(max(core_count(listing_df), num_partitions), "path")


def _with_bodies(metadata_df: DataFrame, opener: Opener) -> DataFrame:
    return metadata_df.withColumn("body", read_file_text(col("path"), opener)).select(
        *_PAYLOAD_COLUMNS
    )
