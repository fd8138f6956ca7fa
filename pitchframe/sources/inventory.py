"""Discover files from object store reports instead of listing folders.

An object store can only list a flat folder sequentially, in one process. It can also report its
files as a table: a full *inventory*, or one *notification* per file written. These tables can be
processed in parallel, so tasks only need to call the store to read file contents.

Both report types share a schema. `key`, the file's full path within its bucket or file system
without a leading slash, is the only required column. The others may be missing or null.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from os.path import commonprefix
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, substr, when
from pyspark.sql.types import StructType

from pitchframe.functions.values import matches_pattern
from pitchframe.operators.landings import keep_latest
from pitchframe.sources import files

# Column names follow the S3 Inventory Parquet format.
REPORT_SCHEMA = (
    "key STRING, size BIGINT, last_modified_date TIMESTAMP, is_delete_marker BOOLEAN"
)


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read inventory reports from all Parquet files at or under `path`."""
    return spark.read.schema(REPORT_SCHEMA).parquet(str(path), recursiveFileLookup=True)


def stream_notifications(
    spark: SparkSession, folder: str, max_bytes_per_batch: int = 256 << 20
) -> DataFrame:
    """Stream notifications from Parquet files that arrive anywhere under `folder`."""
    reader = spark.readStream.schema(REPORT_SCHEMA).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(str(folder), recursiveFileLookup=True)


def key_prefix(spark: SparkSession, root: str) -> str:
    """Return the object key prefix shared by all files under `root`."""
    path = unquote(urlsplit(files.task_uri(spark, str(root))).path)
    return f"{path.rstrip('/')}/".lstrip("/")


def list_inventory_files(
    reports: DataFrame, root: str, folders: Sequence[str], subfolder_prefix: str
) -> DataFrame:
    """Build the `folder_tasks.list_files` listing for `root` from each file's latest report.

    Reports may be duplicated or out of order. A report without a timestamp is treated as the
    latest. If the size or timestamp is missing, `status` is null and is fetched from the store later.
    """
    prefix = key_prefix(reports.sparkSession, root)
    folders_pattern = "|".join(map(re.escape, folders))
    subfolder_pattern = f"{re.escape(subfolder_prefix)}[^/]*/"
    matching_df = (
        reports.to(StructType.fromDDL(REPORT_SCHEMA))
        .where(col("key").startswith(prefix + commonprefix(folders)))
        .withColumn("path", substr("key", lit(len(prefix) + 1)))
        .where(
            matches_pattern(
                col("path"), f"(?:{folders_pattern})/(?:{subfolder_pattern})*[^./][^/]*"
            )
        )
    )
    versions_df = matching_df.selectExpr(
        *("path", "size AS bytes", "unix_micros(last_modified_date) AS micros"),
        "is_delete_marker IS NOT TRUE AS present",
    )
    latest_df = keep_latest(
        versions_df, ["path"], [isnull("micros"), "micros", "present", "bytes"]
    )
    status = when(isnotnull("bytes") & isnotnull("micros"), struct("bytes", "micros"))
    return latest_df.where("present").select("path", status.alias("status"))
