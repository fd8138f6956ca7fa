"""Helpers for running NumPy code on small groups, batching many groups into each call.

Functions that run on executors are closures throughout this package. Spark serializes closures by
value, so executors need NumPy, pandas and Arrow but not the package itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from pitchframe.runtime import materialize_lookup, core_count, max_group_rows

_ROWS_PER_BUNDLE = 100_000


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds the per-task limit."""
    group_sizes = df.groupBy(*keys).count()
    return group_sizes.where(f"count > {max_group_rows(df.sparkSession)}").select(*keys)


def split_by_size(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into the rows of groups that fit in one task and the rows of larger groups.

    The second result is None if all groups fit. `df` is read several times, so it should be
    materialized.
    """
    large_keys = find_large_groups(df, [key])
    if large_keys.isEmpty():
        return df, None
    large_keys = materialize_lookup(large_keys)
    return df.join(large_keys, key, "left_anti"), df.join(large_keys, key, "left_semi")


def apply_to_bundles(
    df: DataFrame, key: str, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Hash-partition `df` by `key` into bundles of whole groups and apply `func` to each bundle.

    `func` must handle the groups in a bundle independently. Bundling amortizes the per-call
    overhead that would dominate for tiny groups. The number of bundles scales with the row count.
    `df` is counted first, so it should be materialized.
    """
    num_bundles = max(core_count(df), df.count() // _ROWS_PER_BUNDLE)
    bundled = df.withColumn("_bundle", pmod(xxhash64(key), num_bundles).cast("int"))
    partitioned = bundled.repartitionById(num_bundles, "_bundle")
    return partitioned.groupBy("_bundle").applyInPandas(func, schema)
