"""Null-safe and skew-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from pitchframe.operators.groups import find_large_groups
from pitchframe.runtime import materialize_lookup, max_group_rows


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of `df`, for when both sides grow with the data.

    Spark estimates size from the compressed files, so it could otherwise broadcast far more data
    than intended.
    """
    return df.hint("merge")


def skew_safe_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join `df` to a `lookup` with one row per key, without shuffling hot keys.

    Spark does not split skewed partitions when the other side is an aggregate or window on the
    same key. The few hot keys therefore use a broadcast join, and only the remaining rows are
    shuffled. `df` is read several times, so it should be materialized.
    """
    keys = list(keys)
    hot_keys = find_large_groups(df, keys)
    if hot_keys.isEmpty():
        return df.join(lookup, keys, how)
    hot_keys = materialize_lookup(hot_keys)
    hot_joined = null_safe_semi_join(df, hot_keys).join(
        materialize_lookup(null_safe_semi_join(lookup, hot_keys)), keys, how
    )
    return null_safe_anti_join(df, hot_keys).join(lookup, keys, how).union(hot_joined)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group `aggregates` to each row without a window. Rows with a null key get nulls."""
    return skew_safe_lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys, "left")


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many join, salting high-fan-out keys to spread them across tasks.

    Spark detects skew by input size, so it misses keys that are small on both sides but produce a
    huge output. For these keys, left rows are hashed into salt buckets and right rows are
    replicated to every bucket.
    """
    keys = list(keys)
    tagged_keys = left.selectExpr(*keys, "true AS isLeft").union(
        right.selectExpr(*keys, "false")
    )
    pairs_sql = "count_if(isLeft) * count_if(NOT isLeft)"
    buckets_sql = f"least(ceil({pairs_sql} / {max_group_rows(left.sparkSession)}), count_if(isLeft))"
    hot_keys = (
        tagged_keys.groupBy(*keys)
        .agg(expr(f"{buckets_sql} AS _parts"))
        .where("_parts > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, keys)
    hot_keys, salted_keys = materialize_lookup(hot_keys), [*keys, "_salt"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(hot_keys, keys, "left")
            .fillna({"_parts": 1})
            .withColumn("_salt", salt)
        )
        return salted.drop("_parts").repartition(num_partitions, *salted_keys)

    hash_salt = pmod(xxhash64(*left.columns), "_parts")
    all_salts = expr("explode(sequence(0L, _parts - 1))")
    return (
        add_salt(left, hash_salt)
        .join(add_salt(right, all_salts), salted_keys)
        .drop("_salt")
    )


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match `keys_df` on all of its columns, using null-safe equality."""
    return _null_safe_join(df, keys_df, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys_df`, the complement of `null_safe_semi_join`."""
    return _null_safe_join(df, keys_df, "left_anti")


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    condition = " AND ".join(f"`{name}` <=> `_key_{name}`" for name in keys_df.columns)
    distinct_keys = keys_df.distinct().toDF(
        *(f"_key_{name}" for name in keys_df.columns)
    )
    return df.join(distinct_keys, expr(condition), how)
