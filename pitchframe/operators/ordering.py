"""Skew-safe sorting, row numbering and windows for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    count_if,
    desc,
    expr,
    get,
    isnull,
    lag,
    lead,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    split,
    struct,
    when,
)

from pitchframe.functions.matches import season_end_year
from pitchframe.functions.values import ColumnOrName, as_int
from pitchframe.operators.groups import find_large_groups
from pitchframe.operators.incremental import BACKLOG_KEYS
from pitchframe.runtime import materialize

SCHEDULE_ORDER = ("matchDate", "league", "season", "matchId", "match")

_SLICE_COLUMN = "_slice"


def order_table(df: DataFrame, table: str) -> DataFrame:
    """Sort a reader table in its display order: ascending, with nulls last."""
    sort_orders = _table_sort_orders()
    if table not in sort_orders:
        raise ValueError(
            f"Unknown table {table!r}; expected one of {sorted(sort_orders)}."
        )
    return df.orderBy(*map(asc_nulls_last, sort_orders[table]))


def _table_sort_orders() -> dict[str, Sequence[ColumnOrName]]:
    time_parts = [as_int(get(split("matchTimestamp", ":"), index)) for index in (0, 1)]
    return {
        "leagues": ("league", "leagueId"),
        "fm_seasons": ("league", "seasonId", "leagueId"),
        "sw_seasons": ("league", season_end_year("season"), "season", "seasonId"),
        "schedule": SCHEDULE_ORDER,
        "matches": ("league", "season", "matchDate", "matchTime", "matchId"),
        "reviews": (
            "league",
            "season",
            "matchDate",
            "match",
            *time_parts,
            "optaEventId",
        ),
        "backlog": BACKLOG_KEYS,
        "events": ("fileKey", "position"),
    }


def number_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend `position`, a global 1-based row number in ascending order with nulls last.

    An unpartitioned window would sort everything in one task. Instead, rows are numbered within
    each range partition and offset by a running total of partition sizes (one row per partition).
    """
    # The tie-breaker lets rows with equal sort keys span range partitions.
    with_tie_breaker = materialize(df.withColumn("_tie", monotonically_increasing_id()))
    sorted_df = with_tie_breaker.orderBy(*map(asc_nulls_last, order_by), "_tie").drop(
        "_tie"
    )
    partitioned = materialize(
        sorted_df.withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    sizes = partitioned.groupBy(_SLICE_COLUMN).agg(
        expr("count(*) AS size"), expr("min(_serial) AS first")
    )
    running_total = F.sum("size").over(Window.orderBy(_SLICE_COLUMN))
    offsets = sizes.select(
        _SLICE_COLUMN, (running_total + expr("1 - size - first")).alias("_offset")
    )
    with_offsets = partitioned.join(broadcast(offsets), _SLICE_COLUMN)
    return with_offsets.select(expr("_serial + _offset AS position"), *df.columns)


def rank_by_scores(
    df: DataFrame, keys: Sequence[str], scores: Sequence[str]
) -> DataFrame:
    """Add `rank`: 1 plus the number of rows in the group with higher `scores`. Ties share a rank.

    The window runs only over distinct scores, whose cardinality stays low even in large groups.
    """
    df = materialize(df).withColumn("_line", struct(*keys, *scores))
    rank_window = Window.partitionBy(*(f"_line.{key}" for key in keys)).orderBy(
        *(desc(f"_line.{score}") for score in scores)
    )
    rank = F.sum("count").over(rank_window) - expr("count - 1")
    ranks = df.groupBy("_line").count().select("_line", rank.cast("int").alias("rank"))
    return df.join(ranks, "_line").drop("_line")


@dataclass(frozen=True)
class SkewSafeWindow:
    """Ordered per-key window operations that tolerate skewed keys.

    Uses plain windows when every key fits in a task. Otherwise the rows are range-partitioned by
    (key, order), so a hot key spans many tasks, and only the few rows at partition boundaries are
    shuffled together. Keys must not be null, and `order` must be unique within a key.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SkewSafeWindow:
        """Materialize `df` and range-partition it if any key is too large for one task."""
        df = materialize(df)
        if not find_large_groups(df, keys).isEmpty():
            partitioned = df.repartitionByRange(*keys, *order_by)
            df = materialize(
                partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
            )
        return cls(df, keys, order_by)

    def frame(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.rows.drop(_SLICE_COLUMN)

    def where(self, condition: Column | str) -> SkewSafeWindow:
        """Return a copy filtered by `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def with_window(
        self, build_columns: Callable[[WindowSpec], Mapping[str, Column]], reach: int
    ) -> SkewSafeWindow:
        """Add window columns that read at most `reach` preceding or following rows."""
        key_window = self._window(*self.keys)
        if _SLICE_COLUMN not in self.rows.columns:
            return replace(self, rows=self.rows.withColumns(build_columns(key_window)))
        local_window = self._window(_SLICE_COLUMN, *self.keys)

        def is_near_boundary(distance: int) -> Column:
            preceding = lag(_SLICE_COLUMN, distance)
            following = lead(_SLICE_COLUMN, distance)
            return isnull(preceding.over(local_window)) | isnull(
                following.over(local_window)
            )

        # A row within `reach` of a boundary only reads rows within `2 * reach` of some boundary.
        flags = {
            "_edge": is_near_boundary(reach),
            "_margin": is_near_boundary(2 * reach),
        }
        flagged = self.rows.withColumns(flags)
        interior_df = flagged.withColumns(build_columns(local_window)).where(
            "NOT _edge"
        )
        boundary_df = (
            flagged.where("_margin")
            .withColumns(build_columns(key_window))
            .where("_edge")
        )
        return replace(
            self, rows=materialize(interior_df.unionByName(boundary_df).drop(*flags))
        )

    def with_running_counts(self, **conditions: Column) -> SkewSafeWindow:
        """Add a running count of matching rows for each condition, including the current row."""
        is_range_partitioned = _SLICE_COLUMN in self.rows.columns
        partition_cols = (
            [_SLICE_COLUMN, *self.keys] if is_range_partitioned else list(self.keys)
        )
        running_window = self._window(*partition_cols).rowsBetween(
            Window.unboundedPreceding, 0
        )
        counts = {name: count_if(condition) for name, condition in conditions.items()}
        local_counts = self.rows.withColumns(
            {name: n.over(running_window) for name, n in counts.items()}
        )
        if not is_range_partitioned:
            return replace(self, rows=local_counts)

        totals = self.rows.groupBy(*partition_cols).agg(
            *(n.alias(name) for name, n in counts.items())
        )
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_sums = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in counts)
        )
        offset = when(row_number().over(key_window) > 1, prefix_sums).alias("_carried")
        # At most one row per partition: only its first key can continue from an earlier partition.
        offsets = broadcast(
            totals.select(*partition_cols, offset).where("_carried IS NOT NULL")
        )
        adjusted_counts = {
            name: expr(f"{name} + coalesce(_carried.{name}, 0)") for name in counts
        }
        df = (
            local_counts.join(offsets, partition_cols, "left")
            .withColumns(adjusted_counts)
            .drop("_carried")
        )
        return replace(self, rows=df)

    def _window(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(*self.order)
