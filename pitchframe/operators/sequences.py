"""Weighted sequential pattern mining for frequent subsequences of any length."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pitchframe.runtime import advance_state, materialize_lookup, materialize, release


def frequent_subsequences(
    sequences: DataFrame, items_col: str, weight_cols: Sequence[str], min_support: int
) -> DataFrame:
    """Find each frequent `pattern` (items in order, gaps allowed) in the array column `items_col`.

    Each of `weight_cols` is summed over the rows containing the pattern, counting each row once,
    and the first sum must reach `min_support`. MLlib's PrefixSpan only supports unweighted counts.

    Patterns grow by one item per iteration. For each frequent pattern, a sequence is projected to
    the suffix after its earliest match. Identical suffixes are aggregated, which reduces the data
    shuffled for hot patterns.
    """
    totals = [F.sum(name).alias(name) for name in weight_cols]
    suffixes = sequences.selectExpr(
        f"slice({items_col}, 1, 0) AS pattern", f"{items_col} AS rest", *weight_cols
    )
    levels = []
    while True:
        candidates = suffixes.selectExpr(
            "*", "explode(array_distinct(rest)) AS item"
        ).selectExpr(
            "array_append(pattern, item) AS pattern",
            "slice(rest, int(array_position(rest, item)) + 1, size(rest)) AS rest",
            *weight_cols,
        )
        support = candidates.groupBy("pattern").agg(*totals)
        levels.append(materialize(support.where(col(weight_cols[0]) >= min_support)))
        if levels[-1].isEmpty():
            release(suffixes)
            return reduce(DataFrame.union, levels)
        suffixes = advance_state(
            suffixes,
            lambda _: _project_frequent_prefixes(candidates, levels[-1]).agg(*totals),
        )


def _project_frequent_prefixes(
    candidates: DataFrame, frequent: DataFrame
) -> GroupedData:
    pruned = candidates.join(
        materialize_lookup(frequent.select("pattern")), "pattern", "left_semi"
    )
    return pruned.where("size(rest) > 0").groupBy("pattern", "rest")
