"""Hamming-distance matching of 64-bit fingerprints using a self-join on their binary trie.

The join traverses pairs of trie nodes top-down, counts the bits where their paths differ, and
prunes a pair as soon as it exceeds its error budget.

If the full budget k were available at the root, almost no pairs would be pruned in the top levels.
Instead, the budget grows by one error per 1 / (k + 1) of the bits, and the trie is traversed under
k + 1 bit rotations. By the cycle lemma, any two fingerprints within k bits stay within that budget
under at least one rotation, so no match is missed.

Spark expands the top of the trie until every node pair is small. Tasks traverse the rest locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, explode, lit, pmod, xxhash64

from pitchframe.llm.links import UnionFind
from pitchframe.llm.tasks import ship_library
from pitchframe.runtime import core_count, materialize

_FINGERPRINT_BITS = 64
_LEVELS_PER_PASS = 4
_BUNDLE_ROWS = 100_000
_PAIRS_PER_BATCH = 1 << 16

# A node pair is keyed by rotation, depth, the smaller of its two paths, and the XOR of the paths.
_NODE_PAIR_KEYS = ["turn", "depth", "path", "difference"]


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, max_pair_rows: int = 4096
) -> DataFrame:
    """Return edges spanning the connected components of fingerprints within `max_distance` bits.

    The `node` column holds distinct fingerprints. Each task returns a spanning forest of its
    matches, so the edge count of a dense cluster is linear in its size. A node pair with more than
    `max_pair_rows` fingerprints is split into its child pairs, so a dense cluster is never assigned
    to a single task. `nodes` should be materialized.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS or max_pair_rows < 2:
        raise ValueError(
            f"Needs 0 <= max_distance < {_FINGERPRINT_BITS} and max_pair_rows >= 2."
        )
    ship_library(nodes.sparkSession)
    members, row_count = _split_into_small_pairs(nodes, max_distance, max_pair_rows)
    num_bundles = max(math.ceil(row_count / _BUNDLE_ROWS), 64 * core_count(nodes))
    bundled = members.withColumn(
        "bundle", pmod(xxhash64(*_NODE_PAIR_KEYS), lit(num_bundles))
    )

    def build_spanning_forest(bundle: pa.Table) -> pa.Table:
        keys = bundle["key"].to_numpy().view(np.uint64)
        bundle = bundle.take(
            np.lexsort([keys, *(bundle[name].to_numpy() for name in _NODE_PAIR_KEYS)])
        )
        fingerprints, codes = np.unique(bundle["node"].to_numpy(), return_inverse=True)
        forest = UnionFind(len(fingerprints))
        for left, right in _find_close_rows(bundle, max_distance):
            forest.link(codes[left], codes[right])
        non_root = forest.roots != np.arange(len(fingerprints))
        return pa.table(
            {
                "node": fingerprints[non_root],
                "parent": fingerprints[forest.roots[non_root]],
            }
        )

    # These partitions are small but compute-heavy, so Spark must not coalesce them by size.
    grouped = bundled.repartition(num_bundles // 64, "bundle").groupBy("bundle")
    return grouped.applyInArrow(build_spanning_forest, "node long, parent long")


def _error_budget(depth: int, max_distance: int) -> int:
    """Return the maximum number of mismatches allowed in the first `depth` bits of two paths."""
    return math.ceil(depth * (max_distance + 1) / _FINGERPRINT_BITS) - 1


def _split_into_small_pairs(
    nodes: DataFrame, max_distance: int, max_rows: int
) -> tuple[DataFrame, int]:
    """Split node pairs to at most `max_rows` each; return their rows and a row count upper bound."""
    rotations = [
        _FINGERPRINT_BITS * block // (max_distance + 1)
        for block in range(max_distance + 1)
    ]
    depth = _FINGERPRINT_BITS // (max_distance + 1)
    pending = nodes.select("node", explode(lit(rotations)).alias("turn")).selectExpr(
        "*",
        f"shiftleft(node, turn) | shiftrightunsigned(node, {_FINGERPRINT_BITS} - turn) AS key",
        "0L AS difference",
    )
    completed, row_count = [], 0
    while True:
        prefix_expr = f"shiftrightunsigned(key, {_FINGERPRINT_BITS - depth})"
        pairs = pending.selectExpr(
            "*",
            f"{depth} AS depth",
            f"least({prefix_expr}, {prefix_expr} ^ difference) AS path",
        )
        row_count += pending.count()
        oversized = materialize(
            pairs.groupBy(*_NODE_PAIR_KEYS).count().where(col("count") > max_rows)
        )
        if oversized.isEmpty():
            return (
                reduce(lambda acc, df: acc.unionByName(df), completed, pairs),
                row_count,
            )
        completed.append(pairs.join(oversized, _NODE_PAIR_KEYS, "left_anti"))
        levels = min(_LEVELS_PER_PASS, _FINGERPRINT_BITS - depth)
        depth += levels
        children = pairs.join(oversized, _NODE_PAIR_KEYS, "left_semi").selectExpr(
            "node",
            "turn",
            "key",
            f"explode(transform(sequence(0, {(1 << levels) - 1}),"
            f" flips -> shiftleft(difference, {levels}) | flips)) AS difference",
        )
        within_budget = bit_count("difference") <= _error_budget(depth, max_distance)
        pending = materialize(children.where(within_budget))


def _find_close_rows(
    bundle: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse a bundle's node pairs to the leaves and yield row index pairs within `max_distance`.

    Rows are sorted by key within each node pair, so a node is a range of rows. Pairs are stored as
    matrix columns holding the two ranges and the running error count. A node may pair with itself.
    """
    keys = bundle["key"].to_numpy().view(np.uint64)

    @cache
    def get_bit_prefix_sums(depth: int) -> np.ndarray:
        bits = keys >> np.uint64(_FINGERPRINT_BITS - 1 - depth) & np.uint64(1)
        return np.append(0, np.cumsum(bits.astype(np.int32))).astype(np.int32)

    stack = _get_initial_pairs(bundle, keys)
    while stack:
        depth, pairs = stack.pop()
        start, end, other_start, other_end, _ = pairs
        combinations = (end - start).astype(np.int64) * (other_end - other_start)
        is_leaf_pair = (combinations == 1) & (start != other_start)
        left = start[is_leaf_pair]
        right = other_start[is_leaf_pair]
        is_match = np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        yield left[is_match], right[is_match]
        if (is_internal := combinations > 1).any():
            budget = _error_budget(depth + 1, max_distance)
            children = _expand_child_pairs(
                pairs[:, is_internal], get_bit_prefix_sums(depth), budget
            )
            for offset in range(0, children.shape[1], _PAIRS_PER_BATCH):
                stack.append(
                    (depth + 1, children[:, offset : offset + _PAIRS_PER_BATCH])
                )


def _get_initial_pairs(
    bundle: pa.Table, keys: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Return the node pairs produced by the Spark phase, grouped by depth."""
    pair_keys = np.column_stack([bundle[name].to_numpy() for name in _NODE_PAIR_KEYS])
    depths = bundle["depth"].to_numpy()
    differences = bundle["difference"].to_numpy()
    start = np.flatnonzero(
        np.append(True, (pair_keys[1:] != pair_keys[:-1]).any(axis=1))
    )
    end = np.append(start[1:], len(keys))
    prefixes = keys >> (_FINGERPRINT_BITS - depths).astype(np.uint64)
    in_first_node = prefixes == np.repeat(prefixes[start], end - start)
    middle = start + np.add.reduceat(in_first_node.astype(np.int64), start)
    errors = np.bitwise_count(differences[start].view(np.uint64))
    pairs = np.array(
        [start, middle, np.where(errors, middle, start), end, errors], np.int32
    )
    return [
        (int(depth), pairs[:, depths[start] == depth]) for depth in np.unique(depths)
    ]


def _expand_child_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, budget: int
) -> np.ndarray:
    """Return the non-empty pairs at the next level that are within the error budget."""
    start, end, other_start, other_end, errors = pairs
    middle = end - (bit_prefix_sums[end] - bit_prefix_sums[start])
    other_middle = other_end - (
        bit_prefix_sums[other_end] - bit_prefix_sums[other_start]
    )
    may_differ = errors < budget
    children = []
    for allowed, child in (
        (True, (start, middle, other_start, other_middle, errors)),
        (True, (middle, end, other_middle, other_end, errors)),
        (may_differ, (start, middle, other_middle, other_end, errors + 1)),
        (
            may_differ & (start != other_start),
            (middle, end, other_start, other_middle, errors + 1),
        ),
    ):
        valid_idx = np.flatnonzero(
            allowed & (child[0] < child[1]) & (child[2] < child[3])
        )
        children.append([field[valid_idx] for field in child])
    return np.concatenate(children, axis=1)
