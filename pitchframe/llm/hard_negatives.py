"""Hard-negative mining by a vertical scan with branch and bound (BOND, de Vries et al., 2002).

Vectors are kept by dimension, in blocks. An anchor reads a block's dimensions a few at a time,
those where it is largest first. The least and the most that the unread dimensions can add then
bound every row's score, and rows that cannot be among the best of any score window leave the
candidate bitmap. Whole columns are read while that is dense, and single values once it is sparse.

One scan finds the positives, in a window without limits. A second finds the negatives, in one
window per positive. Each takes the blocks in waves of growing size, and the rows found so far
raise the lower ends of the windows for the next wave. So later blocks are pruned sooner, and what
an anchor's blocks return grows only with the logarithm of their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from pitchframe.llm.vector_tiles import (
    materialize_queries,
    top_k_hits,
    build_index,
    long_or_null,
    quantise_vectors,
    scale_vectors,
    score_key,
    score_of_key,
    search_tiles,
    unbounded_integers,
)
from pitchframe.runtime import advance_state

# The least and the greatest score that counts.
ScoreWindow = tuple[float, float]

_UNBOUNDED_WINDOW = (-math.inf, math.inf)
_DIMENSIONS_PER_STEP = 8

# Picking a value out of a column costs about as much as reading this many in a row.
_GATHER_COST_FACTOR = 4

# The blocks of the first wave, and the factor by which each further wave multiplies those read.
_WAVE_GROWTH = 8

_BLOCK_SCHEMA = (
    "ids array<long>, labels array<string>, number_type string, columns binary"
)
_HIT_SCHEMA = "query long, window int, vec_id long, key binary"
_TRIPLET_SCHEMA = f"{_HIT_SCHEMA}, anchor_id long, positive_id long, positive_score long, negative_score long"


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: float = 256.0,
    block_rows: int = 16_384,
    anchor_rows: int = 2_048,
) -> DataFrame:
    """Training triplets: for each anchor and positive, the closest rows of another label.

    Both tables have (vec_id, embedding, label), and a component x counts as floor(`scale` * x). A
    row's score is its exact inner product with the anchor; higher scores come first, and ties go to
    the lesser vec_id. An anchor's positives are the first `positives` rows of `vectors` with its
    label and another id. A positive's negatives are the first `negatives` rows of other labels that
    score within `percent` of it, ends included. The upper end keeps out rows that are probably
    mislabelled. Where there are fewer, all are returned, and a positive below zero has none.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score.

    Vectors of any magnitude are ranked exactly; a score that no long can hold is shown as null. A
    row takes no part if its id, label or vector is null, or a scaled component is null or not
    finite. Shorter vectors count as padded with zeros. Repeated rows are separate anchors,
    positives and negatives. Other columns are ignored, and if either table is empty there are no
    rows.
    """
    if (
        min(positives, negatives, block_rows, anchor_rows) < 1
        or percent[0] >= percent[1]
    ):
        raise ValueError(
            "Counts and block sizes must be positive, and `percent` must ascend."
        )
    index = build_index(
        _scale_labelled_vectors(vectors, scale), block_rows, _pack_block, _BLOCK_SCHEMA
    )
    scan = partial(_scan_in_stages, _split_into_stages(index), anchor_rows)

    def find_positives(stored: pa.Table, batch: pa.Table) -> Iterator[tuple]:
        block = ColumnBlock.from_row(stored)
        for anchor, weights in _iter_anchors(batch, block):
            candidates = block.has_label(anchor["label"]) & (block.ids != anchor["id"])
            found = _find_better_hits(
                block, anchor, weights, candidates, [_UNBOUNDED_WINDOW], positives
            )
            for window, vec_id, score in found:
                yield anchor["query"], window, vec_id, score_key(score)

    def with_positives(asked: DataFrame) -> DataFrame:
        best = scan(asked, positives, find_positives, _HIT_SCHEMA)
        listed = sort_array(collect_list(struct("rank", "vec_id", "key"))).alias(
            "positives"
        )
        return asked.join(best.groupBy("query").agg(listed), "query")

    def find_negatives(stored: pa.Table, batch: pa.Table) -> Iterator[tuple]:
        block = ColumnBlock.from_row(stored)
        for anchor, weights in _iter_anchors(batch, block):
            scores = [score_of_key(positive["key"]) for positive in anchor["positives"]]
            windows = [
                (-(-percent[0] * each // 100), percent[1] * each // 100)
                for each in scores
            ]
            candidates = ~block.has_label(anchor["label"])
            found = _find_better_hits(
                block, anchor, weights, candidates, windows, negatives
            )
            for window, vec_id, score in found:
                pair = anchor["id"], anchor["positives"][window]["vec_id"]
                shown = long_or_null(scores[window]), long_or_null(score)
                yield anchor["query"], window, vec_id, score_key(score), *pair, *shown

    paired = advance_state(
        materialize_queries(_scale_labelled_vectors(anchors, scale)), with_positives
    )
    return scan(paired, negatives, find_negatives, _TRIPLET_SCHEMA).selectExpr(
        *("anchor_id", "positive_id", "rank", "vec_id AS negative_id"),
        *("positive_score", "negative_score"),
    )


def _split_into_stages(index: DataFrame) -> list[DataFrame]:
    """The index in parts of growing size, each with its blocks numbered from 0."""
    blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    ends = [0]
    while ends[-1] < blocks:
        ends.append(_WAVE_GROWTH ** len(ends))
    block = col("block")
    return [
        index.where(block.between(start, end - 1)).withColumn("block", block - start)
        for start, end in pairwise(ends)
    ]


def _scan_in_stages(
    waves: Sequence[DataFrame],
    anchor_rows: int,
    anchors: DataFrame,
    k: int,
    search: Callable[[pa.Table, pa.Table], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """The `k` best hits that `search` has in each window of each anchor, with their `rank`.

    An anchor reaches `search` with `to_beat`: the last hit of each window that is full already.
    """

    def after(wave: DataFrame, best: DataFrame) -> DataFrame:
        last = collect_list(struct("window", "vec_id", "key")).alias("to_beat")
        bars = best.where(col("rank") == k).groupBy("query").agg(last)
        hits = search_tiles(
            wave, anchors.join(bars, "query", "left"), anchor_rows, search, schema
        )
        return top_k_hits(hits.union(best.drop("rank")), k, "query", "window")

    best = anchors.sparkSession.createDataFrame([], f"{schema}, rank int").limit(0)
    for wave in waves[:-1]:
        best = advance_state(best, partial(after, wave))
    return after(waves[-1], best)


def _find_better_hits(
    block: ColumnBlock,
    anchor: dict,
    weights: np.ndarray,
    candidates: np.ndarray,
    windows: Sequence[ScoreWindow],
    k: int,
) -> Iterator[tuple[int, int, int]]:
    """The window, id and score of those of a block's best rows that can displace an earlier hit."""
    bars = [(low, -math.inf) for low, _ in windows]
    for last in anchor["to_beat"] or ():
        bars[last["window"]] = score_of_key(last["key"]), -last["vec_id"]
    narrowed = [(low, high) for (low, _), (_, high) in zip(bars, windows)]
    for window, best in enumerate(
        block.best_in_windows(weights, candidates, narrowed, k)
    ):
        yield from (
            (window, id_, score) for id_, score in best if (score, -id_) > bars[window]
        )


class ColumnBlock:
    """Rows in order of id. `columns[d]` holds their dimension d, as whole numbers."""

    def __init__(self, ids: np.ndarray, labels: pa.Array, columns: np.ndarray):
        self.ids, self.columns = ids, columns
        self._extremes = np.stack([columns.min(axis=1), columns.max(axis=1)]).astype(
            float
        )
        coded = labels.dictionary_encode()
        self._label_codes = coded.indices.to_numpy()
        self._code_of = {
            label: code for code, label in enumerate(coded.dictionary.to_pylist())
        }

    @classmethod
    def from_row(cls, table: pa.Table) -> ColumnBlock:
        """The block that one row of the index holds."""
        ids = table["ids"][0].values.to_numpy()
        values = np.frombuffer(
            table["columns"][0].as_py(), table["number_type"][0].as_py()
        )
        columns = values.reshape(len(values) // len(ids), len(ids))
        return cls(ids, table["labels"][0].values, columns)

    def has_label(self, label: str) -> np.ndarray:
        """The bitmap of the rows with that label."""
        return self._label_codes == self._code_of.get(label, -1)

    def best_in_windows(
        self,
        weights: np.ndarray,
        candidates: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> list[list[tuple[int, int]]]:
        """For each window, the (id, score) of its `k` best rows among the bitmap `candidates`."""
        order = np.argsort(-np.abs(weights), kind="stable")[: np.count_nonzero(weights)]
        exactly = _choose_lossless_cast(weights, self._extremes)
        weights = exactly(weights[order])
        contributions = np.sort(weights * exactly(self._extremes[:, order]), axis=0)
        least, most = map(int, contributions.sum(axis=1))
        windows = [(max(low, least), min(high, most)) for low, high in windows]
        reachable = {(low, high) for low, high in windows if low <= high}

        rows, alive = np.arange(len(self.ids)), candidates & bool(reachable)
        sums = exactly(np.zeros(len(rows)))
        for start in range(0, len(order), _DIMENSIONS_PER_STEP):
            if _GATHER_COST_FACTOR * np.count_nonzero(alive) < len(self.ids):
                kept = np.flatnonzero(alive)
                rows, sums, alive = rows[kept], sums[kept], alive[kept]
            if not len(rows):
                break
            step = slice(start, start + _DIMENSIONS_PER_STEP)
            sums += weights[step] @ exactly(self.read(order[step], rows))
            unread = map(int, contributions[:, step.stop :].sum(axis=1))
            alive = _prune_candidates(sums, alive, *unread, reachable, k)
        rows, sums = rows[alive], sums[alive]

        def best(low: int, high: int) -> list[tuple[int, int]]:
            inside = np.flatnonzero((low <= sums) & (sums <= high))
            first = inside[np.argsort(-sums[inside], kind="stable")[:k]]
            return list(zip(self.ids[rows[first]].tolist(), map(int, sums[first])))

        return [best(*window) if window in reachable else [] for window in windows]

    def read(self, dimensions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The values of some rows, which ascend, in some dimensions."""
        if len(rows) == len(self.ids):
            return self.columns[dimensions]
        return np.stack(
            [self.columns[dimension].take(rows) for dimension in dimensions]
        )


def _prune_candidates(
    sums: np.ndarray,
    alive: np.ndarray,
    least: int,
    most: int,
    windows: set[ScoreWindow],
    k: int,
) -> np.ndarray:
    """Which `alive` rows can be among a window's `k` best, if each gains `least` to `most` more.

    Once `k` rows are sure to end inside a window, its lower end rises to the least they can score.
    """
    promising = []
    for low, high in windows:
        if most - least <= high - low:
            sure = sums[alive & (sums >= low - least) & (sums <= high - most)]
            if len(sure) >= k:
                low = int(np.partition(sure, -k)[-k]) + least
        promising.append((low - most, high - least))
    within_reach = np.zeros(len(sums), bool)
    for low, high in _merge_windows(promising):
        within_reach |= (sums >= low) & (sums <= high)
    return alive & within_reach


def _merge_windows(windows: Sequence[ScoreWindow]) -> list[ScoreWindow]:
    """The same scores, in windows that do not overlap."""
    united = []
    for low, high in sorted(windows):
        if united and low <= united[-1][1]:
            united[-1] = united[-1][0], max(united[-1][1], high)
        else:
            united.append((low, high))
    return united


def _choose_lossless_cast(
    weights: np.ndarray, extremes: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """The conversion to the fastest number type that holds all sums and bounds without rounding."""
    with np.errstate(over="ignore"):
        largest = np.abs(weights) @ np.abs(extremes).max(axis=0)
    for number_type in (np.float32, np.float64):
        if largest < 2 ** (np.finfo(number_type).nmant - 1):
            return partial(np.asarray, dtype=number_type)
    return unbounded_integers


def _scale_labelled_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    label = col("label").cast("string").alias("label")
    return scale_vectors(vectors, scale, label).where("label IS NOT NULL")


def _pack_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    rows = rows.sort_by("id")
    values = quantise_vectors(rows)
    number_type = "<i2" if np.abs(values).max(initial=0) < 2**15 else "<f8"
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(rows)], rows["id"]),
            "labels": pa.ListArray.from_arrays([0, len(rows)], rows["label"]),
            "number_type": [number_type],
            "columns": [values.T.astype(number_type).tobytes()],
        }
    )


def _iter_anchors(
    batch: pa.Table, block: ColumnBlock
) -> Iterator[tuple[dict, np.ndarray]]:
    return zip(
        batch.drop_columns("scaled").to_pylist(),
        quantise_vectors(batch, len(block.columns)),
    )
