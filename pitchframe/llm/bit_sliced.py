"""Exact top-k search by inner product on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

For each block of rows, the index stores one bitmap per bit of each quantised attribute. Query
scores are computed in the same bit-sliced form by adding shifted bitmaps with AND, OR and XOR. The
top rows are selected by scanning from the most significant slice; only their scores are decoded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchframe.llm.vector_tiles import (
    materialize_queries,
    top_k_hits,
    build_index,
    long_or_null,
    quantise_vectors,
    scale_vectors,
    score_key,
    search_tiles,
    unbounded_integers,
)

_BLOCK_SCHEMA = "ids array<long>, floors array<double>, depth int, slices binary"
_HIT_SCHEMA = "query long, query_id long, vec_id long, key binary, score long"


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    scale: float = 256.0,
    exclude_self: bool = True,
    block_rows: int = 16_384,
    query_rows: int = 2_048,
) -> DataFrame:
    """Return the top `k` rows of `vectors` by inner product for each row of `queries`.

    Both inputs have (vec_id, embedding), and each component x is quantised to floor(`scale` * x).
    Returns query_id, a one-based rank, vec_id and the exact integer score. Ties are broken by
    ascending vec_id. If there are fewer than `k` candidates, all are returned. `exclude_self` skips
    rows with the query's id. With the default sizes, an index block and a query batch take up
    roughly the same number of bytes.

    Ranking is exact for vectors of any magnitude; scores that overflow a long are returned as null.
    A row is dropped if its id or vector is null, or if a scaled component is null or non-finite.
    Shorter vectors are zero-padded. Duplicate rows are treated as separate candidates and separate
    queries. Other columns are ignored. The result is empty if either input is empty.
    """
    if min(k, block_rows, query_rows) < 1:
        raise ValueError("k and the block sizes must be positive.")

    def build_block(rows: pa.RecordBatch) -> pa.RecordBatch:
        return BitSlicedBlock.from_values(
            rows["id"].to_numpy(), _to_safe_integers(quantise_vectors(rows))
        ).to_row()

    def search_block(block_row: pa.Table, batch: pa.Table) -> Iterator[tuple]:
        block = BitSlicedBlock.from_row(block_row)
        query_keys = batch["query"].to_pylist(), batch["id"].to_pylist()
        for query, id_, weights in zip(
            *query_keys, quantise_vectors(batch, len(block.floors))
        ):
            block_hits = block.top(
                _to_safe_integers(weights), k, id_ if exclude_self else None
            )
            for vec_id, score in zip(*block_hits):
                yield query, id_, vec_id, score_key(score), long_or_null(score)

    index = build_index(
        scale_vectors(vectors, scale), block_rows, build_block, _BLOCK_SCHEMA
    )
    numbered_queries = materialize_queries(scale_vectors(queries, scale))
    hits = search_tiles(index, numbered_queries, query_rows, search_block, _HIT_SCHEMA)
    return top_k_hits(hits, k, "query").select("query_id", "rank", "vec_id", "score")


class BitSlicedBlock:
    """An index block sorted by id. `slices[a, b]` holds bit b of (attribute a - `floors[a]`)."""

    def __init__(self, ids: np.ndarray, floors: np.ndarray, slices: np.ndarray):
        self.ids = ids
        self.floors = floors
        self.slices = slices
        # A negative multiple of a value is a positive multiple of its complement, plus a constant.
        self._operands = np.concatenate([slices, ~slices]).reshape(-1, slices.shape[2])

    @classmethod
    def from_values(cls, ids: np.ndarray, values: np.ndarray) -> BitSlicedBlock:
        """Build a block from an integer matrix with one row per id."""
        order = np.argsort(ids, kind="stable")
        floors = values.min(axis=0)
        deltas = np.ascontiguousarray((values[order] - floors).T)
        depth = max(int(deltas.max(initial=0)).bit_length(), 1)
        slices = [
            _pack_bitmaps((deltas >> bit & 1).astype(bool)) for bit in range(depth)
        ]
        return cls(ids[order], floors, np.stack(slices, axis=1))

    @classmethod
    def from_row(cls, table: pa.Table) -> BitSlicedBlock:
        """Deserialise a block from a row produced by `to_row`."""
        ids, floors = (table[name][0].values.to_numpy() for name in ("ids", "floors"))
        shape = len(floors), table["depth"][0].as_py(), math.ceil(len(ids) / 64)
        slices = np.frombuffer(table["slices"][0].as_py(), "<u8").reshape(shape)
        return cls(ids, _to_safe_integers(floors), slices)

    def to_row(self) -> pa.RecordBatch:
        """Serialise the block as one row of the index table."""
        return pa.record_batch(
            {
                "ids": [self.ids],
                "floors": [self.floors.astype(float)],
                "depth": pa.array([self.slices.shape[1]], pa.int32()),
                "slices": [self.slices.tobytes()],
            }
        )

    def top(
        self, weights: np.ndarray, k: int, excluded: int | None
    ) -> tuple[list[int], list[int]]:
        """Return the ids and scores of the top `k` rows by weighted sum, unsorted."""
        score_slices, constant = self._weighted_sum(weights)
        candidates = _pack_bitmaps(self.ids != excluded)
        selected = np.zeros_like(candidates)
        for bit_slice in score_slices[::-1]:
            tentative = selected | candidates & bit_slice
            if np.bitwise_count(tentative).sum() > k:
                candidates = candidates & bit_slice
            else:
                selected = tentative
                candidates = candidates & ~bit_slice
        # The remaining candidates tie at the cutoff score; row order puts the lowest ids first.
        rows = np.concatenate(
            [_bitmap_to_indices(selected), _bitmap_to_indices(candidates)]
        )[:k]
        score_bits = score_slices[:, rows >> 6] >> (rows & 63).view(
            np.uint64
        ) & np.uint64(1)
        packed = np.packbits(score_bits.T.astype(bool), axis=1, bitorder="little")
        scores = [
            int.from_bytes(raw_score.tobytes(), "little") + constant
            for raw_score in packed
        ]
        return self.ids[rows].tolist(), scores

    def _weighted_sum(self, weights: np.ndarray) -> tuple[np.ndarray, int]:
        """Return bit-sliced scores, least significant first, and the constant to add to each."""
        _, depth, num_words = self.slices.shape
        attributes, shifts, is_negative = _to_signed_digits(weights)
        constant = math.sumprod(weights.tolist(), self.floors.tolist())
        constant -= sum(
            ((1 << depth) - 1) << shift for shift in shifts[is_negative].tolist()
        )
        operand_offsets = (attributes + is_negative * len(self.floors)) * depth - shifts

        score_slices, carries = [], self._operands[:0]
        while len(carries) or len(score_slices) < shifts.max(initial=0) + depth:
            bit = len(score_slices)
            is_active = (shifts <= bit) & (bit < shifts + depth)
            addends = np.concatenate(
                [self._operands[operand_offsets[is_active] + bit], carries]
            )
            sum_slice, carries = _carry_save_add(addends)
            score_slices.append(sum_slice)
        return np.array(score_slices).reshape(-1, num_words), constant


def _to_signed_digits(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decompose weights into the fewest signed powers of two (non-adjacent form).

    Returns each term's attribute index, its exponent and whether it is negative.
    """
    magnitudes = np.abs(weights)
    bit_positions = np.arange(1, int(magnitudes.max(initial=0)).bit_length() + 2)
    attributes, shifts = np.nonzero(
        (3 * magnitudes ^ magnitudes)[:, None] >> bit_positions & 1
    )
    is_subtracted = (magnitudes[attributes] >> (shifts + 1) & 1).astype(bool)
    return attributes, shifts, is_subtracted ^ (weights[attributes] < 0)


def _carry_save_add(addends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add bitmaps of equal significance with carry-save adders. Returns the sum bit and carries."""
    carries = [addends[:0]]
    while len(addends) > 2:
        third = len(addends) // 3
        a = addends[:third]
        b = addends[third : 2 * third]
        c = addends[2 * third : 3 * third]
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        c ^= partial_sum
        addends = addends[2 * third :]
    if len(addends) == 2:
        carries.append(addends[:1] & addends[1:])
    return np.bitwise_xor.reduce(addends), np.concatenate(carries)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags along the last axis into 64-bit words."""
    words = np.zeros((*flags.shape[:-1], math.ceil(flags.shape[-1] / 64)), "<u8")
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _to_safe_integers(values: np.ndarray) -> np.ndarray:
    """Convert integer-valued doubles to int64.

    Falls back to arbitrary-precision integers if subtracting or tripling them could overflow.
    """
    fits_int64 = np.abs(values).max(initial=0) < 2**60
    return values.astype(np.int64) if fits_int64 else unbounded_integers(values)
