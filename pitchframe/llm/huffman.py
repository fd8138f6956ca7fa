"""Vectorized canonical, length-limited Huffman coding for token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from pitchframe.llm.tasks import sizes_to_offsets

# A decoding table entry packs an id above a 5-bit code length, so 24-bit codes need a 64 MB table.
_LENGTH_BITS = 5
_MAX_CODE_BITS = 24


def compute_limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most `max_bits`, with 0 for ids that never occur.

    Uses package-merge (Larmore and Hirschberg, 1990). On ties, the lower id's code is never shorter.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= _MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"Codes of at most {max_bits} bits cannot serve {len(used_ids)} ids."
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count].astype(np.int64)
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(levels):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_count[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths: ordered by length, then id, MSB first."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.uint8)
        self._longest = int(self.lengths.max(initial=1))

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode `ids`, returning the payload and the bit offset of each block of `block_size` ids."""
        ids = ids.astype(np.intp)
        offsets = sizes_to_offsets(self.lengths[ids])
        starts = offsets[:-1]
        # Align each code in a 64-bit window that begins at the 32-bit word holding its first bit.
        aligned_codes = self._top_aligned_codes[ids] >> (starts & 31).view(np.uint64)
        first_code_idx = np.flatnonzero(
            np.append(True, (starts[1:] ^ starts[:-1]) > 31)
        )
        windows = np.bitwise_or.reduceat(aligned_codes, first_code_idx)
        words = np.append(windows >> np.uint64(32), np.uint64(0))
        words[1:] |= windows & np.uint64(0xFFFFFFFF)
        payload = words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8]
        return payload, starts[::block_size].copy()

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode `block_size` ids from each bit offset in `block_offsets`, one row per block.

        Blocks are independent, so they are decoded in lockstep with one table lookup per id. Ids
        decoded past the end of the payload are undefined.
        """
        padding = bytes(-len(payload) % 4 + 4 * (block_size + 2))
        words = np.frombuffer(payload + padding, ">u4").astype(np.uint64)
        windows = words[:-1] << np.uint64(32) | words[1:]
        positions = np.array(block_offsets, np.int64)
        unused_bits = np.uint64(64 - self._longest)
        entries = np.empty((block_size, len(positions)), np.int32)
        for step_entries in entries:
            lookahead = windows[positions >> 5] << (positions & 31).view(np.uint64)
            step_entries[:] = self._table[(lookahead >> unused_bits).view(np.int64)]
            positions += step_entries & ((1 << _LENGTH_BITS) - 1)
        return entries.T >> _LENGTH_BITS

    @cached_property
    def _shares(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical order, and the number of decoding table slots each one occupies."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, 1 << (self._longest - self.lengths[ids].astype(np.int64))

    @cached_property
    def _top_aligned_codes(self) -> np.ndarray:
        ids, slot_counts = self._shares
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = sizes_to_offsets(slot_counts)[:-1]
        return codes << np.uint64(64 - self._longest)

    @cached_property
    def _table(self) -> np.ndarray:
        ids, slot_counts = self._shares
        table = np.zeros(1 << self._longest, np.int32)
        table[: slot_counts.sum()] = np.repeat(
            ids << _LENGTH_BITS | self.lengths[ids], slot_counts
        )
        return table
